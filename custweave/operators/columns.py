"""Helpers for validating, transforming and previewing DataFrame columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Sequence[str], description: str = "the table"
) -> DataFrame:
    """Return `df` unchanged, or fail fast if a column is missing. Matching is case-insensitive, as in Spark."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def replace_column(df: DataFrame, column: str, value: Column | str) -> DataFrame:
    """Replace a column with a Column or SQL expression, keeping its position. Raises if the column does not exist."""
    return require_columns(df, [column]).withColumn(
        column, expr(value) if isinstance(value, str) else value
    )


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return at most `n` rows. With `order_by`, each task keeps only its top `n`, which avoids a global sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
