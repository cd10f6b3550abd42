"""Per-key aggregations. All use map-side partial aggregation, so hot keys shuffle few rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StringType


def count_rows() -> Column:
    return count(lit(1))


def count_by(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Count the non-null values of a column per key, including duplicates. Null keys form one group."""
    return df.groupBy(*keys).agg(count(column).alias(output_column))


def sum_by(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Sum a column per key, ignoring nulls. Strings are cast to double, and non-numeric strings are ignored."""
    value = col(column)
    if isinstance(df.select(value).schema[0].dataType, StringType):
        value = value.try_cast("double")
    return df.groupBy(*keys).agg(F.sum(value).alias(output_column))


def latest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row in `order_by` order. Nulls sort first.

    `aggregates` are computed over all rows of each key and appended as extra columns.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_chosen")
    grouped_df = df.groupBy(*keys).agg(
        latest_row, *(column.alias(name) for name, column in aggregates.items())
    )
    columns = [
        name if name in keys else col("_chosen")[name].alias(name)
        for name in df.columns
    ]
    return grouped_df.select(*columns, *aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `rank_column`.

    Spark applies this limit within each task before the shuffle, up to `n` = 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls.

    A union followed by a group-by replaces a full outer join of aggregates and needs only one shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def count_keys_per_table(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any table, with its row count in each table in a column named after the table."""
    tagged_dfs = [
        table.select(key, lit(True).alias(name)) for name, table in tables.items()
    ]
    return (
        union_by_name(*tagged_dfs)
        .groupBy(key)
        .agg(*(count(name).alias(name) for name in tables))
    )
