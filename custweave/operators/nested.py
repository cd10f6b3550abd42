"""Parse JSON strings into structs and flatten nested columns."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, regexp_replace
from pyspark.sql.types import StructType

from custweave.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    parse_json_object,
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With a plain `withColumn`, Catalyst inlines the expression into every downstream filter on the column. Wrapping it
    in a generator prevents this.
    """
    return df.withColumn(name, explode(F.array(expression)))


def infer_json_schema(df: DataFrame, column: str) -> StructType:
    """Infer a schema covering all valid JSON objects in a string column, in one distributed pass."""
    spark = df.sparkSession
    # Replace empty strings, which Spark would treat as null and so allow the field to be inferred as numeric.
    sanitized_json = regexp_replace(column, r'(?<!\\)""(?!\s*:)', '"_"')
    json_df = df.filter(is_json_object(col(column))).select(sanitized_json)
    string_dataset = getattr(json_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**STRICT_JSON_OPTIONS, columnNameOfCorruptRecord="\0")
    return DataFrame(reader._jreader.json(string_dataset), spark).schema


def parse_json(
    df: DataFrame,
    column: str,
    schema: StructType | str | None = None,
    name: str = "parsed",
) -> DataFrame:
    """Parse a column of possibly multiline JSON into the struct `name`, which is null for anything but a JSON object.

    If no schema is given, one is inferred. This costs an extra pass, and the schema may drift as the data changes.
    """
    if schema is None:
        schema = infer_json_schema(df, column)
    return with_column_computed_once(df, name, parse_json_object(col(column), schema))


def explode_array(df: DataFrame, column: str, index: str | None = None) -> DataFrame:
    """Explode an array column to one row per element, including null elements. Empty and null arrays produce no rows.

    If given, `index` names an extra column holding the element's 0-based position.
    """
    array = col(quoted(column))
    elements = (
        posexplode(array).alias(index, column)
        if index
        else explode(array).alias(column)
    )
    position = df.columns.index(column)
    quoted_columns = [quoted(name) for name in df.columns]
    return df.select(
        *quoted_columns[:position], elements, *quoted_columns[position + 1 :]
    )


def leaf_paths(schema: StructType) -> list[tuple[str, ...]]:
    """Return the path to each non-struct field as a tuple of field names, in schema order."""
    paths = []
    for field in schema:
        child_paths = (
            leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        paths += [(field.name, *path) for path in child_paths]
    return paths


def flatten(df: DataFrame, paths: Sequence[str] | None = None) -> DataFrame:
    """Select nested fields by dotted path, defaulting to all leaves. Each column is named after its path's last field."""
    if paths is None:
        paths = [
            ".".join(map(quoted, field_names)) for field_names in leaf_paths(df.schema)
        ]
    flat_df = df.select(*paths)
    duplicate_names = sorted(
        name
        for name, count in Counter(map(str.lower, flat_df.columns)).items()
        if count > 1
    )
    if duplicate_names:
        raise ValueError(f"several fields would be named {', '.join(duplicate_names)}")
    return flat_df
