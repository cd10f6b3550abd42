"""Schema-inferring variant of the web job: stores full responses as typed nested rows, including new fields."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    transform,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StringType, StructType

from custweave.operators.columns import require_columns
from custweave.operators.nested import infer_json_schema
from custweave.plans.layout import OutputFolders
from custweave.settings import session_settings
from custweave.sinks.folders import write_note
from custweave.sinks.parquet import replace_parquet, set_aside
from custweave.sinks.scratch import cached, materialize
from custweave.sources.responses import with_rejection_reason
from custweave.sources.tables import read_responses

# JSON keys may differ only by case. A table with such fields must also be read with this setting.
CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}
# Prevent a JSON key from colliding with Spark's corrupt record column.
_JSON_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "\0"}


def publish_typed_responses(responses: DataFrame, folders: OutputFolders) -> DataFrame:
    """Replace the typed responses folder with a `response_id` and `document` per valid body, and return the rows.

    The schema is inferred from all valid bodies and saved as a report. A path with a mix of objects, arrays and scalars
    is stored as a JSON string. Bodies without a `results` array are quarantined.
    """
    spark = responses.sparkSession
    require_columns(responses, ["response_id", "body"], "the responses table")
    with session_settings(spark, CASE_SENSITIVE_SETTINGS), cached(
        with_rejection_reason(responses)
    ) as checked_df:
        valid_df = checked_df.filter(col("reason").isNull())
        invalid_df = checked_df.filter(col("reason").isNotNull())
        schema = infer_json_schema(valid_df, "body")
        if "results" not in schema.names:
            schema.add("results", ArrayType(StringType()))
        return replace_parquet(
            valid_df.select(
                "response_id",
                from_json("body", schema, _JSON_PARSE_OPTIONS).alias("document"),
            ),
            folders.typed_responses,
            partial(
                set_aside,
                invalid_df,
                folders.quarantine("responses"),
                "responses are unusable",
            ),
            partial(
                write_note,
                spark,
                folders.report("response_schema.txt"),
                schema.treeString(),
            ),
        )


def _count_leaf_values(value: Column, data_type: DataType) -> Column:
    """Recursively count the non-null scalar values in a nested column."""
    zero = lit(0).cast("long")
    if isinstance(data_type, StructType):
        return aggregate(
            array(
                *(
                    _count_leaf_values(value[field.name], field.dataType)
                    for field in data_type
                )
            ),
            zero,
            _add_counts,
        )
    if isinstance(data_type, ArrayType):
        counts = transform(
            value, lambda element: _count_leaf_values(element, data_type.elementType)
        )
        return coalesce(aggregate(counts, zero, _add_counts), zero)
    return value.isNotNull().cast("long")


def _add_counts(total: Column, count: Column) -> Column:
    return total + count


def _get_typed_field(data_type: DataType, path: str, target_type: str) -> Column:
    """Return the user field at `path`, or null if it is missing or of another type. Any scalar is accepted as a string."""
    value = col("result")
    for name in ("user", *path.split(".")):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return lit(None).cast(target_type)
        value = value[name]
        data_type = data_type[name].dataType
    is_compatible = data_type.simpleString() == target_type or (
        target_type == "string" and isinstance(data_type, AtomicType)
    )
    return (value if is_compatible else lit(None)).cast(target_type)


def extract_typed_users(typed_responses: DataFrame) -> DataFrame:
    """Return one row per `results` element, with selected original and newer user fields and a leaf value count."""
    with session_settings(typed_responses.sparkSession, CASE_SENSITIVE_SETTINGS):
        results = typed_responses.select(
            "response_id",
            posexplode("document.results").alias("result_index", "result"),
        )
        result_type = results.schema["result"].dataType
        users = results.select(
            "response_id",
            "result_index",
            _get_typed_field(result_type, "username", "string").alias("username"),
            _get_typed_field(result_type, "dob", "string").alias("dob"),
            _get_typed_field(result_type, "location.zip", "string").alias("zip"),
            _get_typed_field(result_type, "registered", "bigint").alias("registered"),
            _get_typed_field(result_type, "verified", "boolean").alias("verified"),
            _get_typed_field(result_type, "location.grid.x", "double").alias("grid_x"),
            _get_typed_field(result_type, "tags", "array<string>").alias("tags"),
            _count_leaf_values(col("result"), result_type).alias("n_values"),
        )
        return materialize(users)


def query_job_typed_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Write all responses with an inferred schema and return the users from the written table."""
    return extract_typed_users(
        publish_typed_responses(
            read_responses(spark, tables), OutputFolders.fresh(spark)
        )
    )
