"""Readers for the corpus tables, and the key that identifies a document during processing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from custweave.operators.sizing import repartition_small_scan
from custweave.sources.tables import read_parquet, table_path

# Represents a null `doc_id` in non-nullable numeric fields.
NULL_ID_SENTINEL = -(2**63)
# `variant` is a hash of the text. It distinguishes and orders different texts that share an id.
DOCUMENT_KEY = ["doc", "variant"]


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "documents"), ["doc_id", "text"])


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(
        spark, table_path(tables_dir, "pages"), ["page_id", "url", "html"]
    )


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "benchmark"), ["item_id", "text"])


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def to_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, the non-null `DOCUMENT_KEY` columns, and `text` as binary."""
    return repartition_small_scan(documents.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        F.hash(utf8_bytes()).alias("variant"),
        utf8_bytes().alias("text"),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte ranges from a binary text. `spans` must be a sorted array of disjoint `struct<start, end>`."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))

    def concat_gaps(data: Column) -> Column:
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    # Wrap the text in an array so that it is evaluated once rather than once per gap.
    return when(size(spans) > 0, transform(array(text), concat_gaps)[0]).otherwise(text)
