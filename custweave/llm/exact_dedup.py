"""Exact deduplication with two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a filter of the hashes that may occur more than once. The second groups only the rows that pass
the filter, by the SHA-256 of their text; all other rows are guaranteed unique and skip the aggregation. Groups of any
size are partially aggregated within each task before the shuffle.

Texts are duplicates only if identical, with null treated as empty. The row with the largest `doc_id` is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sha2, struct, xxhash64

from custweave.llm.bloom import BloomFilter
from custweave.llm.corpus import read_documents, utf8_bytes
from custweave.llm.joins import join_salted
from custweave.llm.steps import materialize_result
from custweave.operators.aggregates import count_rows


def mark_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id kept for the row's group), `group_size`, `kept` and `text_sha256` for each row.

    Repeated rows each count towards `group_size`, and every row whose id equals `keep_id` is marked as kept. A null id
    is kept only if its group has no other id. Other columns are ignored, and empty input returns no rows.
    """
    digests = materialize_result(
        documents.select("doc_id", sha2(utf8_bytes(), 256).alias("text_sha256"))
    )
    text_hash = xxhash64("text_sha256")
    candidates, unique = BloomFilter.of_repeated(digests, text_hash).split(
        digests, text_hash
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count_rows().alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    marked = join_salted(candidates, groups, ["text_sha256"], "inner").unionByName(
        singletons
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return marked.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preserving all columns. Ties on the largest id are broken arbitrarily."""
    text_hash = xxhash64(utf8_bytes())
    candidates, unique = BloomFilter.of_repeated(documents, text_hash).split(
        documents, text_hash
    )
    groups = candidates.select(
        sha2(utf8_bytes(), 256).alias("digest"), struct("*").alias("row")
    ).groupBy("digest")
    return (
        groups.agg(max_by("row", struct("row.doc_id")).alias("row"))
        .select("row.*")
        .union(unique)
    )


def query_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    return mark_exact_duplicates(read_documents(spark, tables_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
