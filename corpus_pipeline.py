"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the last return the
filtered documents with an unchanged schema. Null and empty texts have no language, so the first stage drops them; empty
input yields empty output. See each stage's underlying operator for how it handles null ids, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from custweave.llm.corpus import read_benchmark, read_documents
from custweave.llm.decontamination import drop_contaminated
from custweave.llm.exact_dedup import drop_exact_duplicates
from custweave.llm.language_id import filter_languages, train_language_model
from custweave.llm.near_dedup import drop_near_duplicates
from custweave.llm.packing import split_into_pieces, pack_pieces
from custweave.llm.steps import TempTableScope, materialize_result
from custweave.llm.tokenizing import default_tokenizer_file


def filter_by_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are at least half in one of the languages learned from the corpus's own labels."""
    return filter_languages(docs, train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_benchmark(spark, tables))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Split documents into pieces and return their token ids and positions in packed 2,048-token sequences."""
    return pack_pieces(split_into_pieces(docs, default_tokenizer_file()))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and deleted once the next stage has finished.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with TempTableScope() as scope:
        for _, stage in filter_stages:
            with scope.pop_all():
                docs = scope.store(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))
