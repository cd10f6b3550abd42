import random
import re

import duckdb
import pytest
from pyspark.sql.functions import xxhash64

from custweave.llm.bloom import MAX_WORDS_CONFIG_KEY, BloomFilter
from custweave.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    mark_exact_duplicates,
    query_exact_dedup,
)
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpora import documents, make_edge_case_documents
from tests.rows import make_arrow_table

rng = random.Random(1)
TEXTS = ["hot"] * 150 + ["Hot", "hot ", "pair", "pair", *["triple"] * 3]
TEXTS += [str(rng.randrange(900)) for _ in range(300)]
ROWS = [*enumerate(TEXTS), *make_edge_case_documents()]


def test_query_matches_reference_sql(spark, tables):
    expected = duckdb.read_parquet(f"{tables}/documents.parquet").query(
        "documents", EXACT_DUPLICATES_SQL
    )
    marked_df = query_exact_dedup(spark, tables)
    assert marked_df.columns == expected.columns
    assert_same_rows(marked_df, expected.fetchall())


@pytest.mark.parametrize("filter_words", ["1000000", "5"])
def test_edge_cases_match_sql_regardless_of_bloom_filter_size(
    spark, as_if_large, configure, filter_words
):
    configure({MAX_WORDS_CONFIG_KEY: filter_words})
    expected = duckdb.from_arrow(
        make_arrow_table(ROWS, "doc_id long, text string")
    ).query("documents", EXACT_DUPLICATES_SQL)
    assert_same_rows(mark_exact_duplicates(documents(spark, ROWS)), expected.fetchall())


def test_keeps_one_full_row_per_text_without_python_udfs(spark):
    rows = [
        (1, "a"),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, None),
        (2, ""),
        (None, "b"),
        (None, "b"),
        (5, "A"),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns and not re.search(
        "Python|InArrow|Pandas", get_query_plan(deduped_df)
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, "a"), (4, None), (None, "b"), (5, "A")],
    )


def test_most_unique_rows_bypass_the_shuffle(spark):
    df = spark.range(20_000).union(spark.range(100))
    hash_col = xxhash64("id")
    candidates_df, unique_df = BloomFilter.of_repeated(df, hash_col).split(df, hash_col)
    assert (
        candidates_df.where("id < 100").count() == 200 and candidates_df.count() < 500
    )
    assert "Exchange hashpartitioning" not in get_query_plan(unique_df)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )
