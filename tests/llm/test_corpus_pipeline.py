import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from custweave.llm.corpus import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    text,
)
from tests.llm.test_packing import assert_valid_packing
from tests.rows import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
rng = random.Random(12)
BASE = generate_words(rng, 200)
COPIED = text(rng, 80, "de")
QUESTION = text(rng, 25)
ROWS = [
    *(
        (doc_id, text(rng, 100, lang), lang)
        for doc_id, lang in enumerate(["de", "en", "ru"] * 10, start=100)
    ),
    (1, COPIED, "de"),
    (2, COPIED, None),
    (3, " ".join(BASE), "en"),
    (4, apply_random_edits(rng, BASE, 2), "en"),
    (5, f"{text(rng, 40)} {QUESTION.title()}", "en"),
    *((*row, None) for row in make_edge_case_documents() if row[0] != -7),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        make_arrow_table([(1, QUESTION)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_stages_drop_expected_documents_and_pack_the_rest(spark, folder):
    documents(spark, ROWS, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    docs = read_documents(spark, str(folder))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [[9000, 9001, 9002, None], [1, 9003], [4], [5]], strict=True
    ):
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        input_df, docs = docs, spark.read.parquet(str(folder / name))
        assert (
            docs.schema == input_df.schema
            and docs.count() == input_df.count() - len(removed_ids)
        )
        assert_same_rows(
            [row[:1] for row in input_df.exceptAll(docs).collect()],
            [(doc_id,) for doc_id in removed_ids],
        )
    assert_valid_packing(
        pack_stage(spark, docs, str(folder)).collect(),
        docs.select("doc_id", "text").collect(),
        2048,
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [(ROWS[27:35], {127, 128, 129, 2, 3}), ([], set())]
)
def test_pipeline_end_to_end(spark, folder, rows, kept):
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(folder)).collect()
    } == kept
