import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from custweave.llm.corpus import read_documents
from custweave.llm.crf import forward_backward
from custweave.llm.language_id import (
    identify_languages,
    filter_languages,
    query_language_id,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_documents, text
from tests.rows import make_arrow_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
rng = random.Random(3)
TRAINING_ROWS = [
    (n, f"{text(rng, 30, lang)} x {text(rng, 30, lang)}", lang)
    for n in range(30)
    for lang in SYLLABLES
]
TRAINING_ROWS += [
    (None, None, "en"),
    (1, "", "de"),
    (2, "1 2 3", "xx"),
    (3, text(rng, 50), None),
    *TRAINING_ROWS[:5],
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))


@pytest.mark.parametrize("lengths", [[1], [7], [3, 1, 6, 2, 7, 1, 1, 5, 4]])
def test_forward_backward_matches_brute_force(lengths):
    np_rng = np.random.default_rng(0)
    scores = 2 * np_rng.normal(size=(3, sum(lengths)))
    transitions = np_rng.normal(size=(3, 3))
    label_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(np.cumsum([0, *lengths])):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(
        scores, transitions, np.concatenate([np.arange(n) == 0 for n in lengths])
    )
    assert np.allclose(posterior.labels, label_marginals) and np.allclose(
        posterior.moves, transition_counts
    )


def test_held_out_accuracy(spark, tables):
    rows = (
        query_language_id(spark, tables)
        .join(read_documents(spark, tables), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text(rng, 20), "secret" if zlib.crc32(b"%d" % n) % 3 == 1 else "en")
        for n in range(20)
    ]
    pq.write_table(
        make_arrow_table(rows, LABELLED_SCHEMA), tmp_path / "documents.parquet"
    )
    assert {
        row.lang_pred for row in query_language_id(spark, str(tmp_path)).collect()
    } == {"en"}


def test_labels_code_switched_words_using_context(spark, model):
    segments = [("en", 12), ("ru", 25), ("de", 9)]
    segments = [
        (lang, f"{text(rng, n, lang)} x {text(rng, n, lang)}") for lang, n in segments
    ]
    mixed_text = ", ".join(segment for _, segment in segments)
    result = identify_languages(documents(spark, [(1, mixed_text)]), model).first()
    assert [
        (lang, mixed_text.encode()[start:end].decode())
        for start, end, lang in result.segments
    ] == segments
    assert (result.lang_pred, result.score) == ("ru", pytest.approx(51 / 95, abs=0.02))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_cases_and_long_text_starting_in_another_language(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, f"{text(rng, 20_000)} {text(rng, 21_000, 'ru')}"),
        (2, "12 × 3 — 🦊"),
    ]
    results = (
        identify_languages(documents(spark, rows), model)
        .filter("doc_id IS DISTINCT FROM -7")
        .collect()
    )
    identified = (
        [(9003, "en")] * 2
        + [(9004, "en")] * 2
        + [(None, "ru"), (2**63 - 1, "de"), (1, "ru")]
    )
    assert_same_rows(
        [row[:2] for row in results],
        identified + [(doc_id, "und") for doc_id in (9000, 9001, 9002, None, 2)],
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in results)


def test_filter_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(text(rng, 20, lang) for lang in SYLLABLES)
    input_df = documents(
        spark,
        [
            (1, text(rng, 9)),
            (2, text(rng, 9, "de")),
            (3, mixed_text),
            (4, None),
            (5, "42"),
        ],
    )
    assert_same_rows(filter_languages(input_df, model), input_df.filter("doc_id <= 2"))
    assert_same_rows(
        filter_languages(input_df, model, ["de"]), input_df.filter("doc_id = 2")
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained = train_language_model(
        documents(spark, TRAINING_ROWS[::-1], LABELLED_SCHEMA)
    )
    assert (
        retrained.languages == model.languages == ["de", "en", "ru"]
        and (retrained.weights == model.weights).all()
    )


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    input_df = documents(spark, [(1, "thing")])
    assert identify_languages(input_df, empty_model).collect() == [
        (1, "und", 0.0, 0, [])
    ]
    assert filter_languages(input_df, empty_model).collect() == []


def test_training_ignores_duplicates_and_texts_without_letters(spark):
    local_rng = random.Random(21)
    clean_rows = [
        (text(local_rng, 30, lang), lang) for lang in ("de", "en") for _ in range(40)
    ]
    noisy_rows = (
        clean_rows + [clean_rows[0]] * 3000 + [("12 34", "en"), (None, "ru")] * 1500
    )
    corpora = (
        documents(spark, rows, "text string, lang string")
        for rows in (clean_rows, noisy_rows)
    )
    clean_model, noisy_model = (
        train_language_model(corpus, texts_per_language=20) for corpus in corpora
    )
    assert clean_model.languages == noisy_model.languages == ["de", "en"]
    assert (
        clean_model.weights == noisy_model.weights
    ).all() and clean_model.weights.any()
