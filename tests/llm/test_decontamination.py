import hashlib
import random

import pyarrow.parquet as pq
import pytest

from custweave.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    query_benchmark_decontamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_words,
    text,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document's id, word count, matched word count and comma-separated matching item ids."""
    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    expected = []
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, doc_text in rows:
        words = tokenize_words(doc_text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                ",".join(sorted(map(str, matched_ids - {None}))),
            )
        )
    return expected


def test_query_matches_brute_force(spark, tables):
    rows, items = (
        list(
            zip(
                *pq.read_table(f"{tables}/{name}.parquet", columns=[id_column, "text"])
                .to_pydict()
                .values()
            )
        )
        for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids.split(",")) if ids else 0,
            hashlib.sha256(ids.encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force_contamination(rows, items)
    ]
    assert_same_rows(
        query_benchmark_decontamination(spark, tables).drop("longest_match"), expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_edge_cases_with_and_without_broadcast(spark, max_broadcast_bytes):
    rng = random.Random(2)
    long_item = generate_words(rng, 40)
    items = [
        (1, " ".join(long_item)),
        (10, "Yes, NO!"),
        (2, "yes no"),
        (2, "ÉTÉ"),
        (3, ""),
        (4, None),
        (None, "café 🦊"),
    ]
    items += [
        (5, "la " * 30),
        (1, " ".join(long_item)),
        *((n, " ".join(rng.choices("ab", k=14))) for n in range(20, 26)),
    ]
    rows = [
        (
            1,
            f"{text(rng, 5)} {'-'.join(long_item[3:25]).upper()}; {text(rng, 5)} {' '.join(long_item[30:])}",
        ),
        (2, " ".join(long_item[:9])),
        (3, " ".join(long_item[9:18])),
        (4, "eyes no yes\nno yes"),
        (5, "no été " + "la " * 500),
        *((n, " ".join(rng.choices("ab", k=90))) for n in range(10, 40)),
        *make_edge_case_documents(),
    ]
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    results = find_contamination(
        documents(spark, rows), benchmark, 10, max_broadcast_bytes
    ).collect()
    actual = [
        (*row[:3], ",".join(sorted({match.item_id for match in row.matches} - {None})))
        for row in results
    ]
    assert_same_rows(actual, brute_force_contamination(rows, items))
    assert {
        tuple(match) for row in results if row.doc_id == 1 for match in row.matches
    } == {("1", 3, 5, 22)}


def test_drops_contaminated_rows_and_preserves_columns(spark):
    input_df = documents(
        spark,
        [(1, "well, the answer is 42."), (2, "the answer is 43"), (3, None), (3, None)],
    )
    clean_df = drop_contaminated(
        input_df, documents(spark, [(1, "The answer is 42")], ITEMS_SCHEMA)
    )
    assert_same_rows(clean_df, input_df.filter("doc_id > 1"))


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = documents(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_contamination(docs, items.limit(0)).collect() == [(1, 2, 0, [])]
