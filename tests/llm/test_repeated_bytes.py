import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from custweave.llm import repeated_bytes
from custweave.llm.arrays import flatten_binary
from custweave.llm.repeated_bytes import (
    query_repeated_byte_removal,
    remove_repeated_bytes,
)
from custweave.llm.run_index import RunIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    text,
)


def brute_force_byte_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the expected document ID, size in bytes, removed spans and retained bytes for each row."""
    seen_hashes, results = set(), {}
    for doc_id, content in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (content or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window_hash := hash(data[start : start + length])) in seen_hashes:
                removed_mask[start : start + length] = b"x" * length
            seen_hashes.add(window_hash)
        spans = tuple(run.span() for run in re.finditer(b"x+", removed_mask))
        results[doc_id, content] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return [(row[0], *results[row]) for row in rows]


@settings(deadline=None, max_examples=500)
@example([b"", b"aa"])
@given(st.lists(st.text("ab\x00", max_size=60).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_agree_with_naive_suffix_sort(strings):
    index = RunIndex(*flatten_binary(pa.array(strings)), long_enough=100)
    strings_with_starts = zip(strings, index.starts)
    suffixes = sorted(
        (data[offset:], start + offset)
        for data, start in strings_with_starts
        for offset in range(len(data) + 1)
    )
    expected = {
        (position, prev_position, len(os.path.commonprefix([suffix, prev_suffix])))
        for (prev_suffix, prev_position), (suffix, position) in zip(
            suffixes, suffixes[1:]
        )
        if suffix
    }
    actual = [
        match for matches in index.matching_statistics() for match in zip(*matches)
    ]
    assert len(actual) == len(expected)
    assert {match for match in actual if match[2]} == {
        match for match in expected if match[2]
    }


def test_duplicates_do_not_add_runs_to_index():
    data = text(random.Random(0), 100).encode()
    single_index, repeated_index = (
        RunIndex(*flatten_binary(pa.array([data] * n_copies)), 100)
        for n_copies in (1, 50)
    )
    assert np.array_equal(single_index.heads, repeated_index.heads) and np.array_equal(
        50 * single_index.lengths, repeated_index.lengths
    )


def test_query_matches_brute_force(spark, tables):
    columns = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_byte_dedup(
            list(zip(columns["doc_id"], columns["text"])), 100
        )
    ]
    assert_same_rows(query_repeated_byte_removal(spark, tables), expected)


@pytest.mark.parametrize(
    ("length", "segments_per_shard", "long_words"), [(100, 12, 30_000), (7, 3000, 300)]
)
def test_handles_edge_cases_periodic_text_and_skewed_anchors(
    spark, as_if_large, length, segments_per_shard, long_words
):
    rng = random.Random(4)
    edge_cases = make_edge_case_documents(long_words)
    shared_line = text(rng, 16)
    base_words = generate_words(rng, 120, "ru")
    window_text = text(rng, 40)[:100]
    texts = [
        f"{text(rng, 25)} {shared_line} {rng.choice(['same end'] * 3 + [text(rng, 9)])} and so on"
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, base_words, n_edits) for n_edits in (0, 0, 1, 2, 3, 5)
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "-=" * 900,
        "| cell | " * 13,
        window_text,
        window_text,
        window_text[:99],
        window_text[50:],
        window_text[:50],
    ]
    rows = [
        *enumerate(texts),
        *edge_cases,
        (-9, edge_cases[7][1]),
        (8000, edge_cases[-1][1][-400:]),
    ]
    result_rows = remove_repeated_bytes(
        documents(spark, rows), length, segments_per_shard
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_byte_dedup(rows, length))


def test_empty_table_and_null_text(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
    assert remove_repeated_bytes(documents(spark, [(1, None)])).collect() == [
        (1, 0, [], b"")
    ]


def test_indexes_only_anchors_with_multiple_distinct_segments(monkeypatch):
    indexed_data = []

    def run_index_spy(data, offsets, length):
        indexed_data.append(data.tobytes())
        return RunIndex(data, offsets, length)

    monkeypatch.setattr(repeated_bytes, "RunIndex", run_index_spy)
    texts = [b"abcde", b"abcde", b"vwxyz", b"wxyz!"]
    zeros = np.zeros(4, np.int32)
    shard = pa.table(
        {
            "key": [1, 1, 2, 2],
            "doc": [0, 1, 2, 3],
            "variant": zeros,
            "start": zeros,
            "text": texts,
        }
    )
    first_occurrences = repeated_bytes._find_first_occurrences(shard, 4).to_pylist()
    assert sorted(
        (row["doc"], row["start"], row["end"]) for row in first_occurrences
    ) == [(0, 0, 2), (2, 0, 2), (3, 1, 2)]
    assert indexed_data == [b"vwxyzwxyz!"]
