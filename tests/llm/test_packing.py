import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custweave.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
    query_best_fit_packing,
)
from custweave.llm.tokenizing import default_tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_documents
from tests.llm.test_token_files import checksum, encode_text


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the fill level of each sequence in ascending order."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large_lengths:
        fill_levels.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if fill_levels[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            fill_levels[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [level for level in fill_levels if level + length <= capacity]:
            fill_levels[fill_levels.index(max(candidates))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def get_contiguous_fill_levels(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted fill levels for (sequence, offset, length) placements, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return sorted(map(sum, sequences.values()))


def assert_valid_packing(
    packed_rows: list, input_rows: list[tuple], capacity: int
) -> None:
    expected_pieces = [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            checksum(ids[start : start + capacity]),
        )
        for doc_id, ids in (
            (doc_id, encode_text(text, 0)) for doc_id, text in input_rows
        )
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces)
    fill_levels = get_contiguous_fill_levels(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    )
    assert fill_levels == pack_sequentially(
        [piece[3] for piece in expected_pieces], capacity
    )


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=10))
def test_histogram_plan_matches_sequential_packing(counts):
    placements = [
        (
            first_sequence + i // per_sequence,
            first_offset + i % per_sequence * length,
            length,
        )
        for length, first_rank, end_rank, first_sequence, per_sequence, first_offset in plan_packing(
            counts, 30
        )
        for i in range(end_rank - first_rank)
    ]
    assert Counter(length for *_, length in placements) == counts
    assert get_contiguous_fill_levels(placements) == pack_sequentially(
        list(Counter(counts).elements()), 30
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    counts = {length: 10**12 // (length + 300) for length in range(1, 2049)}
    assert len(plan_packing(counts, 2048)) < 20_000


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, tables):
    columns = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    packed_rows = query_best_fit_packing(spark, tables).collect()
    assert_valid_packing(
        packed_rows, list(zip(columns["doc_id"], columns["text"])), 2048
    )
    assert len({row.sequence_id for row in packed_rows}) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


def test_handles_edge_cases_and_skewed_lengths(spark, as_if_large):
    rows = [
        *make_edge_case_documents(3000),
        (1, "a " * 63),
        (2, "a " * 64),
        *((n, "a b") for n in range(10, 4500)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, rows), default_tokenizer_file(), capacity=64
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert_valid_packing(packed_rows, rows, 64)

    sequence = assemble_sequences(packed_df).filter("size(doc_ids) > 2").first()
    pieces = sorted(
        (row for row in packed_rows if row.sequence_id == sequence.sequence_id),
        key=lambda row: row.offset,
    )
    assert [*sequence.offsets, sequence.n_tokens] == list(
        accumulate((row.length for row in pieces), initial=0)
    )
    stored_ids = np.split(np.frombuffer(sequence.ids, "<u2"), sequence.offsets[1:])
    assert list(map(checksum, stored_ids)) == [row.ids_crc32 for row in pieces]


def test_empty_table(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), default_tokenizer_file())
        ).collect()
        == []
    )
