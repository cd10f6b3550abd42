"""Pack documents into fixed-capacity training sequences using large-item matching and best-fit decreasing.

A sequence can hold at most two pieces longer than a third of its capacity, so these large pieces are paired first: the
largest is matched with the largest remaining piece that fits. The smaller pieces are then assigned, in descending order
of length, to the smallest gap that fits. A new sequence is allocated only when no gap is large enough.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram and its size depends only on
the capacity. Spark ranks the pieces within each length, and the rank determines each piece's placement. The result is
equivalent to packing the whole corpus at once, regardless of partitioning.
"""

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from custweave.llm.arrays import (
    build_binary_array,
    expand_ranges,
    parent_indices,
    iter_text_chunks,
)
from custweave.llm.corpus import read_documents, utf8_bytes
from custweave.llm.steps import materialize_result
from custweave.llm.tokenizing import (
    CHUNK_BYTES,
    Encoder,
    TokenizerSpec,
    default_tokenizer_file,
)
from custweave.operators.aggregates import count_rows
from custweave.operators.sizing import repartition_small_scan

MAX_SEQUENCE_LENGTH = 2048
_PIECES_PER_SLICE = 2000
_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]


class Placement(NamedTuple):
    """Assignment of a rank range of equal-length pieces to consecutive sequences, `per_sequence` pieces each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    number: int


class _PackingPlanner:
    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = length_counts
        self._left = Counter(length_counts)
        self._capacity = capacity
        self._opened = 0
        self._by_gap: list[_SequenceGroup] = []

    def _open(self, num_sequences: int) -> _SequenceGroup:
        self._opened += num_sequences
        return _SequenceGroup(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _put(
        self, length: int, per_sequence: int, group: _SequenceGroup
    ) -> _SequenceGroup:
        rank = self._counts[length] - self._left[length]
        num_pieces = per_sequence * group.number
        offset = self._capacity - group.gap
        self.placements.append(
            Placement(
                length, rank, rank + num_pieces, group.first, per_sequence, offset
            )
        )
        self._left[length] -= num_pieces
        return group._replace(gap=group.gap - per_sequence * length)

    def match_large(self) -> None:
        lengths = sorted(length for length in self._left if 3 * length > self._capacity)
        while lengths:
            length = lengths[-1]
            candidates = lengths if self._left[length] > 1 else lengths[:-1]
            num_fitting = bisect_right(candidates, self._capacity - length)
            pattern = Counter(
                [length, candidates[num_fitting - 1]] if num_fitting else [length]
            )
            group = self._open(
                min(
                    self._left[piece_length] // count
                    for piece_length, count in pattern.items()
                )
            )
            for piece_length, count in pattern.items():
                group = self._put(piece_length, count, group)
                if not self._left[piece_length]:
                    lengths.remove(piece_length)
            insort(self._by_gap, group)

    def best_fit_rest(self) -> None:
        for length in sorted(self._left, reverse=True):
            while remaining := self._left[length]:
                best_fit_idx = bisect_left(self._by_gap, (length,))
                if best_fit_idx < len(self._by_gap):
                    gap, first_sequence, num_sequences = self._by_gap.pop(best_fit_idx)
                else:
                    gap, first_sequence, num_sequences = self._open(
                        max(1, remaining // (self._capacity // length))
                    )
                # The chosen gap remains the best fit for pieces of this length until it becomes too small.
                per_sequence = min(gap // length, remaining)
                num_used = min(num_sequences, remaining // per_sequence)
                insort(
                    self._by_gap,
                    self._put(
                        length,
                        per_sequence,
                        _SequenceGroup(gap, first_sequence, num_used),
                    ),
                )
                if num_used < num_sequences:
                    insort(
                        self._by_gap,
                        _SequenceGroup(
                            gap, first_sequence + num_used, num_sequences - num_used
                        ),
                    )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute piece placements from the number of pieces of each length.

    Each length adds only a few sequence groups, and a group's gap at least halves whenever it is filled, so the plan
    has O(`capacity * log(capacity)`) placements.
    """
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    planner = _PackingPlanner(length_counts, capacity)
    planner.match_large()
    planner.best_fit_rest()
    return planner.placements


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer_spec: TokenizerSpec, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        encoder = encoder or Encoder(tokenizer_spec)
        ids, offsets = encoder.encode(chunk["text"])
        piece_counts = (np.diff(offsets) + capacity - 1) // capacity
        doc_idx = parent_indices(piece_counts)
        piece_idx = expand_ranges(0, piece_counts)
        bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(piece_ids)
                    for piece_ids in np.split(ids.astype("<u4"), bounds[1:-1])
                ],
                "ids": build_binary_array(ids, bounds),
            }
        )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split documents longer than `capacity` into full pieces and a remainder.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids`
    (little-endian uint16, or uint32 for larger vocabularies) and `ids_crc32` (checksum of the ids encoded as uint32).

    A null or empty text yields only `end_id`. Every row is treated as a document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_spec = TokenizerSpec(tokenizer_file, end_id)
    texts = repartition_small_scan(
        documents.select(col("doc_id").cast("long"), utf8_bytes().alias("text")),
        "doc_id",
    )
    return texts.mapInArrow(
        lambda batches: _tokenize_and_split(batches, tokenizer_spec, capacity),
        _PIECE_SCHEMA,
    )


def _rank_within_lengths(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Rank pieces within each length, returning `length`, a zero-based `rank` and the piece as a `row` struct.

    Frequent lengths are ranked in hash slices, whose row numbers are combined using prefix sums of the slice sizes.
    """
    slice_counts = {
        "length": list(length_counts),
        "slices": [count // _PIECES_PER_SLICE + 1 for count in length_counts.values()],
    }
    slice_counts = pieces.sparkSession.createDataFrame(
        pa.table(slice_counts), "length long, slices long"
    )
    rows = pieces.select("length", struct("*").alias("row")).join(
        broadcast(slice_counts), "length"
    )
    key_cols = [col("row")[name] for name in _PIECE_KEY]
    sliced = rows.withColumn("slice", pmod(xxhash64(*key_cols), "slices"))
    slice_sizes = sliced.groupBy("length", "slice").agg(count_rows().alias("size"))
    slice_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("size")
    numbered = sliced.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "slice").orderBy(*key_cols)),
    )
    with_offsets = numbered.join(
        slice_sizes.select("length", "slice", slice_offset.alias("base")),
        ["length", "slice"],
    )
    return with_offsets.select(
        "length", (col("base") + col("number") - 1).alias("rank"), "row"
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row from `split_into_pieces`, replacing any columns with those names.

    `ids` can be dropped beforehand if only the layout is needed. Pieces of equal length are assigned in a deterministic
    pseudo-random order. Duplicate rows are placed separately, and empty input returns no rows.
    """
    pieces = materialize_result(pieces.drop("sequence_id", "offset"))
    length_counts = dict(pieces.groupBy("length").count().head(capacity + 1))
    placements = np.array(plan_packing(length_counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )
    candidates = _rank_within_lengths(pieces, length_counts).join(
        broadcast(plan), "length"
    )
    relative_rank = col("rank") - col("first_rank")
    return candidates.filter(
        (relative_rank >= 0) & (col("rank") < col("end_rank"))
    ).select(
        "row.*",
        (
            col("first_sequence") + call_function("div", relative_rank, "per_sequence")
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence.

    Returns `sequence_id`, `n_tokens`, the pieces' `doc_ids` and `offsets`, and their concatenated `ids`.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def query_best_fit_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the placement of every document piece in sequences of 2,048 tokens."""
    return pack_pieces(
        split_into_pieces(read_documents(spark, tables), default_tokenizer_file()).drop(
            "ids"
        )
    )
