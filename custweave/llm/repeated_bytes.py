"""Exact substring deduplication of long byte strings using run-length indexes.

A window is any `length` consecutive UTF-8 bytes of one document. It is repeated if the same bytes also start earlier:
in a document with a smaller `doc_id`, or earlier in the same one. Every byte of a repeated window is removed.

If a text exactly duplicates an earlier document, all of its windows are repeated. The remaining texts are too large for
a single index, so their windows are sharded such that equal windows are colocated:

1. Each window has an anchor, a substring determined only by the window's content (its minimizer). Adjacent windows
   usually share an anchor and are shuffled as one segment. Segments whose anchor is unique in the corpus are skipped.
2. Identical segments are deduplicated to the earliest, since the others contain no first occurrences. If only one
   segment remains for an anchor, all of its windows are first occurrences. Hot anchors (those with too many distinct
   segments) are replaced by longer anchors and, as a last resort, by whole windows.
3. Each shard builds a `RunIndex`, streams its matching statistics, and follows the long matches to the first occurrence
   of each window. All other shuffled windows are repeated.

Whole texts are compared by SHA-256. All other hashes are used only for partitioning; equality is checked on the bytes.

Null texts and texts shorter than a window are unchanged. Null ids sort first, and different texts with the same id are
ordered by hash. Rows with the same id and text are treated as one document and all receive the same result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    sha2,
    size,
    struct,
)

from custweave.llm.arrays import (
    iter_weighted_slices,
    build_binary_array,
    run_start_mask,
    sliding_uint64,
    expand_ranges,
    flatten_binary,
    build_list_array,
    list_lengths,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    iter_text_chunks,
    find_true_runs,
)
from custweave.llm.collisions import ColumnArrays, find_colliding_records
from custweave.llm.copies import split_exact_duplicates
from custweave.llm.corpus import (
    DOCUMENT_KEY,
    to_keyed_texts,
    read_documents,
    remove_spans,
)
from custweave.llm.joins import join_sparse_lookup, join_salted
from custweave.llm.run_index import RunIndex
from custweave.llm.steps import TempTableScope, materialize_result
from custweave.operators.sizing import get_shuffle_partitions

WINDOW_BYTES = 100
SEGMENTS_PER_SHARD = 3000
_CHUNK_BYTES = 512 << 10
_RANGES_PER_BATCH = 500_000
_ANCHOR_SCHEMA = "key long, doc long, variant int, start int, end int"
_SEGMENT_SCHEMA = "key long, doc long, variant int, start int, text binary"
_SPAN_SCHEMA = "doc long, variant int, spans array<struct<start int, end int>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchor_ranges(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, row index and range of window start offsets for each run of windows sharing an anchor."""
    blocks = sliding_uint64(data) & (1 << 8 * min(anchor, 8)) - 1
    num_candidates = length - anchor + 1
    ranks = (blocks + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFF00000000 | np.arange(
        len(data), dtype=np.uint64
    )
    minimizers = _sliding_minimum(ranks, num_candidates)
    is_run_start = run_start_mask(minimizers)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    limits = offsets[1:] - length + 1
    row_idx, starts = (
        row_idx[starts < limits[row_idx]],
        starts[starts < limits[row_idx]],
    )

    anchor_positions = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    keys = np.zeros(len(starts), np.uint64)
    for block_offset in [*range(0, anchor - 8, 8), max(anchor - 8, 0)]:
        keys = splitmix64(keys + blocks[anchor_positions + block_offset])
    # Periodic text selects the same anchor at many successive positions. Two segments are enough to detect the repeat.
    is_new_anchor = run_start_mask(keys) | run_start_mask(row_idx)
    is_run_start = (
        is_new_anchor
        | np.roll(is_new_anchor, 1)
        | run_start_mask((starts - offsets[row_idx]) // num_candidates)
    )
    keys = keys[is_run_start]
    row_idx = row_idx[is_run_start]
    starts = starts[is_run_start]
    ends = np.minimum(np.append(starts, len(data))[1:], limits[row_idx])
    return (
        keys.view(np.int64),
        row_idx,
        starts - offsets[row_idx],
        ends - offsets[row_idx],
    )


def _build_anchor_records(
    chunk: pa.RecordBatch, length: int, anchor: int
) -> ColumnArrays:
    keys, row_idx, starts, ends = _find_anchor_ranges(
        *flatten_binary(chunk["text"]), length, anchor
    )
    return {
        "key": keys,
        "start": starts,
        "end": ends,
        **{name: chunk[name].to_numpy()[row_idx] for name in DOCUMENT_KEY},
    }


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments using the `anchors` column, or new anchors of `anchor` bytes if given.

    The input `start` column is each text's offset within its document.
    """
    for chunk in iter_text_chunks(
        batches, _CHUNK_BYTES if anchor is None else _CHUNK_BYTES // 16
    ):
        data, offsets = flatten_binary(chunk["text"])
        if anchor is None:
            keys, starts, ends = (
                field.to_numpy() for field in chunk["anchors"].flatten().flatten()
            )
            row_idx = parent_indices(list_lengths(chunk["anchors"]))
        else:
            keys, row_idx, starts, ends = _find_anchor_ranges(
                data, offsets, length, anchor
            )
        sizes = ends - starts + length - 1
        for batch_slice in iter_weighted_slices(sizes, _CHUNK_BYTES):
            segment_bytes = data[
                expand_ranges(
                    offsets[row_idx[batch_slice]] + starts[batch_slice],
                    sizes[batch_slice],
                )
            ]
            yield pa.record_batch(
                {
                    "key": keys[batch_slice],
                    **{
                        name: chunk[name].take(row_idx[batch_slice])
                        for name in DOCUMENT_KEY
                    },
                    "start": (
                        chunk["start"].to_numpy()[row_idx[batch_slice]]
                        + starts[batch_slice]
                    ).astype(np.int32),
                    "text": build_binary_array(
                        segment_bytes, lengths_to_offsets(sizes[batch_slice])
                    ),
                }
            )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest segment in each group of identical segments."""
    earliest = segments.groupBy("key", "text").agg(
        F.min(struct(*DOCUMENT_KEY, "start")).alias("place")
    )
    return earliest.select("key", "place.*", "text")


def _resplit_segments(segments: DataFrame, length: int, anchor: int) -> DataFrame:
    repartitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), *DOCUMENT_KEY, "start"
    )
    return repartitioned.mapInArrow(
        partial(_split_into_segments, length=length, anchor=anchor), _SEGMENT_SCHEMA
    )


def _split_hot_anchors(
    scope: TempTableScope, segments: DataFrame, length: int, max_per_anchor: int
) -> list[DataFrame]:
    """Return materialized segment tables covering all first occurrences, with at most `max_per_anchor` rows per anchor.

    Segments are first written in input order, where their overlaps compress well. This releases the document shuffle
    before the larger segment shuffle begins. Only segments with hot anchors need additional passes.
    """
    split_by_longer_anchor, split_by_window = (
        partial(_resplit_segments, length=length, anchor=anchor)
        for anchor in (length - length // 8, length)
    )
    balanced_dfs, segments = [], scope.store(segments)
    for reduce_skew in (
        _deduplicate_segments,
        split_by_longer_anchor,
        _deduplicate_segments,
        split_by_window,
        _deduplicate_segments,
    ):
        hot_keys = scope.store(
            segments.groupBy("key")
            .count()
            .filter(col("count") > max_per_anchor)
            .select("key")
        )
        if hot_keys.isEmpty():
            break
        balanced_dfs.append(join_salted(segments, hot_keys, ["key"], "left_anti"))
        segments = scope.store(
            reduce_skew(join_salted(segments, hot_keys, ["key"], "left_semi"))
        )
    return [*balanced_dfs, segments]


def _find_first_occurrences(shard: pa.Table, length: int) -> pa.Table:
    """Return the ranges of start offsets at which windows in the shard's segments first occur."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    text_codes = shard["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    shard = shard.take(np.sort(np.unique(text_codes, return_index=True)[1]))
    _, anchor_idx, segment_counts = np.unique(
        shard["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    # A self-repeating segment is never a singleton: `_find_anchor_ranges` emits a non-repeating segment before it.
    singletons = shard.filter(segment_counts[anchor_idx] == 1)
    colliding = shard.filter(segment_counts[anchor_idx] > 1)
    ends = (
        singletons["start"].to_numpy()
        + pc.binary_length(singletons["text"]).to_numpy()
        - length
        + 1
    )
    first_occurrences = singletons.select([*DOCUMENT_KEY, "start"]).append_column(
        "end", pa.array(ends, pa.int32())
    )
    if not len(colliding):
        return first_occurrences
    return pa.concat_tables(
        [
            first_occurrences,
            _search_index(colliding, length).cast(first_occurrences.schema),
        ]
    )


def _search_index(shard: pa.Table, length: int) -> pa.Table:
    """Find first-occurrence ranges using a `RunIndex`. Segments must be distinct and sorted in corpus order."""
    data, offsets = flatten_binary(shard["text"].combine_chunks())
    index = RunIndex(data, offsets, length)

    # Matches of at least `length` bytes link all occurrences of a window. Positions in the shard follow corpus order.
    parent = np.arange(index.starts[-1])
    for positions, match_positions, match_lengths in index.matching_statistics():
        long_matches = np.flatnonzero(match_lengths >= length)
        parent[positions[long_matches]] = match_positions[long_matches]
    earliest = np.arange(len(parent))
    linked = np.flatnonzero(parent != earliest)
    while (parent[parent[linked]] != parent[linked]).any():
        parent[linked] = parent[parent[linked]]
    np.minimum.at(earliest, parent[linked], linked)

    is_first = np.zeros(len(parent), bool)
    window_starts = expand_ranges(index.starts[:-1], np.diff(offsets) - length + 1)
    is_first[earliest[parent[window_starts]]] = True
    starts, ends = find_true_runs(is_first)
    row_idx = np.searchsorted(index.starts, starts, "right") - 1
    shift = shard["start"].to_numpy()[row_idx] - index.starts[row_idx]
    ranges = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return pa.table(
        {**{name: shard[name].take(row_idx) for name in DOCUMENT_KEY}, **ranges}
    )


def _encode_range_bounds(ranges: pa.Array) -> np.ndarray:
    """Encode the start and end of each range as 64-bit integers with the row index in the upper 32 bits."""
    row_prefixes = parent_indices(list_lengths(ranges)) << 32
    return np.concatenate(
        [
            row_prefixes + ranges.flatten().field(name).to_numpy()
            for name in ("start", "end")
        ]
    )


def _compute_removed_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal spans covered by windows in `anchors` but not in `firsts`, which must be a subset of them."""
    for batch in batches:
        for batch_slice in iter_weighted_slices(
            list_lengths(batch["anchors"]), _RANGES_PER_BATCH
        ):
            documents = batch[batch_slice]
            bounds = np.concatenate(
                [
                    _encode_range_bounds(documents["anchors"]),
                    _encode_range_bounds(documents["firsts"]),
                ]
            )
            # Each bound toggles between repeated and not repeated, so equal bounds cancel in pairs.
            bounds, counts = np.unique(bounds, return_counts=True)
            starts, ends = bounds[counts % 2 == 1].reshape(-1, 2).T
            ends = ends + length - 1
            is_span_start = starts > np.append(-1, ends)[:-1]
            starts = starts[is_span_start]
            ends = ends[np.roll(is_span_start, -1)]
            offsets = np.searchsorted(starts >> 32, np.arange(len(documents) + 1))
            spans = build_list_array(
                offsets, start=starts.astype(np.int32), end=ends.astype(np.int32)
            )
            yield documents.select(DOCUMENT_KEY).append_column("spans", spans).filter(
                np.diff(offsets) > 0
            )


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = WINDOW_BYTES,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove every window of `length` bytes that also occurs earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges) and `kept` (the
    remaining bytes). `kept` is binary because a span may end inside a multi-byte character. `segments_per_shard`
    controls index size and does not affect the result. Other columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a window has at least one byte")
    keyed_texts = to_keyed_texts(documents)
    texts = keyed_texts.drop("doc_id")
    with TempTableScope() as scope:
        originals, duplicates = split_exact_duplicates(scope, texts)
        build_records = partial(
            _build_anchor_records, length=length, anchor=max(1, length * 2 // 5)
        )
        collisions = (
            find_colliding_records(originals, build_records, _ANCHOR_SCHEMA)
            .drop("is_first")
            .repartition(*DOCUMENT_KEY)
        )
        anchors_agg = collect_set(struct("key", "start", "end")).alias("anchors")
        anchors = scope.store(collisions.groupBy(*DOCUMENT_KEY).agg(anchors_agg))
        texts_with_anchors = join_sparse_lookup(
            texts, anchors, DOCUMENT_KEY, "inner"
        ).withColumn("start", lit(0))
        segments = texts_with_anchors.mapInArrow(
            partial(_split_into_segments, length=length), _SEGMENT_SCHEMA
        )
        segments = reduce(
            DataFrame.unionByName,
            _split_hot_anchors(scope, segments, length, segments_per_shard),
        )

        shards = segments.withColumn(
            "shard", pmod("key", lit(segments.count() // segments_per_shard + 1))
        )
        first_occurrences = (
            shards.repartition(get_shuffle_partitions(documents.sparkSession), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_first_occurrences(shard, length),
                "doc long, variant int, start int, end int",
            )
        )
        by_document = first_occurrences.repartition(*DOCUMENT_KEY).groupBy(
            *DOCUMENT_KEY
        )
        first_occurrences = by_document.agg(
            collect_list(struct("start", "end")).alias("firsts")
        )
        document_ranges = anchors.join(first_occurrences, DOCUMENT_KEY, "left")
        full_text_span = array(
            struct(lit(0).alias("start"), F.length("text").alias("end"))
        ).alias("spans")
        duplicate_spans = (
            duplicates.filter(F.length("text") >= length)
            .select(*DOCUMENT_KEY, full_text_span)
            .distinct()
        )
        removed_spans = materialize_result(
            document_ranges.mapInArrow(
                partial(_compute_removed_spans, length=length), _SPAN_SCHEMA
            ).unionByName(duplicate_spans)
        )
    return join_sparse_lookup(keyed_texts, removed_spans, DOCUMENT_KEY, "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        remove_spans(col("text"), col("spans")).alias("kept"),
    )


def query_repeated_byte_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document removal statistics for repeated 100-byte windows and the SHA-256 of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, tables)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
