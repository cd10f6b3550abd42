"""Remove exact and near-duplicate passages using compact windows.

Exact duplicates of an earlier document are treated as a single repeated span. For the remaining documents:

1. For each hash function, every compact window gets its min-hash token as a signature. Windows with a unique
   signature are dropped, and the rest are linked to the earliest window with the same signature.
2. Windows from different hash functions are joined on their intervals. Passages covered by enough windows become
   candidates and are verified against the text of the linked documents. This is linear in the number of documents
   that share a passage.
3. A candidate with unmatched words may instead match a later occurrence of its signatures. Any such match must share
   one of the candidate's rarest shingles, so occurrences of those shingles are probed: the top few first, then all.
   Candidates and occurrences are grouped by shingle, and their pairs are never materialized as rows. As a result,
   every word of a passage is removed if it matches an earlier passage and the two agree on enough hashes.

"Earlier" means a smaller `doc_id` (nulls first) or, within one text, ending before the other passage starts.
Different texts with the same ID are ordered by hash; duplicate rows get identical results. Words are tokenized by
`custweave.llm.words`. Null texts and texts shorter than a passage are left unchanged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    nullif,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from custweave.llm.arrays import (
    iter_weighted_slices,
    run_start_mask,
    count_range_coverage,
    list_lengths,
    splitmix64,
    odd_multipliers,
    lengths_to_offsets,
    parent_indices,
    iter_text_chunks,
)
from custweave.llm.bloom import BloomFilter
from custweave.llm.collisions import ColumnArrays, CollisionStore, to_record_batch
from custweave.llm.compact_windows import (
    PassageMatchConfig,
    build_compact_windows,
    find_first_matches,
    find_matched_tokens,
)
from custweave.llm.copies import split_exact_duplicates
from custweave.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    to_keyed_texts,
    read_documents,
    remove_spans,
)
from custweave.llm.joins import join_sparse_lookup, join_salted
from custweave.llm.steps import TempTableScope, materialize_result
from custweave.llm.words import Words
from custweave.operators.aggregates import count_rows, top_n_per_key
from custweave.operators.sizing import get_shuffle_partitions

_CHUNK_BYTES = 512 << 10
_WORDS_PER_BATCH = 200_000
_WORDS_PER_COMPARISON = 1024
# With fewer occurrences, a signature's only possible source is the earliest one, which is always compared.
_HOLDERS_WITH_CHOICE = 3
_FIRST_PARTNERS = 20
_HOLDERS_PER_SLICE = 4000
_WINDOW_SCHEMA = "key long, doc long, variant int, first int, last int, centre int"
_TOKEN_SCHEMA = "key long, doc long, variant int, centre int, last int"
_SEED_SCHEMA = "doc long, variant int, centre int, source_doc long, source_variant int, source_centre int"
_PROBE_SCHEMA = "key long, doc long, variant int, holders long, start int"
_POSITION_COLUMNS = [*DOCUMENT_KEY, "centre"]
_SEGMENT_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_SOURCE_SEGMENT_COLUMNS = [f"source_{name}" for name in _SEGMENT_COLUMNS]
_MATCHED_SPAN_SCHEMA = "doc long, variant int, source_doc long, start int, end int, start_byte int, end_byte int"


def _build_window_records(
    chunk: pa.RecordBatch, matching: PassageMatchConfig
) -> ColumnArrays:
    shingles, offsets = Words(chunk["text"]).shingles(matching.shingle_words)
    multipliers = odd_multipliers(matching.hashes)
    windows = [
        build_compact_windows(shingles * multiplier, offsets, matching.tokens)
        for multiplier in multipliers
    ]
    keys = [
        splitmix64(shingles[hash_windows.centre] + multiplier)
        for hash_windows, multiplier in zip(windows, multipliers)
    ]
    positions = np.hstack(windows)
    row = np.searchsorted(offsets, positions[0], "right") - 1
    doc_keys = {name: chunk[name].to_numpy()[row] for name in DOCUMENT_KEY}
    return {
        "key": np.concatenate(keys),
        **doc_keys,
        **dict(zip(("first", "last", "centre"), positions - offsets[row])),
    }


def _build_shingle_records(
    excerpts: pa.RecordBatch, matching: PassageMatchConfig
) -> ColumnArrays:
    """Build one record per token, with the start of the `last` passage that contains it.

    Passages that extend past the end of the excerpt are excluded, since probing for them would be wasted work.
    """
    shingles, offsets = Words(excerpts["text"]).shingles(matching.shingle_words)
    row = parent_indices(np.diff(offsets))
    start = excerpts["start"].to_numpy()
    centre = np.arange(len(shingles)) + (start - offsets[:-1])[row]
    positions = {
        "centre": centre,
        "last": np.minimum(centre, (start + np.diff(offsets) - matching.tokens)[row]),
    }
    return {
        "key": shingles,
        **positions,
        **{name: excerpts[name].to_numpy()[row] for name in DOCUMENT_KEY},
    }


def _build_full_text_spans(
    batches: Iterator[pa.RecordBatch], matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one span covering all words of each text that is at least one passage long."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words = Words(chunk["text"])
        row = np.flatnonzero(words.counts >= matching.words)
        start_byte, end_byte = words.byte_range(
            words.offsets[row], words.offsets[row + 1]
        )
        doc_columns = {
            name: chunk[name].take(row) for name in (*DOCUMENT_KEY, "source_doc")
        }
        bounds = {
            "start": np.zeros(len(row), np.int32),
            "end": words.counts[row].astype(np.int32),
        }
        yield pa.record_batch(
            {**doc_columns, **bounds, "start_byte": start_byte, "end_byte": end_byte}
        )


def _assign_document_indices(*record_sets) -> list[np.ndarray]:
    """Assign shared zero-based document indices across record sets that each have the `DOCUMENT_KEY` fields."""
    doc, variant = (
        np.concatenate([np.asarray(records[name], np.int64) for records in record_sets])
        for name in DOCUMENT_KEY
    )
    indices = pc.dictionary_encode(
        variant << 32 | pc.dictionary_encode(doc).indices.to_numpy()
    ).indices.to_numpy()
    return np.split(indices, np.cumsum([len(records) for records in record_sets[:-1]]))


def _join_intervals(
    records: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    min_support: int,
    found: pa.Table,
    matching: PassageMatchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count the records whose `first` to `last` interval covers each passage, in one sweep per batch of documents.

    The documents in a batch are concatenated. Yields the batch's records, each record's document offset, and a mask of
    candidate passages: those covered by at least `min_support` records and with a word outside the `found` spans.
    """
    record_docs, span_docs = _assign_document_indices(records, found)
    start = found["start"].to_numpy()
    end = found["end"].to_numpy()
    extents = np.zeros(
        max(record_docs.max(initial=-1), span_docs.max(initial=-1)) + 1, np.int32
    )
    np.maximum.at(extents, record_docs, last + matching.words)
    np.maximum.at(extents, span_docs, end)
    for part in iter_weighted_slices(extents, _WORDS_PER_BATCH):
        offsets = lengths_to_offsets(extents[part])
        record_idx, span_idx = (
            np.flatnonzero((docs >= part.start) & (docs < part.stop))
            for docs in (record_docs, span_docs)
        )
        base = offsets[record_docs[record_idx] - part.start]
        span_base = offsets[span_docs[span_idx] - part.start]
        support = count_range_coverage(
            base + first[record_idx], base + last[record_idx] + 1, offsets[-1]
        )
        is_unmatched = (
            count_range_coverage(
                span_base + start[span_idx],
                span_base + end[span_idx],
                offsets[-1] + matching.words - 1,
            )
            == 0
        )
        cum_unmatched = lengths_to_offsets(is_unmatched)
        yield records.take(record_idx), base, (support >= min_support) & (
            cum_unmatched[matching.words :] > cum_unmatched[: -matching.words]
        )


def _find_candidate_windows(
    windows: np.ndarray, found: pa.Table, matching: PassageMatchConfig
) -> Iterator[np.ndarray]:
    """Yield, in text order, the windows containing a passage that has unmatched words and enough window support."""
    joined_batches = _join_intervals(
        windows, windows["first"], windows["last"], matching.agreeing, found, matching
    )
    for batch, base, is_candidate in joined_batches:
        cum_candidates = lengths_to_offsets(is_candidate)
        selected = np.flatnonzero(
            cum_candidates[base + batch["last"] + 1]
            > cum_candidates[base + batch["first"]]
        )
        yield batch.take(selected[np.argsort((base + batch["centre"])[selected])])


def _source_end(records: np.ndarray, matching: PassageMatchConfig) -> np.ndarray:
    """Return the word offset in each record's text from which its key's first occurrence counts as earlier."""
    same_text = (records["doc"] == records["source_doc"]) & (
        records["variant"] == records["source_variant"]
    )
    return (records["source_centre"] + matching.shingle_words) * same_text


def _filter_after_source(
    records: np.ndarray, matching: PassageMatchConfig
) -> np.ndarray:
    return records.compress(_source_end(records, matching) <= records["centre"])


def _generate_seeds(
    windows: np.ndarray, found: pa.Table, matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Pair each candidate token with its first occurrence.

    For a run of seeds that maps to a single comparison, only the endpoints are needed.
    """
    for seeds in _find_candidate_windows(
        _filter_after_source(windows, matching), found, matching
    ):
        is_run_start = run_start_mask(
            seeds["source_centre"] - seeds["centre"]
        ) | run_start_mask(seeds["centre"] // _WORDS_PER_COMPARISON)
        for name in DOCUMENT_KEY:
            is_run_start |= run_start_mask(seeds[name]) | run_start_mask(
                seeds[f"source_{name}"]
            )
        yield to_record_batch(
            seeds.compress(is_run_start | np.roll(is_run_start, -1)),
            [*_POSITION_COLUMNS, *(f"source_{name}" for name in _POSITION_COLUMNS)],
        )


def _find_unresolved_signatures(
    windows: np.ndarray, found: pa.Table, matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield signatures through which a passage with unmatched words could match an occurrence other than the first."""
    multi_source_windows = windows.compress(windows["holders"] >= _HOLDERS_WITH_CHOICE)
    for candidates in _find_candidate_windows(
        _filter_after_source(multi_source_windows, matching), found, matching
    ):
        yield pa.record_batch({"key": pc.unique(candidates["key"].copy())})


def _generate_probes(
    records: np.ndarray, found: pa.Table, matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield probe tokens for each passage with unmatched words, using prefix filtering.

    The probes are the passage's previously seen tokens, excluding the `shared_tokens - 1` most frequent. Any match
    must share at least one of them.
    """
    seen = _filter_after_source(records, matching)
    num_tokens = matching.tokens
    min_shared = matching.shared_tokens
    first = np.maximum(
        seen["centre"] - num_tokens + 1, _source_end(seen, matching)
    ).clip(max=seen["last"] + 1)
    for batch, base, is_candidate in _join_intervals(
        seen, first, seen["last"], min_shared, found, matching
    ):
        (frequency_keys, row_by_position), positions = (
            np.zeros((2, len(is_candidate)), np.int64),
            base + batch["centre"],
        )
        frequency_keys[positions], row_by_position[positions] = batch["holders"] * len(
            is_candidate
        ) + positions, np.arange(len(batch))
        passages = np.flatnonzero(is_candidate)
        for part in np.array_split(passages, len(passages) // 10_000 + 1):
            rarest = np.sort(sliding_window_view(frequency_keys, num_tokens)[part])[
                :, : num_tokens - min_shared + 1
            ]
            row = row_by_position[rarest[rarest > 0] % len(is_candidate)]
            start = pa.array(part[np.nonzero(rarest)[0]] - base[row], pa.int32())
            yield to_record_batch(
                batch.take(row), ["key", *DOCUMENT_KEY, "holders"]
            ).append_column("start", start)


def _merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent `start` to `end` spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return runs.groupBy(*DOCUMENT_KEY, "run").agg(*bounds, *aggregates).drop("run")


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words, texts = Words(chunk["text"]), chunk["text"].to_pylist()
        row = parent_indices(list_lengths(chunk["stretches"]))
        segments = pa.RecordBatch.from_struct_array(chunk["stretches"].flatten())
        base = words.offsets[row]
        start = segments["start"].to_numpy()
        end = segments["end"].to_numpy()
        start_byte, end_byte = words.byte_range(
            base + start, base + np.minimum(end, words.counts[row])
        )
        for part in iter_weighted_slices(end_byte - start_byte, _CHUNK_BYTES):
            doc_keys = {name: chunk[name].take(row[part]) for name in DOCUMENT_KEY}
            text = [
                texts[i][lo:hi]
                for i, lo, hi in zip(row[part], start_byte[part], end_byte[part])
            ]
            fields = {name: segments[name][part] for name in segments.schema.names}
            yield pa.record_batch(
                {
                    **doc_keys,
                    **fields,
                    "byte": start_byte[part],
                    "text": pa.array(text, pa.binary()),
                }
            )


def _excerpts(
    steps: TempTableScope, texts: DataFrame, stretches: DataFrame
) -> DataFrame:
    """Return the distinct word segments, each with its `text` and starting `byte` offset in the document."""
    fields = stretches.drop(*DOCUMENT_KEY).columns
    segment_set = collect_set(struct(fields)).alias("stretches")
    segments_by_doc = steps.store(
        stretches.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(segment_set)
    )
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("doc"))
    deduplicated = (
        join_sparse_lookup(texts, segments_by_doc, DOCUMENT_KEY, "inner")
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    segment_schema = ", ".join(
        map(" ".join, stretches.select(*DOCUMENT_KEY, *fields).dtypes)
    )
    return deduplicated.mapInArrow(
        _extract_excerpts, f"{segment_schema}, byte int, text binary"
    )


def _compare_segments(
    batches: Iterator[pa.RecordBatch], matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words = Words(chunk["text"])
        target, source = (
            side.shingles(matching.shingle_words)
            for side in (words, Words(chunk["source_text"]))
        )
        is_matched = find_matched_tokens(
            target,
            source,
            chunk["shift"].to_numpy(),
            matching,
            chunk["max_shift"].to_numpy(),
        )
        segment_idx = parent_indices(np.diff(target[1]))
        is_run_start = run_start_mask(is_matched) | run_start_mask(segment_idx)
        first = np.flatnonzero(is_matched & is_run_start)
        last = np.flatnonzero(is_matched & np.roll(is_run_start, -1))
        row = segment_idx[first]
        start, end = (
            np.array([first, last + matching.shingle_words]) - target[1][row]
        ).astype(np.int32)
        start_byte, end_byte = words.byte_range(
            words.offsets[row] + start, words.offsets[row] + end
        )
        rows = chunk.select([*DOCUMENT_KEY, "source_doc", "start", "byte"]).take(row)
        yield pa.record_batch(
            {
                **{name: rows[name] for name in (*DOCUMENT_KEY, "source_doc")},
                "start": pc.add(rows["start"], start),
                "end": pc.add(rows["start"], end),
                "start_byte": pc.add(rows["byte"], start_byte),
                "end_byte": pc.add(rows["byte"], end_byte),
            }
        )


def _build_comparisons(seeds: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    """Group matching token pairs by `shift` into bounded-length segments that include all surrounding passages.

    Within one text, `max_shift` prevents a passage from matching one that it overlaps. Across texts it has no effect.
    """
    shift = (col("source_centre") - col("centre")).alias("shift")
    bounds = []
    for prefix in ("", "source_"):
        bounds.append(
            greatest(F.min(f"{prefix}centre") - matching.tokens + 1, lit(0)).alias(
                f"{prefix}start"
            )
        )
        bounds.append((F.max(f"{prefix}centre") + matching.words).alias(f"{prefix}end"))
    block = floor(col("centre") / _WORDS_PER_COMPARISON)
    segment_pairs = seeds.groupBy(
        *DOCUMENT_KEY, "source_doc", "source_variant", shift, block
    ).agg(*bounds)
    same_text = (col("source_doc") == col("doc")) & (
        col("source_variant") == col("variant")
    )
    max_shift = when(same_text, -matching.words).otherwise(
        col("shift") + matching.tokens
    )
    start_delta = col("start") - col("source_start")
    relative_shifts = (col("shift") + start_delta).alias("shift"), (
        max_shift + start_delta
    ).alias("max_shift")
    return segment_pairs.select(
        *_SEGMENT_COLUMNS, *_SOURCE_SEGMENT_COLUMNS, *relative_shifts
    )


def _verify(
    steps: TempTableScope,
    texts: DataFrame,
    comparisons: DataFrame,
    matching: PassageMatchConfig,
) -> DataFrame:
    """Verify the materialized comparisons and return the matched spans with word and byte offsets."""
    with TempTableScope() as inner_scope:
        segments = comparisons.select(_SEGMENT_COLUMNS).union(
            comparisons.select(_SOURCE_SEGMENT_COLUMNS).distinct()
        )
        excerpts = inner_scope.store(_excerpts(inner_scope, texts, segments))
        sources = excerpts.select(*_SEGMENT_COLUMNS, "text").toDF(
            *_SOURCE_SEGMENT_COLUMNS, "source_text"
        )
        text_pairs = join_salted(
            comparisons.join(excerpts, _SEGMENT_COLUMNS),
            sources,
            _SOURCE_SEGMENT_COLUMNS,
            "inner",
            like=comparisons,
        )
        return steps.store(
            text_pairs.mapInArrow(
                partial(_compare_segments, matching=matching), _MATCHED_SPAN_SCHEMA
            )
        )


def _precedes(
    earlier_prefix: str, later_prefix: str, matching: PassageMatchConfig
) -> Column:
    """Check whether one token ends before another starts. Each is identified by its `_POSITION_COLUMNS` prefix."""
    (doc, variant, centre), (later_doc, later_variant, later_centre) = (
        [col(prefix + name) for name in _POSITION_COLUMNS]
        for prefix in (earlier_prefix, later_prefix)
    )
    text_precedes = when(doc != later_doc, doc < later_doc).when(
        variant != later_variant, variant < later_variant
    )
    return text_precedes.otherwise(centre + matching.shingle_words <= later_centre)


def _keep_block_endpoints(tokens: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    """Keep each token's first and last occurrence per passage-length block, with the block's count as `copies`.

    A passage that contains any occurrence in the block also contains one of these two.
    """
    by_block = tokens.groupBy(
        "key", "holders", *DOCUMENT_KEY, floor(col("centre") / matching.tokens)
    )
    endpoints = by_block.agg(
        count_rows().alias("copies"),
        array(F.min("centre"), F.max("centre")).alias("ends"),
    )
    return endpoints.select(
        "key",
        "holders",
        *DOCUMENT_KEY,
        "copies",
        explode(array_distinct("ends")).alias("centre"),
    )


def _find_earlier_occurrences(
    tokens: DataFrame, probes: DataFrame, matching: PassageMatchConfig
) -> DataFrame:
    """Return the token occurrences that precede at least one passage probing for that token."""
    position = struct(
        *(col(name).alias(f"latest_{name}") for name in _POSITION_COLUMNS)
    )
    probes_by_key = probes.withColumnRenamed("start", "centre").groupBy("key")
    latest_probes = probes_by_key.agg(F.max(position).alias("latest")).select(
        "key", "latest.*"
    )
    earlier = join_salted(tokens, latest_probes, ["key"], "inner").filter(
        _precedes("", "latest_", matching)
    )
    return earlier.select(tokens.columns)


def _match_probes(
    rows: pa.RecordBatch, is_group_start: np.ndarray, matching: PassageMatchConfig
) -> pa.RecordBatch:
    """Return the spans of probe passages that match within an earlier source segment in the same group."""
    doc, variant, start, is_probe = (
        rows[name].to_numpy(False) for name in (*DOCUMENT_KEY, "start", "asks")
    )
    group = np.cumsum(is_group_start)
    order = np.lexsort((start, variant, doc, group))
    probe_rows = order[is_probe[order]]
    source_rows = order[~is_probe[order]]
    ranges = np.array(
        [
            np.searchsorted(group[source_rows], group[probe_rows]),
            np.cumsum(~is_probe[order])[is_probe[order]],
        ]
    )

    def get_search_limit(
        passage_idx: np.ndarray, segment_idx: np.ndarray
    ) -> np.ndarray:
        probe = probe_rows[passage_idx]
        source = source_rows[segment_idx]
        same_text = (doc[probe] == doc[source]) & (variant[probe] == variant[source])
        return np.where(
            same_text,
            start[probe] - start[source] - matching.shingle_words + 1,
            2 * matching.tokens,
        )

    passages, segments = (
        Words(rows["text"].take(side)).shingles(matching.shingle_words)
        for side in (probe_rows, source_rows)
    )
    match_idx = find_first_matches(
        passages[0].reshape(-1, matching.tokens),
        segments,
        ranges,
        get_search_limit,
        matching.shared_tokens,
    )
    matched = rows.take(probe_rows[match_idx >= 0])
    return pa.record_batch(
        {
            **{name: matched[name] for name in DOCUMENT_KEY},
            "source_doc": doc[source_rows[match_idx[match_idx >= 0]]],
            **{name: matched[name] for name in ("start", "end")},
            "start_byte": matched["byte"],
            "end_byte": pc.add(
                matched["byte"], pc.binary_length(matched["text"]).cast(pa.int32())
            ),
        }
    )


def _search_groups(
    batches: Iterator[pa.RecordBatch], matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Match the probes in each group. Source rows must come first: they are buffered while the probes are streamed."""
    buffered_sources = []
    for chunk in iter_text_chunks(batches, 4 * _CHUNK_BYTES):
        rows = pa.concat_batches([*buffered_sources, chunk])
        is_group_start = run_start_mask(rows["key"].to_numpy()) | run_start_mask(
            rows["slice"].to_numpy()
        )
        yield _match_probes(rows, is_group_start, matching)
        last_group = rows[np.flatnonzero(is_group_start)[-1] :]
        buffered_sources = [last_group.filter(pc.invert(last_group["asks"]))]


def _probe_occurrences(
    steps: TempTableScope,
    texts: DataFrame,
    probes: DataFrame,
    occurrences: DataFrame,
    matching: PassageMatchConfig,
) -> DataFrame:
    """Return the probe passages that match the text around an occurrence of their token.

    Hot keys are salted: their `occurrences` are split into slices, and their probes are replicated to every slice.
    """

    def to_segments(
        rows: DataFrame, first: Column, last: Column, is_probe: bool
    ) -> DataFrame:
        bounds = greatest(first, lit(0)).alias("start"), (last + matching.words).alias(
            "end"
        )
        return rows.select(
            *DOCUMENT_KEY, *bounds, "key", "holders", lit(is_probe).alias("asks")
        )

    probe_segments = to_segments(probes, col("start"), col("start"), True)
    source_segments = to_segments(
        occurrences, col("centre") - matching.tokens + 1, col("centre"), False
    )
    num_slices = ceil(col("holders") / _HOLDERS_PER_SLICE)
    slices = when(col("asks"), sequence(lit(0), num_slices - 1)).otherwise(
        array(pmod(F.hash(*_SEGMENT_COLUMNS), num_slices))
    )
    with TempTableScope() as inner_scope:
        sliced = _excerpts(
            inner_scope, texts, probe_segments.union(source_segments)
        ).withColumn("slice", explode(slices))
        partitioned = sliced.repartition(
            get_shuffle_partitions(texts.sparkSession), "key", "slice"
        )
        groups = partitioned.sortWithinPartitions("key", "slice", "asks")
        return steps.store(
            groups.mapInArrow(
                partial(_search_groups, matching=matching), _MATCHED_SPAN_SCHEMA
            )
        )


def _search_later_occurrences(
    steps: TempTableScope,
    texts: DataFrame,
    windows: CollisionStore,
    unresolved_signatures: DataFrame,
    found: DataFrame,
    matching: PassageMatchConfig,
) -> DataFrame:
    """Return `found` plus the spans that match between occurrences of `unresolved_signatures`."""
    unresolved_windows = join_salted(
        windows.rows(_WINDOW_SCHEMA, _HOLDERS_WITH_CHOICE),
        unresolved_signatures,
        ["key"],
        "left_semi",
    )
    end = col("last") + matching.words + matching.tokens - matching.shared_tokens
    search_spans = unresolved_windows.select(
        *DOCUMENT_KEY, col("first").alias("start"), end.alias("end")
    )
    with TempTableScope() as inner_scope:
        excerpts = inner_scope.store(
            _excerpts(inner_scope, texts, _merge_spans(search_spans))
        )
        tokens = CollisionStore(
            steps,
            excerpts,
            partial(_build_shingle_records, matching=matching),
            _TOKEN_SCHEMA,
            _POSITION_COLUMNS,
        )
    build_probes = partial(
        tokens.by_document,
        partial(_generate_probes, matching=matching),
        schema=_PROBE_SCHEMA,
    )
    probes = steps.store(build_probes(found).distinct())
    if probes.isEmpty():
        return found

    candidate_tokens, _ = BloomFilter.of_all(probes, col("key")).split(
        tokens.rows(f"{_TOKEN_SCHEMA}, holders long"), col("key")
    )
    occurrences = steps.store(_keep_block_endpoints(candidate_tokens, matching))
    earlier = _find_earlier_occurrences(occurrences, probes, matching)
    # Try the blocks that repeat a token most often first, as they are the most likely to match.
    top_occurrences = top_n_per_key(
        earlier, ["key"], [desc("copies"), *_POSITION_COLUMNS], _FIRST_PARTNERS, "turn"
    )
    top_occurrences, first_probes = (
        df.withColumn("holders", lit(_FIRST_PARTNERS))
        for df in (top_occurrences, probes)
    )
    found = found.unionByName(
        _probe_occurrences(steps, texts, first_probes, top_occurrences, matching)
    )

    probes = steps.store(
        build_probes(found).filter(col("holders") > _FIRST_PARTNERS).distinct()
    )
    if probes.isEmpty():
        return found
    return found.unionByName(
        _probe_occurrences(
            steps,
            texts,
            probes,
            _find_earlier_occurrences(occurrences, probes, matching),
            matching,
        )
    )


def _find_spans(texts: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    with TempTableScope() as steps:
        originals, duplicates = split_exact_duplicates(steps, texts)
        found = steps.store(
            duplicates.mapInArrow(
                partial(_build_full_text_spans, matching=matching), _MATCHED_SPAN_SCHEMA
            )
        )
        windows = CollisionStore(
            steps,
            originals,
            partial(_build_window_records, matching=matching),
            _WINDOW_SCHEMA,
            _POSITION_COLUMNS,
        )
        seeds = windows.by_document(
            partial(_generate_seeds, matching=matching), found, _SEED_SCHEMA
        )
        found = found.unionByName(
            _verify(
                steps, texts, steps.store(_build_comparisons(seeds, matching)), matching
            )
        )

        unresolved_signatures = windows.by_document(
            partial(_find_unresolved_signatures, matching=matching), found, "key long"
        )
        unresolved_signatures = steps.store(unresolved_signatures.distinct())
        if not unresolved_signatures.isEmpty():
            found = _search_later_occurrences(
                steps, texts, windows, unresolved_signatures, found, matching
            )

        span_aggregates = (
            F.min("start_byte").alias("low"),
            F.max("end_byte").alias("high"),
            F.min("source_doc").alias("source"),
        )
        span = struct(
            col("low").alias("start"),
            col("high").alias("end"),
            (col("end") - col("start")).alias("n_words"),
            nullif("source", lit(NULL_ID_SENTINEL)).alias("source_id"),
        )
        by_document = _merge_spans(found, *span_aggregates).groupBy(*DOCUMENT_KEY)
        return materialize_result(
            by_document.agg(sort_array(collect_list(span)).alias("spans"))
        )


def remove_repeated_passages(
    documents: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, the removed `spans`, and the `text` with those spans removed.

    Each span has `start` and `end` offsets in UTF-8 bytes, `n_words`, and the `source_id` of a document with an earlier
    occurrence, which may be the same document. Other input columns are ignored, and empty input returns no rows.
    """
    rows = to_keyed_texts(documents)
    return join_sparse_lookup(
        rows, _find_spans(rows.drop("doc_id"), matching), DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        coalesce("spans", array()).alias("spans"),
        remove_spans(col("text"), col("spans")).cast("string").alias("text"),
    )


def query_repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words in near-duplicates of earlier 50-word passages, and return the text without them."""
    removed_word_count = aggregate(
        "spans.n_words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    return remove_repeated_passages(read_documents(spark, tables)).select(
        "doc_id",
        (size("spans") > 0).alias("has_repeats"),
        size("spans").cast("long").alias("n_spans"),
        removed_word_count.alias("n_removed_words"),
        col("text").alias("kept_text"),
    )
