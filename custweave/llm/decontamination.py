"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and binary-searches it for
every suffix of every benchmark item. This yields the longest verbatim matches and their positions. The corpus is read
once and never shuffled, and words are compared as strings rather than by hash.

A match must span at least `window` words, or the whole item if the item is shorter. Tokenization follows
`custweave.llm.words`. Null and empty texts, on either side, have no words and match nothing; an empty benchmark also
matches nothing. Items that share an id count as one. An item with a null id contributes matched words but is not
listed. Each document row is evaluated on its own text, regardless of its id and other columns.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from custweave.llm.arrays import (
    run_start_mask,
    count_range_coverage,
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    iter_text_chunks,
    iter_text_slices,
)
from custweave.llm.corpus import read_benchmark, read_documents, utf8_bytes
from custweave.llm.files import resolve_filesystem
from custweave.llm.steps import materialize_result
from custweave.llm.suffix_array import build_suffix_array, append_terminators
from custweave.llm.words import Words
from custweave.operators.sizing import repartition_small_scan

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 32 << 20
_SHARD_BYTES = 2 << 20
_ITEM_BLOCK_BYTES = 2 << 20
_BYTES_PER_ITEM = 16
_UNKNOWN_WORD = -1
_MATCH_TYPE = "struct<item_id string, item_word long, doc_word long, length long>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, matches array<{_MATCH_TYPE}>"


class _ShardIndex:
    """A word-level suffix array over a shard of documents, together with the matches found so far."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._word_counts = words.counts
        self._symbols = append_terminators(
            encoded.indices.to_numpy().astype(np.uint32) + 1, words.offsets
        )
        self._suffixes = build_suffix_array(self._symbols)
        self._starts = lengths_to_offsets(words.counts + 1)
        self._documents = parent_indices(words.counts + 1)
        self._match_lengths = np.zeros(len(self._symbols), np.int64)

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> np.ndarray:
        """In each range of suffixes sharing a `depth`-word prefix, find the first whose next word is >= `symbol`."""
        low, high = low.copy(), high.copy()
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_less = self._symbols[self._suffixes[middle] + depth] < symbol[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low

    def _search(
        self, items: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length from 1 up, with the item suffixes that still match and their suffix array ranges."""
        vocab_indices = pc.index_in(items.spellings(), self._vocabulary)
        symbols = pc.add(vocab_indices, 1).fill_null(_UNKNOWN_WORD).to_numpy()
        ends = np.repeat(items.offsets[1:], items.counts)
        suffix = np.flatnonzero(symbols != _UNKNOWN_WORD)
        low = np.zeros_like(suffix)
        high = np.full_like(suffix, len(self._suffixes))
        length = 0
        while len(suffix):
            low = self._lower_bound(low, high, length, symbols[suffix + length])
            high = self._lower_bound(low, high, length, symbols[suffix + length] + 1)
            length += 1
            found = low < high
            yield length, suffix[found], low[found], high[found]
            can_extend = found & (suffix + length < ends[suffix])
            suffix = suffix[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def match(self, block: pa.RecordBatch, window: int) -> pa.RecordBatch:
        """Record the matches of a block of items, and return the longest match for each (document, item) pair."""
        items = Words(block["text"])
        word_to_item = parent_indices(items.counts)
        min_lengths = np.minimum(items.counts, window)
        longest = np.empty((4, 0), np.int64)
        for length, suffix, low, high in self._search(items):
            eligible = np.flatnonzero(length >= min_lengths[word_to_item[suffix]])
            # Deduplicate suffixes of the same item that share a prefix, since they have the same occurrences.
            eligible = eligible[
                np.unique(
                    low[eligible] * len(block) + word_to_item[suffix[eligible]],
                    return_index=True,
                )[1]
            ]
            occurrences = high[eligible] - low[eligible]
            positions = self._suffixes[expand_ranges(low[eligible], occurrences)]
            self._match_lengths[positions] = np.maximum(
                self._match_lengths[positions], length
            )
            suffix = np.repeat(suffix[eligible], occurrences)
            pair_key = self._documents[positions] * len(block) + word_to_item[suffix]
            longest = np.hstack(
                [
                    longest,
                    [pair_key, suffix, positions, np.full_like(positions, length)],
                ]
            )
            longest = longest[:, np.lexsort((longest[2], -longest[3], longest[0]))]
            longest = longest[:, run_start_mask(longest[0])]
        _, suffix, positions, length = longest
        document = self._documents[positions]
        item = word_to_item[suffix]
        span_columns = {
            "item_word": suffix - items.offsets[item],
            "doc_word": positions - self._starts[document],
            "length": length,
        }
        return pa.record_batch(
            {
                "document": document,
                "item_id": block["item_id"].take(item).cast("string"),
                **span_columns,
            }
        )

    def findings(self, blocks: Iterable[pa.RecordBatch], window: int) -> pa.StructArray:
        matches = pa.concat_batches(
            [self.match(block, window) for block in blocks]
        ).sort_by("document")
        starts = np.flatnonzero(self._match_lengths)
        is_hit = (
            count_range_coverage(
                starts, starts + self._match_lengths[starts], len(self._symbols)
            )
            > 0
        )
        match_offsets = np.searchsorted(
            matches["document"].to_numpy(), np.arange(len(self._starts))
        )
        return pa.record_batch(
            {
                "n_words": self._word_counts,
                "n_hit": np.bincount(
                    self._documents[is_hit], minlength=len(self._word_counts)
                ),
                "matches": build_list_array(
                    match_offsets,
                    **{name: matches[name] for name in matches.schema.names[1:]},
                ),
            }
        ).to_struct_array()


def _read_items(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        file_system, path = resolve_filesystem(file)
        with file_system.open_input_file(path) as stream:
            yield from ParquetFile(stream).iter_batches(batch_size=4096)


def _make_item_loader(
    benchmark: DataFrame, max_broadcast_bytes: int
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a loader for tasks to read the items: from a broadcast if their measured size fits, else from shared storage."""
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("string"), utf8_bytes().alias("text"))
    item_bytes = (
        F.length("text") + coalesce(octet_length("item_id"), lit(0)) + _BYTES_PER_ITEM
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0]
    if not total_bytes:
        return lambda: [pa.record_batch({"item_id": [""], "text": [b""]})]
    if total_bytes <= max_broadcast_bytes:
        broadcast_items = spark.sparkContext.broadcast(items.toArrow().combine_chunks())
        return lambda: broadcast_items.value.to_batches()
    files = materialize_result(items).inputFiles()
    return lambda: _read_items(files)


def _build_contamination_column(
    benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("a window has at least one word")
    load_items = _make_item_loader(benchmark, max_broadcast_bytes)

    def search_shards(texts: pa.Array) -> pa.Array:
        shards = (
            _ShardIndex(texts[rows]) for rows in iter_text_slices(texts, _SHARD_BYTES)
        )
        return pa.concat_arrays(
            [
                shard.findings(
                    iter_text_chunks(load_items(), _ITEM_BLOCK_BYTES), window
                )
                for shard in shards
            ]
        )

    return arrow_udf(search_shards, _CONTAMINATION_SCHEMA)(utf8_bytes())


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (the number of words covered by any match) and `matches` for each document.

    `matches` holds the longest match of each matching item, with ties going to the earliest. Each entry has `item_id`,
    the index of its first word in the item (`item_word`) and in the document (`doc_word`), and its `length` in words.
    """
    contamination = _build_contamination_column(
        benchmark, window, max_broadcast_bytes
    ).alias("found")
    return (
        repartition_small_scan(documents.select("doc_id", "text"), "doc_id")
        .select("doc_id", contamination)
        .select("doc_id", "found.*")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows whose text matches any benchmark item, preserving all columns."""
    return repartition_small_scan(documents, "doc_id").filter(
        _build_contamination_column(benchmark, window, max_broadcast_bytes)["n_hit"]
        == 0
    )


def query_benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark text, and which items they match."""
    contamination = find_contamination(
        read_documents(spark, tables_dir), read_benchmark(spark, tables_dir)
    )
    item_ids = array_sort(array_distinct(array_compact("matches.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )
