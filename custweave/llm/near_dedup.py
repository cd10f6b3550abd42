"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment.

Each text is represented as a sequence of five-word shingles. The similarity of two texts is the fraction of matches in
their optimal alignment using insertions and deletions. It equals the Jaccard similarity of their shingles when order is
preserved, and decreases when passages are moved. Texts with a similarity of at least 0.8 are joined by an edge, and
each connected component is a duplicate cluster.

1. Identical texts map to one node, which is sketched 24 times: shingles are labelled with their occurrence number, and
   the four with the lowest hashes are hashed together in text order. Nodes with equal sketches form a bucket. A pair at
   the threshold shares no bucket with probability (1 - 0.8^4)^24, or three in a million.
2. Each bucket member is aligned with the bucket's pivot (its most central member), which is linear in the bucket size.
3. A bucket that still spans several components may contain undetected edges. Two texts can reach the threshold only if
   they share one of their rarest shingles (the prefix and positional filters of Xiao, Wang, Lin and Yu, 2008), so only
   those pairs are aligned. Bucket sizes are not capped, and no pair that shares a bucket is missed.

Tokenization follows `custweave.llm.words`. A text with fewer than five words is a single shingle. A text without words
is clustered only with identical texts, and null is treated as empty. Nodes, words and shingles are identified by 64-bit
hashes. Clusters depend only on the texts, so null and duplicate ids are safe. Empty input returns no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from custweave.llm.alignment import has_min_lcs_length
from custweave.llm.arrays import (
    iter_weighted_slices,
    run_start_mask,
    splitmix64,
    odd_multipliers,
    parent_indices,
)
from custweave.llm.bloom import BloomFilter
from custweave.llm.collisions import ColumnArrays, find_colliding_records
from custweave.llm.corpus import read_documents, utf8_bytes
from custweave.llm.joins import join_sparse_lookup, join_salted
from custweave.llm.steps import TempTableScope, materialize_result
from custweave.llm.words import Words
from custweave.operators.aggregates import count_rows
from custweave.operators.components import connected_components
from custweave.operators.sizing import repartition_small_scan

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6
_SELECTED_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold, shingle size and sketch parameters for near-duplicate detection."""

    similarity: float = 0.8
    shingle_words: int = 5
    sketches: int = 24
    shingles_per_sketch: int = 4

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.sketches, self.shingles_per_sketch) < 1
        ):
            raise ValueError(
                "the similarity must be above 0 and at most 1, and all counts at least 1"
            )

    @property
    def matching_share(self) -> float:
        """Minimum number of matching shingles, as a fraction of the two texts' combined length."""
        return self.similarity / (1 + self.similarity)


def hash_labelled_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle with its occurrence number within its text, and return the hashes and per-text offsets."""
    shingles, offsets = Words(texts).shingles(shingle_words)
    text_shingle_keys = shingles + splitmix64(parent_indices(np.diff(offsets)))
    order = np.argsort(text_shingle_keys)
    is_repeat = ~run_start_mask(text_shingle_keys[order])
    repeated = order[is_repeat | np.roll(is_repeat, -1)]
    repeated = repeated[np.lexsort((repeated, text_shingle_keys[repeated]))]
    positions = np.arange(len(repeated))
    shingles[repeated] ^= splitmix64(
        positions
        - np.maximum.accumulate(positions * run_start_mask(text_shingle_keys[repeated]))
    )
    return splitmix64(shingles), offsets


def sketch(texts: pa.Array, settings: OrderMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the texts that contain words, and a sketch matrix with one column per such text."""
    shingle_hashes, offsets = hash_labelled_shingles(texts, settings.shingle_words)
    row_indices = np.flatnonzero(np.diff(offsets))
    position_mask = (1 << len(shingle_hashes).bit_length()) - 1
    positions = np.arange(len(shingle_hashes), dtype=np.uint64)
    padded = np.append(shingle_hashes, np.uint64(0))
    multipliers = odd_multipliers(settings.sketches)
    sketches = np.repeat(multipliers[:, None], len(row_indices), axis=1)
    for sketch_index, multiplier in enumerate(multipliers):
        ranks = np.append(
            shingle_hashes * multiplier & ~np.uint64(position_mask) | positions,
            np.uint64(_SELECTED_SENTINEL),
        )
        selected = []
        for _ in range(settings.shingles_per_sketch):
            # Texts with no remaining shingles select the trailing padding element.
            selected.append(
                np.minimum(
                    np.minimum.reduceat(ranks, offsets[row_indices]) & position_mask,
                    len(shingle_hashes),
                )
            )
            ranks[selected[-1]] = _SELECTED_SENTINEL
        for position in np.sort(selected, axis=0):
            sketches[sketch_index] = splitmix64(
                sketches[sketch_index] + padded[position]
            )
    return row_indices, sketches


def _build_sketch_records(
    chunk: pa.RecordBatch, settings: OrderMinHash
) -> ColumnArrays:
    row_indices, sketches = sketch(chunk["text"], settings)
    return {
        "key": sketches.ravel(),
        "node": np.tile(chunk["node"].to_numpy()[row_indices], len(sketches)),
    }


def _build_shingle_records(
    chunk: pa.RecordBatch, settings: OrderMinHash
) -> ColumnArrays:
    shingle_hashes, offsets = hash_labelled_shingles(
        chunk["text"], settings.shingle_words
    )
    sizes = np.diff(offsets)
    return {
        "key": shingle_hashes,
        "node": np.repeat(chunk["node"].to_numpy(), sizes),
        "size": np.repeat(sizes, sizes),
    }


def _is_near_duplicate(
    left: np.ndarray, right: np.ndarray, settings: OrderMinHash
) -> bool:
    min_matches = math.ceil(
        settings.matching_share * (len(left) + len(right)) - _ROUNDING_TOLERANCE
    )
    sorted_right = np.sort(right)
    unordered_matches = np.count_nonzero(
        sorted_right.take(np.searchsorted(sorted_right, left), mode="clip") == left
    )
    return unordered_matches >= min_matches and has_min_lcs_length(
        left.tolist(), right.tolist(), min_matches
    )


def _verify_pair_batches(
    batches: Iterator[pa.RecordBatch], settings: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.add(
            pc.binary_length(batch["text_a"]), pc.binary_length(batch["text_b"])
        ).to_numpy()
        for batch_slice in iter_weighted_slices(sizes, 1 << 20):
            pairs = batch[batch_slice]
            texts = pa.concat_arrays(
                [pairs["text_a"], pairs["text_b"]]
            ).dictionary_encode()
            shingles, offsets = Words(texts.dictionary).shingles(settings.shingle_words)
            sequences, pair_indices = np.split(
                shingles, offsets[1:-1]
            ), texts.indices.to_numpy().reshape(2, -1)
            yield pairs.select(["a", "b"]).filter(
                [
                    _is_near_duplicate(sequences[a], sequences[b], settings)
                    for a, b in pair_indices.T
                ]
            )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Filter the materialized candidate pairs (`a`, `b`) to those that meet the similarity threshold."""
    with_a = join_salted(pairs, texts.toDF("a", "text_a"), ["a"], "inner")
    with_both = join_salted(
        with_a, texts.toDF("b", "text_b"), ["b"], "inner", like=pairs
    )
    return with_both.mapInArrow(
        partial(_verify_pair_batches, settings=settings), "a long, b long"
    )


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs = df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    )
    return pairs.filter(col("a") != col("b")).distinct()


def _buckets(
    scope: TempTableScope, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Return `key`, `node`, the bucket size (`members`) and the node's `centrality` for buckets with multiple nodes."""
    sketches = find_colliding_records(
        texts, partial(_build_sketch_records, settings=settings), "key long, node long"
    )
    members = scope.store(sketches.select("key", "node").distinct())
    bucket_sizes = (
        members.groupBy("key")
        .agg(count_rows().alias("members"))
        .filter(col("members") > 1)
    )
    # The source text that others were derived from appears in the most buckets, and in the largest ones.
    centrality = F.sum("members").over(Window.partitionBy("node"))
    return scope.store(
        join_salted(members, bucket_sizes, ["key"], "inner").withColumn(
            "centrality", centrality
        )
    )


def _pair_with_pivots(buckets: DataFrame) -> DataFrame:
    pivots = buckets.groupBy("key").agg(
        F.max(struct("centrality", "node"))["node"].alias("pivot")
    )
    return _distinct_pairs(join_salted(buckets, pivots, ["key"]), "node", "pivot")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_salted(df, components.select("node", "component"), ["node"])
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(
    scope: TempTableScope, buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `node` and `component` for members of buckets that still have unverified cross-component pairs."""
    members = scope.store(
        _with_components(
            buckets.filter(col("members") > 2).select("key", "node"), components
        )
    )
    mixed_buckets = (
        members.groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return scope.store(
        join_salted(members, mixed_buckets, ["key"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _find_remaining_candidates(
    scope: TempTableScope, nodes: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Return all cross-component node pairs that could meet the threshold, based on their rarest shared shingle."""
    build_records = partial(_build_shingle_records, settings=settings)
    node_texts = join_sparse_lookup(texts, nodes.select("node"), ["node"], "inner")
    shared_shingles = scope.store(
        find_colliding_records(
            node_texts, build_records, "key long, node long, size int"
        )
    )
    with_frequency = join_salted(
        shared_shingles,
        shared_shingles.groupBy("key").agg(count_rows().alias("holders")),
        ["key"],
        "inner",
    )
    # Given the rarest shingle that two texts share, only it and more frequent shingles can match. This sets an upper
    # bound (`reach`) on the other text's length, while the similarity threshold sets a lower bound.
    max_matches = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "key")
    )
    with_length_bound = with_frequency.withColumn(
        "reach",
        max_matches / settings.matching_share - col("size") + _ROUNDING_TOLERANCE,
    )
    prefix_index = with_length_bound.filter(
        col("reach") >= col("size") * settings.similarity
    ).join(nodes, "node")
    prefix_index = scope.store(
        prefix_index.select("key", "node", "component", "size", "reach")
    )

    # Pairs within a component are redundant, so each shingle's largest component is excluded from the probe side.
    component_stats = prefix_index.groupBy("key", "component").agg(
        count_rows().alias("n"),
        F.min("size").alias("shortest"),
        F.max("reach").alias("widest"),
    )
    shingle_stats = component_stats.groupBy("key").agg(
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.min("shortest").alias("shortest"),
        F.max("widest").alias("widest"),
    )
    may_match = (col("reach") >= col("shortest")) & (col("size") <= col("widest"))
    probes = join_salted(prefix_index, shingle_stats, ["key"], "inner").filter(
        may_match & (col("component") != col("largest"))
    )
    candidates = join_salted(
        prefix_index,
        probes.select("key", struct(*prefix_index.columns).alias("asker")),
        ["key"],
        "inner",
    )
    within_length_bounds = (col("size") <= col("asker.reach")) & (
        col("asker.size") <= col("reach")
    )
    return _distinct_pairs(
        candidates.filter(
            within_length_bounds & (col("component") != col("asker.component"))
        ),
        "node",
        "asker.node",
    )


def _node_id() -> Column:
    return xxhash64(utf8_bytes())


def _find_components(documents: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Return `node` and `component` for texts that have at least one near-duplicate edge."""
    all_texts = repartition_small_scan(
        documents.select("doc_id", "text"), "doc_id"
    ).select(_node_id().alias("node"), utf8_bytes().alias("text"))
    with TempTableScope() as scope:
        buckets = _buckets(scope, all_texts, settings)
        pairs = scope.store(_pair_with_pivots(buckets))
        paired_nodes = pairs.select(explode(array("a", "b")).alias("node"))
        candidate_texts, _ = BloomFilter.of_all(paired_nodes, col("node")).split(
            all_texts, col("node")
        )
        texts = scope.store(candidate_texts.dropDuplicates(["node"]))
        edges = scope.store(_verify_candidate_pairs(pairs, texts, settings))
        components = materialize_result(connected_components(edges))

        unresolved_nodes = _find_unresolved_nodes(scope, buckets, components)
        if unresolved_nodes.isEmpty():
            return components
        remaining_pairs = _find_remaining_candidates(
            scope, unresolved_nodes, texts, settings
        ).join(pairs, ["a", "b"], "left_anti")
        new_edges = scope.store(
            _verify_candidate_pairs(scope.store(remaining_pairs), texts, settings)
        )
        return (
            components
            if new_edges.isEmpty()
            else materialize_result(connected_components(edges.union(new_edges)))
        )


def classify_near_duplicates(
    documents: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's minimum `doc_id`), `class_size` (row count) and `kept`.

    `kept` flags rows whose `doc_id` equals `class_id`, which is null only if every id in the cluster is null. Other
    columns are ignored.
    """
    nodes = materialize_result(documents.select("doc_id", _node_id().alias("node")))
    members = materialize_result(
        _with_components(nodes, _find_components(documents, settings)).select(
            "component", "doc_id"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), count_rows().alias("class_size")
    )
    is_representative = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return join_salted(members, clusters, ["component"]).select(
        "doc_id", "class_id", "class_size", is_representative
    )


def drop_near_duplicates(
    documents: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per cluster, with all its columns, preferring the lowest non-null `doc_id`. Ties are arbitrary."""
    components = _find_components(documents, settings).select("node", "component")
    # Add the near-duplicate nodes a second time so the Bloom filter flags them as repeated, like exact duplicates.
    nodes = documents.select(_node_id().alias("node")).union(components.select("node"))
    candidates, unique = BloomFilter.of_repeated(nodes, col("node")).split(
        documents, _node_id()
    )
    min_id_row = min_by("row", struct(col("row.doc_id").isNull(), "row.doc_id")).alias(
        "row"
    )
    distinct_texts = (
        candidates.select(_node_id().alias("node"), struct("*").alias("row"))
        .groupBy("node")
        .agg(min_id_row)
    )
    representatives = (
        distinct_texts.join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(min_id_row)
    )
    return representatives.select("row.*").union(unique)


def query_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    return classify_near_duplicates(read_documents(spark, tables))
