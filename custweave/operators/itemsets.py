"""Frequent itemset mining for pairs and triples.

Identical baskets are deduplicated and weighted by their count, and baskets are never exploded into pairs. Each task
counts pairs per batch, by multiplying a binary basket-item matrix with its transpose for dense batches or by pairing
items one offset at a time for sparse ones, and Spark sums the partial counts. Triples are found by counting pairs
among the items that frequently co-occur with a prefix item (`lead`), over the basket suffixes that follow that item.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement, count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from custweave.operators.aggregates import count_rows, union_by_name
from custweave.operators.joins import join_lookup
from custweave.operators.sizing import repartition_small_scan
from custweave.sinks.scratch import materialize
from custweave.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_ITEMS_PER_BLOCK = 1024
# Dense matrix multiplication processes about this many cells in the time the sparse method takes to count one pair.
_CELLS_PER_PAIR = 500

PairCounts = dict[str, np.ndarray]


def _count_pairs_dense(
    row: np.ndarray, column: np.ndarray, weights: np.ndarray, n_items: int
) -> Iterator[PairCounts]:
    """Count pairs by matrix multiplication, processing items in blocks to bound the matrix size."""

    def build_block(start: int) -> np.ndarray:
        in_block = (column >= start) & (column < start + _ITEMS_PER_BLOCK)
        matrix = np.zeros((len(weights), min(_ITEMS_PER_BLOCK, n_items - start)))
        matrix[row[in_block], column[in_block] - start] = 1
        return matrix

    for x_start, y_start in combinations_with_replacement(
        range(0, n_items, _ITEMS_PER_BLOCK), 2
    ):
        counts = np.triu(
            build_block(x_start).T * weights @ build_block(y_start),
            1 + x_start - y_start,
        )
        x, y = np.nonzero(counts)
        yield {"x": x_start + x, "y": y_start + y, "n_baskets": counts[x, y]}


def _count_pairs_sparse(
    row: np.ndarray, column: np.ndarray, weights: np.ndarray, n_items: int
) -> Iterator[PairCounts]:
    """Count pairs by pairing each item with the items at offsets 1, 2, ... in its sorted basket."""
    left_indices = np.arange(len(column))
    row = np.append(row, -1)
    pairs, counts = np.empty(0, np.int64), np.empty(0)
    for offset in count(1):
        left_indices = left_indices[row[left_indices + offset] == row[left_indices]]
        new_pairs = column[left_indices] * n_items + column[left_indices + offset]
        pairs, pair_indices = np.unique(
            np.concatenate([pairs, new_pairs]), return_inverse=True
        )
        counts = np.bincount(
            pair_indices, np.concatenate([counts, weights[row[left_indices]]])
        )
        if not len(left_indices) or len(pairs) > len(column):
            yield {"x": pairs // n_items, "y": pairs % n_items, "n_baskets": counts}
            pairs, counts = pairs[:0], counts[:0]
        if not len(left_indices):
            return


def _count_pairs(baskets: pa.RecordBatch) -> Iterator[PairCounts]:
    """Yield the total `weight` of the baskets containing each pair of `items`, as one or more partial counts."""
    items, column = np.unique(
        baskets["items"].flatten().to_numpy(), return_inverse=True
    )
    sizes = baskets["items"].value_lengths().to_numpy().astype(np.int64)
    is_sparse = _CELLS_PER_PAIR * (sizes @ sizes) < len(sizes) * len(items) ** 2
    row = np.repeat(np.arange(len(sizes)), sizes)
    weights = baskets["weight"].to_numpy()
    for counts in (_count_pairs_sparse if is_sparse else _count_pairs_dense)(
        row, column, weights, len(items)
    ):
        yield {
            "x": items[counts["x"]],
            "y": items[counts["y"]],
            "n_baskets": counts["n_baskets"].astype(np.int64),
        }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix_items = batch["lead"].to_numpy()
        group_starts = np.unique(prefix_items, return_index=True)[1]
        for start, end in pairwise([*group_starts, len(prefix_items)]):
            for counts in _count_pairs(batch[start:end]):
                yield pa.record_batch(
                    {"lead": np.full(len(counts["x"]), prefix_items[start]), **counts}
                )


def _find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent pairs `x` < `y` of `items` for each `lead`. Partitions must be sorted by `lead`."""
    partial_counts = baskets.mapInArrow(
        _count_batches, "lead long, x long, y long, n_baskets long"
    )
    counts = partial_counts.groupBy("lead", "x", "y").agg(
        F.sum("n_baskets").alias("n_baskets")
    )
    return counts.filter(col("n_baskets") >= min_count)


def _find_frequent_triples(
    baskets: DataFrame, pairs: DataFrame, min_count: int
) -> DataFrame:
    cooccurring_items = pairs.groupBy(col("x").alias("lead")).agg(
        collect_list("y").alias("partners")
    )
    prefix_items = posexplode(F.slice("items", 1, size("items") - 2)).alias(
        "place", "lead"
    )
    suffix_items = F.slice("items", col("place") + 2, size("items")).alias("items")
    projected_baskets = baskets.select("*", prefix_items).select(
        "lead", suffix_items, "weight"
    )
    pruned_baskets = (
        join_lookup(projected_baskets, cooccurring_items, ["lead"], "inner")
        .select(
            "lead",
            sort_array(array_intersect("partners", "items")).alias("items"),
            "weight",
        )
        .filter(size("items") >= 2)
    )
    return _find_frequent_pairs(pruned_baskets.sortWithinPartitions("lead"), min_count)


def find_frequent_itemsets(
    rows: DataFrame,
    basket_column: str,
    item_column: str,
    min_support: Fraction,
    min_count: int = 1,
) -> DataFrame:
    """Find itemsets of size two or three that occur in at least `min_count` baskets and `min_support` of all baskets.

    Returns the sorted `items`, `n_baskets` and `support`. Infrequent items are pruned before baskets are collected, and
    at most (mean basket size / `min_support`) items can be frequent, so even a basket with every item stays small.
    """
    basket_items = materialize(
        rows.select(basket_column, item_column)
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_count, ceil(total_baskets * min_support))

    frequent_items = (
        basket_items.groupBy("item")
        .agg(count_rows().alias("n"))
        .filter(col("n") >= min_count)
    )
    # The generated codes may change on a retry, so materialize them before use.
    item_codes = materialize(
        frequent_items.select("item", monotonically_increasing_id().alias("code"))
    )
    encoded_items = join_lookup(basket_items, item_codes, ["item"], "inner")
    baskets = encoded_items.groupBy("basket").agg(
        sort_array(collect_list("code")).alias("items")
    )
    baskets = materialize(
        baskets.filter(size("items") >= 2)
        .groupBy("items")
        .agg(count_rows().alias("weight"))
    )
    baskets = repartition_small_scan(baskets, "items")

    pairs = materialize(
        _find_frequent_pairs(baskets.withColumn("lead", lit(0).cast("long")), min_count)
    )
    itemsets = union_by_name(
        pairs.select(array("x", "y").alias("codes"), "n_baskets"),
        _find_frequent_triples(baskets, pairs, min_count).select(
            array("lead", "x", "y").alias("codes"), "n_baskets"
        ),
    )
    itemset_members = itemsets.withColumn("code", explode("codes")).join(
        item_codes, "code"
    )
    decoded_itemsets = itemset_members.groupBy("codes", "n_baskets").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return decoded_itemsets.select(
        "items",
        "n_baskets",
        try_divide("n_baskets", lit(total_baskets)).alias("support"),
    )
