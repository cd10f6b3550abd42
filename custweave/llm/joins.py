"""Join helpers for rows that contain large texts or are expensive to process."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from custweave.llm.bloom import BloomFilter
from custweave.operators.joins import join_lookups
from custweave.operators.sizing import fits_broadcast

# Each row may require aligning a full text, so a key with only a few hundred rows is already worth salting.
_MIN_HOT_KEY_ROWS = 200


def join_salted(
    base: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed base table to a lookup table with few rows per key, salting the hot keys."""
    return join_lookups(base, [lookup], keys, how, like, _MIN_HOT_KEY_ROWS)


def join_sparse_lookup(
    base: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows, such as texts, to a materialized lookup table that matches only some of them.

    `how` must be "inner" or "left". The lookup table is broadcast if it fits the session's broadcast threshold.
    Otherwise, only rows that pass a Bloom filter of its join keys are shuffled.
    """
    if fits_broadcast(lookup):
        return base.join(broadcast(lookup), list(keys), how)
    candidates, unmatched = BloomFilter.of_all(lookup, xxhash64(*keys)).split(
        base, xxhash64(*keys)
    )
    joined = candidates.join(lookup.hint("merge"), list(keys), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
