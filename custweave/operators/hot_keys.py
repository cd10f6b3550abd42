"""Detect hot keys: skewed keys with too many rows for a single task."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, xxhash64

from custweave.operators.sizing import estimate_row_count, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.custweave.hotKeyRows"
MIN_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000
# Number of salt buckets for a key at the threshold. Larger keys get proportionally more.
_SALTS_AT_THRESHOLD = 8
_SAMPLED_ROWS_AT_THRESHOLD = 50
# Lower sample counts may be sampling noise.
_MIN_SAMPLED_ROWS = 10


def hot_key_threshold(
    spark: SparkSession, table_rows: float = 0, min_rows: int = MIN_HOT_KEY_ROWS
) -> float:
    """Return the row count above which a key is hot.

    Unless set in the session config, this is the average row count per shuffle partition, and at least `min_rows`.
    """
    configured_threshold = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    return (
        int(configured_threshold)
        if configured_threshold
        else max(min_rows, table_rows / get_shuffle_partitions(spark))
    )


def sample_fraction(
    spark: SparkSession,
    table_rows: float,
    weight: int = 1,
    min_rows: int = MIN_HOT_KEY_ROWS,
) -> float:
    """Return the fraction of rows to sample. The threshold scales with the table, so the sample size stays bounded."""
    return min(
        1.0,
        _SAMPLED_ROWS_AT_THRESHOLD
        * weight
        / hot_key_threshold(spark, table_rows, min_rows),
    )


def _estimate_row_counts(
    rows: DataFrame, keys: Sequence[str], fraction: float, threshold: float
) -> tuple[float, dict]:
    """Use a sample to estimate the total row count and the row count of each key hash above `threshold`."""
    sample_counts = (
        rows.sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .count()
    )
    frequent_keys = sample_counts.filter(
        col("count")
        > max(threshold * fraction, _MIN_SAMPLED_ROWS if fraction < 1 else 0)
    )
    estimates = {
        key_hash: count / fraction
        for key_hash, count in frequent_keys.orderBy(desc("count")).head(
            MAX_HOT_KEYS + 1
        )
    }
    return estimates.pop(None, _MIN_SAMPLED_ROWS / fraction), estimates


def _compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], weight: int, min_rows: int
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets."""
    spark = rows.sparkSession
    table_rows = estimate_row_count(rows)
    fraction = 0.0
    # Resample only if the sample shows that the table has far fewer rows than its size suggests.
    while (
        required_fraction := sample_fraction(spark, table_rows, weight, min_rows)
    ) > 4 * fraction:
        fraction = required_fraction
        table_rows, estimates = _estimate_row_counts(
            rows, keys, fraction, hot_key_threshold(spark, 0, min_rows) / weight
        )
    threshold = hot_key_threshold(spark, table_rows, min_rows) / weight
    return {
        key_hash: math.ceil(
            _SALTS_AT_THRESHOLD * min(count / threshold, get_shuffle_partitions(spark))
        )
        for key_hash, count in estimates.items()
        if count > threshold
    }


class HotKeys:
    """The hot keys of a table and the number of salt buckets (slices) for each. Falsy if there are none.

    Hot keys are estimated eagerly by a small job on a sample of the key columns. At most `MAX_HOT_KEYS` 64-bit hashes
    are stored, so they are always safe to broadcast. They affect only partitioning, never results: an undetected hot
    key is processed like any other key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        weight: int = 1,
        min_rows: int = MIN_HOT_KEY_ROWS,
    ):
        """`weight` is the relative processing cost per row, for operations where it exceeds that of a plain row."""
        self._keys = list(keys)
        self._slices = _compute_salt_counts(rows, keys, weight, min_rows)

    def __bool__(self) -> bool:
        return bool(self._slices)

    def with_slices(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        joined_df = self._join(rows, "left")
        return joined_df.withColumn(
            output_column, coalesce("_hot_slices", lit(1))
        ).drop("_hot_hash", "_hot_slices")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows with non-hot keys and rows with hot keys. Catalyst prunes the hot branch if it is empty."""
        return self._join(rows, "left_anti"), self._join(rows, "left_semi")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hashes = pa.array(self._slices.keys(), pa.int64())
        salt_counts = pa.array(self._slices.values(), pa.int32())
        hot_keys_df = rows.sparkSession.createDataFrame(
            pa.table({"_hot_hash": hashes, "_hot_slices": salt_counts})
        )
        return rows.join(
            broadcast(hot_keys_df), xxhash64(*self._keys) == col("_hot_hash"), how
        )
