"""Partitioning and broadcast heuristics based on optimizer size estimates. None of them triggers a Spark job."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 128 * 1024
# At or above this size per core, Spark's own file splits keep most cores busy.
_TARGET_BYTES_PER_CORE = 2 * 1024 * 1024
_MAX_BYTES_PER_TASK = 64 * 1024 * 1024


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM `SQLConf`, which resolves settings with units and fallbacks applied."""
    return spark._jsparkSession.sessionState().conf()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _iter_scan_stats(rows: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the size in bytes and the row width of each plan leaf whose size is known.

    Unlike the optimizer's estimates higher in the plan, leaf statistics are not multiplied at every join.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if (size := int(leaf.stats().sizeInBytes())) < _get_sql_conf(
            rows.sparkSession
        ).defaultSizeInBytes():
            yield size, max(1, leaf.schema().defaultSize())


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of a plan's inputs, ignoring those of unknown size."""
    return sum(size for size, _ in _iter_scan_stats(rows))


def estimate_row_count(rows: DataFrame) -> float:
    """Roughly estimate how many rows a plan reads from inputs of known size. Compressed inputs are underestimated."""
    return sum(size / width for size, width in _iter_scan_stats(rows))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    return threshold >= 0 and estimate_size_bytes(rows) <= threshold


def choose_task_count(rows: DataFrame) -> int:
    """Choose a task count from the estimated size: a few for small tables, then one per core, then more with size."""
    spark = rows.sparkSession
    size = estimate_size_bytes(rows)
    tasks_by_cores = min(
        spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    tasks_by_size = min(
        get_shuffle_partitions(spark), math.ceil(size / _MAX_BYTES_PER_TASK)
    )
    return max(1, tasks_by_cores, tasks_by_size)


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across the cores before expensive per-row work, such as parsing.

    Text compresses well, so a file too small to split can still be expensive to process. Large scans are unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_size_bytes(rows) >= cores * _TARGET_BYTES_PER_CORE:
        return rows
    n_tasks = choose_task_count(rows)
    return (
        rows.repartition(n_tasks, key)
        if n_tasks > max(1, len(rows.inputFiles()))
        else rows
    )
