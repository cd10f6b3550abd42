"""Exact quantiles without a single-partition sort."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, percentile_approx

from custweave.concurrency import run_concurrently

_SKETCH_ACCURACY = 10_000


def _count_bounds_exceeded(value: Column, bounds: Sequence) -> Column:
    return sum(((value > lit(bound)).cast("int") for bound in bounds), lit(0))


def exact_quantiles(rows: DataFrame, value: Column, parts: int) -> list:
    """Return the values at ranks ceil(k * n / parts), for 0 < k < parts, among a column's n non-null values.

    Approximate percentiles define a narrow bucket around each rank, exact counts identify the bucket that contains it,
    and only that bucket's distinct values are sorted. An inaccurate sketch affects performance but not correctness.
    """
    values = rows.select(value.alias("value")).dropna()
    double_value = col("value").cast("double")
    margin = 2 / _SKETCH_ACCURACY
    probabilities = [
        min(max(k / parts + sign * margin, 0.0), 1.0)
        for k in range(1, parts)
        for sign in (-1, 1)
    ]
    n, bounds = values.agg(
        count("value"), percentile_approx(double_value, probabilities, _SKETCH_ACCURACY)
    ).first()
    if not n:
        return []

    bucketed = values.withColumn("range", _count_bounds_exceeded(double_value, bounds))
    bucket_sizes = dict(bucketed.groupBy("range").count().collect())
    offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(len(bounds) + 1)),
    ]
    target_ranks = [-(-k * n // parts) for k in range(1, parts)]
    target_buckets = [bisect_left(offsets, rank) - 1 for rank in target_ranks]

    cumulative_count = F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    quantiles = (
        bucketed.filter(col("range").isin(target_buckets))
        .groupBy("range", "value")
        .count()
        .withColumn("last_place", get(lit(offsets), "range") + cumulative_count)
        .withColumn("place", explode(lit(target_ranks)))
        .filter(
            col("place").between(
                col("last_place") - col("count") + 1, col("last_place")
            )
        )
    )
    return sorted(row.value for row in quantiles.select("value").collect())


def with_quantile_scores(
    rows: DataFrame, values: Mapping[str, Column], parts: int
) -> DataFrame:
    """Add a score from 1 to `parts` for each named value: 1 + floor(parts * b / n), where b rows have a smaller value.

    The input is scanned several times, so it should be cached or materialized.
    """
    quantile_jobs = [
        partial(exact_quantiles, rows, value, parts) for value in values.values()
    ]
    bounds = dict(zip(values, run_concurrently(rows.sparkSession, *quantile_jobs)))
    return rows.withColumns(
        {
            name: 1 + _count_bounds_exceeded(value, bounds[name])
            for name, value in values.items()
        }
    )
