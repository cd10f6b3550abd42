"""Approximate aggregations using mergeable sketches, where exact results would shuffle every distinct value."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from custweave.functions.keys import strip_digits
from custweave.operators.aggregates import count_rows, union_by_name
from custweave.operators.columns import filter_not_null
from custweave.plans.amount_totals import sum_amounts
from custweave.sinks.parquet import replace_parquet
from custweave.sinks.scratch import allocate_scratch_path
from custweave.sources.tables import read_profiles, read_transactions, read_visits

# HyperLogLog sketches with 2**14 registers: at most 16 KB each, with a standard error of 0.8%.
HLL_PRECISION = 14
# With this many counters, a frequent-items sketch has an error below 0.1% of the row count.
TRACKED_VALUES = 4096
PERCENTILE_ACCURACY = 10_000
# Table-wide sketches are merged in two stages so that no single task has to merge a sketch from every input split.
_MERGE_GROUPS = 64


def _username_sketch_agg() -> Column:
    """Aggregate non-null usernames into an HLL sketch, hashing them first because the sketch skips empty strings."""
    return hll_sketch_agg(
        when(col("username").isNotNull(), xxhash64("username")), HLL_PRECISION
    )


def _estimate_union(condition: Column) -> Column:
    """Return an aggregate that estimates the distinct usernames across the sketches matching `condition`."""
    return hll_sketch_estimate(
        hll_union_agg(when(condition, col("sketch")), allowDifferentLgConfigK=True)
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)


def approx_site_visitors(visits: DataFrame) -> DataFrame:
    """Return the exact visit count and approximate distinct username count for each site."""
    return (
        filter_not_null(visits, "site")
        .groupBy("site")
        .agg(
            count_rows().alias("n_visits"),
            hll_sketch_estimate(_username_sketch_agg()).alias("approx_visitors"),
        )
    )


def build_daily_sketches(visits: DataFrame) -> DataFrame:
    """Build one HLL sketch of active usernames per `visit_day`. Sketches from later loads can simply be appended."""
    valid_visits = filter_not_null(visits, "username", "visited_at")
    return valid_visits.groupBy(col("visited_at").cast("date").alias("visit_day")).agg(
        _username_sketch_agg().alias("sketch")
    )


def estimate_active_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct usernames active from `start_date` to `end_date`, inclusive."""
    return sketches.agg(
        _estimate_union(col("visit_day").between(start_date, end_date)).alias("users")
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with a sketch, estimate the active usernames in each rolling window ending on that day."""
    age_days = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("visit_day", age_days).alias("visit_day"))
        .agg(
            F.min(age_days).alias("age"),
            *(
                _estimate_union(age_days < days).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .filter(age_days == 0)
        .drop("age")
    )


def approx_total_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of per-username totals. Each result is an actual total, with a rank error within 0.01%."""
    totals = sum_amounts(filter_not_null(transactions, "username", "amount"))
    total_as_double = col("exact_sum").cast("double")
    summary = totals.agg(
        count_rows().alias("n_usernames"),
        percentile_approx(
            total_as_double, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
        ).alias("values"),
    )
    estimates = summary.select(
        "n_usernames", posexplode("values").alias("place", "value")
    )
    # The sketch uses doubles, which lose cent precision on very large totals, so join its few rows to the exact totals.
    return (
        totals.join(broadcast(estimates), total_as_double == col("value"))
        .groupBy(get(lit(list(percentiles)), "place").alias("pct"), "n_usernames")
        .agg(F.min("exact_sum").alias("approx_sum"))
    )


def approx_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values in at least `min_share` of each string column's non-null rows. May include some just below that."""
    threshold = 0.75 * min_share
    max_tracked = max(TRACKED_VALUES, int(40 / min_share))
    value_dfs = [
        filter_not_null(df, name).select(lit(name), name).toDF("column_name", "value")
        for name in columns
    ]
    sketches = (
        _with_merge_group(union_by_name(*value_dfs))
        .groupBy("column_name", "merge_group")
        .agg(
            count_rows().alias("n"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(1 / threshold) + 1})")
    candidates = sketches.select(
        "column_name", inline(top_k).alias("key_value", "approx_rows"), "n_rows"
    )
    return candidates.filter(col("approx_rows") >= threshold * col("n_rows"))


def approx_source_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each pair of sources, estimate the distinct usernames in each source, their union and their intersection."""
    usernames = union_by_name(
        *(
            df.select(lit(source).alias("source"), "username")
            for source, df in sources.items()
        )
    )
    sketches = (
        _with_merge_group(usernames)
        .groupBy("source", "merge_group")
        .agg(_username_sketch_agg().alias("sketch"))
    )
    source = col("source")
    pairs = [
        struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            _estimate_union(source == a).alias("approx_a"),
            _estimate_union(source == b).alias("approx_b"),
            _estimate_union(source.isin(a, b)).alias("approx_union"),
        )
        for a, b in combinations(sorted(sources), 2)
    ]
    overlap = greatest(col("approx_a") + col("approx_b") - col("approx_union"), lit(0))
    return (
        sketches.agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
        .withColumn("approx_shared", overlap)
    )


def query_approx_site_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct usernames that visit each site."""
    return approx_site_visitors(read_visits(spark, tables))


def query_approx_rolling_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Write daily sketches to Parquet, then estimate daily, weekly and monthly active users from the sketches alone."""
    sketches = replace_parquet(
        build_daily_sketches(read_visits(spark, tables)),
        allocate_scratch_path(spark, "output"),
    )
    return estimate_rolling_active_users(sketches)


def query_approx_total_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of total spend per username, for defining spending tiers."""
    return approx_total_percentiles(read_transactions(spark, tables))


def query_approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find the usernames and sites that are hot keys in the visits table."""
    return approx_hot_keys(read_visits(spark, tables), ["username", "site"])


def query_approx_source_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the username overlap between each pair of sources, as a sanity check before the master join."""
    return approx_source_overlap(
        {
            "profiles": read_profiles(spark, tables).select(
                strip_digits("username").alias("username")
            ),
            "transactions": read_transactions(spark, tables),
            "visits": read_visits(spark, tables),
        }
    )
