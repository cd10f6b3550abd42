"""Skew-aware operators on time-ordered events: previous and next values, as-of joins and sessionization.

A regular key's events go through a single window partition. A hot key would overload that partition's task, so its
events are split into short time buckets that are processed in parallel. Only one summary row per bucket then goes
through a window over the key, and the number of buckets depends on the time span, not on the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lag,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from custweave.functions.times import seconds, time_bucket
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.operators.hot_keys import HotKeys
from custweave.operators.joins import join_lookup, require_same_key_types

TIME_BUCKET_SECONDS = 1800


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str], backwards: bool = False
) -> WindowSpec:
    ordering = [desc(name) if backwards else asc(name) for name in order]
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_neighbour_bucketed(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    backwards: bool = False,
) -> DataFrame:
    """Add the preceding non-null value in the row's time bucket, falling back to the last one of preceding buckets."""
    bucketed = events.withColumn(
        "_slot", time_bucket(col(order[0]), TIME_BUCKET_SECONDS)
    )
    bucket_last_value = (min_by if backwards else max_by)(
        value, when(col(value).isNotNull(), struct(*order))
    )
    carried_forward = (
        bucketed.groupBy(key, "_slot")
        .agg(bucket_last_value.alias("_carried"))
        .withColumn(
            "_carried",
            last("_carried", ignorenulls=True).over(
                _preceding_rows_window([key], ["_slot"], backwards)
            ),
        )
    )
    neighbour_in_bucket = last(value, ignorenulls=True).over(
        _preceding_rows_window([key, "_slot"], order, backwards)
    )
    joined = bucketed.withColumn(name, neighbour_in_bucket).join(
        carried_forward, [key, "_slot"], "left"
    )
    return joined.select(*events.columns, coalesce(name, "_carried").alias(name))


def _with_neighbour(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    backwards: bool,
) -> DataFrame:
    regular_events, hot_events = HotKeys(events, [key]).split(events)
    neighbour = last(value, ignorenulls=True).over(
        _preceding_rows_window([key], order, backwards)
    )
    return union_by_name(
        regular_events.withColumn(name, neighbour),
        _with_neighbour_bucketed(
            hot_events.distinct(), key, order, value, name, backwards
        ),
    )


def with_previous(
    events: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the nearest non-null `value` among the key's earlier rows.

    `order` must start with a timestamp, and neither it nor the key may be null. Rows of hot keys are deduplicated.
    """
    return _with_neighbour(events, key, order, value, name, backwards=False)


def with_next(
    events: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the nearest non-null `value` among the key's later rows. See `with_previous` for the caveats."""
    return _with_neighbour(events, key, order, value, name, backwards=True)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same key from at most `tolerance` seconds earlier.

    Both bounds are inclusive, and timestamp ties resolve to the smallest right row. Every left row is kept, with
    nulls if nothing matches. Both sides are unioned and ordered by time, so no candidate pairs are generated.
    """
    require_same_key_types([key], left, right)
    value_cols = [name for name in right.columns if name != key]
    left_events = left.withColumn("_time", col(left_time))
    right_events = filter_not_null(right, key, right_time).select(
        key, col(right_time).alias("_time"), struct(*value_cols).alias("_fact")
    )
    hot_keys = HotKeys(
        union_by_name(left_events.select(key), right_events.select(key)), [key]
    )
    (regular_left, hot_left), (regular_right, hot_right) = hot_keys.split(
        left_events
    ), hot_keys.split(right_events)
    is_left_row = col("_fact").isNull()

    window = Window.partitionBy(key).orderBy("_time", desc_nulls_last("_fact"))
    latest_right = last("_fact", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    regular_joined = (
        union_by_name(regular_left, regular_right)
        .withColumn("_match", latest_right)
        .filter(is_left_row)
    )

    # A hot key may have many rows per timestamp, so match each distinct timestamp once and join the result back.
    hot_timestamps = union_by_name(
        hot_right.groupBy(key, "_time").agg(F.min("_fact").alias("_fact")),
        filter_not_null(hot_left, key, "_time").select(key, "_time").distinct(),
    ).withColumn("_asked", is_left_row)
    hot_matches = _with_neighbour_bucketed(
        hot_timestamps, key, ["_time", "_asked"], "_fact", "_match"
    ).filter("_asked")
    hot_joined = join_lookup(
        hot_left, hot_matches.select(key, "_time", "_match"), [key, "_time"]
    )

    match = col("_match")
    within_tolerance = match[right_time] >= col(left_time) - seconds(tolerance)
    return union_by_name(regular_joined, hot_joined).select(
        *left.columns,
        *(when(within_tolerance, match[name]).alias(name) for name in value_cols)
    )


def _with_session_start(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(start_col)
    continues_session = col(start_col) <= lag(end_col).over(window) + seconds(
        gap_seconds
    )
    with_starts = intervals.withColumn(
        "started_at", when(continues_session, None).otherwise(col(start_col))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return with_starts.withColumn(
        "started_at", F.max("started_at").over(running_window)
    )


def aggregate_sessions(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Sessionize events and return one row per session with the key, `started_at` and the aggregates.

    Inactivity longer than `gap_seconds` ends a session. Rows with a null key or timestamp are dropped.
    """
    events = filter_not_null(events, key, time_col)
    regular_events, hot_events = HotKeys(events, [key]).split(events)
    # Buckets are as wide as the session gap, so no bucket can contain events from two sessions.
    hot_events = hot_events.withColumn("_slot", time_bucket(col(time_col), gap_seconds))
    buckets = hot_events.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    session_starts = _with_session_start(
        buckets, key, "_first", "_last", gap_seconds
    ).select(key, "_slot", "started_at")
    sessionized_dfs = [
        _with_session_start(regular_events, key, time_col, time_col, gap_seconds),
        join_lookup(hot_events, session_starts, [key, "_slot"]),
    ]
    return union_by_name(
        *(df.groupBy(key, "started_at").agg(*aggregates) for df in sessionized_dfs)
    )
