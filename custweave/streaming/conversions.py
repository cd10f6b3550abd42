"""Conversion detection by joining the visit stream with the purchase stream.

Spark's stream-stream join sends all rows for a username to one task and compares them pairwise, so a hot key such as a
shared account would stall it. Instead, purchases are pre-aggregated to two timestamps per username and time bucket
(`slot`), and visits are joined to that lookup table.

Micro-batches only append their events. Each run then matches the new events together with prior events that are close
in event time. Nothing is evicted or rewritten, so files may arrive out of order and either stream may lag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from custweave.functions.times import (
    SECONDS_PER_DAY,
    arrived_on_time,
    seconds,
    time_bucket,
)
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.operators.joins import join_lookup
from custweave.sinks.batches import BatchTable
from custweave.sinks.folders import list_entry_names, write_note
from custweave.streaming.runner import run_available_now

CONVERTED_SCHEMA = (
    "visit_id bigint, username string, site string, visited_at timestamp_ntz"
)


def _union_on_time_events(
    visits: DataFrame, transactions: DataFrame, max_delay: int
) -> DataFrame:
    """Union visits and purchases into one stream, dropping late events."""
    visit_events = visits.select(
        lit(True), "username", "visited_at", "loaded_at", "visit_id", "site"
    )
    purchases = transactions.filter(col("amount") > 0).select(
        lit(False), "username", "txn_at", "landed_at"
    )
    common_columns = ["is_visit", "username", "time", "arrival"]
    events = filter_not_null(
        union_by_name(
            visit_events.toDF(*common_columns, "visit_id", "site"),
            purchases.toDF(*common_columns),
        ),
        "username",
    )
    return events.filter(arrived_on_time(col("time"), col("arrival"), max_delay)).drop(
        "arrival"
    )


def _find_new_conversions(
    new_events: DataFrame, prior_events: DataFrame, window: int
) -> DataFrame:
    """Return the converted visits, excluding those already converted by the prior events alone.

    The bucket size equals the window, so only the last purchase in a visit's bucket and the first in the next matter.
    """
    events = union_by_name(
        new_events.withColumn("is_earlier", lit(False)),
        prior_events.withColumn("is_earlier", lit(True)),
    )
    event_time = col("time")
    slot_offset = col("slots_back")
    is_prior = col("is_earlier")

    def aggregate_bounds(purchase_time: Column) -> Column:
        same_slot_time, next_slot_time = (
            when(slot_offset == offset, purchase_time) for offset in (0, 1)
        )
        return struct(
            F.max(same_slot_time).alias("last"), F.min(next_slot_time).alias("next")
        )

    def is_converted(bounds: Column) -> Column:
        return coalesce(
            (bounds["last"] >= event_time)
            | (bounds["next"] <= event_time + seconds(window)),
            lit(False),
        )

    purchase_bounds = (
        events.filter("NOT is_visit")
        .withColumn("slots_back", explode(lit([0, 1])))
        .groupBy("username", (col("slot") - slot_offset).alias("slot"))
        .agg(
            aggregate_bounds(event_time).alias("all"),
            aggregate_bounds(when(is_prior, event_time)).alias("earlier"),
        )
    )
    joined = join_lookup(
        events.filter("is_visit"), purchase_bounds, ["username", "slot"], "inner"
    )
    conversions = joined.filter(
        is_converted(col("all")) & ~(is_prior & is_converted(col("earlier")))
    )
    return conversions.select(
        "visit_id", "username", "site", event_time.alias("visited_at")
    )


def _read_nearby_prior_events(
    events: BatchTable, pending_batches: list[int]
) -> DataFrame:
    """Read events from prior batches whose slots are within or adjacent to the slot range of the pending batches.

    Each run writes a marker file named after its batch and slot ranges, so one listing determines the batches to read.
    """
    min_slot, max_slot = (
        events.read(pending_batches).agg(F.min("slot"), F.max("slot")).first()
    )
    if min_slot is None:
        return events.read([])
    marker_dir = f"{events.path}/_slots"
    nearby_batches = set()
    for name in list_entry_names(events.spark, marker_dir):
        first_batch, last_batch, first_slot, last_slot = map(int, name.split("-"))
        if first_slot <= max_slot + 1 and last_slot >= min_slot - 1:
            nearby_batches.update(
                range(first_batch, min(last_batch + 1, pending_batches[0]))
            )
    write_note(
        events.spark,
        f"{marker_dir}/{pending_batches[0]}-{pending_batches[-1]}-{min_slot}-{max_slot}",
    )
    return events.read(sorted(nearby_batches)).filter(
        col("slot").between(min_slot - 1, max_slot + 1)
    )


def find_converted_visits(
    visits: DataFrame,
    transactions: DataFrame,
    folder: str,
    window: int = 1800,
    max_delay: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Append visits followed by a purchase from the same username within `window` seconds, and return the full table.

    Rows that arrived more than `max_delay` seconds late are ignored.
    """
    spark = visits.sparkSession
    stream = _union_on_time_events(visits, transactions, max_delay).withColumn(
        "slot", time_bucket(col("time"), window)
    )
    events = BatchTable(spark, f"{folder}/events", stream.schema)
    conversions = BatchTable(spark, f"{folder}/converted_visits", CONVERTED_SCHEMA)
    run_available_now(stream, folder, events.write)
    if pending_batches := events.batches(after=conversions.newest()):
        prior_events = _read_nearby_prior_events(events, pending_batches)
        conversions.write(
            _find_new_conversions(events.read(pending_batches), prior_events, window),
            pending_batches[-1],
        )
    return conversions.read()
