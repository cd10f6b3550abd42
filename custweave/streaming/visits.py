"""Streaming jobs for site visits loaded from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from custweave.concurrency import run_concurrently
from custweave.functions.times import SECONDS_PER_DAY, arrived_on_time, hour_start
from custweave.operators.aggregates import count_rows
from custweave.operators.columns import filter_not_null
from custweave.sinks.batches import BatchTable, KeyedTable, SummedTable
from custweave.streaming.runner import run_available_now

HOURLY_SCHEMA = "hour_start timestamp_ntz, site string, cnt bigint"


def update_site_counts(visits: DataFrame, folder: str) -> DataFrame:
    """Maintain `cnt` and `last_loaded_at` per username, upserting only the usernames present in each load."""
    counts = visits.groupBy("username").agg(
        count("site").alias("cnt"), F.max("loaded_at").alias("last_loaded_at")
    )
    counts_table = KeyedTable(
        visits.sparkSession, f"{folder}/site_counts", counts.schema, ["username"]
    )
    run_available_now(counts, folder, counts_table.upsert, "update")
    return counts_table.read()


def count_hourly_visits(
    visits: DataFrame, folder: str, max_delay: int = SECONDS_PER_DAY
) -> DataFrame:
    """Maintain `cnt` per site and event-time hour, and append rows that did not arrive on time to a separate folder.

    Whether a row is on time depends only on its own `visited_at` and `loaded_at`, and each batch's counts are added to
    the stored counts. The result is therefore independent of file arrival order and batch boundaries.
    """
    spark = visits.sparkSession
    is_on_time = arrived_on_time(col("visited_at"), col("loaded_at"), max_delay)
    counts_table = SummedTable(
        spark, f"{folder}/hourly_counts", HOURLY_SCHEMA, ["hour_start", "site"]
    )
    off_time_table = BatchTable(spark, f"{folder}/off_time/visits", visits.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour = hour_start(col("visited_at")).alias("hour_start")
        hourly_counts = (
            filter_not_null(batch_df.filter(is_on_time), "site")
            .groupBy(hour, "site")
            .agg(count_rows().alias("cnt"))
        )
        run_concurrently(
            spark,
            lambda: counts_table.add(hourly_counts, batch_id),
            lambda: off_time_table.write(batch_df.filter(~is_on_time), batch_id),
        )

    run_available_now(visits, folder, write_batch)
    return counts_table.read()
