"""Streaming jobs for storage notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from custweave.concurrency import run_concurrently
from custweave.functions.times import timestamp_literal
from custweave.operators.aggregates import count_rows
from custweave.plans.amount_totals import TOTAL_SQL
from custweave.plans.enrichment import JOIN_KEY_SQL
from custweave.plans.layout import OutputFolders
from custweave.plans.run import Sources, run_all
from custweave.sinks.batches import BatchTable, KeyedTable
from custweave.sources.notifications import (
    EVENT_OUTCOMES_SQL,
    WATCHED_PREFIX,
    route_events,
)
from custweave.sources.responses import RESPONSE_USERS_SQL
from custweave.sources.tables import NOTIFICATIONS_SCHEMA, read_staged, table_path
from custweave.streaming.runner import (
    is_first_occurrence,
    run_available_now,
    read_folder_stream,
    with_batch_time,
)

TRIGGER_SCHEMA = "notification_id bigint, received_at timestamp_ntz, object_key string"


def route_notifications(
    notifications: DataFrame, folder: str, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Append deduplicated matched notifications to a trigger folder, and quarantine rejected and malformed ones.

    Returns notification counts per day and outcome. A redelivered notification counts once, on the day it first arrived.
    """
    spark = notifications.sparkSession
    routed = route_events(notifications, prefix)
    invalid_notifications = routed.filter(
        col("outcome").isin("rejected", "malformed")
    ).drop("object_key")
    quarantine_table = BatchTable(
        spark, f"{folder}/quarantine/notifications", invalid_notifications.schema
    )

    deduplicated = (
        with_batch_time(routed)
        .groupBy("notification_id", "outcome")
        .agg(
            F.min(struct("received_at", "object_key")).alias("first"),
            is_first_occurrence().alias("is_new"),
        )
        .select("notification_id", "outcome", "first.*", "is_new")
    )
    seen_table = KeyedTable(
        spark, f"{folder}/seen", deduplicated.schema, ["notification_id", "outcome"]
    )
    triggers_table = BatchTable(spark, f"{folder}/triggers", TRIGGER_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_matches = seen_table.upsert(batch_df, batch_id).filter(
            col("is_new") & (col("outcome") == "matched")
        )
        triggers_table.write(new_matches.drop("outcome", "is_new"), batch_id)

    run_concurrently(
        spark,
        lambda: run_available_now(deduplicated, folder, write_batch, "update"),
        lambda: run_available_now(
            invalid_notifications, f"{folder}/quarantine", quarantine_table.write
        ),
    )
    received_day = col("received_at").cast("date").alias("received_day")
    return (
        seen_table.read()
        .groupBy(received_day, "outcome")
        .agg(count_rows().alias("n_notifications"))
    )


def make_run_id(triggered_at: datetime) -> str:
    return f"upload-{triggered_at:%Y%m%dT%H%M%S.%f}"


def refresh_on_upload(
    notifications: DataFrame,
    sources: Sources,
    folders: OutputFolders,
    prefix: str = WATCHED_PREFIX,
    as_of_trigger: bool = True,
    continue_on_failure: bool = False,
    keep_counts: bool = False,
    on_overflow: str = "null",
) -> datetime | None:
    """Rerun all jobs if new notifications report an upload under the prefix; return the last run's trigger time.

    Pending triggers are combined into one run, which reads the sources as of the latest trigger time. The run ID is
    derived from that time, so a restart resumes the run instead of starting over. A trigger that is no newer than the
    last run is ignored, since it could only roll the output back.

    Set `as_of_trigger` to False to read the current state of the sources, e.g. when they have no arrival timestamps.
    The last three options are passed to `run_all`, whose report is identified by the ID from `make_run_id`.
    """
    spark = notifications.sparkSession
    state_folder = f"{folders.root}/refresh"
    runs_table = BatchTable(spark, f"{state_folder}/runs", "received_at timestamp_ntz")

    def get_latest_trigger_time(triggers: DataFrame) -> datetime | None:
        return triggers.agg(F.max("received_at")).first()[0]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        triggered_at = get_latest_trigger_time(
            route_events(batch_df, prefix).filter(col("outcome") == "matched")
        )
        if triggered_at and triggered_at > (
            get_latest_trigger_time(runs_table.read_newest()) or datetime.min
        ):
            inputs = sources.as_of(triggered_at) if as_of_trigger else sources
            run_id = make_run_id(triggered_at)
            run_all(
                spark,
                inputs,
                folders,
                run_id,
                continue_on_failure,
                keep_counts,
                on_overflow,
            )
            runs_table.write(
                spark.range(0, 1, 1, 1).select(
                    timestamp_literal(triggered_at).alias("received_at")
                ),
                batch_id,
            )

    run_available_now(notifications, state_folder, process_batch)
    return get_latest_trigger_time(runs_table.read_newest())


def query_job_refresh_on_upload(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the final table for the uploads reported in the stored notifications, and return its customers."""
    # Use a glob pattern so that the path can be either a single file or a directory.
    notifications = read_folder_stream(
        spark, table_path(tables, "{object_notifications}"), NOTIFICATIONS_SCHEMA
    )
    folders = OutputFolders.fresh(spark)
    triggered_at = refresh_on_upload(
        notifications, Sources.from_tables(spark, tables), folders
    )
    if triggered_at is None:
        return spark.createDataFrame(
            [], "username string, email string, total int, triggered_at timestamp_ntz"
        )
    customers = read_staged(spark, folders.customers)
    return customers.select(
        "username",
        "email",
        "total",
        timestamp_literal(triggered_at).alias("triggered_at"),
    )


REFRESHED_CUSTOMERS_SQL = f"""
WITH last_trigger AS (SELECT max(received_at) AS triggered_at FROM ({EVENT_OUTCOMES_SQL}) WHERE outcome = 'matched')
SELECT username, email, total, (FROM last_trigger) AS triggered_at
FROM (SELECT {JOIN_KEY_SQL} AS username, email FROM ({RESPONSE_USERS_SQL}) WHERE fetched_at <= (FROM last_trigger))
LEFT JOIN (SELECT username, {TOTAL_SQL} AS total FROM user_transactions
           WHERE landed_at <= (FROM last_trigger) GROUP BY username) USING (username)
"""
