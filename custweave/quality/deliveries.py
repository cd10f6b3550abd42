"""Data delivery checks for raw files, upload notifications and late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    sha2,
    struct,
    when,
)

from custweave.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from custweave.operators.aggregates import count_rows, union_by_name
from custweave.operators.joins import join_lookup
from custweave.operators.timeline import aggregate_sessions
from custweave.sinks.scratch import materialize
from custweave.sources.notifications import (
    EVENT_OUTCOMES_SQL,
    NOTIFICATION_RECORDS_SQL,
    STORAGE_RECORDS_SQL,
    WATCHED_PREFIX,
    with_object_keys,
    route_events,
)
from custweave.sources.tables import (
    read_notifications,
    read_transaction_files,
    read_transactions,
    read_visits,
)
from custweave.sources.transaction_files import (
    FILE_RECORDS_SQL,
    TEXT_FORMATS,
    explode_body_lines,
    parse_lines,
)

# Raw transaction files land under this prefix.
SOURCE_PREFIX = "src/"


def audit_files(files: DataFrame) -> DataFrame:
    """Count valid and invalid records per text file. For duplicates, `copy_of` is the earliest identical file."""
    is_valid = col("problem").isNull()
    counts = (
        parse_lines(explode_body_lines(files))
        .select("object_key", "amount", is_valid.alias("good"))
        .groupBy("object_key")
        .agg(
            count_if("good").alias("n_good"),
            count_if(~col("good")).alias("n_bad"),
            F.sum(when(col("good"), col("amount"))).alias("amount_sum"),
        )
    )
    # Compare SHA-256 digests to avoid shuffling the file bodies.
    text_files = files.filter(col("file_format").isin(*TEXT_FORMATS))
    digests = materialize(
        text_files.select("object_key", "landed_at", sha2("body", 256).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("landed_at", "object_key"))["object_key"].alias("first")
    )
    is_duplicate = col("n_good").isNotNull() & (col("first") != col("object_key"))
    return (
        join_lookup(digests, originals, ["digest"])
        .join(counts, "object_key", "left")
        .select(
            "object_key",
            "n_good",
            "n_bad",
            "amount_sum",
            when(is_duplicate, col("first")).alias("copy_of"),
        )
        .fillna(0, ["n_good", "n_bad"])
    )


def find_missed_triggers(
    notifications: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Find uploads under the watched prefix that trigger no run because only a notification's first record is checked."""

    def is_watched(key: Column) -> Column:
        return coalesce(key.startswith(prefix), lit(False))

    return (
        with_object_keys(notifications)
        .filter(~is_watched(get("object_keys", 0)))
        .withColumn("object_key", explode(F.filter("object_keys", is_watched)))
        .groupBy("notification_id", "object_key")
        .agg(F.min("received_at").alias("first_received_at"))
    )


def find_trigger_bursts(
    notifications: DataFrame,
    run_seconds: int = SECONDS_PER_HOUR,
    prefix: str = WATCHED_PREFIX,
) -> DataFrame:
    """Find bursts of triggers whose runs would overlap, each arriving within `run_seconds` of the previous one.

    Redeliveries of a single notification count as one upload, not as a burst.
    """
    triggers = route_events(notifications, prefix).filter(col("outcome") == "matched")
    bursts = aggregate_sessions(
        materialize(triggers.select("outcome", "received_at", "notification_id")),
        "outcome",
        "received_at",
        run_seconds,
        F.max("received_at").alias("ended_at"),
        count_rows().alias("n_triggers"),
        count_distinct("notification_id").alias("n_notifications"),
    )
    return bursts.filter(col("n_notifications") > 1).drop("outcome")


def reconcile_file_notifications(
    files: DataFrame, notifications: DataFrame, prefix: str = SOURCE_PREFIX
) -> DataFrame:
    """Match landed files to notifications and set each object key's `finding` to `ok`, `unannounced` or `no_file`."""
    notification_stats = (
        with_object_keys(notifications)
        .withColumn("object_key", explode(array_compact("object_keys")))
        .groupBy("object_key")
        .agg(
            count_distinct("notification_id").alias("n"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    has_landed = col("landed_at").isNotNull()
    finding = (
        when(~has_landed, "no_file")
        .when(col("n").isNull(), "unannounced")
        .otherwise("ok")
    )
    return (
        files.select("object_key", "landed_at")
        .join(notification_stats, "object_key", "full")
        .filter(has_landed | col("object_key").startswith(prefix))
        .withColumns({"finding": finding, "n_notifications": coalesce("n", lit(0))})
        .select(
            "object_key", "finding", "n_notifications", "first_received_at", "landed_at"
        )
    )


def summarize_arrival_delays(
    df: DataFrame, source_name: str, event_time_col: str, arrival_time_col: str
) -> DataFrame:
    """Per event day, count rows that arrived over a day late or before their event time, and report the maximum delay."""
    delays = df.select(
        lit(source_name).alias("source_name"),
        col(event_time_col).cast("date").alias("event_day"),
        seconds_between(col(event_time_col), col(arrival_time_col)).alias("delay"),
    )
    return delays.groupBy("source_name", "event_day").agg(
        count_rows().alias("n_rows"),
        count_if(col("delay") > SECONDS_PER_DAY).alias("n_late"),
        count_if(col("delay") < 0).alias("n_early"),
        F.max("delay").alias("max_delay_seconds"),
    )


def query_transaction_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid and invalid records in each raw file and detect duplicate deliveries."""
    return audit_files(read_transaction_files(spark, tables))


def query_missed_triggers(spark: SparkSession, tables: str) -> DataFrame:
    """Find uploads that should have triggered a run but did not."""
    return find_missed_triggers(read_notifications(spark, tables))


def query_trigger_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which one run per upload would have caused concurrent writes to the same folders."""
    return find_trigger_bursts(read_notifications(spark, tables))


def query_file_notification_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find files without a notification and notifications without a file."""
    return reconcile_file_notifications(
        read_transaction_files(spark, tables), read_notifications(spark, tables)
    )


def query_arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Report arrival delays for visits and transactions, which show how long daily metrics keep changing."""
    return union_by_name(
        summarize_arrival_delays(
            read_visits(spark, tables), "site_visits", "visited_at", "loaded_at"
        ),
        summarize_arrival_delays(
            read_transactions(spark, tables), "user_transactions", "txn_at", "landed_at"
        ),
    )


FILE_AUDIT_SQL = f"""
SELECT object_key, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad,
       (sum(amount) FILTER (good))::DECIMAL(28, 2) AS amount_sum,
       CASE WHEN count(good) > 0 THEN nullif(original, object_key) END AS copy_of
FROM (SELECT object_key, first_value(object_key) OVER (PARTITION BY body ORDER BY landed_at, object_key) AS original
      FROM transaction_files WHERE file_format IN ('csv', 'json'))
LEFT JOIN ({FILE_RECORDS_SQL}) USING (object_key)
GROUP BY object_key, original
"""

MISSED_TRIGGERS_SQL = f"""
SELECT notification_id, object_key, min(received_at) AS first_received_at
FROM (SELECT notification_id, received_at, json_extract_string(unnest(records), '$.s3.object.key') AS object_key
      FROM ({NOTIFICATION_RECORDS_SQL})
      WHERE NOT starts_with(coalesce(json_extract_string(records[1], '$.s3.object.key'), ''), '{WATCHED_PREFIX}'))
WHERE starts_with(object_key, '{WATCHED_PREFIX}')
GROUP BY ALL
"""

TRIGGER_BURSTS_SQL = f"""
SELECT min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_triggers,
       count(DISTINCT notification_id) AS n_notifications
FROM (SELECT *, count(*) FILTER (received_at > previous + INTERVAL 1 HOUR) OVER (ORDER BY received_at) AS burst
      FROM (SELECT *, lag(received_at) OVER (ORDER BY received_at) AS previous
            FROM ({EVENT_OUTCOMES_SQL}) WHERE outcome = 'matched'))
GROUP BY burst HAVING n_notifications > 1
"""

ANNOUNCEMENT_FINDINGS_SQL = f"""
SELECT object_key,
       CASE WHEN landed_at IS NULL THEN 'no_file' WHEN count(notification_id) = 0 THEN 'unannounced'
            ELSE 'ok' END AS finding,
       count(DISTINCT notification_id) AS n_notifications, min(received_at) AS first_received_at, landed_at
FROM transaction_files FULL JOIN (SELECT *, key AS object_key FROM ({STORAGE_RECORDS_SQL})) USING (object_key)
WHERE landed_at IS NOT NULL OR starts_with(object_key, '{SOURCE_PREFIX}')
GROUP BY object_key, landed_at
"""

ARRIVAL_DELAYS_SQL = """
SELECT source_name, event::DATE AS event_day, count(*) AS n_rows, count(*) FILTER (delay > 86400) AS n_late,
       count(*) FILTER (delay < 0) AS n_early, max(delay) AS max_delay_seconds
FROM (SELECT 'site_visits' AS source_name, visited_at AS event, date_sub('second', visited_at, loaded_at) AS delay
      FROM site_visits
      UNION ALL SELECT 'user_transactions', txn_at, date_sub('second', txn_at, landed_at) FROM user_transactions)
GROUP BY ALL
"""
