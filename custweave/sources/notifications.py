"""Storage event notifications: JSON payloads whose `Records` describe newly created objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, get, lit, when

from custweave.operators.nested import explode_array, flatten, parse_json
from custweave.operators.sizing import repartition_small_scan
from custweave.sources.tables import read_notifications

# Uploads under this prefix trigger a run.
WATCHED_PREFIX = "dir/"

PAYLOAD_SCHEMA = """
    Records array<struct<
        eventTime: string,
        eventName: string,
        s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, eTag: string>>
    >>
"""


def _with_records(notifications: DataFrame) -> DataFrame:
    parsed = parse_json(
        repartition_small_scan(notifications, "notification_id"),
        "payload",
        PAYLOAD_SCHEMA,
    )
    return parsed.withColumn("records", col("parsed.Records")).drop("parsed")


def route_events(notifications: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """Add `object_key`, `outcome` and `status_code`, classifying each notification by its first record only.

    - `matched` (200): the key starts with the prefix and should trigger a run.
    - `ignored` (200): any other key. Matching is case-sensitive, and keys are neither trimmed nor decoded.
    - `malformed` (null status code): the first record has no key.
    - `rejected` (400): the payload is not a storage event.
    """
    outcome = (
        when(coalesce(array_size("records"), lit(0)) == 0, "rejected")
        .when(col("object_key").isNull(), "malformed")
        .when(col("object_key").startswith(prefix), "matched")
        .otherwise("ignored")
    )
    status_code = when(col("outcome") == "rejected", 400).when(
        col("outcome") != "malformed", 200
    )
    events = _with_records(notifications).withColumn(
        "object_key", get("records", 0)["s3"]["object"]["key"]
    )
    return (
        events.withColumn("outcome", outcome)
        .withColumn("status_code", status_code)
        .drop("records")
    )


def explode_storage_records(notifications: DataFrame) -> DataFrame:
    """Return one flattened row per notification record, with its array position in `record_index`."""
    record_arrays = _with_records(notifications).select(
        "notification_id", "received_at", "records"
    )
    return flatten(explode_array(record_arrays, "records", index="record_index"))


def with_object_keys(notifications: DataFrame) -> DataFrame:
    """Return each notification with an `object_keys` array that holds one nullable key per record."""
    object_keys = col("records.s3.object.key").alias("object_keys")
    return _with_records(notifications).select(
        "notification_id", "received_at", object_keys
    )


def query_route_object_events(spark: SparkSession, tables: str) -> DataFrame:
    """Determine whether each storage notification triggers a run, is ignored or is rejected."""
    routed = route_events(read_notifications(spark, tables))
    return routed.select("notification_id", "object_key", "outcome", "status_code")


def query_flatten_structs(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the nested records of all storage notifications into a log of object events."""
    return explode_storage_records(read_notifications(spark, tables))


NOTIFICATION_RECORDS_SQL = """
SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]') AS records
FROM object_notifications
"""

EVENT_OUTCOMES_SQL = f"""
SELECT notification_id, received_at, json_extract_string(records[1], '$.s3.object.key') AS object_key,
       CASE WHEN coalesce(len(records), 0) = 0 THEN 'rejected' WHEN object_key IS NULL THEN 'malformed'
            WHEN starts_with(object_key, '{WATCHED_PREFIX}') THEN 'matched' ELSE 'ignored' END AS outcome
FROM ({NOTIFICATION_RECORDS_SQL})
"""

ROUTED_EVENTS_SQL = f"""
SELECT notification_id, object_key, outcome,
       CASE outcome WHEN 'rejected' THEN 400 WHEN 'malformed' THEN NULL ELSE 200 END AS status_code
FROM ({EVENT_OUTCOMES_SQL})
"""

STORAGE_RECORDS_SQL = f"""
SELECT notification_id, received_at, record_index, r->>'eventTime' AS eventTime, r->>'eventName' AS eventName,
       r->>'$.s3.bucket.name' AS name, r->>'$.s3.object.key' AS key,
       try_cast(r->>'$.s3.object.size' AS BIGINT) AS size, r->>'$.s3.object.eTag' AS eTag
FROM (SELECT notification_id, received_at, unnest(range(len(records)))::INT AS record_index, unnest(records) AS r
      FROM ({NOTIFICATION_RECORDS_SQL}))
"""
