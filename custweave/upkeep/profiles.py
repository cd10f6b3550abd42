"""Profile upserts and address history across fetches, which an overwrite would lose. Usernames keep their digits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from custweave.operators.aggregates import latest_by, union_by_name
from custweave.operators.columns import filter_not_null
from custweave.operators.timeline import with_next, with_previous
from custweave.sinks.folders import is_complete
from custweave.sinks.parquet import replace_parquet, set_aside
from custweave.sinks.scratch import materialize, allocate_scratch_path, temporary_table
from custweave.sources.responses import RESPONSE_USERS_SQL, parse_response_users
from custweave.sources.tables import read_profiles, read_responses

# Sorts oldest to newest. A stored row has no response_id, so on a timestamp tie it sorts before every response.
VERSION_ORDER = ("fetched_at", "response_id", "profile_id", "result_index")
ADDRESS_COLUMNS = ("street", "city", "state", "zip")


def _extract_profile_versions(
    responses: DataFrame, fields: list[str] | None = None
) -> DataFrame:
    return parse_response_users(responses, ["response_id", "fetched_at"], fields).drop(
        "seed", "version"
    )


def _add_to_quarantine(versions: DataFrame, path: str) -> None:
    """Add profile versions to the quarantine, keeping earlier entries because the merged table no longer has them.

    Versions carry ids, so deduplication only removes replayed rows.
    """
    spark = versions.sparkSession
    if is_complete(spark, path):
        versions = union_by_name(spark.read.parquet(path), versions).distinct()
    set_aside(versions, path, "profile versions have no username")


def upsert_profiles(
    stored_df: DataFrame, responses: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite `output_path` with the latest profile version for each username and return the result.

    `merge_action` is relative to the original stored table: `inserted`, `updated` or `kept`. Each row retains its
    version ids, so the result can be the `stored_df` of a later upsert, even into the same path, and merging the same
    responses again is idempotent. Versions without a username are quarantined.
    """
    was_stored = (
        col("merge_action") != "inserted"
        if "merge_action" in stored_df.columns
        else lit(True)
    )
    merge_action = (
        when(col("in_store").isNull(), "inserted")
        .when(col("response_id").isNull(), "kept")
        .otherwise("updated")
    )
    with temporary_table(_extract_profile_versions(responses)) as fetched_df:
        versions = union_by_name(
            stored_df.withColumn("was_stored", when(was_stored, True)).drop(
                "merge_action"
            ),
            fetched_df,
        )
        has_username = col("username").isNotNull()
        latest_df = latest_by(
            versions.filter(has_username),
            ["username"],
            VERSION_ORDER,
            in_store=F.max("was_stored"),
        )
        merged_df = latest_df.withColumn("merge_action", merge_action).drop(
            "was_stored", "in_store"
        )
        # Write the quarantine first: it reads `stored_df`, which may be backed by the path about to be overwritten.
        _add_to_quarantine(
            versions.filter(~has_username).drop("was_stored"), quarantine_path
        )
        return replace_parquet(merged_df, output_path)


def build_address_history(stored_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Build each username's SCD Type 2 address history. A row is valid from its first fetch until the next change."""
    versions = filter_not_null(
        union_by_name(
            stored_df, _extract_profile_versions(responses, ["username", "location"])
        ),
        "username",
    )
    versions = versions.select(
        "username", *VERSION_ORDER, struct(*ADDRESS_COLUMNS).alias("address")
    )
    deduped_df = latest_by(versions, ["username", "fetched_at"], VERSION_ORDER)
    addresses = materialize(
        deduped_df.select("username", col("fetched_at").alias("valid_from"), "address")
    )

    lagged_df = with_previous(
        addresses, "username", ["valid_from"], "address", "previous"
    )
    changes = materialize(
        lagged_df.filter(~col("address").eqNullSafe(col("previous"))).drop("previous")
    )
    periods = with_next(changes, "username", ["valid_from"], "valid_from", "valid_to")
    return periods.select("username", "valid_from", "valid_to", "address.*")


def query_upsert_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert newly fetched profiles into the stored profiles and return each username's contact details."""
    stored_df = read_profiles(spark, tables)
    responses = read_responses(spark, tables)
    output_path = allocate_scratch_path(spark, "output")
    merged_df = upsert_profiles(
        stored_df,
        responses,
        f"{output_path}/profiles",
        f"{output_path}/quarantine/profiles",
    )
    return merged_df.select(
        "username", "email", "cell", *ADDRESS_COLUMNS, "fetched_at", "merge_action"
    )


def query_profile_address_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write each username's addresses with their validity periods."""
    history = build_address_history(
        read_profiles(spark, tables), read_responses(spark, tables)
    )
    return replace_parquet(history, allocate_scratch_path(spark, "output"))


PROFILE_VERSIONS_SQL = f"""
SELECT * FROM (
    SELECT username, email, cell, street, city, state, zip, fetched_at, false AS fetched, profile_id AS id, 0 AS place
    FROM stored_profiles
    UNION ALL
    SELECT username, email, cell, street, city, state, zip, fetched_at, true, response_id, result_index
    FROM ({RESPONSE_USERS_SQL})
) WHERE username IS NOT NULL
"""

UPSERTED_PROFILES_SQL = f"""
SELECT username, email, cell, street, city, state, zip, fetched_at,
       CASE WHEN bool_and(fetched) OVER (PARTITION BY username) THEN 'inserted'
            WHEN fetched THEN 'updated' ELSE 'kept' END AS merge_action
FROM ({PROFILE_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, fetched DESC, id DESC, place DESC) = 1
"""

ADDRESS_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT *, [street, city, state, zip] AS address FROM ({PROFILE_VERSIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY username, fetched_at ORDER BY fetched DESC, id DESC, place DESC) = 1
), moves AS (
    SELECT * FROM sightings
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY username ORDER BY fetched_at)
)
SELECT username, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY username ORDER BY fetched_at) AS valid_to, street, city, state, zip
FROM moves
"""
