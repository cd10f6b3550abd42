"""Incremental updates to the profile and enriched customer tables from response and transaction streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from custweave.concurrency import run_concurrently
from custweave.functions.keys import strip_digits
from custweave.functions.numbers import to_int
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.operators.joins import join_lookup, anti_join_null_safe
from custweave.sinks.batches import BatchTable, KeyedTable
from custweave.sinks.scratch import cached, temporary_table
from custweave.sources.responses import (
    parse_responses,
    extract_rejected_responses,
    parse_response_users,
    extract_users,
)
from custweave.streaming.runner import run_available_now

TOTAL_SCHEMA = "username string, total int"
CUSTOMER_SCHEMA = "raw_username string, username string, email string, total int"


def append_profiles(responses: DataFrame, folder: str) -> DataFrame:
    """Append profiles from newly landed responses, quarantine invalid responses, and return the full profile table."""
    spark = responses.sparkSession
    parsed_stream = parse_responses(responses, ["response_id"])
    profiles = BatchTable(
        spark, f"{folder}/profiles", extract_users(parsed_stream).schema
    )
    quarantine = BatchTable(
        spark,
        f"{folder}/quarantine/responses",
        extract_rejected_responses(parsed_stream).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_responses(batch_df, ["response_id"])) as parsed:
            run_concurrently(
                spark,
                lambda: profiles.write(extract_users(parsed), batch_id),
                lambda: quarantine.write(extract_rejected_responses(parsed), batch_id),
            )

    run_available_now(responses, folder, write_batch)
    return profiles.read()


def _aggregate_customer_updates(
    responses: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the latest profile `email` and the transaction `total` per username in a single stateful aggregation."""
    version = struct("fetched_at", "response_id", "result_index", "email").alias(
        "version"
    )
    profiles = parse_response_users(
        responses, ["response_id", "fetched_at"], members=["username", "email"]
    )
    events = union_by_name(
        profiles.select(lit(True).alias("is_profile"), "username", version),
        transactions.select(lit(False).alias("is_profile"), "username", "amount"),
    )
    return (
        filter_not_null(events, "username")
        .groupBy("is_profile", "username")
        .agg(
            F.max("version")["email"].alias("email"),
            to_int(F.sum("amount")).alias("total"),
        )
    )


def update_customers(
    responses: DataFrame, transactions: DataFrame, folder: str
) -> DataFrame:
    """Upsert customers with a newer profile or an updated total, in either arrival order, and return the full table."""
    spark = responses.sparkSession
    totals = KeyedTable(spark, f"{folder}/totals", TOTAL_SCHEMA, ["username"])
    customers = KeyedTable(
        spark,
        f"{folder}/customers",
        CUSTOMER_SCHEMA,
        ["raw_username"],
        clustered_by=["username"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df) as changes:
            new_totals = totals.upsert(
                changes.filter(~col("is_profile")).select("username", "total"), batch_id
            )
            new_profiles = changes.filter("is_profile").select(
                col("username").alias("raw_username"),
                strip_digits("username").alias("username"),
                "email",
            )
            existing_customers = customers.read(
                before=batch_id, among=new_totals.select("username")
            )
            unchanged_profiles = anti_join_null_safe(
                existing_customers.drop("total"), new_profiles, ["raw_username"]
            )
            updates = union_by_name(
                join_lookup(
                    new_profiles,
                    totals.read(among=new_profiles.select("username")),
                    ["username"],
                ),
                join_lookup(unchanged_profiles, new_totals, ["username"], "inner"),
            )
            customers.upsert(updates, batch_id)

    run_available_now(
        _aggregate_customer_updates(responses, transactions),
        folder,
        upsert_batch,
        "update",
    )
    return customers.read()
