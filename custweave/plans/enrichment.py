"""Enrichment job: join the site counts and totals to the profiles. Also includes variants of that join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from custweave.concurrency import run_concurrently
from custweave.functions.keys import clean_key, strip_digits
from custweave.functions.numbers import to_int
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import replace_column
from custweave.operators.joins import join_lookup, join_lookups, left_join_many_to_many
from custweave.plans.amount_totals import (
    AMOUNT_TOTALS_SQL,
    TOTAL_SQL,
    sum_amounts,
    amount_totals,
)
from custweave.plans.layout import OutputFolders
from custweave.plans.site_counts import (
    SITE_COUNTS_SQL,
    publish_site_counts,
    site_counts,
)
from custweave.sinks.parquet import replace_parquet
from custweave.sources.tables import (
    read_parquet,
    read_profiles,
    read_staged,
    read_transactions,
    read_visits,
    table_path,
)


def _strip_username_digits(profiles: DataFrame) -> DataFrame:
    return replace_column(profiles, "username", strip_digits("username"))


def enrich_profiles(
    profiles: DataFrame, *lookups: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Strip digits from the profiles' usernames and left join the lookup tables on `username`.

    Every profile is kept, with nulls where a lookup has no match. Digits are stripped only on the profile side, and
    profiles that then share a username each get its full aggregates. If the profiles are expensive to compute, pass a
    sample of their usernames as `like` for hot key detection.
    """
    like = None if like is None else _strip_username_digits(like)
    return join_lookups(
        _strip_username_digits(profiles), lookups, ["username"], like=like
    )


def enrich_customers(
    profiles: DataFrame,
    counts: DataFrame,
    totals: DataFrame,
    keep_counts: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build the customer table: `username`, the other profile columns, `cnt` if `keep_counts` is set, and `total`.

    The counts are unique per username and cannot change the row count, so their join is skipped unless they are kept.
    """
    return enrich_profiles(
        profiles, *([counts] if keep_counts else []), totals, like=like
    )


def publish_customers(
    spark: SparkSession,
    folders: OutputFolders,
    profiles_path: str | None = None,
    keep_counts: bool = False,
) -> DataFrame:
    """Join the three staged tables, overwrite the final folder and return its contents.

    Nothing is written if a staged folder is missing or incomplete. If given, `profiles_path` is read instead of the
    output of the customer profiles job.
    """
    counts = read_staged(spark, folders.site_counts, ["username", "cnt"])
    totals = read_staged(spark, folders.amount_totals, ["username", "total"])
    profiles = (
        read_parquet(spark, profiles_path)
        if profiles_path
        else read_staged(spark, folders.profiles)
    )
    return replace_parquet(
        enrich_customers(profiles, counts, totals, keep_counts), folders.customers
    )


def enrich_on_normalized_keys(
    profiles: DataFrame, visits: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return `cnt` and `total` per profile, ignoring digits, surrounding spaces and case in all three tables' usernames.

    Activity is pre-aggregated by raw username, so normalization runs per username instead of per row.
    """
    join_key = clean_key("username").alias("clean_key")
    metrics = (
        union_by_name(site_counts(visits), sum_amounts(transactions))
        .groupBy(join_key)
        .agg(F.sum("cnt").alias("cnt"), to_int(F.sum("exact_sum")).alias("total"))
    )
    enriched = join_lookup(
        profiles.select("profile_id", join_key), metrics, ["clean_key"]
    )
    return enriched.select("profile_id", "clean_key", "cnt", "total")


def join_transactions_to_profiles(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Left join each transaction to every profile with its username after digit stripping. Empty names never match."""
    keyed_profiles = profiles.select(
        strip_digits("username").alias("username"), "profile_id", "nationality", "state"
    )
    joinable_profiles = keyed_profiles.filter(col("username") != "")
    return left_join_many_to_many(
        transactions.select("username", "txn_id", "amount"),
        joinable_profiles,
        ["username"],
    )


def query_job_customer_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the site counts and totals, then run the enrichment job on them and the stored profiles."""
    folders = OutputFolders.fresh(spark)
    run_concurrently(
        spark,
        lambda: publish_site_counts(read_visits(spark, tables), folders),
        lambda: replace_parquet(
            amount_totals(read_transactions(spark, tables)), folders.amount_totals
        ),
    )
    return publish_customers(
        spark, folders, profiles_path=table_path(tables, "stored_profiles")
    )


def query_join_left_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Join each stored profile to its total and to the site count, which the enrichment job drops by default."""
    profiles = read_profiles(spark, tables).select("profile_id", "username")
    counts = site_counts(read_visits(spark, tables))
    totals = amount_totals(read_transactions(spark, tables))
    return enrich_customers(profiles, counts, totals, keep_counts=True).select(
        "profile_id", "username", "cnt", "total"
    )


def query_join_left_using(spark: SparkSession, tables: str) -> DataFrame:
    """Left join each transaction to the profiles that match its username."""
    return join_transactions_to_profiles(
        read_transactions(spark, tables), read_profiles(spark, tables)
    )


def query_enrich_on_clean_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich the stored profiles on normalized usernames, which recovers activity recorded under mistyped ones."""
    profiles = read_profiles(spark, tables)
    visits = read_visits(spark, tables)
    return enrich_on_normalized_keys(profiles, visits, read_transactions(spark, tables))


def query_strip_digits(spark: SparkSession, tables: str) -> DataFrame:
    """Show the join key derived from each stored profile's username."""
    return read_profiles(spark, tables).select(
        "profile_id", "username", strip_digits("username").alias("join_key")
    )


JOIN_KEY_SQL = "regexp_replace(username, '[0-9]', '', 'g')"

CLEAN_KEY_SQL = f"nullif(lower(trim({JOIN_KEY_SQL}, ' ')), '')"

PROFILE_KEYS_SQL = (
    f"SELECT profile_id, username, {JOIN_KEY_SQL} AS join_key FROM stored_profiles"
)

STRIPPED_PROFILES_SQL = (
    f"SELECT {JOIN_KEY_SQL} AS username, * EXCLUDE (username) FROM stored_profiles"
)

ENRICHED_PROFILES_SQL = f"SELECT * FROM ({STRIPPED_PROFILES_SQL}) LEFT JOIN ({AMOUNT_TOTALS_SQL}) USING (username)"

PROFILE_COUNTS_AND_TOTALS_SQL = f"""
SELECT profile_id, username, cnt, total FROM ({ENRICHED_PROFILES_SQL}) LEFT JOIN ({SITE_COUNTS_SQL}) USING (username)
"""

TRANSACTIONS_WITH_PROFILES_SQL = f"""
SELECT username, txn_id, amount, profile_id, nationality, state
FROM user_transactions LEFT JOIN (SELECT * FROM ({STRIPPED_PROFILES_SQL}) WHERE username <> '') USING (username)
"""

CLEAN_KEY_ENRICHMENT_SQL = f"""
SELECT profile_id, clean_key, cnt, total
FROM (SELECT profile_id, {CLEAN_KEY_SQL} AS clean_key FROM stored_profiles)
LEFT JOIN (SELECT {CLEAN_KEY_SQL} AS clean_key, count(site) AS cnt FROM site_visits GROUP BY 1) USING (clean_key)
LEFT JOIN (SELECT {CLEAN_KEY_SQL} AS clean_key, {TOTAL_SQL} AS total FROM user_transactions GROUP BY 1)
USING (clean_key)
"""
