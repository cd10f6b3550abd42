"""Extracts for downstream consumers: a change feed, tables with personal data masked, and a join-consistent sample."""

from collections.abc import Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    sha2,
    substring_index,
    when,
    xxhash64,
)

from custweave.concurrency import run_concurrently
from custweave.functions.keys import normalize_text, strip_digits
from custweave.functions.numbers import to_int
from custweave.functions.times import timestamp_literal
from custweave.operators.aggregates import count_keys_per_table
from custweave.operators.columns import replace_column
from custweave.plans.amount_totals import amount_totals
from custweave.plans.enrichment import (
    ENRICHED_PROFILES_SQL,
    STRIPPED_PROFILES_SQL,
    enrich_profiles,
)
from custweave.sinks.parquet import replace_parquet
from custweave.sinks.scratch import allocate_scratch_path
from custweave.sources.tables import read_profiles, read_transactions, read_visits

CREDENTIAL_COLUMNS = ("password", "salt", "md5", "sha1", "sha256")
_SAMPLE_BUCKETS = 1_000_000


def get_enrichment_changes(
    profiles: DataFrame, transactions: DataFrame, since: date
) -> DataFrame:
    """Return the profiles whose total has changed since the given date. Both totals are computed in a single scan."""
    old_total = col("old_total")
    new_total = col("new_total")
    totals = transactions.groupBy("username").agg(
        to_int(
            F.sum(when(col("landed_at") < timestamp_literal(since), col("amount")))
        ).alias("old_total"),
        to_int(F.sum("amount")).alias("new_total"),
    )
    change_kind = (
        when(old_total.isNull(), "gained")
        .when(new_total.isNull(), "lost")
        .otherwise("changed")
    )
    changed_totals = totals.filter(~old_total.eqNullSafe(new_total)).withColumn(
        "change_kind", change_kind
    )
    changed_profiles = enrich_profiles(
        profiles.select("profile_id", "username"), changed_totals
    ).dropna(subset="change_kind")
    return changed_profiles.select(
        "profile_id", "username", "old_total", "new_total", "change_kind"
    )


def drop_credentials(profiles: DataFrame) -> DataFrame:
    """Drop the password, salt and hash columns, if present."""
    return profiles.drop(*CREDENTIAL_COLUMNS)


def _hidden(spark: SparkSession, secret: str) -> Column:
    """Wrap a secret in a scalar subquery. A literal would be exposed in query plans and event logs."""
    return spark.createDataFrame(pa.table({"secret": [secret]})).scalar()


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize usernames in the enriched table with a keyed hash, and drop credentials and contact details."""
    if not secret:
        raise ValueError(
            "pseudonyms need a secret; without one they can be reversed by guessing names"
        )
    hash_input = concat(_hidden(customers.sparkSession, secret), lit(":"), "username")
    email_domain = when(
        col("email").contains("@"), normalize_text(substring_index("email", "@", -1))
    )
    return customers.select(
        sha2(hash_input, 256).alias("pseudonym"),
        "nationality",
        "state",
        "gender",
        email_domain.alias("email_domain"),
        "total",
    )


def sample_by_customer(
    df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a fraction of the customers. Sampling hashes the customer key, so it is consistent across tables."""
    bucket = pmod(xxhash64(strip_digits("username"), lit(seed)), lit(_SAMPLE_BUCKETS))
    return df.filter(
        col("username").isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
    )


def publish_sample(
    sources: Mapping[str, DataFrame], folder: str, fraction: float = 0.1
) -> DataFrame:
    """Write each table's sample to `<name>.parquet`, and return the row count per sampled key in each table."""
    spark = next(iter(sources.values())).sparkSession
    write_tasks = [
        partial(
            replace_parquet,
            sample_by_customer(df, fraction),
            f"{folder}/{name}.parquet",
        )
        for name, df in sources.items()
    ]
    sample_key_dfs = [
        sample.select(strip_digits("username").alias("sample_key"))
        for sample in run_concurrently(spark, *write_tasks)
    ]
    return count_keys_per_table(dict(zip(sources, sample_key_dfs)), "sample_key")


def query_enrichment_changes(
    spark: SparkSession, tables: str, since: date = date(2024, 6, 1)
) -> DataFrame:
    """Publish only the customers whose total changed since the previous version of the final table."""
    changes = get_enrichment_changes(
        read_profiles(spark, tables), read_transactions(spark, tables), since
    )
    return replace_parquet(changes, allocate_scratch_path(spark, "output"))


def query_masked_customer_export(
    spark: SparkSession, tables: str, secret: str = "test-only"
) -> DataFrame:
    """Publish a pseudonymized copy of the enriched table for analysts.

    The default secret is for testing only. The `masked-export` command reads a real one from the environment.
    """
    customers = enrich_profiles(
        read_profiles(spark, tables), amount_totals(read_transactions(spark, tables))
    )
    return replace_parquet(
        mask_customers(customers, secret), allocate_scratch_path(spark, "output")
    )


def query_sample_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Sample 10% of the customers, with all their rows from all three sources, for test runs."""
    sources = {
        "stored_profiles": read_profiles(spark, tables),
        "site_visits": read_visits(spark, tables),
        "user_transactions": read_transactions(spark, tables),
    }
    counts = publish_sample(sources, allocate_scratch_path(spark, "output"))
    return counts.toDF("sample_key", "n_profiles", "n_visits", "n_transactions")


def query_drop_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored profiles without their credential columns."""
    return drop_credentials(read_profiles(spark, tables))


def query_replace_column(spark: SparkSession, tables: str) -> DataFrame:
    """Return a contact list with all but the last four characters of each phone number masked."""
    contacts = read_profiles(spark, tables).select(
        "profile_id", "phone", "first", "last"
    )
    return replace_column(
        contacts, "phone", "lpad(right(phone, 4), length(phone), '*')"
    )


ENRICHMENT_CHANGES_SQL = f"""
SELECT profile_id, username, old_total, new_total,
       CASE WHEN old_total IS NULL THEN 'gained' WHEN new_total IS NULL THEN 'lost' ELSE 'changed' END AS change_kind
FROM ({STRIPPED_PROFILES_SQL})
JOIN (SELECT username, try_cast(trunc(sum(amount) FILTER (landed_at < '2024-06-01')) AS INT) AS old_total,
             try_cast(trunc(sum(amount)) AS INT) AS new_total
      FROM user_transactions GROUP BY username) USING (username)
WHERE old_total IS DISTINCT FROM new_total
"""

MASKED_CUSTOMERS_SQL = f"""
SELECT sha256('test-only:' || username) AS pseudonym, nationality, state, gender,
       CASE WHEN contains(email, '@') THEN lower(trim(string_split(email, '@')[-1], ' ')) END AS email_domain, total
FROM ({ENRICHED_PROFILES_SQL})
"""

PROFILES_WITHOUT_CREDENTIALS_SQL = (
    "SELECT * EXCLUDE (password, salt, md5, sha1, sha256) FROM stored_profiles"
)

CONTACT_LIST_SQL = """
SELECT profile_id, lpad(right(phone, 4), length(phone)::INT, '*') AS phone, first, last FROM stored_profiles
"""
