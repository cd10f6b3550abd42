"""Reconcile the final table's totals with the source transaction amounts.

The master job's join key is the profile username with digits stripped. Amounts for usernames that match no profile are
dropped, and amounts for usernames that match several profiles are counted once per match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from custweave.functions.keys import normalize_text, strip_digits
from custweave.functions.numbers import overflows_int, sum_or_zero, to_int
from custweave.operators.aggregates import count_keys_per_table, count_rows
from custweave.operators.joins import join_lookup
from custweave.operators.near_matches import join_one_edit_apart
from custweave.plans.amount_totals import (
    AMOUNT_SUMS_SQL,
    AMOUNT_TOTALS_SQL,
    sum_amounts,
    amount_totals,
)
from custweave.plans.enrichment import JOIN_KEY_SQL, PROFILE_KEYS_SQL
from custweave.sinks.scratch import materialize
from custweave.sources.tables import read_profiles, read_transactions, read_visits


def _count_profiles_per_key(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(strip_digits("username").alias("username")).agg(
        count_rows().alias("n_profiles")
    )


def _find_spenders_without_profile(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    spenders = transactions.groupBy("username").agg(
        count_rows().alias("n_transactions"), F.sum("amount").alias("amount_sum")
    )
    return spenders.join(_count_profiles_per_key(profiles), "username", "left_anti")


def amount_reconciliation(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row of sums in which source - unmatched - overflow - cut + repeated = final, to the cent."""
    exact_sum = col("exact_sum")
    n_profiles = col("n_profiles")
    published_total = when(n_profiles.isNotNull(), to_int(exact_sum)).cast(
        "decimal(10,0)"
    )
    components = {
        "source_sum": exact_sum,
        "unmatched_sum": when(n_profiles.isNull(), exact_sum),
        "overflow_sum": when(
            n_profiles.isNotNull() & overflows_int(exact_sum), exact_sum
        ),
        "cut_sum": exact_sum - published_total,
        "repeated_sum": published_total * (n_profiles - 1),
        "final_sum": published_total * n_profiles,
    }
    sums = sum_amounts(transactions).join(
        _count_profiles_per_key(profiles), "username", "left"
    )
    return sums.agg(
        *(sum_or_zero(component).alias(name) for name, component in components.items())
    )


def find_username_collisions(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find join keys shared by multiple profiles and the amount by which the final table overcounts each."""
    collisions = (
        profiles.filter(col("username").isNotNull())
        .groupBy(strip_digits("username").alias("join_key"))
        .agg(
            count_rows().alias("n_profiles"),
            count_distinct("username").alias("n_usernames"),
        )
        .filter(col("n_profiles") >= 2)
    )
    totals = amount_totals(transactions).withColumnRenamed("username", "join_key")
    return collisions.join(totals, "join_key", "left").withColumn(
        "overcount", col("total") * (col("n_profiles") - 1)
    )


def compute_source_coverage(
    profiles: DataFrame, visits: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count the usernames, and their rows, that occur in each combination of the three sources."""
    sources = {
        "profiles": profiles.select(strip_digits("username").alias("username")),
        "visits": visits,
        "transactions": transactions,
    }
    key_counts = count_keys_per_table(sources, "username").filter(
        col("username").isNotNull()
    )
    return key_counts.groupBy(
        *((col(source) > 0).alias(f"in_{source}") for source in sources)
    ).agg(
        count_rows().alias("n_names"),
        *(F.sum(source).alias(f"n_{source}") for source in sources),
    )


def find_unmatched_spenders(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find transaction usernames with no matching profile, each with the minimal normalization that would match one."""
    join_keys = _count_profiles_per_key(profiles).select(
        col("username").alias("stripped"), lit(True).alias("by_digits")
    )
    normalized_keys = join_keys.select(
        normalize_text("stripped").alias("folded"), lit(True).alias("by_folding")
    ).distinct()
    unmatched_df = materialize(_find_spenders_without_profile(transactions, profiles))
    normalized_df = unmatched_df.withColumn(
        "stripped", strip_digits("username")
    ).withColumn("folded", normalize_text("stripped"))
    reason = (
        when(col("username").isNull() | (col("username") == ""), "no_name")
        .when(col("by_digits"), "digits")
        .when(col("by_folding"), "case_or_space")
        .otherwise("unknown")
    )
    joined_df = join_lookup(
        join_lookup(normalized_df, join_keys, ["stripped"]), normalized_keys, ["folded"]
    )
    return joined_df.select(*unmatched_df.columns, reason.alias("reason"))


def find_username_near_matches(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Pair each unmatched transaction username with every join key at edit distance 1."""
    has_username = col("username") != ""
    unmatched_df = (
        _find_spenders_without_profile(transactions, profiles)
        .filter(has_username)
        .drop("amount_sum")
    )
    join_keys = (
        _count_profiles_per_key(profiles)
        .filter(has_username)
        .withColumnRenamed("username", "join_key")
    )
    pairs = join_one_edit_apart(unmatched_df, "username", join_keys, "join_key")
    return pairs.select("username", "join_key", "n_transactions", "n_profiles")


def query_amount_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the final table's totals with the source amounts, to the cent."""
    return amount_reconciliation(
        read_transactions(spark, tables), read_profiles(spark, tables)
    )


def query_username_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find profile usernames that collide once their digits are stripped."""
    return find_username_collisions(
        read_profiles(spark, tables), read_transactions(spark, tables)
    )


def query_source_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure join key coverage across the three sources."""
    return compute_source_coverage(
        read_profiles(spark, tables),
        read_visits(spark, tables),
        read_transactions(spark, tables),
    )


def query_unmatched_spenders(spark: SparkSession, tables: str) -> DataFrame:
    """List the unmatched usernames whose amounts are missing from the final table, with the reason."""
    return find_unmatched_spenders(
        read_transactions(spark, tables), read_profiles(spark, tables)
    )


def query_username_near_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest profiles for mistyped transaction usernames."""
    return find_username_near_matches(
        read_transactions(spark, tables), read_profiles(spark, tables)
    )


KEY_COUNTS_SQL = f"SELECT join_key, count(*) AS n_profiles FROM ({PROFILE_KEYS_SQL}) GROUP BY join_key"

AMOUNT_RECONCILIATION_SQL = f"""
WITH names AS (
    SELECT exact_sum AS s, trunc(s) AS w, coalesce(n_profiles, 0) AS k, w BETWEEN -2147483648 AND 2147483647 AS fits
    FROM ({AMOUNT_SUMS_SQL}) LEFT JOIN ({KEY_COUNTS_SQL}) ON username = join_key
)
SELECT coalesce(sum(s), 0)::DECIMAL(28, 2) AS source_sum,
       coalesce(sum(s) FILTER (k = 0), 0)::DECIMAL(28, 2) AS unmatched_sum,
       coalesce(sum(s) FILTER (k > 0 AND NOT fits), 0)::DECIMAL(28, 2) AS overflow_sum,
       coalesce(sum(s - w) FILTER (k > 0 AND fits), 0)::DECIMAL(28, 2) AS cut_sum,
       coalesce(sum(w * (k - 1)) FILTER (k > 0 AND fits), 0)::DECIMAL(28, 2) AS repeated_sum,
       coalesce(sum(w * k) FILTER (k > 0 AND fits), 0)::DECIMAL(28, 2) AS final_sum
FROM names
"""

USERNAME_COLLISIONS_SQL = f"""
SELECT join_key, n_profiles, n_usernames, total, total * (n_profiles - 1) AS overcount
FROM (SELECT join_key, count(*) AS n_profiles, count(DISTINCT username) AS n_usernames
      FROM ({PROFILE_KEYS_SQL}) WHERE join_key IS NOT NULL GROUP BY join_key HAVING count(*) >= 2)
LEFT JOIN ({AMOUNT_TOTALS_SQL}) ON username = join_key
"""

SOURCE_COVERAGE_SQL = f"""
SELECT p > 0 AS in_profiles, v > 0 AS in_visits, t > 0 AS in_transactions, count(*) AS n_names,
       sum(p)::BIGINT AS n_profiles, sum(v)::BIGINT AS n_visits, sum(t)::BIGINT AS n_transactions
FROM (SELECT sum(p) AS p, sum(v) AS v, sum(t) AS t
      FROM (SELECT {JOIN_KEY_SQL} AS name, 1 AS p, 0 AS v, 0 AS t FROM stored_profiles
            UNION ALL SELECT username, 0, 1, 0 FROM site_visits
            UNION ALL SELECT username, 0, 0, 1 FROM user_transactions)
      WHERE name IS NOT NULL GROUP BY name)
GROUP BY ALL
"""

UNMATCHED_SPENDERS_SQL = f"""
WITH keys AS ({KEY_COUNTS_SQL})
SELECT username, count(*) AS n_transactions, sum(amount)::DECIMAL(28, 2) AS amount_sum,
       CASE WHEN coalesce(username, '') = '' THEN 'no_name'
            WHEN {JOIN_KEY_SQL} IN (SELECT join_key FROM keys) THEN 'digits'
            WHEN lower(trim({JOIN_KEY_SQL}, ' ')) IN (SELECT lower(trim(join_key, ' ')) FROM keys) THEN 'case_or_space'
            ELSE 'unknown' END AS reason
FROM user_transactions ANTI JOIN keys ON username = join_key
GROUP BY username
"""

USERNAME_NEAR_MATCHES_SQL = f"""
SELECT DISTINCT username, join_key, n_transactions, n_profiles
FROM (SELECT *, unnest(range(length(username) + 1)) AS i FROM ({UNMATCHED_SPENDERS_SQL}) WHERE username <> '')
JOIN (SELECT *, unnest(range(length(join_key) + 1)) AS j FROM ({KEY_COUNTS_SQL}) WHERE join_key <> '')
  ON i = j AND left(username, i) = left(join_key, j)
WHERE substr(username, i + 2) = substr(join_key, j + 2)
   OR substr(username, i + 1) = substr(join_key, j + 2)
   OR substr(username, i + 2) = substr(join_key, j + 1)
"""
