"""Customer-level reports that, unlike the final table, never double-count a customer.

A customer is identified by a non-empty join key and takes its attributes from the latest profile with that key.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit

from custweave.functions.keys import strip_digits
from custweave.functions.numbers import MONEY_SUM_TYPE
from custweave.functions.times import timestamp_literal
from custweave.operators.aggregates import (
    count_rows,
    latest_by,
    union_by_name,
    top_n_per_key,
)
from custweave.plans.amount_totals import AMOUNT_SUMS_SQL, sum_amounts
from custweave.plans.enrichment import JOIN_KEY_SQL, PROFILE_KEYS_SQL, enrich_profiles
from custweave.sinks.parquet import replace_parquet
from custweave.sinks.scratch import allocate_scratch_path
from custweave.sources.tables import read_profiles, read_transactions, read_visits


def customers(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `join_key` with `n_profiles` and the latest profile's `profile_id` and requested columns."""
    keyed_profiles = profiles.select(
        strip_digits("username").alias("join_key"), "fetched_at", "profile_id", *columns
    )
    valid_profiles = keyed_profiles.filter(col("join_key") != "")
    latest_profiles = latest_by(
        valid_profiles,
        ["join_key"],
        ["fetched_at", "profile_id"],
        n_profiles=count_rows(),
    )
    return latest_profiles.select("join_key", "n_profiles", "profile_id", *columns)


def get_activity_events(visits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union visits and transactions into `username` and `active_at` events, dropping rows where either is null."""
    return union_by_name(
        visits.select("username", col("visited_at").alias("active_at")),
        transactions.select("username", col("txn_at").alias("active_at")),
    ).filter(col("username").isNotNull() & col("active_at").isNotNull())


def _aggregate_spend(transactions: DataFrame) -> DataFrame:
    return sum_amounts(transactions).toDF("join_key", "amount_sum")


def build_customer_summary(
    profiles: DataFrame, visits: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Summarize visits and transactions per customer. Each input is reduced to one row per key before the join."""
    join_key = col("username").alias("join_key")
    visit_stats = visits.groupBy(join_key).agg(
        count("site").alias("n_visits"),
        count_distinct("site").alias("n_sites"),
        F.max("visited_at").alias("last_visit_at"),
    )
    txn_stats = transactions.groupBy(join_key).agg(
        count_rows().alias("n_transactions"),
        F.sum("amount").alias("amount_sum"),
        F.max("txn_at").alias("last_txn_at"),
    )
    summary = customers(profiles, "nationality", "email").join(
        visit_stats, "join_key", "left"
    )
    return summary.join(txn_stats, "join_key", "left").fillna(
        0, ["n_visits", "n_sites", "n_transactions"]
    )


def spend_by_region(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Roll up customer counts and spend at the `state`, `nationality` and `all` grains."""
    state_totals = (
        customers(profiles, "nationality", "state")
        .join(_aggregate_spend(transactions), "join_key", "left")
        .groupBy("nationality", "state")
        .agg(
            count_rows().alias("customers"),
            count("amount_sum").alias("spenders"),
            F.sum("amount_sum").alias("sum"),
        )
    )
    metrics = [
        coalesce(F.sum("customers"), lit(0)).alias("n_customers"),
        coalesce(F.sum("spenders"), lit(0)).alias("n_spenders"),
        F.sum("sum").cast(MONEY_SUM_TYPE).alias("amount_sum"),
    ]
    grains = {
        "state": ["nationality", "state"],
        "nationality": ["nationality"],
        "all": [],
    }
    rollups = [
        state_totals.groupBy(*keys).agg(*metrics).withColumn("grain", lit(grain))
        for grain, keys in grains.items()
    ]
    return union_by_name(*rollups).select(
        "grain", "nationality", "state", "n_customers", "n_spenders", "amount_sum"
    )


def top_spenders(
    profiles: DataFrame, transactions: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` customers by total spend for each nationality."""
    spenders = customers(profiles, "nationality").join(
        _aggregate_spend(transactions).dropna(subset="amount_sum"), "join_key"
    )
    ranked = top_n_per_key(
        spenders, ["nationality"], [desc("amount_sum"), "join_key"], n, "spend_rank"
    )
    return ranked.select("nationality", "spend_rank", "join_key", "amount_sum")


def dormant_profiles(
    profiles: DataFrame,
    visits: DataFrame,
    transactions: DataFrame,
    as_of: date,
    idle_days: int = 60,
) -> DataFrame:
    """Return profiles with no visit or transaction in the `idle_days` days before `as_of`."""
    prior_events = get_activity_events(visits, transactions).filter(
        col("active_at") < timestamp_literal(as_of)
    )
    last_activity = prior_events.groupBy("username").agg(
        F.max("active_at").alias("last_active_at")
    )
    last_active_at = col("last_active_at")
    return (
        enrich_profiles(profiles.select("profile_id", "username"), last_activity)
        .filter(
            last_active_at.isNull()
            | (last_active_at < timestamp_literal(as_of - timedelta(idle_days)))
        )
        .select("profile_id", col("username").alias("join_key"), "last_active_at")
    )


def query_customer_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Build a summary with one row per customer from all three sources and write it to Parquet."""
    profiles = read_profiles(spark, tables)
    visits = read_visits(spark, tables)
    summary = build_customer_summary(profiles, visits, read_transactions(spark, tables))
    return replace_parquet(summary, allocate_scratch_path(spark, "output"))


def query_spend_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up customer counts and spend by state, by nationality and overall."""
    return spend_by_region(
        read_profiles(spark, tables), read_transactions(spark, tables)
    )


def query_top_spenders(spark: SparkSession, tables: str) -> DataFrame:
    """List the top ten customers by total spend for each nationality."""
    return top_spenders(read_profiles(spark, tables), read_transactions(spark, tables))


def query_dormant_profiles(
    spark: SparkSession, tables: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """List profiles with no activity in the 60 days before the reporting date."""
    profiles = read_profiles(spark, tables)
    visits = read_visits(spark, tables)
    return dormant_profiles(profiles, visits, read_transactions(spark, tables), as_of)


CUSTOMERS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY join_key) AS n_profiles
FROM (SELECT {JOIN_KEY_SQL} AS join_key, * EXCLUDE (username) FROM stored_profiles)
WHERE join_key <> ''
QUALIFY row_number() OVER (PARTITION BY join_key ORDER BY fetched_at DESC, profile_id DESC) = 1
"""

ACTIVITY_SQL = """
SELECT * FROM (SELECT username, visited_at AS active_at FROM site_visits
               UNION ALL SELECT username, txn_at FROM user_transactions)
WHERE username IS NOT NULL AND active_at IS NOT NULL
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT join_key, n_profiles, profile_id, nationality, email, coalesce(v.n, 0) AS n_visits,
       coalesce(sites, 0) AS n_sites, last_visit_at, coalesce(t.n, 0) AS n_transactions, amount_sum, last_txn_at
FROM ({CUSTOMERS_SQL})
LEFT JOIN (SELECT username, count(site) AS n, count(DISTINCT site) AS sites, max(visited_at) AS last_visit_at
           FROM site_visits GROUP BY username) AS v ON v.username = join_key
LEFT JOIN (SELECT username, count(*) AS n, sum(amount)::DECIMAL(28, 2) AS amount_sum, max(txn_at) AS last_txn_at
           FROM user_transactions GROUP BY username) AS t ON t.username = join_key
"""

SPEND_BY_REGION_SQL = f"""
SELECT CASE grouping(nationality, state) WHEN 0 THEN 'state' WHEN 1 THEN 'nationality' ELSE 'all' END AS grain,
       nationality, state, count(*) AS n_customers, count(exact_sum) AS n_spenders,
       sum(exact_sum)::DECIMAL(28, 2) AS amount_sum
FROM ({CUSTOMERS_SQL}) LEFT JOIN ({AMOUNT_SUMS_SQL}) ON username = join_key
GROUP BY ROLLUP (nationality, state)
"""

TOP_SPENDERS_SQL = f"""
SELECT nationality, (row_number() OVER (PARTITION BY nationality ORDER BY exact_sum DESC, join_key))::INT AS spend_rank,
       join_key, exact_sum AS amount_sum
FROM ({CUSTOMERS_SQL}) JOIN ({AMOUNT_SUMS_SQL}) ON username = join_key
WHERE exact_sum IS NOT NULL
QUALIFY spend_rank <= 10
"""

DORMANT_PROFILES_SQL = f"""
SELECT profile_id, join_key, last_active_at
FROM ({PROFILE_KEYS_SQL})
LEFT JOIN (SELECT username AS join_key, max(active_at) AS last_active_at
           FROM ({ACTIVITY_SQL}) WHERE active_at < '2024-07-01' GROUP BY username) USING (join_key)
WHERE last_active_at IS NULL OR last_active_at < '2024-05-02'
"""
