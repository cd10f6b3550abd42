"""Site reports: top sites per user, audience metrics and frequently co-visited sites."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, lit

from custweave.functions.keys import strip_digits
from custweave.functions.numbers import MONEY_SUM_TYPE
from custweave.operators.aggregates import (
    count_by,
    count_rows,
    union_by_name,
    top_n_per_key,
)
from custweave.operators.columns import filter_not_null
from custweave.operators.itemsets import find_frequent_itemsets
from custweave.operators.joins import join_lookup
from custweave.plans.amount_totals import AMOUNT_SUMS_SQL
from custweave.plans.enrichment import PROFILE_KEYS_SQL
from custweave.sources.tables import read_profiles, read_transactions, read_visits


def get_top_sites_per_user(visits: DataFrame, n: int = 3) -> DataFrame:
    """Return each username's `n` most visited sites, with each site's share of that username's visits."""
    visit_counts = (
        filter_not_null(visits, "username", "site")
        .groupBy("username", "site")
        .agg(count_rows().alias("n_visits"))
    )
    # Aggregate totals separately from the ranking: a window over all of a username's sites would put them in one task.
    user_totals = visit_counts.groupBy("username").agg(
        F.sum("n_visits").alias("all_visits")
    )
    top_sites = top_n_per_key(
        visit_counts, ["username"], [desc("n_visits"), "site"], n, "site_rank"
    )
    share = col("n_visits") / col("all_visits")
    return top_sites.join(user_totals, "username").select(
        "username", "site_rank", "site", "n_visits", share.alias("share")
    )


def summarize_site_audience(
    visits: DataFrame, profiles: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each site's counts of visits, distinct visitors and visitors with a profile, plus total visitor spend."""
    profile_keys = profiles.select(
        strip_digits("username").alias("username"), lit(True).alias("known")
    )
    user_lookup = (
        union_by_name(profile_keys, transactions.select("username", "amount"))
        .groupBy("username")
        .agg(F.max("known").alias("known"), F.sum("amount").alias("spend"))
    )
    visit_counts = (
        filter_not_null(visits, "site")
        .groupBy("site", "username")
        .agg(count_rows().alias("n"))
    )
    return (
        join_lookup(visit_counts, user_lookup, ["username"], like=visits)
        .groupBy("site")
        .agg(
            F.sum("n").alias("n_visits"),
            count("username").alias("n_visitors"),
            count("known").alias("n_known"),
            F.sum("spend").cast(MONEY_SUM_TYPE).alias("visitor_spend"),
        )
    )


def find_frequent_site_sets(
    visits: DataFrame, min_support: Fraction = Fraction(1, 100), min_usernames: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or three sites visited by the same usernames. `site_c` is null for pairs."""
    itemsets = find_frequent_itemsets(
        visits, "username", "site", min_support, min_usernames
    )
    site_columns = [
        get("items", index).alias(name)
        for index, name in enumerate(["site_a", "site_b", "site_c"])
    ]
    return itemsets.select(
        *site_columns, col("n_baskets").alias("n_usernames"), "support"
    )


def query_top_sites_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """List each username's three most visited sites with their visit counts."""
    return get_top_sites_per_user(read_visits(spark, tables))


def query_site_audience(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each site's audience using all three sources."""
    return summarize_site_audience(
        read_visits(spark, tables),
        read_profiles(spark, tables),
        read_transactions(spark, tables),
    )


def query_frequent_site_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Find sets of sites that are frequently visited by the same usernames."""
    return find_frequent_site_sets(read_visits(spark, tables))


def query_count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Count each site's visits by signed-in users (non-null usernames)."""
    return count_by(read_visits(spark, tables), ["site"], "username", "n_named_visits")


NAMED_VISITS_SQL = (
    "SELECT site, count(username) AS n_named_visits FROM site_visits GROUP BY site"
)

TOP_SITES_SQL = """
SELECT username, (row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, site))::INT AS site_rank, site,
       count(*) AS n_visits, count(*) / sum(count(*)) OVER (PARTITION BY username) AS share
FROM site_visits WHERE username IS NOT NULL AND site IS NOT NULL
GROUP BY username, site
QUALIFY site_rank <= 3
"""

SITE_AUDIENCE_SQL = f"""
SELECT site, sum(n)::BIGINT AS n_visits, count(username) AS n_visitors,
       count(*) FILTER (username IN (SELECT join_key FROM ({PROFILE_KEYS_SQL}))) AS n_known,
       sum(exact_sum)::DECIMAL(28, 2) AS visitor_spend
FROM (SELECT site, username, count(*) AS n FROM site_visits WHERE site IS NOT NULL GROUP BY ALL)
LEFT JOIN ({AMOUNT_SUMS_SQL}) USING (username)
GROUP BY site
"""

FREQUENT_SITE_SETS_SQL = """
WITH seen AS (SELECT DISTINCT username, site FROM site_visits WHERE username IS NOT NULL AND site IS NOT NULL),
pairs AS (
    SELECT username, a.site AS site_a, b.site AS site_b FROM seen AS a JOIN seen AS b USING (username)
    WHERE a.site < b.site
)
SELECT site_a, site_b, site_c, count(*) AS n_usernames,
       count(*) / (SELECT count(DISTINCT username) FROM seen) AS support
FROM (SELECT site_a, site_b, NULL AS site_c FROM pairs
      UNION ALL SELECT site_a, site_b, site FROM pairs JOIN seen USING (username) WHERE site_b < site)
GROUP BY site_a, site_b, site_c
HAVING count(*) >= 10 AND count(*) * 100 >= (SELECT count(DISTINCT username) FROM seen)
"""
