"""User journey analysis: sessionization, last-touch attribution and site transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from custweave.functions.times import SECONDS_PER_DAY, seconds
from custweave.operators.aggregates import count_rows
from custweave.operators.columns import filter_not_null
from custweave.operators.pagerank import pagerank
from custweave.operators.timeline import aggregate_sessions, as_of_join, with_previous
from custweave.sources.tables import read_transactions, read_visits

SESSION_GAP_SECONDS = 30 * 60


def sessionize_visits(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session, splitting a username's visits wherever inactivity exceeds `gap_seconds`."""
    return aggregate_sessions(
        visits.select("username", "visited_at", "site"),
        "username",
        "visited_at",
        gap_seconds,
        F.max("visited_at").alias("ended_at"),
        count_rows().alias("n_visits"),
        count_distinct("site").alias("n_sites"),
    )


def attribute_to_last_visit(
    transactions: DataFrame,
    visits: DataFrame,
    lookback_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Attribute each transaction to the last site its username visited in the preceding `lookback_seconds`."""
    return as_of_join(
        transactions.select("txn_id", "username", "amount", "txn_at"),
        filter_not_null(visits, "site").select("username", "site", "visited_at"),
        key="username",
        left_time="txn_at",
        right_time="visited_at",
        tolerance=lookback_seconds,
    )


def count_site_transitions(
    visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count transitions (`n_moves`) from a `source` site to a different `target` site within `gap_seconds`."""
    valid_visits = filter_not_null(visits, "username", "visited_at", "site").select(
        "username", "visited_at", "site", struct("visited_at", "site").alias("visit")
    )
    visits_with_previous = with_previous(
        valid_visits, "username", ["visited_at", "site"], "visit", "previous"
    )
    within_gap = col("visited_at") <= col("previous.visited_at") + seconds(gap_seconds)
    return (
        visits_with_previous.filter(within_gap & (col("previous.site") != col("site")))
        .groupBy(col("previous.site").alias("source"), col("site").alias("target"))
        .agg(count_rows().alias("n_moves"))
    )


def compute_site_pagerank(visits: DataFrame) -> DataFrame:
    """Compute each site's PageRank in the transition graph, along with its inbound and outbound transition counts."""
    return pagerank(count_site_transitions(visits)).toDF(
        "site", "n_in", "n_out", "score"
    )


def query_visit_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Group each username's visits into sessions with a 30-minute inactivity timeout."""
    return sessionize_visits(read_visits(spark, tables))


def query_last_visit_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute each transaction to the last site visited in the preceding seven days."""
    return attribute_to_last_visit(
        read_transactions(spark, tables), read_visits(spark, tables)
    )


def query_site_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Score sites by PageRank over visitors' site-to-site transitions."""
    return compute_site_pagerank(read_visits(spark, tables))


VISIT_SESSIONS_SQL = """
SELECT username, min(visited_at) AS started_at, max(visited_at) AS ended_at, count(*) AS n_visits,
       count(DISTINCT site) AS n_sites
FROM (SELECT *, count(*) FILTER (visited_at > previous + INTERVAL 1800 SECONDS)
                OVER (PARTITION BY username ORDER BY visited_at) AS session
      FROM (SELECT *, lag(visited_at) OVER (PARTITION BY username ORDER BY visited_at) AS previous
            FROM site_visits WHERE username IS NOT NULL AND visited_at IS NOT NULL))
GROUP BY username, session
"""

LAST_VISIT_ATTRIBUTION_SQL = """
SELECT txn_id, t.username, amount, txn_at, CASE WHEN seen_at >= txn_at - INTERVAL 168 HOURS THEN least_site END AS site,
       CASE WHEN seen_at >= txn_at - INTERVAL 168 HOURS THEN seen_at END AS visited_at
FROM user_transactions AS t
ASOF LEFT JOIN (SELECT username, visited_at AS seen_at, min(site) AS least_site FROM site_visits
                WHERE username IS NOT NULL AND site IS NOT NULL AND visited_at IS NOT NULL GROUP BY ALL) AS v
  ON t.username = v.username AND txn_at >= seen_at
"""
