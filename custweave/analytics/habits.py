"""Spending and retention over time: RFM scores, running spend and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, unix_date, year

from custweave.analytics.customers import ACTIVITY_SQL, get_activity_events
from custweave.functions.numbers import MONEY_SUM_TYPE
from custweave.functions.times import epoch_seconds, month_start
from custweave.operators.aggregates import count_rows
from custweave.operators.columns import filter_not_null
from custweave.operators.quantiles import with_quantile_scores
from custweave.sinks.scratch import materialize
from custweave.sources.tables import read_transactions, read_visits


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Assign each buyer exact quintile scores (1-5) for recency, frequency and monetary value. Ties share a score."""
    purchases = filter_not_null(transactions, "username", "txn_at").filter(
        col("amount") > 0
    )
    buyers = purchases.groupBy("username").agg(
        F.max("txn_at").alias("last_txn_at"),
        count_rows().alias("n_purchases"),
        F.sum("amount").alias("amount_sum"),
    )
    rfm_metrics = {
        "recency_score": epoch_seconds(col("last_txn_at")),
        "frequency_score": col("n_purchases"),
        "money_score": col("amount_sum"),
    }
    return with_quantile_scores(materialize(buyers), rfm_metrics, parts=5)


def compute_running_spend(
    transactions: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Compute daily, trailing and cumulative spend per username. Aggregating by day first bounds the window size."""
    daily_spend = (
        filter_not_null(transactions, "username", "amount", "txn_at")
        .groupBy("username", col("txn_at").cast("date").alias("txn_day"))
        .agg(F.sum("amount").alias("day_sum"))
        .withColumn("day_number", unix_date("txn_day"))
    )
    user_window = Window.partitionBy("username").orderBy("day_number")
    frames = {
        "trailing_sum": user_window.rangeBetween(1 - trailing_days, 0),
        "running_sum": user_window.rowsBetween(Window.unboundedPreceding, 0),
    }
    window_sums = {
        name: F.sum("day_sum").over(frame).cast(MONEY_SUM_TYPE)
        for name, frame in frames.items()
    }
    return daily_spend.withColumns(window_sums).drop("day_number")


def compute_cohort_retention(visits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group usernames into cohorts by first active month and compute each cohort's monthly retention."""
    active_months = get_activity_events(visits, transactions).select(
        "username", month_start(col("active_at")).alias("month")
    )
    cohorts = (
        active_months.distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("username")))
        .groupBy("cohort_month", "month")
        .agg(count_rows().alias("n_active"))
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    cohorts_with_size = cohorts.select(
        "cohort_month",
        months_since.alias("months_since"),
        "n_active",
        cohort_size.alias("cohort_size"),
    )
    return cohorts_with_size.withColumn(
        "retention", col("n_active") / col("cohort_size")
    )


def query_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each username with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(read_transactions(spark, tables))


def query_running_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily, trailing 30-day and cumulative spend for each username."""
    return compute_running_spend(read_transactions(spark, tables))


def query_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of usernames."""
    return compute_cohort_retention(
        read_visits(spark, tables), read_transactions(spark, tables)
    )


RFM_SCORES_SQL = """
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_txn_at) - 1) // count(*) OVER ())::INT AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY amount_sum) - 1) // count(*) OVER ())::INT AS money_score
FROM (SELECT username, max(txn_at) AS last_txn_at, count(*) AS n_purchases, sum(amount)::DECIMAL(28, 2) AS amount_sum
      FROM user_transactions WHERE username IS NOT NULL AND txn_at IS NOT NULL AND amount > 0 GROUP BY username)
"""

RUNNING_SPEND_SQL = """
SELECT *, (sum(day_sum) OVER (calendar RANGE INTERVAL 29 DAYS PRECEDING))::DECIMAL(28, 2) AS trailing_sum,
          (sum(day_sum) OVER calendar)::DECIMAL(28, 2) AS running_sum
FROM (SELECT username, txn_at::DATE AS txn_day, sum(amount)::DECIMAL(28, 2) AS day_sum FROM user_transactions
      WHERE username IS NOT NULL AND amount IS NOT NULL AND txn_at IS NOT NULL GROUP BY ALL)
WINDOW calendar AS (PARTITION BY username ORDER BY txn_day)
"""

COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT username, date_trunc('month', min(active_at))::DATE AS cohort_month FROM ({ACTIVITY_SQL}) GROUP BY username
)
SELECT cohort_month, date_diff('month', cohort_month, active_at)::INT AS months_since,
       count(DISTINCT username) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM ({ACTIVITY_SQL})
JOIN cohorts USING (username)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""
