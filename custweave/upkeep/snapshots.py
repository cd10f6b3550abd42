"""Point-in-time snapshots of the final customer table on the first of each month, with backfill for missed runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from custweave.functions.times import timestamp_literal, month_start
from custweave.operators.aggregates import sum_by
from custweave.plans.amount_totals import TOTAL_SQL, amount_totals
from custweave.plans.enrichment import JOIN_KEY_SQL, enrich_profiles
from custweave.sinks.folders import is_complete
from custweave.sinks.parquet import replace_parquet
from custweave.sinks.scratch import allocate_scratch_path, temporary_table
from custweave.sources.responses import RESPONSE_USERS_SQL, parse_response_users
from custweave.sources.tables import read_responses, read_transactions


def get_snapshot_dates(start_date: date, end_date: date) -> list[date]:
    """Return every first-of-month date from `start_date` to `end_date`, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [
        run_date
        for month in months
        if (run_date := date(month // 12, month % 12 + 1, 1)) >= start_date
    ]


def backfill_snapshots(
    responses: DataFrame,
    transactions: DataFrame,
    path: str,
    start_date: date,
    end_date: date,
) -> list[date]:
    """Write the date range's missing snapshots to a Parquet table partitioned by `run_date`; return their dates.

    A snapshot covers the rows that arrived before its date. It has the final table's columns plus `response_id` and
    `result_index`, and is written atomically. Each source is read once, however many snapshots are missing.
    """
    spark = responses.sparkSession
    missing_dates = [
        run_date
        for run_date in get_snapshot_dates(start_date, end_date)
        if not is_complete(spark, f"{path}/run_date={run_date}")
    ]
    if not missing_dates:
        return []
    fetched_df = parse_response_users(
        responses.filter(col("fetched_at") < timestamp_literal(missing_dates[-1])),
        ["response_id", "fetched_at"],
    )
    landed_df = transactions.filter(
        col("landed_at") < timestamp_literal(missing_dates[-1])
    )
    with_month_df = landed_df.withColumn("month", month_start(col("landed_at")))
    monthly_sums = sum_by(with_month_df, ["username", "month"], "amount", "amount")
    with temporary_table(fetched_df) as profiles, temporary_table(
        monthly_sums
    ) as amounts:
        for run_date in missing_dates:
            profiles_as_of = profiles.filter(
                col("fetched_at") < timestamp_literal(run_date)
            ).drop("fetched_at")
            totals = amount_totals(amounts.filter(col("month") < run_date))
            replace_parquet(
                enrich_profiles(profiles_as_of, totals), f"{path}/run_date={run_date}"
            )
    return missing_dates


def query_job_backfill_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the monthly runs from February to April 2024, then to July, and return every snapshot's customers."""
    responses = read_responses(spark, tables)
    transactions = read_transactions(spark, tables)
    output_path = allocate_scratch_path(spark, "output")
    for end_date in (date(2024, 4, 1), date(2024, 7, 1)):
        backfill_snapshots(
            responses, transactions, output_path, date(2024, 2, 1), end_date
        )
    return spark.read.parquet(output_path).select(
        "run_date", "response_id", "result_index", "username", "email", "total"
    )


MONTHLY_SNAPSHOTS_SQL = f"""
WITH runs AS (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS run_date)
SELECT run_date, response_id, result_index, username, email, total
FROM (SELECT run_date, response_id, result_index, {JOIN_KEY_SQL} AS username, email
      FROM ({RESPONSE_USERS_SQL}) JOIN runs ON fetched_at < run_date)
LEFT JOIN (SELECT run_date, username, {TOTAL_SQL} AS total
           FROM user_transactions JOIN runs ON landed_at < run_date
           GROUP BY run_date, username) USING (run_date, username)
"""
