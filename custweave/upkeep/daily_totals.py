"""Daily totals that are restated when transactions arrive late."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from custweave.functions.numbers import MONEY_SUM_TYPE
from custweave.functions.times import timestamp_literal
from custweave.operators.aggregates import union_by_name
from custweave.operators.sizing import choose_task_count
from custweave.sinks.folders import (
    exists,
    is_complete,
    list_entry_names,
    require_safe_path_segment,
    write_note,
)
from custweave.sinks.parquet import overwrite_parquet
from custweave.sinks.scratch import allocate_scratch_path
from custweave.sources.tables import read_transactions

DAILY_SCHEMA = f"txn_day date, username string, n_transactions bigint, amount_sum {MONEY_SUM_TYPE}, restated boolean"
COLUMNS = ("txn_day", "username", "n_transactions", "amount_sum", "restated")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _is_in_days(days: set[date | None]) -> Column:
    day = col("txn_day")
    return when(day.isNull(), None in days).otherwise(day.isin(sorted(days - {None})))


class DailyTotals:
    """Counts and sums per day and username, stored in a Parquet table partitioned by `txn_day`.

    `restated` marks the days whose totals changed after they were first written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = f"{path}/days"
        self._journal = f"{path}/journal"

    def read(self) -> DataFrame:
        return self._read(self._table)

    def add(self, transactions: DataFrame, delivery: str) -> None:
        """Add a named delivery of transactions, overwriting only the affected day partitions.

        The updated rows are first saved to a write-ahead journal. Retrying an interrupted delivery completes it from the
        journal without double counting, and a delivery that was already applied is skipped.
        """
        require_safe_path_segment(delivery, "the name of a delivery")
        entry_path = f"{self._journal}/{delivery}"
        if self._is_applied(delivery):
            return
        if not is_complete(self._spark, entry_path):
            self._refuse_if_unfinished()
            overwrite_parquet(self._touched_days_with(transactions), entry_path)
        (
            self._spark.read.schema(DAILY_SCHEMA)
            .parquet(entry_path)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._table, mode="overwrite", partitionBy="txn_day")
        )
        write_note(self._spark, f"{entry_path}/_APPLIED")

    def _read(self, *paths: str) -> DataFrame:
        return (
            self._spark.read.schema(DAILY_SCHEMA)
            .option("basePath", self._table)
            .parquet(*paths)
            .select(*COLUMNS)
        )

    def _is_applied(self, delivery: str) -> bool:
        return exists(self._spark, f"{self._journal}/{delivery}/_APPLIED")

    def _refuse_if_unfinished(self) -> None:
        for delivery in list_entry_names(self._spark, self._journal):
            if not self._is_applied(delivery) and is_complete(
                self._spark, f"{self._journal}/{delivery}"
            ):
                raise RuntimeError(
                    f"the delivery {delivery} was stopped halfway and must be added again first"
                )

    def _stored_days(self) -> dict[date | None, str]:
        """Return the partition path of each stored day."""
        partition_paths = {}
        for name in list_entry_names(self._spark, self._table):
            column, _, day = name.partition("=")
            if column == "txn_day":
                partition_paths[
                    None if day == _NULL_PARTITION else date.fromisoformat(day)
                ] = f"{self._table}/{name}"
        return partition_paths

    def _touched_days_with(self, transactions: DataFrame) -> DataFrame:
        """Return all updated totals for the affected days, range-partitioned by day to limit the files per partition."""
        partial_totals = transactions.select(
            col("txn_at").cast("date").alias("txn_day"),
            "username",
            lit(1).alias("n_transactions"),
            col("amount").alias("amount_sum"),
        )
        partition_paths = self._stored_days()
        restated_days = (
            {
                day
                for [day] in partial_totals.select("txn_day").distinct().collect()
                if day in partition_paths
            }
            if partition_paths
            else set()
        )
        if restated_days:
            partial_totals = union_by_name(
                partial_totals,
                self._read(*(partition_paths[day] for day in restated_days)),
            )
        totals = partial_totals.groupBy("txn_day", "username").agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("amount_sum").cast(MONEY_SUM_TYPE).alias("amount_sum"),
        )
        flagged_totals = totals.withColumn("restated", _is_in_days(restated_days))
        return flagged_totals.repartitionByRange(
            choose_task_count(partial_totals), "txn_day", "username"
        )


def query_restate_daily_totals(
    spark: SparkSession, tables: str, first_run: date = date(2024, 6, 1)
) -> DataFrame:
    """Store the daily totals as of `first_run`, then restate them with the transactions that have landed since."""
    transactions = read_transactions(spark, tables)
    landed_before_first_run = col("landed_at") < timestamp_literal(first_run)
    totals = DailyTotals(spark, allocate_scratch_path(spark, "output"))
    totals.add(transactions.filter(landed_before_first_run), f"before-{first_run}")
    totals.add(transactions.filter(~landed_before_first_run), f"since-{first_run}")
    return totals.read()


RESTATED_DAILY_TOTALS_SQL = """
SELECT txn_day, username, count(*) AS n_transactions, sum(amount)::DECIMAL(28, 2) AS amount_sum, restated
FROM (SELECT *, txn_at::DATE AS txn_day,
             count(DISTINCT landed_at < '2024-06-01') OVER (PARTITION BY txn_at::DATE) = 2 AS restated
      FROM user_transactions)
GROUP BY ALL
"""
