"""Incrementally maintained totals that merge newly landed transactions without rescanning the history."""

import json
import logging
from collections import defaultdict
from datetime import date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, get, lit

from custweave.functions.numbers import MONEY_SUM_TYPE, to_int
from custweave.functions.times import month_start
from custweave.operators.aggregates import union_by_name
from custweave.plans.amount_totals import TOTAL_SQL
from custweave.sinks.batches import BatchTable
from custweave.sinks.folders import read_text_file, write_note
from custweave.sinks.scratch import ScratchFolder, allocate_scratch_path
from custweave.sources.tables import read_transactions

log = logging.getLogger(__name__)

TOTALS_SCHEMA = f"username string, n_transactions bigint, exact_sum {MONEY_SUM_TYPE}, total int, last_batch date"


class _MergeRecord(NamedTuple):
    """Ledger entry for one merge: the count and checksum of a month's rows that landed from `first` to `last`."""

    month: date
    first: datetime
    last: datetime
    n_transactions: int
    checksum: int


def _merge_stats_columns() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("n_transactions", "checksum"))
    return [F.min("first").alias("first"), F.max("last").alias("last"), *sums]


class MonthlyTotals:
    """Totals per username, merged incrementally in one or more batches per month.

    The exact sum is stored alongside the total, so no cents are lost between merges. Each merge writes a new table
    version, and the previous version stays readable until the new one is complete.

    A ledger with one entry per merge distinguishes replayed rows from new ones. Rows that landed after all merged rows
    are added, and a previously merged batch is skipped if it is replayed complete and unchanged. Any other input is
    ambiguous, so it is rejected before anything is written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = BatchTable(spark, path, TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        return self._versions.read_newest()

    def merge(self, transactions: DataFrame, month: date) -> None:
        """Merge transactions that landed in the given month. Months must be merged in chronological order."""
        self._take_in(transactions, lit(month.replace(day=1)))

    def catch_up(self, transactions: DataFrame) -> None:
        """Merge a backlog. It is scanned once and partitioned by month, so each merge reads only its partition."""
        self._take_in(transactions, month_start(col("landed_at")))

    def _ledger_file(self, version: int) -> str:
        return f"{self._versions.path}/_ledgers/{version}.json"

    def _ledger(self) -> list[_MergeRecord]:
        version = self._versions.newest()
        entries = (
            []
            if version is None
            else json.loads(read_text_file(self._spark, self._ledger_file(version)))
        )
        return [
            _MergeRecord(
                date.fromisoformat(month),
                datetime.fromisoformat(first),
                datetime.fromisoformat(last),
                *stats,
            )
            for month, first, last, *stats in entries
        ]

    def _sum_up(
        self, transactions: DataFrame, month: Column, ledger: list[_MergeRecord]
    ) -> DataFrame:
        """Aggregate by `month`, username and `repeats`: the index of the ledger entry covering `landed_at`, or -1."""
        landed_at = col("landed_at")
        df = transactions.select(
            month.alias("month"),
            "username",
            "amount",
            landed_at.alias("first"),
            landed_at.alias("last"),
            lit(1).alias("n_transactions"),
            F.hash("username", "amount", landed_at)
            .cast("decimal(10,0)")
            .alias("checksum"),
        )
        spans_by_month = defaultdict(list)
        for index, record in enumerate(ledger):
            spans_by_month[record.month].append(
                {"line": index, "first": record.first, "last": record.last}
            )
        ledger_index = lit(-1)
        if spans_by_month:
            spans_df = self._spark.createDataFrame(
                pa.table(
                    {
                        "month": list(spans_by_month),
                        "spans": list(spans_by_month.values()),
                    }
                ),
                "month date, spans array<struct<line: bigint, first: timestamp_ntz, last: timestamp_ntz>>",
            )
            df = df.join(broadcast(spans_df), "month", "left")
            matching_spans = F.filter(
                "spans", lambda span: col("first").between(span["first"], span["last"])
            )
            ledger_index = coalesce(get(matching_spans, 0)["line"], ledger_index)
        grouped = df.groupBy("month", ledger_index.alias("repeats"), "username")
        return grouped.agg(*_merge_stats_columns(), F.sum("amount").alias("exact_sum"))

    def _take_in(self, transactions: DataFrame, month: Column) -> None:
        ledger = self._ledger()
        staging_dir = ScratchFolder(self._spark, "backlog")
        try:
            sums_df = self._sum_up(transactions, month, ledger)
            sums_df.write.parquet(staging_dir.path, partitionBy="month")
            sums_df = self._spark.read.schema(sums_df.schema).parquet(staging_dir.path)
            for record in _get_pending_merges(sums_df, ledger):
                ledger.append(record)
                self._merge_sums(
                    sums_df.filter(
                        (col("month") == record.month) & (col("repeats") < 0)
                    ),
                    ledger,
                )
        finally:
            staging_dir.remove()

    def _merge_sums(self, sums_df: DataFrame, ledger: list[_MergeRecord]) -> None:
        version = (self._versions.newest() or 0) + 1
        exact_sum = F.sum("exact_sum").cast(MONEY_SUM_TYPE)
        merged_df = (
            union_by_name(self.read(), sums_df.withColumnRenamed("month", "last_batch"))
            .groupBy("username")
            .agg(
                F.sum("n_transactions").alias("n_transactions"),
                exact_sum.alias("exact_sum"),
                to_int(exact_sum).alias("total"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        write_note(
            self._spark, self._ledger_file(version), json.dumps(ledger, default=str)
        )
        self._versions.write(merged_df, version)


def _get_pending_merges(
    sums_df: DataFrame, ledger: list[_MergeRecord]
) -> list[_MergeRecord]:
    """Return a batch's pending merges, oldest first, after validating that its other rows replay earlier merges."""
    pending = []
    for ledger_index, *fields, checksum in (
        sums_df.groupBy("repeats", "month").agg(*_merge_stats_columns()).collect()
    ):
        record = _MergeRecord(*fields, int(checksum))
        if ledger_index < 0:
            pending.append(record)
        elif record == ledger[ledger_index]:
            log.info(
                "%d transactions were merged before and are skipped",
                record.n_transactions,
            )
        else:
            raise ValueError(
                f"the rows landed from {record.first} to {record.last} are not those merged before"
            )
    pending.sort()
    if (
        pending
        and ledger
        and (pending[0].month, pending[0].first) <= (ledger[-1].month, ledger[-1].last)
    ):
        raise ValueError(
            f"rows of {pending[0].month:%Y-%m} cannot be merged after a later month or a later delivery"
        )
    return pending


def query_merge_amount_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Build a persisted totals table by merging the transactions one landing month at a time."""
    totals = MonthlyTotals(spark, allocate_scratch_path(spark, "output"))
    totals.catch_up(read_transactions(spark, tables))
    return totals.read()


MERGED_TOTALS_SQL = f"""
SELECT username, count(*) AS n_transactions, sum(amount)::DECIMAL(28, 2) AS exact_sum, {TOTAL_SQL} AS total,
       date_trunc('month', max(landed_at))::DATE AS last_batch
FROM user_transactions GROUP BY username
"""
