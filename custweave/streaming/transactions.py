"""Streaming jobs for transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_if, min_by, struct, when

from custweave.functions.numbers import MONEY_SUM_TYPE
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.plans.amount_totals import sum_amounts, publish_sums
from custweave.plans.layout import OutputFolders
from custweave.sinks.batches import BatchTable, KeyedTable, SummedTable
from custweave.sinks.folders import exists, write_note
from custweave.sources.transaction_files import RECORD_COLUMNS
from custweave.streaming.runner import (
    is_first_occurrence,
    run_available_now,
    with_batch_time,
)

DELIVERY_SCHEMA = f"username string, landed_at timestamp_ntz, amount {MONEY_SUM_TYPE}"
BALANCE_SCHEMA = f"""
    username string, balance {MONEY_SUM_TYPE}, was_alerted boolean,
    crossing struct<alert_at: timestamp_ntz, running_sum: {MONEY_SUM_TYPE}>
"""
ALERT_SCHEMA = f"username string, alert_at timestamp_ntz, running_sum {MONEY_SUM_TYPE}"


def refresh_totals(transactions: DataFrame, folder: str) -> None:
    """Add new transactions to each username's exact sum and republish the totals under `folder`.

    Each micro-batch stores only its partial sums. Totals are published once, at the end, with a marker file for the last
    batch included. If a run fails before publishing, the next run completes it; otherwise a run with no new files is a no-op.
    """
    spark = transactions.sparkSession
    folders = OutputFolders(folder)
    sums_table = SummedTable(
        spark, f"{folder}/sums", sum_amounts(transactions).schema, ["username"]
    )
    amounts = transactions.select("username", "amount")
    run_available_now(
        amounts,
        folder,
        lambda batch_df, batch_id: sums_table.add(sum_amounts(batch_df), batch_id),
    )
    if (latest_batch_id := sums_table.newest()) is not None and not exists(
        spark, marker_path := f"{folders.amount_totals}/_BATCH_{latest_batch_id}"
    ):
        publish_sums(sums_table.read(), folders)
        write_note(spark, marker_path)


def drop_redeliveries(transactions: DataFrame, folder: str) -> DataFrame:
    """Deduplicate transactions, append the new records, and return all records stored so far.

    A correction differs in at least one field, so it is kept as a separate record. Duplicates can arrive arbitrarily
    late, so the deduplication state never expires.
    """
    records = transactions.select(*RECORD_COLUMNS)
    deduplicated_table = BatchTable(
        transactions.sparkSession, f"{folder}/transactions", records.schema
    )
    flagged_records = (
        with_batch_time(records)
        .groupBy(*RECORD_COLUMNS)
        .agg(is_first_occurrence().alias("is_new"))
    )
    run_available_now(
        flagged_records.filter("is_new").drop("is_new"),
        folder,
        deduplicated_table.write,
        "update",
    )
    return deduplicated_table.read()


def _sum_per_delivery(payments: DataFrame) -> DataFrame:
    return payments.groupBy("username", "landed_at").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount")
    )


def _update_balances(
    stored_balances: DataFrame, deliveries: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return each username's updated balance and the first delivery at which it was at or above the threshold.

    The running sum starts from the stored balance and has one row per delivery rather than one per transaction.
    """
    opening_balances = stored_balances.select(
        "username",
        col("balance").alias("amount"),
        (col("was_alerted") | col("crossing").isNotNull()).alias("was_alerted"),
    )
    running_window = Window.partitionBy("username").orderBy(
        asc_nulls_first("landed_at")
    )
    running_sums = union_by_name(opening_balances, deliveries).withColumn(
        "running_sum", F.sum("amount").over(running_window).cast(MONEY_SUM_TYPE)
    )
    reached_at = when(col("running_sum") >= threshold, col("landed_at"))
    return running_sums.groupBy("username").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("balance"),
        (count_if("was_alerted") > 0).alias("was_alerted"),
        min_by(
            struct(col("landed_at").alias("alert_at"), "running_sum"), reached_at
        ).alias("crossing"),
    )


def raise_spend_alerts(
    transactions: DataFrame, folder: str, threshold: Decimal = Decimal("1000.00")
) -> DataFrame:
    """Append one alert per username when its running sum first reaches the threshold, and return all alerts so far.

    Micro-batches only pre-aggregate their input. The threshold is checked after all available files are ingested, so
    the result is independent of file order and batch boundaries. `landed_at` must increase from one run to the next.
    """
    spark = transactions.sparkSession
    deliveries_table = BatchTable(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)
    balances_table = KeyedTable(
        spark, f"{folder}/balances", BALANCE_SCHEMA, ["username"]
    )
    alerts_table = BatchTable(spark, f"{folder}/alerts", ALERT_SCHEMA)

    def write_pending_alerts() -> None:
        if (batch_id := balances_table.newest()) is not None and not alerts_table.has(
            batch_id
        ):
            first_crossings = filter_not_null(
                balances_table.changed_in(batch_id), "crossing"
            ).filter(~col("was_alerted"))
            alerts_table.write(
                first_crossings.select("username", "crossing.*"), batch_id
            )

    write_pending_alerts()
    payments = filter_not_null(transactions, "username", "amount").select(
        "username", "amount", "landed_at"
    )
    run_available_now(
        payments,
        folder,
        lambda batch_df, batch_id: deliveries_table.write(
            _sum_per_delivery(batch_df), batch_id
        ),
    )
    if pending_batch_ids := deliveries_table.batches(after=balances_table.newest()):
        new_deliveries = deliveries_table.read(pending_batch_ids)
        stored_balances = balances_table.read(among=new_deliveries.select("username"))
        balances_table.upsert(
            _update_balances(
                stored_balances, _sum_per_delivery(new_deliveries), threshold
            ),
            pending_batch_ids[-1],
        )
        write_pending_alerts()
    return alerts_table.read()
