"""Amount totals job: sum each username's transactions exactly, then truncate the sum to an integer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from custweave.functions.numbers import overflows_int, to_int
from custweave.operators.aggregates import sum_by
from custweave.operators.columns import require_columns
from custweave.plans.layout import OutputFolders
from custweave.sinks.parquet import replace_parquet, set_aside
from custweave.sinks.scratch import temporary_table
from custweave.sources.tables import read_transaction_files, read_transactions
from custweave.sources.transaction_files import (
    FILE_RECORDS_SQL,
    bad_lines,
    explode_body_lines,
    filter_valid_records,
    parse_lines,
)


def sum_amounts(transactions: DataFrame) -> DataFrame:
    """Return `exact_sum` per username, including refunds and duplicates. The sum is null if all amounts are null."""
    require_columns(transactions, ["username", "amount"], "the transactions table")
    return sum_by(transactions, ["username"], "amount", "exact_sum")


def cast_sums_to_int(sums: DataFrame, on_overflow: str = "null") -> DataFrame:
    """Cast `exact_sum` to the 32-bit integer `total`.

    Accepts the overflow policies of `to_int` plus `legacy`, which mimics a non-ANSI cast for comparison with old output.
    """
    if on_overflow == "legacy":
        on_overflow = (
            "clamp"
            if isinstance(sums.schema["exact_sum"].dataType, DoubleType)
            else "wrap"
        )
    return sums.select("username", to_int(col("exact_sum"), on_overflow).alias("total"))


def amount_totals(transactions: DataFrame, on_overflow: str = "null") -> DataFrame:
    """Return `total` per username. Cents are truncated only after summing, so 0.60 and 0.60 give 1."""
    return cast_sums_to_int(sum_amounts(transactions), on_overflow)


def compare_overflow_policies(transactions: DataFrame) -> DataFrame:
    """Return each username's exact sum, an overflow flag, and its total under the `null` and `wrap` policies."""
    exact_sum = col("exact_sum")
    return sum_amounts(transactions).withColumns(
        {
            "overflowed": overflows_int(exact_sum),
            "total_or_null": to_int(exact_sum, "null"),
            "total_wrapped": to_int(exact_sum, "wrap"),
        }
    )


def publish_sums(
    sums: DataFrame,
    folders: OutputFolders,
    on_overflow: str = "null",
    *side_outputs: Callable[[], object],
) -> DataFrame:
    """Overwrite the totals folder and return its contents. Sums that overflow 32 bits are reported first."""
    with temporary_table(sums) as materialized_sums:
        overflowing = materialized_sums.filter(overflows_int(col("exact_sum")))
        write_report = partial(
            set_aside,
            overflowing,
            folders.report("overflowing_totals"),
            "totals do not fit 32 bits",
        )
        return replace_parquet(
            cast_sums_to_int(materialized_sums, on_overflow),
            folders.amount_totals,
            write_report,
            *side_outputs,
        )


def publish_amount_totals(
    transactions: DataFrame, folders: OutputFolders, on_overflow: str = "null"
) -> DataFrame:
    """Aggregate typed transactions, overwrite the totals folder and return its contents."""
    return publish_sums(sum_amounts(transactions), folders, on_overflow)


def quarantine_bad_lines(records: DataFrame, folders: OutputFolders) -> DataFrame:
    """Overwrite the quarantine folder with the malformed lines among the parsed records, and return them."""
    return set_aside(
        bad_lines(records),
        folders.quarantine("transaction_lines"),
        "lines are unreadable",
    )


def publish_text_totals(
    lines: DataFrame, folders: OutputFolders, on_overflow: str = "null"
) -> DataFrame:
    """Parse CSV or JSON lines, then publish and return their totals. Malformed lines are quarantined."""
    with temporary_table(parse_lines(lines).drop("txn_id", "txn_at")) as records:
        write_quarantine = partial(quarantine_bad_lines, records, folders)
        return publish_sums(
            sum_amounts(filter_valid_records(records)),
            folders,
            on_overflow,
            write_quarantine,
        )


def query_job_amount_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Run the amount totals job on the Parquet transactions."""
    return publish_amount_totals(
        read_transactions(spark, tables), OutputFolders.fresh(spark)
    )


def query_job_amount_totals_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Run the amount totals job on the raw CSV files."""
    files = read_transaction_files(spark, tables).filter(col("file_format") == "csv")
    return publish_text_totals(explode_body_lines(files), OutputFolders.fresh(spark))


def query_job_amount_totals_json(spark: SparkSession, tables: str) -> DataFrame:
    """Run the amount totals job on the raw JSON Lines files."""
    files = read_transaction_files(spark, tables).filter(col("file_format") == "json")
    return publish_text_totals(explode_body_lines(files), OutputFolders.fresh(spark))


def query_sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each username's amounts to the cent."""
    return sum_amounts(read_transactions(spark, tables))


def query_cast_to_int(spark: SparkSession, tables: str) -> DataFrame:
    """Show which totals overflow 32 bits, and the values a wrapping cast would silently produce."""
    return compare_overflow_policies(read_transactions(spark, tables))


TOTAL_SQL = "try_cast(trunc(sum(amount)) AS INT)"

AMOUNT_SUMS_SQL = "SELECT username, sum(amount)::DECIMAL(28, 2) AS exact_sum FROM user_transactions GROUP BY username"

AMOUNT_TOTALS_SQL = (
    f"SELECT username, {TOTAL_SQL} AS total FROM user_transactions GROUP BY username"
)

CSV_TOTALS_SQL = f"""
SELECT username, {TOTAL_SQL} AS total FROM ({FILE_RECORDS_SQL}) WHERE good AND file_format = 'csv' GROUP BY username
"""

JSON_TOTALS_SQL = f"""
SELECT username, {TOTAL_SQL} AS total FROM ({FILE_RECORDS_SQL}) WHERE good AND file_format = 'json' GROUP BY username
"""

OVERFLOW_POLICIES_SQL = f"""
SELECT username, exact_sum, coalesce(whole NOT BETWEEN -2147483648 AND 2147483647, false) AS overflowed,
       try_cast(whole AS INT) AS total_or_null,
       (((whole + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INT AS total_wrapped
FROM (SELECT *, trunc(exact_sum)::HUGEINT AS whole FROM ({AMOUNT_SUMS_SQL}))
"""
