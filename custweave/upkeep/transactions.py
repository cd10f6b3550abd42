"""Deduplicate and consolidate raw transaction deliveries into clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from custweave.functions.numbers import MONEY_SUM_TYPE, sum_or_zero
from custweave.operators.aggregates import count_rows, latest_by, union_by_name
from custweave.sinks.parquet import replace_parquet, set_aside
from custweave.sinks.scratch import allocate_scratch_path, temporary_table
from custweave.sources.tables import read_transaction_files, read_transactions
from custweave.sources.transaction_files import (
    FILE_RECORDS_SQL,
    RECORD_COLUMNS,
    bad_lines,
    explode_body_lines,
    filter_valid_records,
    parse_lines,
)


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest delivered version of each `txn_id`, with its delivery count in `n_deliveries`.

    Ties are broken by the remaining columns, so the result does not depend on row order.
    """
    versions = transactions.select(*RECORD_COLUMNS, "landed_at")
    return latest_by(
        versions,
        ["txn_id"],
        ["landed_at", "amount", "txn_at", "username"],
        n_deliveries=count_rows(),
    )


def compute_redelivery_inflation(transactions: DataFrame) -> DataFrame:
    """Return the usernames whose sum changes after deduplicating to the latest versions, with the difference."""
    amounts = union_by_name(
        transactions.select("username", col("amount").alias("delivered")),
        get_latest_transactions(transactions).select(
            "username", col("amount").alias("latest")
        ),
    )
    sums_df = amounts.groupBy("username").agg(
        sum_or_zero(col("delivered")).alias("delivered_sum"),
        sum_or_zero(col("latest")).alias("latest_sum"),
    )
    inflation = (col("delivered_sum") - col("latest_sum")).cast(MONEY_SUM_TYPE)
    return sums_df.withColumn("inflation", inflation).filter(col("inflation") != 0)


def consolidate_transactions(
    typed_df: DataFrame, lines_df: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite `output_path` with the typed transactions plus the valid text file records, and return the result."""
    columns = [*RECORD_COLUMNS, "landed_at"]
    with temporary_table(parse_lines(lines_df)) as records:
        combined_df = union_by_name(
            typed_df.select(lit("parquet").alias("source_format"), *columns),
            filter_valid_records(records).select(
                col("file_format").alias("source_format"), *columns
            ),
        )
        invalid_df = bad_lines(records)
        return replace_parquet(
            combined_df,
            output_path,
            lambda: set_aside(invalid_df, quarantine_path, "lines are unreadable"),
        )


def query_dedupe_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the latest version of each transaction, so that redeliveries and corrections do not inflate totals."""
    return replace_parquet(
        get_latest_transactions(read_transactions(spark, tables)),
        allocate_scratch_path(spark, "output"),
    )


def query_redelivery_inflation(spark: SparkSession, tables: str) -> DataFrame:
    """Report the error in the file job's totals caused by counting redelivered and corrected transactions."""
    return compute_redelivery_inflation(read_transactions(spark, tables))


def query_consolidate_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Consolidate the Parquet, CSV and JSON transactions into one typed table."""
    typed_df = read_transactions(spark, tables)
    lines_df = explode_body_lines(read_transaction_files(spark, tables))
    output_path = allocate_scratch_path(spark, "output")
    return consolidate_transactions(
        typed_df,
        lines_df,
        f"{output_path}/transactions",
        f"{output_path}/quarantine/transaction_lines",
    )


LATEST_TRANSACTIONS_SQL = """
SELECT txn_id, username, amount, txn_at, landed_at, count(*) OVER (PARTITION BY txn_id) AS n_deliveries
FROM user_transactions
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY landed_at DESC, amount DESC NULLS LAST, txn_at DESC NULLS LAST, username DESC NULLS LAST
) = 1
"""

REDELIVERY_INFLATION_SQL = f"""
SELECT d.username, delivered::DECIMAL(28, 2) AS delivered_sum, coalesce(latest, 0)::DECIMAL(28, 2) AS latest_sum,
       (delivered_sum - latest_sum)::DECIMAL(28, 2) AS inflation
FROM (SELECT username, coalesce(sum(amount), 0) AS delivered FROM user_transactions GROUP BY username) AS d
LEFT JOIN (SELECT username, sum(amount) AS latest FROM ({LATEST_TRANSACTIONS_SQL}) GROUP BY username) AS l
  ON d.username IS NOT DISTINCT FROM l.username
WHERE inflation <> 0
"""

CONSOLIDATED_TRANSACTIONS_SQL = f"""
SELECT 'parquet' AS source_format, txn_id, username, amount, txn_at, landed_at FROM user_transactions
UNION ALL
SELECT file_format, txn_id, username, amount, txn_at, landed_at FROM ({FILE_RECORDS_SQL}) WHERE good
"""
