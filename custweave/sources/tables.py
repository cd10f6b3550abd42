"""Readers for Parquet inputs.

The `tables` folder stores each landed source as `<name>.parquet`, which can be a file or a directory. See the README
for their columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from custweave.operators.columns import require_columns
from custweave.sinks.folders import is_complete
from custweave.sinks.parquet import resolve_current_version

# Streaming reads need explicit schemas, since the source folder may still be empty.
VISITS_SCHEMA = """
    visit_id bigint, username string, site string, page string, visited_at timestamp_ntz, loaded_at timestamp_ntz
"""
TRANSACTIONS_SCHEMA = """
    txn_id bigint, username string, amount decimal(18,2), memo string, txn_at timestamp_ntz, landed_at timestamp_ntz
"""
RESPONSES_SCHEMA = (
    "response_id bigint, url string, fetched_at timestamp_ntz, status int, body string"
)
NOTIFICATIONS_SCHEMA = (
    "notification_id bigint, received_at timestamp_ntz, payload string"
)


class IncompleteFolderError(FileNotFoundError):
    """Raised when an upstream job's output folder is missing or only partially written."""


def read_parquet(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or folder, failing fast if a required column is missing."""
    return require_columns(spark.read.parquet(path), required_columns, path)


def read_staged(
    spark: SparkSession, folder: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read an upstream job's output, raising `IncompleteFolderError` if the write did not complete."""
    version_path = resolve_current_version(spark, folder)
    if not is_complete(spark, version_path):
        raise IncompleteFolderError(
            f"{folder} is missing or was not written completely"
        )
    return read_parquet(spark, version_path, required_columns)


def table_path(tables: str, name: str) -> str:
    return f"{tables}/{name}.parquet"


def read_visits(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "site_visits"))


def read_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "user_transactions"))


def read_transaction_files(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "transaction_files"))


def read_responses(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "api_responses"))


def read_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "stored_profiles"))


def read_notifications(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "object_notifications"))


def query_scan_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw Parquet transactions, pruning the wide `memo` column from the scan."""
    columns = ["txn_id", "username", "amount", "txn_at", "landed_at"]
    return read_parquet(spark, table_path(tables, "user_transactions"), columns).select(
        *columns
    )


RAW_TRANSACTIONS_SQL = (
    "SELECT txn_id, username, amount, txn_at, landed_at FROM user_transactions"
)
