"""Helpers for comparing Spark query results with the equivalent DuckDB SQL."""

import io
import os
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "site_visits",
    "user_transactions",
    "transaction_files",
    "api_responses",
    "stored_profiles",
    "object_notifications",
    "retry_replies",
)
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_table_folder(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `tables_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison. Doubles are rounded to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that `result` has the same column names, types, column order and rows as the DuckDB query."""
    expected = connect_duckdb(tables_dir).sql(sql)
    type_names = [str(column_type).lower() for column_type in expected.types]
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(t, t))
        for name, t in zip(expected.columns, type_names)
    ]
    assert_same_rows(result, expected.fetchall())


def get_query_plan(df: DataFrame) -> str:
    """Return the logical and physical query plans as text."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("extended")
    return buffer.getvalue()


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of each Parquet file under `directory`, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
