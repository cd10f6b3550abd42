"""Helpers for building test input rows. All names, addresses and credentials are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2024, 3, 1)
FILES_SCHEMA = (
    "object_key string, file_format string, landed_at timestamp_ntz, body string"
)
CORRECTIONS_SCHEMA = """
    correction_id bigint, object_key string, line_number int, new_line string, submitted_at timestamp_ntz
"""
PROFILES_SCHEMA = """
    profile_id bigint, nationality string, cell string, dob bigint, email string, gender string, city string,
    state string, street string, zip string, md5 string, first string, last string, title string, password string,
    phone string, large string, medium string, thumbnail string, registered bigint, salt string, sha1 string,
    sha256 string, username string, fetched_at timestamp_ntz
"""


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def to_decimal(amount: str | int | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def visit(username, site="a.example", time=0, loaded=None, visit_id=1) -> tuple:
    return (
        visit_id,
        username,
        site,
        "/",
        at(time),
        at((time or 0) if loaded is None else loaded),
    )


def transaction(username, amount="1.00", time=0, landed=None, txn_id=1) -> tuple:
    return (
        txn_id,
        username,
        to_decimal(amount),
        None,
        at(time),
        at((time or 0) if landed is None else landed),
    )


def profile(profile_id: int, username: str | None = None, fetched=0, **fields) -> dict:
    return {
        "profile_id": profile_id,
        "username": username,
        "fetched_at": at(fetched),
        **fields,
    }


def document(*users: dict | None, **envelope) -> str:
    results = [None if user is None else {"user": user} for user in users]
    return json.dumps(
        {
            "results": results,
            "nationality": "FR",
            "seed": "s",
            "version": "0.8",
            **envelope,
        }
    )


def response(response_id: int, body: str | None, fetched=0) -> tuple:
    return response_id, "https://profiles.example/", at(fetched), 200, body


def payload(*keys: str | None) -> str:
    return json.dumps(
        {
            "Records": [
                None if key is None else {"s3": {"object": {"key": key}}}
                for key in keys
            ]
        }
    )


def notification(notification_id: int, payload_json: str | None, received=0) -> tuple:
    return notification_id, at(received), payload_json
