"""Distributed HTTP fetching for a DataFrame of URLs."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException, IncompleteRead

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from custweave.sinks.parquet import replace_parquet
from custweave.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us")),
        ("status", pa.int32()),
        ("body", pa.binary()),
        ("error", pa.string()),
        ("attempts", pa.int32()),
    ]
)
_URLS_PER_OUTPUT_BATCH = 64
_READ_SIZE = 1 << 16
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings. At most `tasks * threads` requests are in flight at once."""

    timeout: float = 30.0
    retries: int = 2
    backoff: float = 1.0
    tasks: int = 16
    threads: int = 4
    schemes: tuple[str, ...] = ("http", "https")


def _download(url: str, timeout: float) -> dict:
    """Download a URL. The socket timeout applies per operation, so an overall deadline aborts slow responses."""
    deadline = time.monotonic() + timeout
    with urllib.request.urlopen(url, timeout=timeout) as response:
        chunks = []
        while chunk := response.read1(_READ_SIZE):
            if time.monotonic() > deadline:
                raise TimeoutError
            chunks.append(chunk)
        if getattr(response, "length", None):
            raise IncompleteRead(b"", response.length)
        return {"status": response.status, "body": b"".join(chunks)}


def _attempt_fetch(url: str | None, policy: FetchPolicy) -> tuple[dict, bool]:
    """Send one request and return its result and whether it is retryable.

    Only the error type is recorded, since URLs contain tokens.
    """
    try:
        if urllib.parse.urlsplit(url or "").scheme not in policy.schemes:
            return {"error": "UnsupportedScheme"}, False
        return _download(url, policy.timeout), False
    except urllib.error.HTTPError as error:
        return {
            "status": error.code,
            "error": "HTTPError",
        }, error.code in _TRANSIENT_STATUSES
    except ValueError:
        return {"error": "InvalidURL"}, False
    except (OSError, HTTPException) as error:
        return {"error": type(error).__name__}, True


def fetch(url: str | None, policy: FetchPolicy) -> dict:
    """Fetch one URL, retrying with exponential backoff. Failures are reported in `error`, never raised."""
    attempts = 1
    result, is_retryable = _attempt_fetch(url, policy)
    while is_retryable and attempts <= policy.retries:
        time.sleep(policy.backoff * 2 ** (attempts - 1))
        attempts += 1
        result, is_retryable = _attempt_fetch(url, policy)
    return {
        **result,
        "attempts": attempts,
        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
    }


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(policy.threads) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _URLS_PER_OUTPUT_BATCH):
                requests = batch.slice(start, _URLS_PER_OUTPUT_BATCH)
                fetched = pool.map(
                    partial(fetch, policy=policy), requests["url"].to_pylist()
                )
                results = pa.RecordBatch.from_pylist(
                    list(fetched), _FETCH_RESULT_SCHEMA
                )
                yield pa.record_batch(
                    requests.columns + results.columns,
                    requests.column_names + results.column_names,
                )


def fetch_urls(requests: DataFrame, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Add `fetched_at`, `status`, `body`, `error` and `attempts` to a DataFrame with a `url` column.

    Every action on the result repeats the requests, so use `land_responses` if you need more than one action.
    """
    result_fields = from_arrow_schema(
        _FETCH_RESULT_SCHEMA, prefer_timestamp_ntz=True
    ).fields
    schema = StructType([*requests.schema.fields, *result_fields])
    responses = requests.repartition(policy.tasks).mapInArrow(
        lambda batches: _fetch_batches(batches, policy), schema
    )
    return responses.withColumn("body", col("body").cast("string"))


def land_responses(
    requests: DataFrame, folder: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch all URLs into a Parquet folder and read it back, so all downstream steps see the same response bodies."""
    return replace_parquet(fetch_urls(requests, policy), folder)


def require_successful_fetch(responses: DataFrame) -> DataFrame:
    """Raise if no fetch succeeded, so a service outage does not overwrite the profiles with an empty table."""
    if responses.where(col("error").isNull()).isEmpty():
        raise ConnectionError("none of the URLs could be fetched")
    return responses
