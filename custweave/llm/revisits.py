"""Resolve web archive revisit records into full responses.

When a server responds with "not modified", a crawler stores only the response headers. The content comes from the
latest strictly earlier full response for the same canonical URL, provided that their cache validators match. The
stored headers are then updated following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

Each revisit produces one row with one of the following `outcome` values:

    resolved             the row has the original's status and payload, with merged headers
    malformed            the revisit has no valid timestamp, or no URL with a host
    no_earlier_response  no complete response with status 200 was captured before the revisit
    validator_mismatch   the latest response is a different version; there is no fallback to older responses
    no_validator         the records have no validator type in common, so their versions cannot be compared

Responses with the same URL and timestamp are deduplicated by keeping the greatest `record_id`. Duplicate revisits each
produce a row. Null headers are treated as empty. Other input columns are ignored, and empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    timestamp_diff,
    transform,
    upper,
    when,
)

from custweave.llm.joins import join_salted
from custweave.llm.steps import materialize_result
from custweave.llm.urls import canonicalize_url

# Headers that apply to a single connection and are never stored.
_HOP_BY_HOP_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]
# Headers that describe the stored payload, which a revisit does not change.
_PAYLOAD_HEADERS = [
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "transfer-encoding",
]
# A URL has few enough hourly buckets to sort in one task, no matter how often it was captured.
_TIME_BUCKET_UNIT = "hour"


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _get_cache_validators() -> Column:
    """Return the validators identifying a record's version, strongest first. ETags use weak comparison, as for GET."""
    headers = col("headers")
    # Ignore the digest of a not-modified response, since it describes that response's own empty payload.
    not_modified = coalesce(
        col("profile").endswith("server-not-modified"), col("status") == 304, lit(False)
    )
    digest = when(~not_modified, upper("payload_digest"))
    etag = regexp_replace(get(_get_header_values(headers, "etag"), 0), "^W/", "")
    return array(digest, etag, get(_get_header_values(headers, "last-modified"), 0))


def _validators_match(left: Column, right: Column) -> Column:
    """Check whether the strongest validator present on both sides is equal. Returns null if there is none."""
    return coalesce(*(left[i] == right[i] for i in range(3)))


def _drop_headers(headers: Column, names: Column) -> Column:
    return F.filter(
        headers,
        lambda header: ~coalesce(
            array_contains(names, lower(header["name"])), lit(False)
        ),
    )


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    connection_options = split(
        lower(array_join(_get_header_values(headers, "connection"), ",")), r"\s*,\s*"
    )
    return _drop_headers(headers, concat(lit(_HOP_BY_HOP_HEADERS), connection_options))


def _merge_headers(stored: Column, updates: Column) -> Column:
    return concat(
        _drop_headers(stored, transform(updates["name"], lambda name: lower(name))),
        updates,
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """As-of join each revisit's `url` and `captured_at` to the latest earlier response time, `original_at`.

    Captures with the same URL and timestamp are collapsed into one row, then sorted within hourly buckets per URL. A
    revisit with no earlier response in its own bucket falls back to the latest response from the preceding buckets.
    """
    response_at = F.max(when(~col("is_revisit"), col("captured_at"))).alias(
        "response_at"
    )
    capture_times = captures.groupBy("url", "captured_at").agg(
        response_at, F.max("is_revisit").alias("is_revisit")
    )
    epoch = lit("1970-01-01").cast(captures.schema["captured_at"].dataType)
    capture_times = capture_times.withColumn(
        "slot", timestamp_diff(_TIME_BUCKET_UNIT, epoch, "captured_at")
    )

    def get_prior_response_time(*partition_by: str, order_by: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response_at").over(preceding_rows)

    buckets = capture_times.groupBy("url", "slot").agg(
        F.max("response_at").alias("response_at")
    )
    carried_forward = buckets.select(
        "url", "slot", get_prior_response_time("url", order_by="slot").alias("carried")
    )
    original_at = coalesce(
        get_prior_response_time("url", "slot", order_by="captured_at"), "carried"
    )
    joined = capture_times.join(carried_forward, ["url", "slot"]).withColumn(
        "original_at", original_at
    )
    return joined.filter("is_revisit").select("url", "captured_at", "original_at")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisits in records produced by `custweave.llm.warc`. The input is scanned twice.

    Returns one row per revisit with `record_id`, the canonical `url`, `captured_at`, `outcome`, and the `original_id`
    and `original_at` of the response it was checked against. `status`, `headers` and `payload` are set only for
    resolved revisits.
    """
    is_revisit = col("record_type") == "revisit"
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & ~coalesce("partial", lit(False))
    )
    captures = records.filter(is_revisit | is_full_response).select(
        canonicalize_url(col("target_uri")).alias("url"),
        "captured_at",
        is_revisit.alias("is_revisit"),
        "record_id",
        _get_cache_validators().alias("validators"),
        _drop_hop_by_hop_headers(coalesce("headers", array())).alias("headers"),
        "status",
        "payload",
    )
    header_updates = when(
        col("is_revisit"), _drop_headers(col("headers"), lit(_PAYLOAD_HEADERS))
    ).alias("updates")
    capture_index = materialize_result(
        captures.select(
            "url",
            "captured_at",
            "is_revisit",
            "record_id",
            "validators",
            header_updates,
        )
    )
    prior_responses = _find_latest_prior_responses(capture_index)
    revisits = materialize_result(
        join_salted(
            capture_index.filter("is_revisit"), prior_responses, ["url", "captured_at"]
        )
    )

    response = struct("record_id", "validators", "status", "headers", "payload")
    originals = captures.filter(~col("is_revisit")).groupBy(
        "url", col("captured_at").alias("original_at")
    )
    joined = join_salted(
        revisits,
        originals.agg(F.max(response).alias("original")),
        ["url", "original_at"],
    )
    is_match = _validators_match(col("validators"), col("original.validators"))
    outcome = (
        when(col("url").isNull() | col("captured_at").isNull(), "malformed")
        .when(col("original").isNull(), "no_earlier_response")
        .when(is_match.isNull(), "no_validator")
        .otherwise(when(is_match, "resolved").otherwise("validator_mismatch"))
    )
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        outcome.alias("outcome"),
        col("original.record_id").alias("original_id"),
        "original_at",
        when(is_match, col("original.status")).alias("status"),
        when(is_match, _merge_headers(col("original.headers"), col("updates"))).alias(
            "headers"
        ),
        when(is_match, col("original.payload")).alias("payload"),
    )
