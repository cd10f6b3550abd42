"""Tests for WARC parsing and revisit resolution. All archives, including the corrupt ones, are synthetic."""

import gzip
import random

from pyspark.sql.functions import col, get, length

from custweave.llm.revisits import resolve_revisits
from custweave.llm.urls import canonicalize_url
from custweave.llm.warc import parse_warc, read_warc
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import at, make_df

URL = "http://a.example/"
WARC_PROFILE_HEADER = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit"


def record(
    record_type: str,
    record_id: str,
    url: str | None,
    time: float | None,
    block: bytes,
    *extra_fields: str,
) -> bytes:
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"Content-Length: {len(block)}",
        *extra_fields,
    ]
    fields += [] if url is None else [f"WARC-Target-URI: {url}"]
    fields += [] if time is None else [f"WARC-Date: {at(time).isoformat()}Z"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def http(status: int, *headers: str, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body


def response(
    record_id: str,
    url: str | None,
    time: float | None,
    *headers: str,
    body: bytes = b"body",
) -> bytes:
    return record("response", record_id, url, time, http(200, *headers, body=body))


def revisit(
    record_id: str, url: str | None, time: float | None, *headers: str
) -> bytes:
    return record(
        "revisit",
        record_id,
        url,
        time,
        http(304, *headers),
        f"{WARC_PROFILE_HEADER}/server-not-modified",
    )


def parse_and_resolve_revisits(spark, records: list[bytes | None]):
    files_df = make_df(
        spark, [(content,) for content in records], "content binary"
    ).coalesce(3)
    return resolve_revisits(with_conflicting_columns(parse_warc(files_df)))


def test_canonicalizes_urls(spark):
    canonical_by_url = {
        " <HTTP://user@A.Example.:80> ": "http://a.example/",
        "https://a.example:443/x/./y/../%7e%2fZ?b=2&utm_source=x&a=%41&#top": "https://a.example/x/~%2FZ?a=A&b=2",
        "https://a.example:80/a b/../..?": "https://a.example:80/",
        "http://[::1]:8080/Case//100%/": "http://[::1]:8080/Case//100%/",
        "dns:a.example": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in canonical_by_url], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect())
        == canonical_by_url
    )


def test_read_warc_recovers_from_corrupt_records(spark, tmp_path):
    adversarial_body = b"\xff\r\n\r\nWARC/1.1\r\n" + b"x" * 9_000_000
    response_record = response(
        "one", URL, 1.5, "X-Long: a", "\tb", body=adversarial_body
    )
    info_record = record("warcinfo", "two", None, None, b"software: none")
    (tmp_path / "a b.warc.gz").write_bytes(
        gzip.compress(response_record)
        + gzip.compress(info_record)
        + gzip.compress(response_record)[:30]
    )
    (tmp_path / "c.warc").write_bytes(
        b"junk\r\nmore\r\n" + info_record + response("cut", URL, 0)[:-6]
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path))
    expected = [
        ("response", "one", at(1.5), False, 200, "a b", len(adversarial_body)),
        ("response", "cut", at(0), True, 200, None, 2),
        *[
            ("warcinfo", "two", None, False, None, None, 14),
            ("unreadable", None, None, True, None, None, 0),
        ]
        * 2,
    ]
    columns = "record_type", "record_id", "captured_at", "partial", "status"
    assert_same_rows(
        records_df.select(*columns, get("headers.value", 0), length("payload")),
        expected,
    )


def test_merges_only_allowed_headers(spark):
    stored_headers = (
        'ETag: "1"',
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Keep-Alive: 5",
        "Content-Encoding: br",
    )
    revisit_headers = (
        'etag: W/"1"',
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    )
    records = [
        response("full", URL, 0, *stored_headers),
        revisit("again", "HTTP://A.example:80#top", 1, *revisit_headers),
    ]
    resolved = parse_and_resolve_revisits(spark, records).first()
    assert (resolved.outcome, resolved.status, resolved.payload) == (
        "resolved",
        200,
        b"body",
    )
    expected_headers = [
        "Content-Length: 4",
        "Content-Encoding: br",
        'etag: W/"1"',
        "SET-COOKIE: c",
        "Age: 3",
    ]
    assert [": ".join(header) for header in resolved.headers] == expected_headers


def test_handles_validators_and_edge_case_records(spark):
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    digest = "WARC-Payload-Digest: sha1:AB"
    records = [
        response("old", URL, 0, "ETag: 0"),
        record(
            "response",
            "new",
            URL,
            10,
            http(200, "ETag: 1", monday, body=b"body"),
            digest,
        ),
        record("response", "error", URL, 11, http(500, "ETag: 2")),
        record(
            "response", "cut", URL, 12, http(200, "ETag: 2"), "WARC-Truncated: length"
        ),
        response("timeless", URL, None, "ETag: 2"),
        response("nowhere", None, 0, "ETag: 1"),
        None,
        b"",
    ]
    cases = [
        (revisit("tag decides", URL, 20, "ETag: 1", tuesday), "resolved", "new"),
        (revisit("by date", URL, 21, monday), "resolved", "new"),
        (revisit("by date", URL, 21, monday), "resolved", "new"),
        (
            record(
                "revisit",
                "digest",
                URL,
                22,
                b"",
                f"{WARC_PROFILE_HEADER}/identical-payload-digest",
                digest,
            ),
            "resolved",
            "new",
        ),
        (revisit("older tag", URL, 20, "ETag: 0", monday), "validator_mismatch", "new"),
        (revisit("other date", URL, 20, tuesday), "validator_mismatch", "new"),
        (revisit("bare", URL, 20), "no_validator", "new"),
        (revisit("same instant", URL, 10, "ETag: 0"), "resolved", "old"),
        (revisit("too early", URL, 0, "ETag: 0"), "no_earlier_response", None),
        (
            revisit("other scheme", "https://a.example/", 20, "ETag: 1"),
            "no_earlier_response",
            None,
        ),
        (revisit("no url", None, 20, "ETag: 1"), "malformed", None),
        (revisit("no time", URL, None, "ETag: 1"), "malformed", None),
    ]
    result_df = parse_and_resolve_revisits(
        spark, records + [content for content, *_ in cases]
    )
    expected = [
        (
            content.split(b"\r\n")[2].decode().partition(": ")[2],
            outcome,
            original_id,
            outcome == "resolved",
        )
        for content, outcome, original_id in cases
    ]
    assert_same_rows(
        result_df.select(
            "record_id", "outcome", "original_id", col("payload").isNotNull()
        ),
        expected,
    )


def test_as_of_join_matches_brute_force_with_skewed_urls(spark, as_if_large):
    rng = random.Random(10)
    urls = [URL] * 6 + [f"{URL}{i}" for i in range(6)]
    times = [step * 1200 + fraction for step in range(-20, 60) for fraction in (0, 0.5)]
    captures = [(f"{i:03}", rng.choice(urls), rng.choice(times)) for i in range(370)]
    responses, revisits = captures[:70], captures[70:]
    records = [response(*row, "ETag: 1") for row in responses + responses[:9]]
    records += [revisit(*row, "ETag: 1") for row in revisits]
    expected = []
    for record_id, url, time in revisits:
        candidates = [
            (response_time, response_id)
            for response_id, response_url, response_time in responses
            if response_url == url and response_time < time
        ]
        expected.append((record_id, max(candidates)[1] if candidates else None))
    assert_same_rows(
        parse_and_resolve_revisits(spark, records).select("record_id", "original_id"),
        expected,
    )


def test_empty_table(spark):
    assert parse_and_resolve_revisits(spark, []).collect() == []
