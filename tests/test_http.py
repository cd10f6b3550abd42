"""Tests for HTTP fetching, using file URLs and a stubbed `urlopen` instead of a live service."""

import io
import time
import urllib.error
import urllib.request

import pytest

from custweave.sources.http import (
    FetchPolicy,
    fetch,
    land_responses,
    require_successful_fetch,
)
from tests.compare import assert_same_rows
from tests.rows import make_df

NO_BACKOFF_POLICY = FetchPolicy(backoff=0, tasks=2, schemes=("file", "https"))
URL = "https://profiles.example/"


class FakeResponse(io.BytesIO):
    status = 200


@pytest.fixture
def answers(monkeypatch) -> list:
    """Stub `urlopen` with a queue of responses to return or exceptions to raise, one per request."""
    queue = []

    def fake_urlopen(url, timeout):
        response = queue.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return queue


def http_error(status: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(URL, status, "refused", {}, None)


def test_transient_failures_are_retried(answers):
    answers += [TimeoutError(), http_error(503), FakeResponse(b"{}")]
    result = fetch(URL, NO_BACKOFF_POLICY)
    assert (result["status"], result["body"], result["attempts"]) == (200, b"{}", 3)


def test_retries_are_bounded(answers):
    answers += [http_error(429)] * 9
    result = fetch(URL, NO_BACKOFF_POLICY)
    assert (result["status"], result["error"], result["attempts"]) == (
        429,
        "HTTPError",
        3,
    )


def test_permanent_failures_are_not_retried(answers):
    answers += [http_error(404)]
    assert fetch(URL, NO_BACKOFF_POLICY)["attempts"] == 1


def test_infinite_response_body_times_out(answers):
    class InfiniteResponse(FakeResponse):
        def read1(self, size):
            time.sleep(0.01)
            return b" "

    answers += [InfiniteResponse()]
    assert fetch(URL, FetchPolicy(timeout=0.05, retries=0))["error"] == "TimeoutError"


def test_body_shorter_than_content_length_fails(answers):
    class TruncatedResponse(FakeResponse):
        length = 10

    answers += [TruncatedResponse(b"{")]
    assert fetch(URL, FetchPolicy(retries=0))["error"] == "IncompleteRead"


def test_file_urls_are_rejected_by_default(tmp_path):
    (tmp_path / "private").write_text("x")
    assert (
        fetch((tmp_path / "private").as_uri(), FetchPolicy())["error"]
        == "UnsupportedScheme"
    )


def test_land_responses_fetches_once_and_preserves_bytes(spark, tmp_path):
    bodies = ['{\r\n "a": "🦊"\n}\r', ""]
    for index, body in enumerate(bodies):
        (tmp_path / str(index)).write_bytes(body.encode())
    urls = [(tmp_path / str(index)).as_uri() for index in range(3)] + [None]
    responses_df = land_responses(
        make_df(spark, list(enumerate(urls)), "id long, url string"),
        str(tmp_path / "out"),
        NO_BACKOFF_POLICY,
    )
    (tmp_path / "0").write_text("changed")
    expected = [
        (0, bodies[0], None),
        (1, "", None),
        (2, None, "URLError"),
        (3, None, "UnsupportedScheme"),
    ]
    assert_same_rows(
        require_successful_fetch(responses_df).select("id", "body", "error"), expected
    )
    with pytest.raises(ConnectionError):
        require_successful_fetch(responses_df.filter("id >= 2"))
