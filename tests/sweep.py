"""Run many small queries concurrently, since running them sequentially would leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_query_checks(
    request: pytest.FixtureRequest, check: Callable
) -> dict[Callable, Future]:
    """Run `check` on the `query` of each selected test that uses the calling fixture and return futures by query."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(check, query) for query in queries}
