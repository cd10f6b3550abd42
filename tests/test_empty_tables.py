"""Test that every query handles empty input tables."""

import pytest

from custweave.catalog import find_queries
from tests.sweep import run_query_checks

# Expected row counts for reports that return rows even when their inputs are empty.
FIXED_ROW_COUNTS = {
    "amount_reconciliation": 1,
    "approx_source_overlap": 3,
    "forget_customers": 12,
    "job_validate_outputs": 4,
    "profile_column_stats": 23,
    "spend_by_region": 1,
}


@pytest.fixture(scope="module")
def rows_of_empty_tables(request, spark, empty_tables):
    return run_query_checks(request, lambda query: query(spark, empty_tables).collect())


@pytest.mark.parametrize(("name", "query"), find_queries().items(), ids=find_queries())
def test_query_on_empty_tables(rows_of_empty_tables, name, query):
    assert len(rows_of_empty_tables[query].result()) == FIXED_ROW_COUNTS.get(name, 0)
