"""Check report queries on small inputs against hand-computed results. All data, even malformed lines, is synthetic."""

from datetime import date

import pytest

from custweave.analytics import customers, habits, journeys
from custweave.functions.times import SECONDS_PER_DAY
from custweave.quality import deliveries, join_losses
from custweave.upkeep import profiles
from tests.compare import assert_same_rows
from tests.odd_rows import write_tables
from tests.rows import at, document, to_decimal, profile, response, transaction, visit
from tests.sweep import run_query_checks

WEEK = 7 * SECONDS_PER_DAY
IN_MAY = 70 * SECONDS_PER_DAY
CSV = "txn_id,username,amount,txn_at\n1,ann,0.60,\n\n1,ann,0.60,\n2,ann,ten,"
TABLES = {
    "stored_profiles": [
        profile(
            1,
            "ann1",
            0,
            nationality="FR",
            state="north",
            email="old@a.example",
            street="High St",
        ),
        profile(2, "2ann", 0, nationality="US", state="west", email="new@a.example"),
        profile(3, "bulk7", 0, nationality="US"),
        profile(4, "idle", 0, nationality="US", state="west"),
        profile(5, None, 0, nationality="FR"),
    ],
    "user_transactions": [
        transaction("ann", "5.50", 0, txn_id=1),
        transaction("ann", "2.25", 3601 + WEEK, txn_id=2),
        transaction("ann", None, 3602 + WEEK, txn_id=3),
        transaction("bulk", "3000000000", IN_MAY, txn_id=4),
        transaction("ann9", "10", None, txn_id=5),
        transaction(" ANN", "20", None, txn_id=6),
        transaction("zed", None, None, txn_id=7),
        transaction(None, "40", 0, txn_id=8),
    ],
    "site_visits": [
        visit("ann", "b.example", 0),
        visit("ann", "a.example", 0),
        visit("ann", None, 1800),
        visit("ann", "b.example", 3601),
        visit("bob", time=0),
        visit("bob", time=IN_MAY),
        visit("bob", time=None),
        visit(None),
    ],
    "api_responses": [
        response(
            response_id,
            document(
                *(
                    {"username": "ann1", "location": {"street": name}}
                    for name in streets
                )
            ),
            time,
        )
        for response_id, time, streets in [
            (1, 10, ["High St"]),
            (2, 20, ["Typo St", "Low St"]),
            (3, 30, ["High St"]),
        ]
    ],
    "transaction_files": [
        ("b", "csv", at(0), CSV),
        ("a", "csv", at(1), CSV),
        ("c", "json", at(0), '{"txn_id":1}\n[1]'),
        ("d", "json", at(0), ""),
        ("e", "json", at(1), ""),
        ("f", "xml", at(0), "<txn/>"),
    ],
}
SPEND = to_decimal("7.75")
BULK = to_decimal(3_000_000_000)
MARCH = date(2024, 3, 1)
MAY = date(2024, 5, 1)
EXPECTED = {
    join_losses.query_amount_reconciliation: [
        (BULK + SPEND + 70, 70, BULK, to_decimal("0.75"), 7, 14)
    ],
    join_losses.query_unmatched_spenders: [
        ("ann9", 1, 10, "digits"),
        (" ANN", 1, 20, "case_or_space"),
        ("zed", 1, None, "unknown"),
        (None, 1, 40, "no_name"),
    ],
    customers.query_customer_summary: [
        ("ann", 2, 2, "US", "new@a.example", 3, 2, at(3601), 3, SPEND, at(3602 + WEEK)),
        ("bulk", 1, 3, "US", None, 0, 0, None, 1, BULK, at(IN_MAY)),
        ("idle", 1, 4, "US", None, 0, 0, None, 0, None, None),
    ],
    customers.query_spend_by_region: [
        ("state", "US", "west", 2, 1, SPEND),
        ("state", "US", None, 1, 1, BULK),
        ("nationality", "US", None, 3, 2, SPEND + BULK),
        ("all", None, None, 3, 2, SPEND + BULK),
    ],
    habits.query_cohort_retention: [
        (MARCH, 0, 2, 2, 1.0),
        (MARCH, 2, 1, 2, 0.5),
        (MAY, 0, 1, 1, 1.0),
    ],
    journeys.query_visit_sessions: [
        ("ann", at(0), at(1800), 3, 2),
        ("ann", at(3601), at(3601), 1, 1),
        ("bob", at(0), at(0), 1, 1),
        ("bob", at(IN_MAY), at(IN_MAY), 1, 1),
    ],
    journeys.query_last_visit_attribution: [
        (1, "ann", to_decimal("5.50"), at(0), "a.example", at(0)),
        (2, "ann", to_decimal("2.25"), at(3601 + WEEK), "b.example", at(3601)),
        (3, "ann", None, at(3602 + WEEK), None, None),
        (4, "bulk", BULK, at(IN_MAY), None, None),
        (5, "ann9", 10, None, None, None),
        (6, " ANN", 20, None, None, None),
        (7, "zed", None, None, None, None),
        (8, None, 40, at(0), None, None),
    ],
    profiles.query_profile_address_history: [
        ("ann1", at(0), at(10), "High St", None, "north", None),
        ("ann1", at(10), at(20), "High St", None, None, None),
        ("ann1", at(20), at(30), "Low St", None, None, None),
        ("ann1", at(30), None, "High St", None, None, None),
        ("2ann", at(0), None, None, None, "west", None),
        ("bulk7", at(0), None, None, None, None, None),
        ("idle", at(0), None, None, None, "west", None),
    ],
    deliveries.query_transaction_file_audit: [
        ("b", 2, 1, to_decimal("1.20"), None),
        ("a", 2, 1, to_decimal("1.20"), "b"),
        ("c", 1, 1, None, None),
        ("d", 0, 0, None, None),
        ("e", 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    tables = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    return run_query_checks(request, lambda query: query(spark, tables).collect())


@pytest.mark.parametrize(
    "query", EXPECTED, ids=lambda query: query.__name__.removeprefix("query_")
)
def test_query_matches_hand_computed_result(worked_results, query):
    assert_same_rows(worked_results[query].result(), EXPECTED[query])
