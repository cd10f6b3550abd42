"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from custweave.analytics import estimates
from custweave.plans.amount_totals import AMOUNT_SUMS_SQL
from custweave.plans.enrichment import JOIN_KEY_SQL
from custweave.sources.tables import VISITS_SCHEMA
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import make_df, visit


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def select(tables_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(tables_dir).sql(sql).fetchall()


def test_site_visitors(spark, any_tables):
    sql = "SELECT site, count(*), count(DISTINCT username) FROM site_visits WHERE site IS NOT NULL GROUP BY site"
    expected = {
        site: (visits, approx_count(visitors))
        for site, visits, visitors in select(any_tables, sql)
    }
    assert {
        row.site: row[1:]
        for row in estimates.query_approx_site_visitors(spark, any_tables).collect()
    } == expected


def test_site_visitors_counts_empty_username_but_not_null(spark):
    visits_df = make_df(spark, [visit("", "a"), visit(None, "b")], VISITS_SCHEMA)
    assert_same_rows(
        estimates.approx_site_visitors(visits_df), [("a", 1, 1), ("b", 1, 0)]
    )


def test_rolling_active_users(spark, any_tables):
    users_by_day = defaultdict(set)
    for day, name in select(
        any_tables, "SELECT visited_at::DATE, username FROM site_visits"
    ):
        if day is not None and name is not None:
            users_by_day[day].add(name)

    def count_active_users(end_date: date, window_days: int) -> int:
        return len(
            set().union(
                *(
                    names
                    for day, names in users_by_day.items()
                    if 0 <= (end_date - day).days < window_days
                )
            )
        )

    estimated = estimates.query_approx_rolling_active_users(spark, any_tables).collect()
    expected = {
        day: tuple(
            approx_count(count_active_users(day, window_days))
            for window_days in (1, 7, 30)
        )
        for day in users_by_day
    }
    assert {row.visit_day: row[1:] for row in estimated} == expected


def test_sketches_from_separate_batches_merge_over_date_range(spark):
    batches = [
        [visit("ann"), visit("bob", time=90_000)],
        [visit("ann", time=90_000), visit("cy", time=900_000)],
    ]
    first_df, second_df = (
        estimates.build_daily_sketches(make_df(spark, batch, VISITS_SCHEMA))
        for batch in batches
    )
    assert (
        estimates.estimate_active_users_between(
            first_df.union(second_df), date(2024, 3, 1), date(2024, 3, 2)
        )
        .first()
        .users
        == 2
    )


def test_total_percentiles(spark, any_tables):
    sums = sorted(
        total
        for name, total in select(any_tables, AMOUNT_SUMS_SQL)
        if None not in (name, total)
    )
    estimated = sorted(
        estimates.query_approx_total_percentiles(spark, any_tables).collect()
    )
    assert [row.pct for row in estimated] == [1, 10, 25, 50, 75, 90, 99]
    for percentile, n, value in estimated:
        rank_tolerance = 0.001 * n + 1
        assert n == len(sums) and value in sums
        assert (
            bisect_left(sums, value) + 1 - rank_tolerance
            <= percentile * n / 100
            <= bisect_right(sums, value) + rank_tolerance
        )


def test_hot_keys(spark, any_tables):
    hot_keys = estimates.query_approx_hot_keys(spark, any_tables).collect()
    for column in ("username", "site"):
        counts = Counter(
            value
            for (value,) in select(any_tables, f"SELECT {column} FROM site_visits")
        )
        del counts[None]
        n = counts.total()
        rows_by_key = {
            row.key_value: row for row in hot_keys if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * n
        } <= rows_by_key.keys()
        for value, row in rows_by_key.items():
            assert (
                counts[value] >= 0.005 * n
                and abs(row.approx_rows - counts[value]) <= 0.002 * n
                and row.n_rows == n
            )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS name"
    [hot_key] = estimates.approx_hot_keys(
        spark.range(0, 300_000, 1, 70).selectExpr(name_expr), ["name"]
    ).collect()
    assert hot_key.key_value == "" and abs(hot_key.approx_rows - 3000) <= 300


def test_source_overlap(spark, any_tables):
    sql_by_source = {
        "profiles": f"SELECT {JOIN_KEY_SQL} FROM stored_profiles",
        "transactions": "SELECT username FROM user_transactions",
        "visits": "SELECT username FROM site_visits",
    }
    keys_by_source = {
        source: set(select(any_tables, sql)) - {(None,)}
        for source, sql in sql_by_source.items()
    }
    pairs = estimates.query_approx_source_overlap(spark, any_tables).collect()
    assert [row[:2] for row in pairs] == list(combinations(sql_by_source, 2))
    for row in pairs:
        a = keys_by_source[row.source_a]
        b = keys_by_source[row.source_b]
        assert row[2:5] == (
            approx_count(len(a)),
            approx_count(len(b)),
            approx_count(len(a | b)),
        )
        assert row.approx_shared == pytest.approx(
            len(a & b), abs=max(3, 0.05 * len(a | b))
        )
