"""Test the models against simple baselines on held-out data and on injected cases. All personal data is synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from custweave.functions.times import SECONDS_PER_DAY, timestamp_literal
from custweave.models.linkage import link_profiles, query_profile_record_linkage
from custweave.models.next_month import (
    query_purchase_propensity,
    query_spend_forecast,
    forecast_spend,
)
from custweave.models.recommendations import query_site_recommendations, recommend_sites
from custweave.models.segments import (
    ENGAGEMENT_METRICS,
    segment_customers,
    query_customer_segments,
)
from custweave.models.unusual_accounts import (
    query_unusual_account_scores,
    score_account_anomalies,
)
from custweave.sources.tables import (
    TRANSACTIONS_SCHEMA,
    VISITS_SCHEMA,
    read_profiles,
    read_transactions,
    read_visits,
)
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import PROFILES_SCHEMA, make_df, profile, transaction, visit

JUNE = date(2024, 6, 1)

OUTCOMES_SQL = """
SELECT username, count(*) FILTER (amount > 0 AND month = '2024-05-01') AS may_purchases,
       coalesce(sum(amount) FILTER (amount > 0 AND month = '2024-05-01'), 0) AS may_spend,
       coalesce(sum(amount) FILTER (amount > 0 AND month = '2024-06-01'), 0) AS june_spend
FROM (SELECT username, date_trunc('month', txn_at) AS month, amount FROM user_transactions
      UNION ALL SELECT username, date_trunc('month', visited_at), NULL FROM site_visits)
WHERE username IS NOT NULL GROUP BY username HAVING min(month) < '2024-06-01'
"""

ENGAGEMENT_SQL = """
SELECT username, count(site), count(*) FILTER (amount > 0), coalesce(sum(amount) FILTER (amount > 0), 0)
FROM (FROM site_visits UNION ALL BY NAME FROM user_transactions) WHERE username IS NOT NULL GROUP BY username
"""


def join_outcomes(predictions, tables: str) -> pd.DataFrame:
    outcomes = connect_duckdb(tables).sql(OUTCOMES_SQL)
    outcomes = pd.DataFrame(outcomes.fetchall(), columns=outcomes.columns)
    merged = pd.DataFrame(predictions.collect(), columns=predictions.columns).merge(
        outcomes, "outer", validate="1:1"
    )
    assert not merged.isna().any(axis=None)
    return merged


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_segments_have_lower_inertia_than_quintile_baseline(spark, tables):
    rows = query_customer_segments(spark, tables).collect()
    points = np.log1p(
        [[float(row[name]) for name in ENGAGEMENT_METRICS] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )

    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    quintiles = np.array_split(points[points.sum(axis=1).argsort()], 5)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() < sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in quintiles
    )
    assert centroids[0].sum() < centroids[4].sum()


def test_segment_metrics_match_sql_on_edge_cases(spark, odd_tables):
    segmented = query_customer_segments(spark, odd_tables).where(
        col("segment").between(0, 4)
    )
    assert_same_rows(
        segmented.drop("segment"),
        connect_duckdb(odd_tables).sql(ENGAGEMENT_SQL).fetchall(),
    )


def test_segmentation_handles_fewer_points_than_segments(spark):
    visits = make_df(
        spark, [visit("ann"), visit("bob"), visit("cy"), visit("cy")], VISITS_SCHEMA
    )
    segmented = segment_customers(visits, make_df(spark, [], TRANSACTIONS_SCHEMA))
    assert_same_rows(
        segmented.select("username", "segment"), [("ann", 0), ("bob", 0), ("cy", 1)]
    )


def test_propensity_beats_previous_month_baseline(spark, tables):
    results = join_outcomes(query_purchase_propensity(spark, tables), tables)
    assert compute_roc_auc(results.score, results.bought) > compute_roc_auc(
        results.may_purchases, results.bought
    )
    assert abs(results.score.mean() - results.bought.mean()) < 0.1


def test_forecast_beats_constant_and_previous_month_baselines(spark, tables):
    results = join_outcomes(query_spend_forecast(spark, tables), tables)
    actual = np.log1p(results.june_spend.astype(float))

    def compute_msle(forecast: pd.Series) -> float:
        return ((np.log1p(forecast.astype(float)) - actual) ** 2).mean()

    assert compute_msle(results.forecast_spend) < min(
        compute_msle(results.may_spend), actual.var(ddof=0)
    )


def test_predictions_stay_in_range_on_edge_cases(spark, odd_tables):
    propensities = join_outcomes(
        query_purchase_propensity(spark, odd_tables), odd_tables
    )
    assert (
        propensities.score.between(0, 1).all()
        and (propensities.bought == (propensities.june_spend > 0)).all()
    )
    forecasts = join_outcomes(query_spend_forecast(spark, odd_tables), odd_tables)
    assert (
        forecasts.forecast_spend.between(0, 1e30).all()
        and (forecasts.actual_spend == forecasts.june_spend).all()
    )


def test_forecast_falls_back_to_mean_with_insufficient_history(spark):
    transactions = make_df(
        spark, [transaction("ann", "9.00", 70 * SECONDS_PER_DAY)], TRANSACTIONS_SCHEMA
    )
    assert_same_rows(
        forecast_spend(make_df(spark, [], VISITS_SCHEMA), transactions, JUNE),
        [("ann", 9.0, 0)],
    )


def test_forecast_does_not_leak_future_data(spark, tables):
    visits = read_visits(spark, tables).where(
        col("visited_at") < timestamp_literal(JUNE)
    )
    transactions = read_transactions(spark, tables).where(
        col("txn_at") < timestamp_literal(JUNE)
    )
    expected = dict(
        forecast_spend(visits, transactions, JUNE).drop("actual_spend").collect()
    )
    assert dict(
        query_spend_forecast(spark, tables).drop("actual_spend").collect()
    ) == pytest.approx(expected)


def get_visited_sites(
    spark, tables: str, start: datetime, end: datetime
) -> dict[str, set]:
    sites = defaultdict(set)
    for name, site, time in (
        read_visits(spark, tables)
        .select("username", "site", "visited_at")
        .dropna()
        .collect()
    ):
        if start <= time < end:
            sites[name].add(site)
    return sites


def get_validated_suggestions(
    spark, tables: str, visited_sites: dict[str, set]
) -> dict[str, set]:
    """Return the suggested sites per username, asserting that each user gets as many unvisited sites as possible (up to five)."""
    suggestions = defaultdict(dict)
    for name, rank, site in query_site_recommendations(spark, tables).collect():
        suggestions[name][site] = rank
    all_sites = set().union(*visited_sites.values())
    assert suggestions.keys() <= visited_sites.keys()
    for name, sites in visited_sites.items():
        assert suggestions[name].keys() <= all_sites - sites
        assert sorted(suggestions[name].values()) == list(
            range(1, min(5, len(all_sites - sites)) + 1)
        )
    return {name: set(sites) for name, sites in suggestions.items()}


def test_recommendations_beat_popularity_baseline(spark, tables):
    visited_sites = get_visited_sites(spark, tables, datetime.min, datetime(2024, 6, 1))
    holdout_sites = get_visited_sites(
        spark, tables, datetime(2024, 6, 1), datetime(2024, 7, 1)
    )
    visitor_counts = Counter(site for sites in visited_sites.values() for site in sites)
    popular_sites = sorted(
        visitor_counts, key=lambda site: (-visitor_counts[site], site)
    )
    baseline = {
        name: [site for site in popular_sites if site not in sites][:5]
        for name, sites in visited_sites.items()
    }

    def count_hits(suggestions: dict) -> int:
        return sum(
            bool(holdout_sites[name].intersection(sites))
            for name, sites in suggestions.items()
        )

    assert count_hits(
        get_validated_suggestions(spark, tables, visited_sites)
    ) > 1.1 * count_hits(baseline)


def test_recommends_all_remaining_sites_when_few_are_unvisited(
    spark, odd_tables, as_if_large
):
    get_validated_suggestions(
        spark,
        odd_tables,
        get_visited_sites(spark, odd_tables, datetime.min, datetime(2024, 6, 1)),
    )


def test_recommendations_are_independent_of_future_data_and_partitioning(
    spark, tables, configure
):
    expected = query_site_recommendations(spark, tables).collect()
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    history = (
        read_visits(spark, tables)
        .where(col("visited_at") < timestamp_literal(JUNE))
        .repartition(5)
    )
    assert_same_rows(recommend_sites(history, JUNE), expected)


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(5)
    names = [f"user{i}" for i in range(200)]
    visits = [
        visit(name, time=rng.randrange(90 * SECONDS_PER_DAY))
        for name in rng.choices(names, k=2000) + ["shared"] * 3000
    ]
    buyers = rng.choices(names, k=900)
    transactions = [
        transaction(name, rng.randint(5, 90), rng.randrange(90 * SECONDS_PER_DAY))
        for name in buyers
    ]
    transactions += [
        transaction("user0", 10**9),
        transaction("user1", -(10**6)),
        transaction(None, None, None),
    ]
    sources = make_df(spark, visits, VISITS_SCHEMA), make_df(
        spark, transactions, TRANSACTIONS_SCHEMA
    )
    scored = score_account_anomalies(*sources)
    flagged = dict(
        scored.where("needs_review").select("username", "main_signal").collect()
    )
    assert flagged.keys() == {"shared", "user0", "user1"}
    assert flagged["user1"] == "refunds" and flagged["shared"] in (
        "visits",
        "events_per_day",
    )


def test_flags_overflowing_totals_and_keeps_review_rate_low(spark, tables):
    rows = query_unusual_account_scores(spark, tables).collect()
    assert all(row.needs_review for row in rows if abs(row.amount_sum or 0) >= 2**31)
    assert max(rows, key=lambda row: row.n_visits).needs_review
    assert sum(row.needs_review for row in rows) < 0.02 * len(rows)


def test_every_username_gets_finite_anomaly_score_on_edge_cases(spark, odd_tables):
    scores = dict(
        query_unusual_account_scores(spark, odd_tables)
        .select("username", "score")
        .collect()
    )
    assert scores.keys() == {
        row[0] for row in connect_duckdb(odd_tables).sql(ENGAGEMENT_SQL).fetchall()
    }
    assert np.isfinite(list(scores.values())).all()


def test_linkage_matches_injected_duplicates_but_not_relatives_or_placeholders(
    spark, as_if_large
):
    rng = random.Random(6)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=7))

    people = [
        {
            "first": random_word(),
            "last": random_word(),
            "dob": (i + 200) * SECONDS_PER_DAY,
            "street": random_word(),
        }
        for i in range(150)
    ]
    match_mutations = [
        lambda p: {"street": random_word(), "first": f" {p['first'].upper()}"},
        lambda p: {"last": p["last"][:3] + "z" + p["last"][4:]},
        lambda p: {"first": p["first"][1:], "street": None},
        lambda p: {"dob": None},
        lambda p: {"dob": p["dob"] * 1000, "street": random_word()},
        lambda p: {"last": random_word()},
        lambda p: {"last": None, "street": random_word()},
        lambda p: {"first": None, "street": random_word()},
    ]
    non_match_mutations = [
        lambda p: {"first": random_word()},
        lambda p: {"dob": p["dob"] + 9000 * SECONDS_PER_DAY},
        lambda p: {"dob": None, "street": random_word()},
    ]
    mutations = (match_mutations + non_match_mutations) * 4
    variants = [
        {**person, **mutate(person)} for person, mutate in zip(people, mutations)
    ]
    placeholders = [
        {"first": "test", "last": "test", "dob": 0, "street": "none"}
    ] * 90 + [{}]
    rows = [
        profile(profile_id, **fields)
        for profile_id, fields in enumerate(people + variants + placeholders)
    ]

    linked = link_profiles(make_df(spark, rows, PROFILES_SCHEMA))
    original_ids = {
        len(people) + i: i
        for i, mutate in enumerate(mutations)
        if mutate in match_mutations
    }
    assert_same_rows(
        linked.select("profile_id", "person_id"),
        [(n, original_ids.get(n, n)) for n in range(len(rows))],
    )


def test_linkage_tolerates_typo_in_names_of_any_length(spark):
    rng = random.Random(7)

    def random_word(length: int = 7) -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=length))

    lengths = [2, 3, 4, 256, 257, 20_000]
    people = [
        {"first": random_word(), "last": random_word(size), "dob": n * SECONDS_PER_DAY}
        for n, size in enumerate(lengths + [7] * 150)
    ]
    people = [person | {"street": random_word()} for person in people]
    mistyped = [
        person | {"last": f"z{person['last'][1:]}", "street": random_word()}
        for person in people[: len(lengths)]
    ]
    rows = [
        profile(profile_id, **fields)
        for profile_id, fields in enumerate(people + mistyped)
    ]
    linked = link_profiles(make_df(spark, rows, PROFILES_SCHEMA)).select(
        "profile_id", "person_id"
    )
    assert_same_rows(
        linked,
        [(profile_id, profile_id % len(people)) for profile_id in range(len(rows))],
    )


def test_linkage_recall_against_held_out_email(spark, tables):
    person_ids = dict(
        query_profile_record_linkage(spark, tables)
        .select("profile_id", "person_id")
        .collect()
    )
    profile_ids_by_identity = defaultdict(list)
    for row in read_profiles(spark, tables).where(col("email").contains("@")).collect():
        profile_ids_by_identity[row.email.strip().lower(), row["first"]].append(
            row.profile_id
        )
    is_linked = [
        person_ids[a] == person_ids[b]
        for ids in profile_ids_by_identity.values()
        for a, b in combinations(ids, 2)
    ]
    assert len(is_linked) > 20 and np.mean(is_linked) > 0.9
    assert max(Counter(person_ids.values()).values()) < 10
