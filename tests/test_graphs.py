"""Test graph-based reports against brute-force reference implementations."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from custweave.analytics.identity import query_identity_clusters
from custweave.analytics.journeys import query_site_importance
from custweave.operators import pagerank
from custweave.sources.tables import read_profiles, read_visits
from tests import brute_force
from tests.compare import assert_same_rows


def test_identity_clusters(spark, any_tables):
    edges = []
    for row in read_profiles(spark, any_tables).collect():
        phone_numbers = [
            re.sub("[^0-9]", "", number or "") for number in (row.phone, row.cell)
        ]
        identifiers = [
            ("number", number) for number in phone_numbers if number.strip("0")
        ] + [("own", row.profile_id)]
        if email := (row.email or "").strip(" ").lower():
            identifiers.append(("email", email))
        edges += [(row.profile_id, identifier) for identifier in identifiers]
    clusters = {
        node: [member for member in members if isinstance(member, int)]
        for node, members in brute_force.components(edges).items()
        if isinstance(node, int)
    }
    expected = [
        (node, min(members), len(members)) for node, members in clusters.items()
    ]
    assert_same_rows(query_identity_clusters(spark, any_tables), expected)


def test_site_importance(spark, any_tables):
    visits = sorted(
        set(
            read_visits(spark, any_tables)
            .select("username", "visited_at", "site")
            .dropna()
            .collect()
        )
    )
    transitions = [
        (a.site, b.site)
        for a, b in pairwise(visits)
        if a.username == b.username
        and a.site != b.site
        and (b.visited_at - a.visited_at).total_seconds() <= 1800
    ]
    scores = brute_force.pagerank(Counter(transitions))
    outbound_counts, inbound_counts = map(Counter, zip(*transitions))

    ranked = query_site_importance(spark, any_tables).collect()
    assert_same_rows(
        [row[:3] for row in ranked],
        [(site, inbound_counts[site], outbound_counts[site]) for site in scores],
    )
    assert {row.site: row.score for row in ranked} == pytest.approx(scores, rel=1e-8)


def test_pagerank_iterations_use_one_shuffle_partition_per_core(
    spark, configure, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def fake_walk(transitions, ranks, keys, tolerance):
        partition_counts.append(
            int(transitions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return ranks.selectExpr("id", "rank AS score")

    configure({"spark.sql.shuffle.partitions": str(2 * num_cores)})
    monkeypatch.setattr(pagerank, "_walk", fake_walk)
    pagerank.pagerank(
        spark.range(60_000 * num_cores).selectExpr("id % 1000", "id DIV 1000", "1")
    )
    assert partition_counts == [num_cores]
