"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from custweave.analytics import customers, journeys, sites
from custweave.plans import amount_totals, enrichment
from custweave.plans.customer_profiles import customer_profiles
from custweave.plans.run import build_customers_from_sources
from custweave.plans.site_counts import site_counts
from custweave.quality import join_losses, profile_checks
from custweave.sources.tables import (
    read_profiles,
    read_responses,
    read_transactions,
    read_visits,
)
from tests.compare import get_query_plan


def get_physical_plan(df) -> str:
    return get_query_plan(df).partition("== Physical Plan ==")[2]


def test_source_jobs_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, tables
):
    dfs_by_read_schema = {
        "struct<username:string,site:string>": site_counts(read_visits(spark, tables)),
        "struct<username:string,amount:decimal(18,2)>": amount_totals.amount_totals(
            read_transactions(spark, tables)
        ),
    }
    for read_schema, df in dfs_by_read_schema.items():
        plan = get_physical_plan(df)
        assert (
            f"ReadSchema: {read_schema}" in plan
            and "partial_" in plan
            and plan.count("Exchange") == 1
        )


def test_end_to_end_plan_has_no_python_udfs(spark, tables):
    sources = (
        read(spark, tables) for read in (read_visits, read_responses, read_transactions)
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(build_customers_from_sources(*sources))
    )


def test_filtering_profiles_does_not_reparse_json(spark, tables):
    profiles = customer_profiles(read_responses(spark, tables))
    assert get_physical_plan(profiles.where("username IS NOT NULL")).count(
        "from_json"
    ) == get_physical_plan(profiles).count("from_json")


def test_enrichment_skips_counts_join_when_counts_are_dropped(
    spark, tables, as_if_large
):
    counts = (
        read_visits(spark, tables).select("username", "site").toDF("username", "cnt")
    )
    totals = amount_totals.query_sum_by_key(spark, tables)
    plan = get_physical_plan(
        enrichment.enrich_customers(read_profiles(spark, tables), counts, totals)
    )
    assert plan.count("SortMergeJoin") == 1 and "site#" not in plan


def test_wide_profiles_are_shuffled_once_for_both_lookups(spark, tables, as_if_large):
    counts = site_counts(read_visits(spark, tables))
    totals = amount_totals.query_sum_by_key(spark, tables)
    profiles = read_profiles(spark, tables)
    plan = get_physical_plan(
        enrichment.enrich_customers(profiles, counts, totals, keep_counts=True)
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(username#\d+, _slice", plan)) == 3
    )


@pytest.mark.parametrize(
    "query", [customers.query_top_spenders, sites.query_top_sites_per_user]
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, tables, as_if_large, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, tables))
    )


def test_preview_avoids_global_sort_and_prunes_credentials(spark, tables):
    plan = get_physical_plan(profile_checks.query_preview_rows(spark, tables))
    assert "TakeOrderedAndProject" in plan and "password" not in plan


def test_date_filters_are_pushed_down_to_scans(spark, tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(customers.query_dormant_profiles(spark, tables))
    assert "LessThan(visited_at" in plan and "LessThan(txn_at" in plan


@pytest.mark.parametrize(
    "query",
    [
        enrichment.query_join_left_chain,
        enrichment.query_join_left_using,
        join_losses.query_username_near_matches,
        journeys.query_last_visit_attribution,
        journeys.query_visit_sessions,
        sites.query_site_audience,
    ],
)
def test_large_tables_use_equi_joins_and_broadcast_only_hot_keys(
    spark, tables, as_if_large, query
):
    plan = get_physical_plan(query(spark, tables))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)
    assert all(
        "LocalTableScan [_hot_hash" in child
        for child in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )
