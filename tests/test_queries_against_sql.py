"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest

from custweave.analytics import customers, habits, journeys, sites
from custweave.plans import (
    amount_totals,
    customer_profiles,
    enrichment,
    run,
    site_counts,
    validation,
)
from custweave.quality import deliveries, join_losses, profile_checks, response_drift
from custweave.settings import session_settings
from custweave.sources import notifications, responses
from custweave.sources import tables as source_tables
from custweave.streaming import uploads
from custweave.upkeep import (
    daily_totals,
    extracts,
    monthly_totals,
    profiles,
    snapshots,
    transactions,
)
from tests.compare import assert_matches_sql
from tests.odd_rows import LARGE_DATA_CONF
from tests.sweep import run_query_checks

EXPECTED_SQL = {
    amount_totals.query_cast_to_int: amount_totals.OVERFLOW_POLICIES_SQL,
    amount_totals.query_job_amount_totals: amount_totals.AMOUNT_TOTALS_SQL,
    amount_totals.query_job_amount_totals_csv: amount_totals.CSV_TOTALS_SQL,
    amount_totals.query_job_amount_totals_json: amount_totals.JSON_TOTALS_SQL,
    amount_totals.query_sum_by_key: amount_totals.AMOUNT_SUMS_SQL,
    customer_profiles.query_job_customer_profiles: customer_profiles.CUSTOMER_PROFILES_SQL,
    customers.query_customer_summary: customers.CUSTOMER_SUMMARY_SQL,
    customers.query_dormant_profiles: customers.DORMANT_PROFILES_SQL,
    customers.query_spend_by_region: customers.SPEND_BY_REGION_SQL,
    customers.query_top_spenders: customers.TOP_SPENDERS_SQL,
    daily_totals.query_restate_daily_totals: daily_totals.RESTATED_DAILY_TOTALS_SQL,
    deliveries.query_arrival_delays: deliveries.ARRIVAL_DELAYS_SQL,
    deliveries.query_file_notification_check: deliveries.ANNOUNCEMENT_FINDINGS_SQL,
    deliveries.query_missed_triggers: deliveries.MISSED_TRIGGERS_SQL,
    deliveries.query_transaction_file_audit: deliveries.FILE_AUDIT_SQL,
    deliveries.query_trigger_bursts: deliveries.TRIGGER_BURSTS_SQL,
    enrichment.query_enrich_on_clean_keys: enrichment.CLEAN_KEY_ENRICHMENT_SQL,
    enrichment.query_job_customer_enrichment: enrichment.ENRICHED_PROFILES_SQL,
    enrichment.query_join_left_chain: enrichment.PROFILE_COUNTS_AND_TOTALS_SQL,
    enrichment.query_join_left_using: enrichment.TRANSACTIONS_WITH_PROFILES_SQL,
    enrichment.query_strip_digits: enrichment.PROFILE_KEYS_SQL,
    extracts.query_drop_columns: extracts.PROFILES_WITHOUT_CREDENTIALS_SQL,
    extracts.query_enrichment_changes: extracts.ENRICHMENT_CHANGES_SQL,
    extracts.query_masked_customer_export: extracts.MASKED_CUSTOMERS_SQL,
    extracts.query_replace_column: extracts.CONTACT_LIST_SQL,
    habits.query_cohort_retention: habits.COHORT_RETENTION_SQL,
    habits.query_rfm_scores: habits.RFM_SCORES_SQL,
    habits.query_running_spend: habits.RUNNING_SPEND_SQL,
    join_losses.query_amount_reconciliation: join_losses.AMOUNT_RECONCILIATION_SQL,
    join_losses.query_source_coverage: join_losses.SOURCE_COVERAGE_SQL,
    join_losses.query_unmatched_spenders: join_losses.UNMATCHED_SPENDERS_SQL,
    join_losses.query_username_collisions: join_losses.USERNAME_COLLISIONS_SQL,
    join_losses.query_username_near_matches: join_losses.USERNAME_NEAR_MATCHES_SQL,
    journeys.query_last_visit_attribution: journeys.LAST_VISIT_ATTRIBUTION_SQL,
    journeys.query_visit_sessions: journeys.VISIT_SESSIONS_SQL,
    monthly_totals.query_merge_amount_totals: monthly_totals.MERGED_TOTALS_SQL,
    notifications.query_flatten_structs: notifications.STORAGE_RECORDS_SQL,
    notifications.query_route_object_events: notifications.ROUTED_EVENTS_SQL,
    profile_checks.query_preview_rows: profile_checks.NEWEST_PROFILES_SQL,
    profile_checks.query_profile_column_stats: profile_checks.PROFILE_COLUMN_STATS_SQL,
    profile_checks.query_profile_rule_checks: profile_checks.BROKEN_RULES_SQL,
    profiles.query_profile_address_history: profiles.ADDRESS_HISTORY_SQL,
    profiles.query_upsert_profiles: profiles.UPSERTED_PROFILES_SQL,
    response_drift.query_flatten_extra_fields: response_drift.EXTRA_FIELDS_SQL,
    response_drift.query_infer_response_schema: response_drift.RESPONSE_SCHEMA_SQL,
    responses.query_explode_array: responses.USERNAME_ORIGINS_SQL,
    responses.query_parse_json_documents: responses.RESPONSE_OUTCOMES_SQL,
    run.query_customers_unstaged: run.FINAL_CUSTOMERS_SQL,
    run.query_job_end_to_end: run.FINAL_CUSTOMERS_SQL,
    site_counts.query_job_site_counts: site_counts.SITE_COUNTS_SQL,
    sites.query_count_by_key: sites.NAMED_VISITS_SQL,
    sites.query_frequent_site_sets: sites.FREQUENT_SITE_SETS_SQL,
    sites.query_site_audience: sites.SITE_AUDIENCE_SQL,
    sites.query_top_sites_per_user: sites.TOP_SITES_SQL,
    snapshots.query_job_backfill_snapshots: snapshots.MONTHLY_SNAPSHOTS_SQL,
    source_tables.query_scan_parquet: source_tables.RAW_TRANSACTIONS_SQL,
    transactions.query_consolidate_transactions: transactions.CONSOLIDATED_TRANSACTIONS_SQL,
    transactions.query_dedupe_transactions: transactions.LATEST_TRANSACTIONS_SQL,
    transactions.query_redelivery_inflation: transactions.REDELIVERY_INFLATION_SQL,
    uploads.query_job_refresh_on_upload: uploads.REFRESHED_CUSTOMERS_SQL,
    validation.query_job_validate_outputs: validation.OUTPUT_FIGURES_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", EXPECTED_SQL, ids=lambda query: query.__name__.removeprefix("query_")
)


@pytest.fixture(scope="module")
def ordinary_outcomes(request, spark, tables):
    return run_query_checks(
        request,
        lambda query: assert_matches_sql(
            query(spark, tables), EXPECTED_SQL[query], tables
        ),
    )


@pytest.fixture(scope="module")
def odd_outcomes(request, spark, odd_tables):
    def check_query(query) -> None:
        assert_matches_sql(query(spark, odd_tables), EXPECTED_SQL[query], odd_tables)

    with session_settings(spark, LARGE_DATA_CONF):
        return run_query_checks(request, check_query)


@parametrize_queries
def test_matches_sql_on_typical_data(ordinary_outcomes, query):
    ordinary_outcomes[query].result()


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_conf(odd_outcomes, query):
    odd_outcomes[query].result()
