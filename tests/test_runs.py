"""Operational tests for the batch jobs: failures, restarts and output validation."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from custweave.operators.columns import MissingColumnsError
from custweave.plans.amount_totals import amount_totals, publish_amount_totals
from custweave.plans.enrichment import enrich_customers, publish_customers
from custweave.plans.run import (
    RunFailedError,
    Sources,
    build_customers_from_sources,
    run_all,
)
from custweave.plans.validation import (
    ValidationError,
    run_and_validate,
    validate_outputs,
)
from custweave.sinks.parquet import replace_parquet
from custweave.sources.tables import (
    RESPONSES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    VISITS_SCHEMA,
    IncompleteFolderError,
)
from tests.compare import assert_same_rows, get_file_mtimes
from tests.rows import document, make_df, to_decimal, response, transaction, visit


def make_sources(spark, usernames=("ann1",), amount="7.90") -> Sources:
    body = document(*({"username": username} for username in usernames))
    visits = make_df(spark, [visit("ann")], VISITS_SCHEMA)
    responses = make_df(spark, [response(1, body)], RESPONSES_SCHEMA)
    transactions = make_df(spark, [transaction("ann", amount)], TRANSACTIONS_SCHEMA)
    return Sources(lambda: visits, lambda: responses, lambda: transactions)


def unreachable():
    # The password is a dummy test value.
    raise ConnectionError("no route to host, password=made-up")


def read_final_totals(spark, folders):
    return spark.read.parquet(folders.customers).select("username", "total")


def test_totals_are_truncated_after_summing_and_overflows_are_reported(spark, folders):
    amounts = [
        ("ann", "0.60"),
        ("ann", "0.60"),
        ("bob", "-2.90"),
        ("cy", None),
        (None, "5"),
        ("bulk", "3000000000"),
    ]
    transactions = make_df(
        spark, [transaction(*row) for row in amounts], TRANSACTIONS_SCHEMA
    )
    expected = [("ann", 1), ("bob", -2), ("cy", None), (None, 5), ("bulk", None)]
    assert_same_rows(publish_amount_totals(transactions, folders), expected)
    assert_same_rows(
        spark.read.parquet(folders.report("overflowing_totals")),
        [("bulk", to_decimal(3_000_000_000))],
    )

    with pytest.raises(PySparkException, match="does not fit"):
        publish_amount_totals(transactions, folders, on_overflow="error")
    assert_same_rows(spark.read.parquet(folders.amount_totals), expected)


@pytest.mark.parametrize(
    ("amount_type", "expected"),
    [
        ("bigint", -1294967296),
        ("decimal(18,2)", -1294967296),
        ("float", 2147483647),
        ("string", 2147483647),
    ],
)
def test_legacy_overflow_policy_depends_on_amount_type(spark, amount_type, expected):
    transactions = spark.sql(
        f"SELECT 'ann' AS username, CAST(3000000000 AS {amount_type}) AS amount"
    )
    assert_same_rows(amount_totals(transactions, "legacy"), [("ann", expected)])


def test_amount_totals_job_fails_before_writing_if_column_is_missing(spark, folders):
    with pytest.raises(MissingColumnsError, match="amount"):
        publish_amount_totals(make_df(spark, [("ann",)], "username string"), folders)
    assert not Path(folders.root).exists()


def test_enrichment_strips_digits_from_profile_usernames_only(spark):
    profiles = make_df(
        spark,
        list(enumerate(["ann1", "2ann", "bob1", "Ann", "77", None])),
        "id int, username string",
    )
    counts = make_df(spark, [("bob", 4)], "username string, cnt long")
    totals = make_df(
        spark,
        [("ann", 7), ("bob1", 8), ("", 9), (None, 10)],
        "username string, total int",
    )
    enriched = enrich_customers(profiles, counts, totals)
    assert enriched.columns == ["username", "id", "total"]
    expected = [
        ("ann", 0, 7),
        ("ann", 1, 7),
        ("bob", 2, None),
        ("Ann", 3, None),
        ("", 4, 9),
        (None, 5, None),
    ]
    assert_same_rows(enriched, expected)


def test_staged_and_unstaged_runs_match(spark, odd_tables, folders):
    sources = Sources.from_tables(spark, odd_tables)
    run_all(spark, sources, folders)
    unstaged = build_customers_from_sources(
        sources.visits(), sources.responses(), sources.transactions()
    )
    assert_same_rows(spark.read.parquet(folders.customers), unstaged)


def test_restart_reuses_completed_jobs_and_reruns_incomplete_jobs(spark, folders):
    sources = make_sources(spark)
    with pytest.raises(RunFailedError, match="amount_totals"):
        run_all(
            spark, replace(sources, transactions=unreachable), folders, run_id="night"
        )
    Path(folders.profiles, "_SUCCESS").unlink()
    with pytest.raises(IncompleteFolderError):
        publish_customers(spark, folders)
    assert not Path(folders.customers).exists()

    report = run_all(
        spark, replace(sources, visits=unreachable), folders, run_id="night"
    )
    assert [outcome.status for outcome in report.outcomes] == [
        "reused",
        "succeeded",
        "succeeded",
        "succeeded",
    ]
    assert_same_rows(read_final_totals(spark, folders), [("ann", 7)])


def test_continue_on_failure_falls_back_to_stale_output(spark, folders, caplog):
    run_all(spark, make_sources(spark), folders)
    mtimes_before = get_file_mtimes(folders.amount_totals)
    failing_sources = replace(
        make_sources(spark, ["ann1", "ann2"]), transactions=unreachable
    )
    report = run_all(
        spark, failing_sources, folders, run_id="second", continue_on_failure=True
    )

    assert get_file_mtimes(folders.amount_totals) == mtimes_before
    assert_same_rows(read_final_totals(spark, folders), [("ann", 7), ("ann", 7)])
    assert report.stale_folders == [folders.amount_totals]
    report_json = Path(folders.report("run-second.json")).read_text()
    assert (
        json.loads(report_json)["jobs"]["amount_totals"]["cause"] == "ConnectionError"
    )
    assert "made-up" not in report_json + caplog.text


@pytest.mark.parametrize(
    "side_output", ["reports/overflowing_totals", "quarantine/responses"]
)
def test_side_output_failure_leaves_main_output_unchanged_and_reported_stale(
    spark, folders, side_output
):
    run_all(spark, make_sources(spark), folders)
    Path(folders.root, side_output, "in-the-way.txt").touch()
    before = {
        folder: get_file_mtimes(folder)
        for folder in (folders.amount_totals, folders.profiles)
    }
    report = run_all(
        spark, make_sources(spark, ["ann2"], "99"), folders, continue_on_failure=True
    )
    assert len(report.stale_folders) == 1
    assert report.stale_folders == [
        folder for folder, mtimes in before.items() if get_file_mtimes(folder) == mtimes
    ]


def test_full_run_applies_overflow_policy_and_validates_with_keep_counts(
    spark, folders
):
    sources = make_sources(spark, amount="3000000000")
    run_and_validate(spark, sources, folders.root, keep_counts=True, on_overflow="wrap")
    with pytest.raises(RunFailedError, match="amount_totals"):
        run_all(spark, sources, folders, on_overflow="error")
    assert spark.read.parquet(folders.customers).select("cnt", "total").collect() == [
        (1, -1294967296)
    ]


def test_continue_on_failure_raises_without_previous_output(spark, folders):
    with pytest.raises(RunFailedError, match="site_counts .* customer_enrichment"):
        run_all(
            spark,
            replace(make_sources(spark), visits=unreachable),
            folders,
            continue_on_failure=True,
        )


def test_validation_fails_on_wrong_counts_wrong_types_and_missing_folders(
    spark, folders
):
    sources = make_sources(spark)
    run_all(spark, sources, folders)
    customers = spark.read.parquet(folders.customers)
    replace_parquet(customers.union(customers), folders.customers)
    with pytest.raises(
        ValidationError, match="finalcustomer has 2 rows, but the sources imply 1"
    ):
        validate_outputs(spark, sources, folders)

    replace_parquet(
        make_df(spark, [("ann", 7)], "username string, total long"),
        folders.amount_totals,
    )
    with pytest.raises(ValidationError, match="total_amount_data has the columns"):
        validate_outputs(spark, sources, folders)

    Path(folders.site_counts, "_SUCCESS").unlink()
    with pytest.raises(ValidationError, match="sitecount is missing"):
        validate_outputs(spark, sources, folders)


def test_intermediates_are_dropped_only_after_validation_passes(spark, folders):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sources = make_sources(spark)
    run_all(spark, make_sources(spark, amount="99"), folders)
    report = run_and_validate(spark, sources, folders.root, drop_intermediates=True)
    assert [row.valid for row in report.collect()] == [True] * 4
    assert not [
        *shared_dir.glob("intermediates-*"),
        *Path(folders.root).glob("sitecount"),
    ]
    assert_same_rows(read_final_totals(spark, folders), [("ann", 7)])

    visit_dfs = iter([sources.visits(), sources.visits().limit(0)])
    with pytest.raises(ValidationError):
        run_and_validate(
            spark,
            replace(sources, visits=visit_dfs.__next__),
            folders.root,
            drop_intermediates=True,
        )
    assert len(list(shared_dir.glob("intermediates-*/*/_SUCCESS"))) == 3
