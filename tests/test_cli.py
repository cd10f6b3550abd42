"""Tests for the CLI commands, with input and output paths passed as arguments."""

import json
import shutil

import pytest

from custweave.cli import EXIT_LEFTOVERS, EXIT_STALE, SECRET_ENV_VAR, main
from custweave.plans.run import FINAL_CUSTOMERS_SQL
from custweave.sources.tables import table_path
from custweave.upkeep.daily_totals import DailyTotals
from custweave.upkeep.monthly_totals import MonthlyTotals
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import write_tables
from tests.rows import at, document, notification, payload, response, transaction


@pytest.fixture
def inputs(spark, odd_tables, monkeypatch) -> dict[str, list[str]]:
    monkeypatch.setenv("WAREHOUSE_FORMAT", "parquet")
    monkeypatch.setenv("WAREHOUSE_URL", table_path(odd_tables, "site_visits"))
    return {
        "transactions": ["--transactions", table_path(odd_tables, "user_transactions")],
        "responses": ["--responses", table_path(odd_tables, "api_responses")],
    }


def test_pipeline_jobs_run_individually(
    spark, odd_tables, inputs, folders, tmp_path, monkeypatch
):
    output_args = ["--output", folders.root]
    source_jobs = [
        ["site-counts"],
        ["amount-totals", *inputs["transactions"]],
        ["profiles", *inputs["responses"]],
    ]
    for step in [
        *source_jobs,
        ["enrich"],
        ["validate", *inputs["transactions"], *inputs["responses"]],
    ]:
        assert main([*step, *output_args]) == 0
    assert_matches_sql(
        spark.read.parquet(folders.customers), FINAL_CUSTOMERS_SQL, odd_tables
    )

    # Dummy secret for testing only.
    monkeypatch.setenv(SECRET_ENV_VAR, "made-up-secret")
    main(
        [
            "masked-export",
            "--customers",
            folders.customers,
            "--output",
            str(tmp_path / "export"),
        ]
    )
    assert "pseudonym" in spark.read.parquet(str(tmp_path / "export")).columns


def test_run_fetches_urls_and_uses_stale_profiles_during_outage(
    spark, inputs, folders, tmp_path, capsys
):
    response_file = tmp_path / "service.json"
    response_file.write_text(document({"username": "rare5"}))
    fetch_args = [
        "--url",
        response_file.as_uri(),
        "--schemes",
        "file",
        "--retries",
        "0",
        "--fetch-tasks",
        "1",
    ]
    command = [
        "run",
        *inputs["transactions"],
        *fetch_args,
        "--output",
        folders.root,
        "--continue-on-failure",
    ]
    assert main(command) == 0
    capsys.readouterr()

    response_file.unlink()
    assert main(command) == EXIT_STALE
    assert json.loads(capsys.readouterr().out)["stale_folders"] == [folders.profiles]
    assert_same_rows(
        spark.read.parquet(folders.customers).select("username", "total"), [("rare", 1)]
    )


def test_upload_notification_triggers_csv_ingestion_and_profile_fetch(
    spark, inputs, folders, tmp_path
):
    for folder in ("raw", "events"):
        (tmp_path / folder).mkdir()
    (tmp_path / "raw" / "a.csv").write_text(
        "txn_id,username,amount,txn_at\n1,ann,2.50,\nmade-up broken line\n"
    )
    (tmp_path / "service.json").write_text(document({"username": "ann5"}))
    (tmp_path / "urls.txt").write_text(f"{(tmp_path / 'service.json').as_uri()}\n\n")
    events_dir = write_tables(
        tmp_path / "events",
        {"object_notifications": [notification(1, payload("dir/a"))]},
    )

    transaction_args = ["--transactions", str(tmp_path / "raw"), "--format", "csv"]
    fetch_args = [
        "--url-list",
        str(tmp_path / "urls.txt"),
        "--schemes",
        "file",
        "--fetch-tasks",
        "1",
    ]
    main(
        [
            "refresh",
            "--notifications",
            events_dir,
            *transaction_args,
            *fetch_args,
            "--output",
            folders.root,
        ]
    )
    assert_same_rows(
        spark.read.parquet(folders.customers).select("username", "total"), [("ann", 2)]
    )
    assert (
        spark.read.parquet(folders.quarantine("transaction_lines")).first().line
        == "made-up broken line"
    )


def test_merge_restate_and_upsert_update_stored_tables(
    spark, odd_tables, inputs, tmp_path
):
    write_tables(tmp_path, {"user_transactions": [transaction("ann", "1.50")]})
    transaction_args = [
        "--transactions",
        table_path(str(tmp_path), "user_transactions"),
    ]
    main(["merge-totals", *transaction_args, "--output", str(tmp_path / "monthly")])
    assert MonthlyTotals(spark, str(tmp_path / "monthly")).read().first().total == 1
    main(
        [
            "restate",
            *transaction_args,
            "--delivery",
            "first",
            "--output",
            str(tmp_path / "daily"),
        ]
    )
    assert DailyTotals(spark, str(tmp_path / "daily")).read().first().amount_sum == 1.5

    profile_args = ["--profiles", table_path(odd_tables, "stored_profiles")]
    main(
        [
            "upsert-profiles",
            *profile_args,
            *inputs["responses"],
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "profiles"))
        .filter("merge_action = 'inserted'")
        .first()
        .username
        == "new5"
    )


def test_amount_totals_reads_csv_directory(spark, folders, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text(
        "txn_id,username,amount,txn_at\n1,ann,0.60,\n2,ann,0.60,\n"
    )
    main(
        [
            "amount-totals",
            "--transactions",
            str(tmp_path / "raw"),
            "--format",
            "csv",
            "--output",
            folders.root,
        ]
    )
    assert_same_rows(spark.read.parquet(folders.amount_totals), [("ann", 1)])


def test_stream_ingests_input_directory(spark, odd_tables, folders, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(odd_tables, "user_transactions"), tmp_path / "inbox")
    main(
        [
            "stream",
            "totals",
            "--transactions",
            str(tmp_path / "inbox"),
            "--output",
            folders.root,
        ]
    )
    assert (
        spark.read.parquet(folders.amount_totals)
        .filter("username = 'rare'")
        .first()
        .total
        == 1
    )
    with pytest.raises(SystemExit, match="--visits and --transactions"):
        main(["stream", "conversions", "--output", folders.root])


def test_queries_are_listed_and_shown_without_credentials(spark, odd_tables, capsys):
    main(["list"])
    assert "dormant_profiles" in capsys.readouterr().out
    main(["query", "job_customer_profiles", "--tables", odd_tables])
    stdout = capsys.readouterr().out
    assert "nationality" in stdout and "password" not in stdout


def test_query_accepts_reporting_date_only_when_supported(spark, odd_tables, tmp_path):
    output_path = str(tmp_path / "dormant")
    main(
        [
            "query",
            "dormant_profiles",
            "--tables",
            odd_tables,
            "--date",
            "2030-01-01",
            "--output",
            output_path,
        ]
    )
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(table_path(odd_tables, "stored_profiles")).count()
    )
    with pytest.raises(SystemExit, match="takes no date"):
        main(["query", "top_spenders", "--tables", odd_tables, "--date", "2030-01-01"])


def test_pseudonymization_requires_secret(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=SECRET_ENV_VAR):
        main(
            [
                "query",
                "masked_customer_export",
                "--tables",
                odd_tables,
                "--output",
                str(tmp_path / "export"),
            ]
        )
    assert not (tmp_path / "export").exists()


def test_retry_schema_inference_backfill_and_erasure_end_to_end(
    spark, inputs, tmp_path, capsys
):
    response_file = tmp_path / "service.json"
    landing_dir = tmp_path / "landed"
    output_dir = tmp_path / "output"
    response_file.write_text(document({"username": "rare5"}, {"username": "bob9"}))
    landing_dir.mkdir()
    write_tables(
        landing_dir,
        {"api_responses": [(1, response_file.as_uri(), *response(1, None)[2:])]},
    )
    spark.read.parquet(str(landing_dir)).write.parquet(str(tmp_path / "responses"))
    response_args = ["--responses", str(tmp_path / "responses")]

    fetch_args = ["--schemes", "file", "--fetch-tasks", "1"]
    main(
        [
            "retry-fetches",
            *response_args,
            "--failures",
            str(tmp_path / "failures"),
            *fetch_args,
        ]
    )
    main(["typed-responses", *response_args, "--output", str(output_dir)])
    assert (
        "username: string" in (output_dir / "reports/response_schema.txt").read_text()
    )
    date_args = ["--first", "2099-01-01", "--last", "2099-01-31"]
    main(
        [
            "backfill",
            *response_args,
            *inputs["transactions"],
            *date_args,
            "--output",
            str(tmp_path / "snapshots"),
        ]
    )
    snapshot_path = str(tmp_path / "snapshots/run_date=2099-01-01")

    requests_path = table_path(
        write_tables(tmp_path, {"erasure_requests": [(1, "bob", at(0))]}),
        "erasure_requests",
    )
    assert (
        main(
            [
                "forget",
                "--requests",
                requests_path,
                *response_args,
                "--rows",
                snapshot_path,
            ]
        )
        == EXIT_LEFTOVERS
    )
    assert "_versions/responses/replaced-" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "snapshots")).select(
        "username", "total"
    ).collect() == [("rare", 1)]
