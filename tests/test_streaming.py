"""Compare the streaming jobs with brute-force results, using batched input and a simulated crash between runs."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from custweave.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from custweave.plans.amount_totals import publish_sums
from custweave.plans.layout import OutputFolders
from custweave.plans.run import Sources
from custweave.sinks.parquet import overwrite_parquet
from custweave.streaming.conversions import find_converted_visits
from custweave.streaming.customers import append_profiles, update_customers
from custweave.streaming.runner import STREAM_DEFAULTS, read_folder_stream
from custweave.streaming.transactions import (
    drop_redeliveries,
    raise_spend_alerts,
    refresh_totals,
)
from custweave.streaming.uploads import (
    refresh_on_upload,
    route_notifications,
    make_run_id,
)
from custweave.streaming.visits import count_hourly_visits, update_site_counts
from tests import odd_rows
from tests.brute_force import parse_json_array, get_json_value
from tests.compare import assert_same_rows, get_file_mtimes
from tests.rows import make_arrow_table, at, notification, payload, transaction, visit

pytestmark = pytest.mark.usefixtures("as_if_large")

TABLES = odd_rows.generate_tables()
VISITS = TABLES["site_visits"]
TRANSACTIONS = TABLES["user_transactions"]


class FileStreamHarness:
    """A landing folder for test input files and the file stream that reads from it."""

    def __init__(
        self, spark, root: Path, table: str, max_files_per_batch: int | None = None
    ):
        self.schema = odd_rows.SCHEMAS[table]
        self.folder = root / table
        self.folder.mkdir()
        self.stream = read_folder_stream(
            spark, str(self.folder), self.schema, max_files_per_batch
        )

    def land(self, rows: list) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def split_into_three_batches(table: str) -> list[list]:
    """Split a table's rows round-robin into three batches, ignoring arrival time."""
    return [TABLES[table][start::3] for start in range(3)]


def split_by_arrival_time(table: str, *cutoffs: float) -> list[list]:
    """Split a table's rows into three batches at the given arrival-time cutoffs."""
    return [
        [row for row in TABLES[table] if sum(row[-1] > at(t) for t in cutoffs) == i]
        for i in range(3)
    ]


def delete_last_commits(output: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output.rglob("checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Run a job after each of three batches. A crash is simulated in the second run, so the third replays it."""

    def run(job, **batches_by_table: list[list]):
        harnesses = {
            table: FileStreamHarness(spark, tmp_path, table)
            for table in batches_by_table
        }
        for batch_index in range(3):
            for table, harness in harnesses.items():
                harness.land(batches_by_table[table][batch_index])
            result = job(
                *(harness.stream for harness in harnesses.values()), str(output)
            )
            if batch_index == 1:
                delete_last_commits(output)
        return result

    return run


def compute_expected_totals() -> dict:
    amounts = defaultdict(list)
    for _, username, amount, *_ in TRANSACTIONS:
        amounts[username] += [] if amount is None else [amount]
    return {
        name: int(sum(a)) if a and -(2**31) <= int(sum(a)) < 2**31 else None
        for name, a in amounts.items()
    }


def get_fetched_users() -> list[tuple]:
    return [
        (
            fetched_at,
            response_id,
            index,
            get_json_value(element, "user", "username"),
            get_json_value(element, "user", "email"),
        )
        for response_id, _, fetched_at, _, body in TABLES["api_responses"]
        for index, element in enumerate(parse_json_array(body, "results") or [])
    ]


def is_on_time(row: tuple) -> bool:
    event_time, arrival_time = row[-2:]
    return (
        event_time is not None
        and event_time <= arrival_time <= event_time + timedelta(days=1)
    )


def test_totals_preserve_cents_across_runs(spark, deliver, output):
    deliver(
        refresh_totals, user_transactions=split_into_three_batches("user_transactions")
    )
    assert_same_rows(
        spark.read.parquet(OutputFolders(str(output)).amount_totals),
        compute_expected_totals().items(),
    )


def test_run_without_new_files_leaves_totals_and_session_config_unchanged(
    spark, tmp_path, output
):
    harness = FileStreamHarness(spark, tmp_path, "user_transactions")
    harness.land([transaction("ann")])
    refresh_totals(harness.stream, str(output))
    before = get_file_mtimes(output)
    refresh_totals(harness.stream, str(output))
    assert before and get_file_mtimes(output) == before
    assert all(spark.conf.get(name, None) is None for name in STREAM_DEFAULTS)


def test_duplicates_are_dropped_regardless_of_delay_and_corrections_are_kept(deliver):
    deduplicated = deliver(
        drop_redeliveries,
        user_transactions=split_into_three_batches("user_transactions"),
    )
    assert_same_rows(
        deduplicated,
        {
            (txn_id, name, amount, time)
            for txn_id, name, amount, _, time, _ in TRANSACTIONS
        },
    )


def test_spend_alert_fires_once_per_username_at_first_threshold_crossing(deliver):
    batches = split_by_arrival_time(
        "user_transactions", 10 * SECONDS_PER_DAY, 90 * SECONDS_PER_DAY
    )
    for batch, time, amounts in zip(
        batches,
        (0, 20 * SECONDS_PER_DAY, 100 * SECONDS_PER_DAY),
        (["1000"], ["-5"], ["5"]),
    ):
        batch += [transaction("again", amount, time) for amount in amounts]
        batch += [
            transaction("slow", "333.34", time),
            transaction("undone", "2000", time),
        ]
        batch += [transaction("undone", "-2000", time)]

    balances, expected = Counter(), {}
    payments = sorted(
        (row[5], row[1], row[2])
        for batch in batches
        for row in batch
        if None not in row[1:3]
    )
    for (landed_at, name), group in groupby(payments, key=lambda payment: payment[:2]):
        balances[name] += sum(amount for *_, amount in group)
        if balances[name] >= 1000:
            expected.setdefault(name, (name, landed_at, balances[name]))
    assert {"again", "slow"} <= expected.keys() and "undone" not in expected
    assert_same_rows(
        deliver(raise_spend_alerts, user_transactions=batches), expected.values()
    )


def test_site_counts_write_only_usernames_in_current_batch(spark, deliver, output):
    counts = deliver(
        update_site_counts, site_visits=[VISITS[1::2], VISITS[2::2], VISITS[:1]]
    )
    by_name = {
        name: [row for row in VISITS if row[1] == name]
        for name in {row[1] for row in VISITS}
    }
    expected = [
        (name, sum(r[2] is not None for r in rows), max(r[5] for r in rows))
        for name, rows in by_name.items()
    ]
    assert_same_rows(counts, expected)
    assert spark.read.parquet(str(output / "site_counts/changes/batch=2")).count() == 1


def test_hourly_counts_include_latest_windows_and_route_late_rows_to_side_output(
    spark, deliver, output
):
    counts = deliver(
        count_hourly_visits,
        site_visits=split_by_arrival_time(
            "site_visits",
            9 * SECONDS_PER_DAY + 2.5 * SECONDS_PER_HOUR,
            92 * SECONDS_PER_DAY,
        ),
    )
    valid_visits = [row for row in VISITS if is_on_time(row) and row[2] is not None]
    expected = Counter(
        (row[4].replace(minute=0, second=0, microsecond=0), row[2])
        for row in valid_visits
    )
    assert_same_rows(counts, [(*key, count) for key, count in expected.items()])
    off_time_visits = spark.read.parquet(str(output / "off_time/visits")).drop("batch")
    assert_same_rows(off_time_visits, [row for row in VISITS if not is_on_time(row)])


@pytest.mark.parametrize("max_files", [None, 1])
def test_results_are_independent_of_pending_file_order_and_batch_size(
    spark, tmp_path, output, max_files
):
    visits, payments = (
        FileStreamHarness(spark, tmp_path, table, max_files)
        for table in ("site_visits", "user_transactions")
    )
    for day in (9, 9, 0):
        visits.land([visit("ann", time=day * SECONDS_PER_DAY)])
    payments.land(
        [transaction("undone", "2000"), transaction("ann", "600", 9 * SECONDS_PER_DAY)]
    )
    payments.land([transaction("undone", "-2000")])
    payments.land([transaction("ann", "500", 60)])

    hourly = count_hourly_visits(visits.stream, str(output / "hourly"))
    assert_same_rows(
        hourly, [(at(0), "a.example", 1), (at(9 * SECONDS_PER_DAY), "a.example", 2)]
    )
    assert_same_rows(
        raise_spend_alerts(payments.stream, str(output / "alerts")),
        [("ann", at(9 * SECONDS_PER_DAY), 1100)],
    )
    converted = find_converted_visits(
        visits.stream, payments.stream, str(output / "converted")
    )
    assert_same_rows(
        converted.select("visited_at"),
        [(at(day * SECONDS_PER_DAY),) for day in (9, 9, 0)],
    )


def test_multiple_batches_are_published_once_even_after_interruption(
    spark, tmp_path, output, monkeypatch
):
    harness = FileStreamHarness(
        spark, tmp_path, "user_transactions", max_files_per_batch=1
    )
    calls = []
    for _ in range(3):
        harness.land([transaction("ann", "0.70")])

    def fail_on_first_call(*args):
        calls.append(args)
        if len(calls) == 1:
            raise InterruptedError
        publish_sums(*args)

    monkeypatch.setattr(
        "custweave.streaming.transactions.publish_sums", fail_on_first_call
    )
    with pytest.raises(InterruptedError):
        refresh_totals(harness.stream, str(output))
    for _ in range(2):
        refresh_totals(harness.stream, str(output))
    assert len(calls) == 2 and spark.read.parquet(
        OutputFolders(str(output)).amount_totals
    ).collect() == [("ann", 2)]


def test_alert_is_recovered_after_crash_between_balance_and_alert_writes(
    spark, tmp_path, output
):
    harness = FileStreamHarness(spark, tmp_path, "user_transactions")
    harness.land([transaction("ann", "1000")])
    raise_spend_alerts(harness.stream, str(output))
    (output / "alerts/batch=0/_SUCCESS").unlink()
    harness.land([transaction("ann", "5", SECONDS_PER_DAY)])
    assert_same_rows(
        raise_spend_alerts(harness.stream, str(output)), [("ann", at(0), 1000)]
    )


def test_conversions_are_found_regardless_of_which_stream_lags(deliver):
    converted = deliver(
        find_converted_visits,
        site_visits=split_by_arrival_time(
            "site_visits", 62 * SECONDS_PER_DAY + SECONDS_PER_HOUR, 92 * SECONDS_PER_DAY
        ),
        user_transactions=split_by_arrival_time(
            "user_transactions",
            9 * SECONDS_PER_DAY + 3 * SECONDS_PER_HOUR,
            122 * SECONDS_PER_DAY + SECONDS_PER_HOUR,
        ),
    )
    purchases = [
        (name, time)
        for _, name, amount, _, time, _ in filter(is_on_time, TRANSACTIONS)
        if name is not None and (amount or 0) > 0
    ]
    expected = [
        (visit_id, name, site, time)
        for visit_id, name, site, _, time, _ in filter(is_on_time, VISITS)
        if any(
            buyer == name and time <= txn_at <= time + timedelta(seconds=1800)
            for buyer, txn_at in purchases
        )
    ]
    assert_same_rows(converted, expected)


def test_conversions_match_late_arriving_rows_and_are_written_once(deliver):
    converted = deliver(
        find_converted_visits,
        site_visits=[
            [visit("ann"), visit("old", time=-1), visit("twice")],
            [visit("clock", time=9 * SECONDS_PER_DAY)],
            [visit("bob", loaded=SECONDS_PER_DAY)],
        ],
        user_transactions=[
            [transaction("bob"), transaction("twice", time=5)],
            [transaction("clock2", time=9 * SECONDS_PER_DAY)],
            [
                transaction(name, time=1800, landed=1800 + SECONDS_PER_DAY)
                for name in ("ann", "old", "twice")
            ],
        ],
    )
    assert_same_rows(converted.select("username"), [("ann",), ("bob",), ("twice",)])


def test_profiles_are_appended_and_invalid_bodies_quarantined_once(
    spark, deliver, output
):
    appended = deliver(
        append_profiles, api_responses=split_into_three_batches("api_responses")
    )
    expected = [
        (response_id, index, username, email)
        for _, response_id, index, username, email in get_fetched_users()
    ]
    assert_same_rows(
        appended.select("response_id", "result_index", "username", "email"), expected
    )
    quarantined = spark.read.parquet(str(output / "quarantine/responses")).drop(
        "batch", "reason"
    )
    assert_same_rows(
        quarantined,
        [
            row
            for row in TABLES["api_responses"]
            if parse_json_array(row[-1], "results") is None
        ],
    )


def test_customer_totals_include_transactions_arriving_before_and_after_profile(
    deliver,
):
    responses = TABLES["api_responses"]
    customers = deliver(
        update_customers,
        api_responses=[responses[:3], responses[3:], []],
        user_transactions=split_into_three_batches("user_transactions"),
    )
    emails = {
        username: email
        for *_, username, email in sorted(get_fetched_users())
        if username is not None
    }
    keys = {name: re.sub("[0-9]", "", name) for name in emails}
    totals = compute_expected_totals()
    assert_same_rows(
        customers,
        [
            (name, keys[name], email, totals.get(keys[name]))
            for name, email in emails.items()
        ],
    )


def test_redelivered_notifications_count_and_trigger_once(spark, deliver, output):
    def classify_payload(text: str | None) -> str:
        if not (records := parse_json_array(text, "Records")):
            return "rejected"
        key = get_json_value(records[0], "s3", "object", "key")
        return (
            "malformed"
            if key is None
            else "matched" if key.startswith("dir/") else "ignored"
        )

    counts = deliver(
        route_notifications,
        object_notifications=split_into_three_batches("object_notifications"),
    )
    latest_first = sorted(
        TABLES["object_notifications"], key=lambda row: row[1], reverse=True
    )
    first_seen = {
        (notif_id, classify_payload(text)): received_at.date()
        for notif_id, received_at, text in latest_first
    }
    expected = Counter((day, outcome) for (_, outcome), day in first_seen.items())
    assert_same_rows(counts, [(*key, count) for key, count in expected.items()])

    triggers = spark.read.parquet(str(output / "triggers")).select("notification_id")
    assert_same_rows(
        triggers,
        [(notif_id,) for notif_id, outcome in first_seen if outcome == "matched"],
    )
    quarantined = spark.read.parquet(str(output / "quarantine/notifications")).select(
        "payload"
    )
    invalid_payloads = [
        (text,)
        for *_, text in latest_first
        if classify_payload(text) in ("rejected", "malformed")
    ]
    assert_same_rows(quarantined, invalid_payloads)


def test_triggered_run_continues_after_source_failure(
    spark, odd_tables, tmp_path, folders
):
    harness = FileStreamHarness(spark, tmp_path, "object_notifications")
    sources = Sources.from_tables(spark, odd_tables)
    failing_sources = replace(
        sources, responses=lambda: spark.read.parquet(str(tmp_path / "unreachable"))
    )
    for day, inputs in ((1, sources), (300, failing_sources)):
        harness.land([notification(day, payload("dir/a"), day * SECONDS_PER_DAY)])
        triggered_at = refresh_on_upload(
            harness.stream,
            inputs,
            folders,
            continue_on_failure=True,
            on_overflow="wrap",
        )
    report = json.loads(
        Path(folders.report(f"run-{make_run_id(triggered_at)}.json")).read_text()
    )
    assert (triggered_at, report["stale_folders"]) == (
        at(300 * SECONDS_PER_DAY),
        [folders.profiles],
    )
    assert (
        spark.read.parquet(folders.amount_totals)
        .filter("username = 'low'")
        .first()
        .total
        == 2**31 - 1
    )


def test_only_new_uploads_trigger_a_run_and_pending_uploads_are_batched(
    spark, odd_tables, tmp_path, folders
):
    harness = FileStreamHarness(spark, tmp_path, "object_notifications")
    sources = Sources.from_tables(spark, odd_tables)

    def read_reports() -> list[dict]:
        return [
            json.loads(path.read_text())
            for path in Path(folders.root).glob("reports/run-*.json")
        ]

    harness.land(
        [
            notification(n, text)
            for n, text in enumerate(
                [payload("src/a", "dir/b"), payload(None), "{}", None]
            )
        ]
    )
    assert (
        refresh_on_upload(harness.stream, sources, folders) is None
        and read_reports() == []
    )

    harness.land([notification(5, payload("dir/a"), SECONDS_PER_HOUR)])
    harness.land(
        [
            notification(6, payload("dir/b"), SECONDS_PER_DAY),
            notification(7, payload("logs/c"), 2 * SECONDS_PER_DAY),
        ]
    )
    assert (
        refresh_on_upload(harness.stream, sources, folders) == at(SECONDS_PER_DAY)
        and len(read_reports()) == 1
    )

    before = get_file_mtimes(folders.root)
    assert refresh_on_upload(harness.stream, sources, folders) == at(SECONDS_PER_DAY)
    delete_last_commits(Path(folders.root))
    harness.land([notification(5, payload("dir/a"), SECONDS_PER_HOUR)])
    assert refresh_on_upload(harness.stream, sources, folders) == at(SECONDS_PER_DAY)
    assert get_file_mtimes(folders.root) == before
