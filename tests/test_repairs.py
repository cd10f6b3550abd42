"""Test data repair jobs: snapshot backfills, corrections, refetches and erasure. All input, valid or malformed, is synthetic."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from custweave.functions.times import SECONDS_PER_DAY
from custweave.sinks.parquet import replace_parquet
from custweave.sources.http import FetchPolicy
from custweave.sources.tables import (
    RESPONSES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    read_responses,
    read_visits,
    table_path,
)
from custweave.sources.transaction_files import explode_body_lines, parse_lines
from custweave.upkeep import erasure
from custweave.upkeep.corrections import CorrectableTotals
from custweave.upkeep.erasure import (
    RawFileStore,
    QuarantineStore,
    ResponseStore,
    RowStore,
    forget_customers,
    find_stale_version_folders,
    query_forget_customers,
)
from custweave.upkeep.refetch import retry_failed_fetches
from custweave.upkeep.snapshots import backfill_snapshots
from tests.brute_force import parse_json_array, get_json_value
from tests.compare import assert_same_rows, get_file_mtimes
from tests.rows import (
    CORRECTIONS_SCHEMA,
    FILES_SCHEMA,
    at,
    document,
    make_df,
    to_decimal,
    response,
    transaction,
)

HEADER = "txn_id,username,amount,txn_at"
MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def test_backfill_writes_only_missing_months(spark, tmp_path):
    responses = make_df(
        spark,
        [response(1, document({"username": "ann1"}), fetched=-1)],
        RESPONSES_SCHEMA,
    )
    transactions = make_df(
        spark,
        [transaction("ann", "0.60", 0, landed) for landed in (0, 31 * SECONDS_PER_DAY)],
        TRANSACTIONS_SCHEMA,
    )
    assert backfill_snapshots(
        responses, transactions, str(tmp_path), date(2024, 3, 2), APRIL
    ) == [APRIL]
    mtimes_before = get_file_mtimes(tmp_path)
    assert backfill_snapshots(
        responses, transactions, str(tmp_path), MARCH, date(2024, 5, 31)
    ) == [MARCH, MAY]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    snapshots = spark.read.parquet(str(tmp_path)).select("run_date", "total")
    assert_same_rows(snapshots, [(MARCH, None), (APRIL, 0), (MAY, 1)])


def test_parse_lines_flags_padded_ids_and_unclosed_quotes(spark):
    problems_by_line = {" 1 ,ann,5,": "bad_txn_id", '2,ann,5,"2024-03-05': "malformed"}
    problems_by_line |= dict.fromkeys(['3,"a,""b""",5,', '4,5" nail,5,""'])
    files = make_df(
        spark,
        [(line, "csv", at(0), f"{HEADER}\n{line}") for line in problems_by_line],
        FILES_SCHEMA,
    )
    assert (
        dict(
            parse_lines(explode_body_lines(files))
            .select("object_key", "problem")
            .collect()
        )
        == problems_by_line
    )


def test_corrections_apply_exactly_once_after_interrupted_replay(spark, tmp_path):
    files = [
        ("a", "csv", at(0), f"\r\n{HEADER}\r\n1,ann,0.60,\r\n\r\n2,ann,ten,\r\ncut"),
        ("b", "json", at(0), "{\n{"),
    ]
    correction_rows = [
        ("a", 5, "2,ann,still bad,", 0),
        ("a", 5, "2,ann,99,", 2),
        ("a", 5, "2,ann,0.70,", 1),
        ("a", 5, "2,ann,98,", 1),
        ("a", 3, "1,ann,97,", 0),
        ("a", 6, '{"txn_id":3}', 0),
        ("b", 1, '{"txn_id":3}', 0),
        ("b", 2, '{"txn_id":\n4}', 0),
        ("b", 2, None, 0),
        (None, 2, '{"txn_id":4}', 0),
    ]
    corrections = make_df(
        spark,
        [(n, *row[:3], at(row[3])) for n, row in enumerate(correction_rows)],
        CORRECTIONS_SCHEMA,
    )
    totals = CorrectableTotals(spark, str(tmp_path))
    totals.load(make_df(spark, files, FILES_SCHEMA))
    totals.replay(corrections.filter("object_key = 'b'"))
    (tmp_path / "totals/batch=2/_SUCCESS").unlink()
    assert totals.quarantined().count() == 4

    for _ in range(2):
        totals.replay(corrections)
    assert_same_rows(
        totals.read(), [("ann", 2, 1, to_decimal("1.30"), 1), (None, 1, 1, None, None)]
    )
    assert_same_rows(
        totals.quarantined().select("object_key", "line_number", "line"),
        [("a", 6, "cut"), ("b", 2, "{")],
    )
    with pytest.raises(FileExistsError):
        totals.load(make_df(spark, files, FILES_SCHEMA))


def test_failed_fetches_are_retried_until_valid_or_attempts_are_exhausted(
    spark, tmp_path
):
    old_body = document({"username": "old"})
    new_body = document(None, None)
    for name, body in {
        "a1": "<html>",
        "a2": new_body,
        "a3": old_body,
        "b4": new_body,
        "c1": new_body,
    }.items():
        (tmp_path / name).write_text(body)
    landed_rows = [
        (1, "a", None),
        (2, "a", "{"),
        (3, "a", old_body),
        (4, "b", "cut"),
        (5, "c", old_body),
    ]
    responses_path = str(tmp_path / "landed")
    failures_path = str(tmp_path / "failures")
    replace_parquet(
        make_df(
            spark,
            [(n, url, at(0), 500, body) for n, url, body in landed_rows],
            RESPONSES_SCHEMA,
        ),
        responses_path,
    )

    def build_attempt_url(url, attempt):
        return concat(lit(f"{tmp_path.as_uri()}/"), url, lit(str(attempt)))

    retry_failed_fetches(
        spark,
        responses_path,
        failures_path,
        FetchPolicy(tasks=2, schemes=("file",)),
        address=build_attempt_url,
    )
    merged = spark.read.parquet(responses_path).select(
        "response_id", "outcome", "n_attempts", "body"
    )
    recovered = [(response_id, "recovered", 2, new_body) for response_id in (1, 2)]
    assert_same_rows(
        merged,
        [
            *recovered,
            (3, "kept", 0, old_body),
            (4, "failed", 3, "cut"),
            (5, "kept", 0, old_body),
        ],
    )
    assert spark.read.parquet(failures_path).select("url", "attempts").collect() == [
        ("b", 3)
    ]


def test_erasure_removes_only_matching_records_from_each_store(spark, tmp_path, caplog):
    retained_user = '{ "user": {"username": "Ann", "x": 1.50} }'
    body_template = '{"seed": "results", "results": [{"user":{"username":"a1nn"}}, %s ,null,{"user":{"username":"zo\\u00e9"}}]}'
    bodies = [
        body_template % retained_user,
        '{"results":[{"user":{"username":"z7o\\u00E9',
        "<html>",
        None,
    ]
    lines = [
        HEADER,
        "1,ann2,5,",
        "2,hanna,5,",
        "3,hanna,ten,",
        "4,bob,ten,",
        "5,zoé,5,",
    ]
    store_specs = {
        "rows": (RowStore, [("ann7",), ("Ann",), ("12",), (None,)], "username string"),
        "responses": (
            ResponseStore,
            [response(*row) for row in enumerate(bodies)],
            RESPONSES_SCHEMA,
        ),
        "files": (
            RawFileStore,
            [("a", "csv", at(0), "\r\n".join(lines))],
            FILES_SCHEMA,
        ),
        "quarantine": (
            QuarantineStore,
            [("an5n,cut",), ("cut",), (None,)],
            "line string",
        ),
    }
    stores = {
        name: store_cls(str(tmp_path / name))
        for name, (store_cls, *_) in store_specs.items()
    }
    for name, (_, rows, schema) in store_specs.items():
        replace_parquet(make_df(spark, rows, schema), stores[name].folder)
    requests = make_df(
        spark,
        [("ann1",), ("ann",), ("zoé",), ("12",), ("",), (None,)],
        "username string",
    )

    expected_counts = [
        ("rows", 4, 3),
        ("responses", 7, 4),
        ("files", 5, 2),
        ("quarantine", 3, 2),
    ]
    assert_same_rows(
        forget_customers(requests, stores, max_key_bytes=4), expected_counts
    )
    expected_bodies = [
        ('{"seed": "results", "results": [%s,null]}' % retained_user,),
        ("<html>",),
        (None,),
    ]
    assert_same_rows(
        spark.read.parquet(stores["responses"].folder).select("body"), expected_bodies
    )
    body = spark.read.parquet(stores["files"].folder).first().body
    assert body.split("\r\n") == [HEADER, "", lines[2], "", lines[4], ""]
    assert [
        Path(folder).parent.name for folder in find_stale_version_folders(spark, stores)
    ] == sorted(stores)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        forget_customers(requests, stores),
        [(name, after, after) for name, _, after in expected_counts],
    )
    assert get_file_mtimes(tmp_path) == mtimes_before and "zoé" not in caplog.text


def test_erasure_across_all_stores_matches_brute_force(spark, tables):
    def to_join_key(name: str | None) -> str:
        return re.sub("[0-9]", "", name or "")

    requests = spark.read.parquet(table_path(tables, "erasure_requests")).collect()
    erased_keys = {to_join_key(row.username) for row in requests} - {""}
    bodies = [
        (row.body, parse_json_array(row.body, "results"))
        for row in read_responses(spark, tables).collect()
    ]
    user_keys = [
        to_join_key(get_json_value(element, "user", "username"))
        for _, results in bodies
        for element in results or []
    ]
    bad_bodies = [body or "" for body, results in bodies if results is None]
    bad_bodies = [
        to_join_key(
            re.sub(
                r"(\\u[0-9a-f]{4})+", lambda match: json.loads(f'"{match[0]}"'), body
            )
        )
        for body in bad_bodies
    ]
    visitor_keys = [
        to_join_key(name)
        for (name,) in read_visits(spark, tables).select("username").collect()
    ]

    counts = {
        name: (before, after)
        for name, before, after in query_forget_customers(spark, tables).collect()
    }
    assert len(counts) == 12
    assert counts["site_visits"] == (
        len(visitor_keys),
        sum(key not in erased_keys for key in visitor_keys),
    )
    assert (
        counts["customer_api"]
        == counts["finalcustomer"]
        == (len(user_keys), sum(key not in erased_keys for key in user_keys))
    )
    assert counts["bad_bodies"] == (
        len(bad_bodies),
        sum(not any(key in text for key in erased_keys) for text in bad_bodies),
    )
    assert counts["api_responses"] == tuple(
        map(sum, zip(counts["customer_api"], counts["bad_bodies"]))
    )


def test_erasure_limits_batch_size_for_large_bodies(spark, tmp_path, monkeypatch):
    original_cut_bodies = erasure._cut_bodies

    def cut_bodies_with_size_limit(bodies, positions):
        if bodies.nbytes > 2_000_000:
            raise MemoryError(f"a batch of {bodies.nbytes} bytes")
        return original_cut_bodies(bodies, positions)

    monkeypatch.setattr(erasure, "_cut_bodies", cut_bodies_with_size_limit)
    rows = [
        response(response_id, document({"username": "ann"}, {"note": "x" * 200_000}))
        for response_id in range(30)
    ]
    store = ResponseStore(str(tmp_path / "responses"))
    replace_parquet(make_df(spark, rows, RESPONSES_SCHEMA).coalesce(1), store.folder)
    counts = forget_customers(
        make_df(spark, [("ann",)], "username string"), {"responses": store}
    )
    assert counts.collect() == [("responses", 60, 30)]
