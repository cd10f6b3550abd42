"""Tests for parsing raw files and JSON response bodies. The malformed lines and passwords are synthetic test data."""

import json
import logging
from datetime import datetime
from decimal import Decimal

import pytest

from custweave.plans.amount_totals import publish_text_totals
from custweave.plans.customer_profiles import publish_customer_profiles
from custweave.quality.response_drift import (
    extract_extra_fields,
    query_flatten_extra_fields,
    response_schema,
)
from custweave.sources.responses import classify_responses
from custweave.sources.tables import RESPONSES_SCHEMA, read_responses
from custweave.sources.transaction_files import (
    RECORD_COLUMNS,
    explode_body_lines,
    read_folder_lines,
    parse_lines,
)
from tests.compare import assert_same_rows
from tests.odd_rows import CSV_LINES, JSON_LINES, EDGE_CASE_BODIES
from tests.rows import FILES_SCHEMA, at, document, make_df, response

HEADER = "txn_id,username,amount,txn_at"


def make_lines_df(spark, file_format: str, *lines: str):
    return explode_body_lines(
        make_df(spark, [("src/a", file_format, at(0), "\n".join(lines))], FILES_SCHEMA)
    )


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [("csv", [HEADER, *CSV_LINES, "#5,a,1,"]), ("json", JSON_LINES)],
)
def test_files_split_across_partitions_parse_same_as_table_bodies(
    spark, configure, tmp_path, file_format, lines
):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "empty").touch()
    columns = [*RECORD_COLUMNS, "problem", "line"]
    from_folder = parse_lines(read_folder_lines(spark, str(tmp_path), file_format))
    assert_same_rows(
        from_folder.select(columns),
        parse_lines(make_lines_df(spark, file_format, *lines)).select(columns),
    )


def test_json_parsing_preserves_precision_and_applies_utc_offset(spark):
    line = '{"txn_id": 1, "amount": 9999999999999999.99, "txn_at": "2024-03-05T17:20:00.25+02:00"}'
    [record] = parse_lines(make_lines_df(spark, "json", line)).collect()
    assert (record.amount, record.txn_at) == (
        Decimal("9999999999999999.99"),
        datetime(2024, 3, 5, 15, 20, 0, 250_000),
    )


def test_invalid_lines_are_quarantined_with_raw_text(spark, folders):
    bad = {
        "2,ann": "malformed",
        ",ann,1,": "bad_txn_id",
        "3, ann ,ten,": "bad_amount",
        "4,ann,1,2024": "bad_txn_at",
    }
    totals = publish_text_totals(
        make_lines_df(spark, "csv", HEADER, "1,ann,1.60,", *bad), folders
    )
    assert_same_rows(totals, [("ann", 1)])
    quarantined = spark.read.parquet(folders.quarantine("transaction_lines"))
    assert_same_rows(
        quarantined.select("object_key", "line", "problem"),
        [("src/a", *item) for item in bad.items()],
    )


def test_invalid_bodies_are_quarantined_but_never_logged(spark, folders, caplog):
    caplog.set_level(logging.INFO, "custweave")
    valid_body = document({"username": "ann1", "password": "made-up"}, None)
    bodies = [valid_body, valid_body[:-1], document(), '{"error": "slow down"}', None]
    responses = make_df(
        spark,
        [response(*id_and_body) for id_and_body in enumerate(bodies)],
        RESPONSES_SCHEMA,
    )
    profiles = publish_customer_profiles(responses, folders)
    assert_same_rows(
        profiles.select("username", "nationality"), [("ann1", "FR"), (None, "FR")]
    )
    quarantined = spark.read.parquet(folders.quarantine("responses")).select(
        "response_id", "reason", "body"
    )
    assert_same_rows(
        quarantined,
        [(1, "corrupt", bodies[1]), (3, "no_results", bodies[3]), (4, "missing", None)],
    )
    assert "3 responses" in caplog.text and "made-up" not in caplog.text


def test_only_string_envelope_fields_are_extracted(spark):
    responses = make_df(
        spark,
        [response(1, '{"seed": "", "version": 0.8, "error": {"code": 1}}')],
        RESPONSES_SCHEMA,
    )
    assert_same_rows(
        classify_responses(responses),
        [(1, 200, "no_results", None, None, "", None, None)],
    )


def test_extra_fields_are_flattened_at_any_depth_and_preserve_number_literals(spark):
    body = r"""{"extra": 1, "results": [null, {"beside": 2, "user": {
        "username": "ann", "Email": "é\ud800", "cell": {"work": 1.50}, "name": "flat", "location.city": "dotted",
        "location": {"city": "known", "grid": {"x": -0, "y": 1E3}}, "tags": ["a", null, [true], {}, []], "none": null
    }}]}"""
    responses = make_df(
        spark,
        [response(1, body), response(2, body + "}"), response(3, None)],
        RESPONSES_SCHEMA,
    )
    expected = {
        "Email": "é?",
        "cell.work": "1.50",
        "name": "flat",
        "location.city": "dotted",
        "location.grid.x": "-0",
        "location.grid.y": "1E3",
        "tags[0]": "a",
        "tags[2][0]": "true",
    }
    assert_same_rows(
        extract_extra_fields(responses), [(1, 1, *leaf) for leaf in expected.items()]
    )


def test_extract_extra_fields_handles_edge_case_bodies(spark):
    responses = make_df(
        spark,
        [response(*id_and_body) for id_and_body in enumerate(EDGE_CASE_BODIES)],
        RESPONSES_SCHEMA,
    )
    assert_same_rows(
        extract_extra_fields(responses),
        [(len(EDGE_CASE_BODIES) - 1, 5, "name", "flat")],
    )


def test_extra_field_paths_resolve_to_source_values(spark, tables):
    bodies = dict(read_responses(spark, tables).select("response_id", "body").collect())
    leaves = query_flatten_extra_fields(spark, tables).collect()
    assert leaves
    for response_id, index, path, text in leaves:
        value = json.loads(bodies[response_id])["results"][index]["user"]
        for segment in path.replace("[", ".").replace("]", "").split("."):
            value = value[int(segment) if isinstance(value, list) else segment]
        assert value == (text if isinstance(value, str) else json.loads(text))


def test_schema_inference_widens_types_across_documents(spark):
    bodies = [
        '{"a": [[1], [2]], "b": 1, "c": true, "d": true, "e": null}',
        '{"b": 1e0, "c": false, "d": 1, "B": "1"}',
    ]
    responses = make_df(
        spark, [response(0, bodies[0], 9), response(1, bodies[1], 3)], RESPONSES_SCHEMA
    )
    assert_same_rows(
        response_schema(responses),
        [
            ("a[][]", "bigint", 2, at(9)),
            ("b", "double", 2, at(3)),
            ("c", "boolean", 2, at(3)),
            ("d", "string", 2, at(3)),
            ("B", "string", 1, at(3)),
        ],
    )
