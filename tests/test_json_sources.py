"""Edge-case tests for JSON responses and notifications. All documents, including malformed ones, are synthetic."""

import json

from custweave.operators import json_leaves
from custweave.plans.customer_profiles import publish_customer_profiles
from custweave.plans.typed_responses import (
    publish_typed_responses,
    query_job_typed_responses,
    extract_typed_users,
)
from custweave.quality.deliveries import find_trigger_bursts
from custweave.quality.response_drift import extract_extra_fields, response_schema
from custweave.sources.notifications import route_events
from custweave.sources.responses import parse_response_users
from custweave.sources.tables import (
    NOTIFICATIONS_SCHEMA,
    RESPONSES_SCHEMA,
    read_responses,
)
from tests.brute_force import parse_json_array, get_json_value
from tests.compare import assert_same_rows
from tests.rows import at, document, make_df, notification, payload, response


def responses(spark, *bodies):
    return make_df(
        spark,
        [response(response_id, body) for response_id, body in enumerate(bodies)],
        RESPONSES_SCHEMA,
    )


def test_non_object_elements_yield_nulls_without_affecting_siblings(spark):
    ignored_result = {"user": {"username": "ghost1"}}
    valid_result = {"user": {"username": 'a"b\\', "dob": 5}}
    body = json.dumps(
        {
            "results": [
                json.dumps(ignored_result),
                valid_result,
                7,
                [ignored_result],
                "",
                {"user": json.dumps(ignored_result["user"])},
                valid_result,
            ]
        }
    )
    users_df = parse_response_users(
        responses(spark, body, body.replace('\\"u', "\\u0022u"))
    )
    expected = [
        (index, *(('a"b\\', 5) if index in (1, 6) else (None, None)))
        for index in range(7)
    ]
    assert_same_rows(users_df.select("result_index", "username", "dob"), expected * 2)


def test_double_encoded_record_does_not_trigger_run(spark):
    record = {"s3": {"object": {"key": "dir/x"}}}
    payloads = [
        json.dumps({"Records": records})
        for records in ([json.dumps(record)], [[record]], [record, "text"])
    ]
    routed_df = route_events(
        make_df(
            spark,
            [notification(*row) for row in enumerate(payloads)],
            NOTIFICATIONS_SCHEMA,
        )
    )
    expected = [(0, None, "malformed"), (1, None, "malformed"), (2, "dir/x", "matched")]
    assert_same_rows(
        routed_df.select("notification_id", "object_key", "outcome"), expected
    )


def test_profile_job_reads_each_body_once(spark, folders):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    responses_df = responses(
        spark, document({"username": "ann1"}), "<html>"
    ).mapInArrow(count_reads, RESPONSES_SCHEMA)
    assert publish_customer_profiles(responses_df, folders).select(
        "username"
    ).collect() == [("ann1",)]
    quarantined_df = spark.read.parquet(folders.quarantine("responses"))
    assert quarantined_df.select("body", "reason").collect() == [("<html>", "corrupt")]
    assert rows_read.value == 2


def test_deeply_nested_documents_are_parsed(spark):
    depth = 30_000
    body = (
        '{"results":[{"user":{"note":"]\\"[","deep":'
        + "[" * depth
        + "1.50"
        + "]" * depth
        + "}}]}"
    )
    responses_df = responses(
        spark, body, body[:-1], body + "]", body.replace("1.50", "1,")
    )
    expected_paths = [
        ("results[].user.note", "string", 1, at(0)),
        ("results[].user.deep" + "[]" * depth, "double", 1, at(0)),
    ]
    assert_same_rows(response_schema(responses_df), expected_paths)
    assert_same_rows(
        extract_extra_fields(responses_df),
        [(0, 0, "note", ']"['), (0, 0, "deep" + "[0]" * depth, "1.50")],
    )


def test_redelivered_notification_is_not_a_burst(spark):
    deliveries = [(1, 0), (1, 60), (2, 9000), (3, 9060), (3, 9061)]
    rows = [
        notification(notification_id, payload("dir/a"), time)
        for notification_id, time in deliveries
    ]
    notifications_df = make_df(spark, rows, NOTIFICATIONS_SCHEMA)
    assert find_trigger_bursts(notifications_df).collect() == [
        (at(9000), at(9061), 3, 2)
    ]


def test_typed_responses_keep_all_fields_and_widen_conflicting_types(spark, folders):
    first_user = {
        "username": 7,
        "dob": 5,
        "registered": 1,
        "verified": True,
        "location": {"zip": 75001, "grid": {"x": 1}},
    }
    second_user = {
        "dob": "1990-01-01",
        "registered": "",
        "tags": ["a", None],
        "Tags": [[1, 2]],
    }
    second_user["location"] = {"grid": {"x": 0.5}}
    bodies = (
        document(first_user, None),
        document(second_user, response_id="inner"),
        '{"error":"slow down"}',
        document(),
    )
    users_df = extract_typed_users(
        publish_typed_responses(responses(spark, *bodies), folders)
    )
    assert sorted(users_df.collect()) == [
        (0, 0, "7", "5", "75001", None, True, 1.0, None, 6),
        (0, 1, None, None, None, None, None, None, None, 0),
        (1, 0, None, "1990-01-01", None, None, None, 0.5, ["a", None], 6),
    ]
    assert spark.read.parquet(folders.quarantine("responses")).select(
        "response_id"
    ).collect() == [(2,)]


def test_typed_responses_preserve_all_source_values(spark, tables):
    def count_non_null_leaves(value) -> int:
        if isinstance(value, (dict, list)):
            return sum(
                map(
                    count_non_null_leaves,
                    value.values() if isinstance(value, dict) else value,
                )
            )
        return value is not None

    expected = [
        (
            row.response_id,
            index,
            *(
                get_json_value(result, "user", name)
                for name in ("username", "verified")
            ),
            count_non_null_leaves(result),
        )
        for row in read_responses(spark, tables).collect()
        for index, result in enumerate(parse_json_array(row.body, "results") or [])
    ]
    users_df = query_job_typed_responses(spark, tables)
    assert_same_rows(
        users_df.select(
            "response_id", "result_index", "username", "verified", "n_values"
        ),
        expected,
    )


def test_schema_inference_limits_batch_size_for_large_bodies(spark, monkeypatch):
    original_count_leaves = json_leaves._count_leaves

    def count_leaves_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 2_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_count_leaves([batch])

    monkeypatch.setattr(json_leaves, "_count_leaves", count_leaves_with_size_limit)
    rows = [
        response(
            response_id, json.dumps({"a": ["x" * 200_000, 1]}), fetched=-response_id
        )
        for response_id in range(30)
    ]
    path_stats_df = json_leaves.collect_path_stats(
        make_df(spark, rows, RESPONSES_SCHEMA).coalesce(1), "body", "fetched_at"
    )
    assert path_stats_df.collect() == [("a[]", "string", 60, at(-29))]
