import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, timestamp_micros

from custweave.functions.json_text import is_json_object, parse_json_object
from custweave.functions.keys import clean_key, normalize_phone, strip_digits
from custweave.functions.numbers import to_int
from custweave.functions.times import (
    to_utc_ntz,
    hour_start,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from tests.rows import make_df


def value():
    return col("value")


def evaluate(spark, expression, values, value_type="string") -> list:
    return [
        row[0]
        for row in make_df(spark, [(v,) for v in values], f"value {value_type}")
        .select(expression)
        .collect()
    ]


def test_strip_digits_removes_only_ascii_digits(spark):
    assert evaluate(spark, strip_digits(value()), ["a1b22", "123", None, "A٣ 1７"]) == [
        "ab",
        "",
        None,
        "A٣ ７",
    ]


def test_clean_key_trims_after_removing_digits(spark):
    assert evaluate(spark, clean_key(value()), ["1 ÄNN 2", " 12 ", "\tann", None]) == [
        "änn",
        None,
        "\tann",
        None,
    ]


def test_normalize_phone_returns_null_for_placeholders(spark):
    assert evaluate(
        spark, normalize_phone(value()), ["+1 (555) 01", "000-000", "n/a", None]
    ) == ["155501", None, None, None]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.decimals(-(10**25), 10**25, places=2)
        | st.decimals(-(2**33), 2**33, places=2),
        max_size=40,
    )
)
def test_to_int_matches_integer_arithmetic(spark, values):
    values += [
        Decimal(text)
        for text in (
            "2147483647.99",
            "2147483648",
            "-2147483648.99",
            "-2147483649",
            "-2.90",
        )
    ]
    casts = array(*(to_int(value(), policy) for policy in ("null", "wrap", "clamp")))
    results = evaluate(spark, casts, values, "decimal(28,2)")
    for truncated, result in zip(map(int, values), results):
        clamped = max(-(2**31), min(2**31 - 1, truncated))
        assert result == [
            truncated if truncated == clamped else None,
            (truncated + 2**31) % 2**32 - 2**31,
            clamped,
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int_does_not_depend_on_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(
        spark, to_int(value(), "wrap"), [3_000_000_000, None], "bigint"
    ) == [-1294967296, None]
    doubles = [3e9, float("nan"), float("-inf"), -2.9, None]
    assert evaluate(spark, to_int(value(), "clamp"), doubles, "double") == [
        2**31 - 1,
        0,
        -(2**31),
        -2,
        None,
    ]
    assert evaluate(spark, to_int(value(), "error"), [7, None], "bigint") == [7, None]
    with pytest.raises(PySparkException, match="3000000000 does not fit"):
        evaluate(spark, to_int(value(), "error"), [3_000_000_000], "bigint")


def test_to_int_rejects_unknown_overflow_policy(spark):
    with pytest.raises(ValueError, match="on_overflow"):
        to_int(value(), "ignore")


def test_is_json_object_accepts_only_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        '{"a":1,"a":2}',
        '{"_end":{"x":1}}',
        '{"a":"]}"}',
    ]
    # Synthetic invalid inputs.
    invalid = [
        None,
        "",
        " ",
        "null",
        "3",
        '""',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_end":"1"}]',
        "{",
    ]
    invalid += ['{"a":1,}', "{'a':1}", "{a:1}", '{"a":NaN}', '{"a":01}', '{"a":"\t"}']
    invalid += ['{"a":"\\q"}', '{"a":[tru],"b":1}']
    assert evaluate(spark, is_json_object(value()), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_is_json_object_rejects_truncated_documents(spark):
    text = json.dumps(
        {"results": [{"user": {"name": 'a"}]}', "zip": 12}}, None], "seed": "s"}
    )
    results = evaluate(
        spark,
        is_json_object(value()),
        [text[:length] for length in range(len(text) + 1)],
    )
    assert results == [False] * len(text) + [True]


def test_parse_json_object_nulls_only_fields_with_type_mismatch(spark):
    [parsed] = evaluate(
        spark,
        parse_json_object(value(), "a bigint, b string"),
        ['{"a": {"x": [1]}, "b": "kept"}'],
    )
    assert tuple(parsed) == (None, "kept")


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_time_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    timestamps = [in_dst_gap, before_epoch]
    assert (
        evaluate(
            spark,
            to_utc_ntz(timestamp_micros(value())),
            [1710037800000001, -500_000],
            "bigint",
        )
        == timestamps
    )
    expected_hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert (
        evaluate(spark, hour_start(value()), timestamps, "timestamp_ntz")
        == expected_hours
    )
    since_midnight = seconds_between(timestamp_literal(datetime(2024, 3, 10)), value())
    assert evaluate(
        spark, since_midnight, [datetime(2024, 3, 10, 4)], "timestamp_ntz"
    ) == [4 * 3600]
    previous_bucket, epoch_bucket = evaluate(
        spark,
        time_bucket(value(), 1800),
        [before_epoch, datetime(1970, 1, 1)],
        "timestamp_ntz",
    )
    assert epoch_bucket == previous_bucket + 1
