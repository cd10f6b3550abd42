"""Tests for idempotency and failure recovery of incremental table updates, and for data extracts."""

import math
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from custweave.functions.times import SECONDS_PER_DAY
from custweave.quality.profile_checks import quarantine_invalid_profiles
from custweave.sources.tables import (
    RESPONSES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    read_profiles,
    read_transactions,
    read_visits,
)
from custweave.upkeep import daily_totals
from custweave.upkeep.daily_totals import DailyTotals
from custweave.upkeep.extracts import (
    mask_customers,
    query_sample_customers,
    sample_by_customer,
    drop_credentials,
)
from custweave.upkeep.monthly_totals import MonthlyTotals
from custweave.upkeep.profiles import upsert_profiles
from tests.compare import assert_same_rows, get_file_mtimes, get_query_plan
from tests.rows import (
    PROFILES_SCHEMA,
    document,
    make_df,
    to_decimal,
    profile,
    response,
    transaction,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def test_monthly_merge_preserves_cents_and_is_idempotent_and_atomic(spark, tmp_path):
    totals = MonthlyTotals(spark, str(tmp_path))
    batch = make_df(
        spark,
        [transaction("ann", "0.60"), transaction(None, None)],
        TRANSACTIONS_SCHEMA,
    )
    totals.merge(batch, MARCH)
    with pytest.raises(PySparkException, match="lost"):
        totals.merge(
            batch.repartition(2).withColumn(
                "amount", raise_error("lost").cast("decimal(18,2)")
            ),
            APRIL,
        )
    assert_same_rows(
        totals.read(),
        [("ann", 1, to_decimal("0.60"), 0, MARCH), (None, 1, None, None, MARCH)],
    )

    for month in (APRIL, APRIL, MARCH):
        totals.merge(batch, month)
    assert_same_rows(
        totals.read(),
        [("ann", 2, to_decimal("1.20"), 1, APRIL), (None, 2, None, None, APRIL)],
    )
    with pytest.raises(ValueError, match="later month"):
        totals.merge(batch, date(2024, 1, 1))


def test_catch_up_adds_newer_rows_to_merged_month_and_skips_only_exact_replays(
    spark, tmp_path
):
    totals = MonthlyTotals(spark, str(tmp_path))
    early = transaction("ann", "10")
    late = transaction("ann", "500", SECONDS_PER_DAY)
    for rows in ([early], [early, late], [late], [early, late]):
        totals.catch_up(make_df(spark, rows, TRANSACTIONS_SCHEMA))
    for rows in (
        [transaction("ann", "500")],
        [early, early],
        [transaction("ann", "7", 60)],
    ):
        with pytest.raises(ValueError, match="merged"):
            totals.catch_up(make_df(spark, rows, TRANSACTIONS_SCHEMA))
    assert_same_rows(totals.read(), [("ann", 2, to_decimal("510"), 510, MARCH)])


def test_late_rows_rewrite_only_affected_partitions_once(spark, tmp_path):
    totals = DailyTotals(spark, str(tmp_path))
    totals.add(
        make_df(
            spark,
            [transaction("ann", time=t) for t in (0, SECONDS_PER_DAY, None)],
            TRANSACTIONS_SCHEMA,
        ),
        "first",
    )
    unaffected_partition = tmp_path / "days" / "txn_day=2024-03-02"
    before = get_file_mtimes(unaffected_partition)
    late_batch = make_df(
        spark,
        [transaction("bob", time=0), transaction("ann", time=None)],
        TRANSACTIONS_SCHEMA,
    )
    totals.add(late_batch, "second")
    after = get_file_mtimes(tmp_path)
    totals.add(late_batch, "second")

    assert (
        before
        and get_file_mtimes(unaffected_partition) == before
        and get_file_mtimes(tmp_path) == after
    )
    expected = [
        (MARCH, "ann", 1, True),
        (MARCH, "bob", 1, True),
        (date(2024, 3, 2), "ann", 1, False),
    ]
    assert_same_rows(
        totals.read().drop("amount_sum"), [*expected, (None, "ann", 2, True)]
    )


def test_retrying_interrupted_restatement_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    totals = DailyTotals(spark, str(tmp_path))
    batch = make_df(spark, [transaction("ann")], TRANSACTIONS_SCHEMA)
    totals.add(batch, "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_totals, "write_note", raise_interrupted)
        totals.add(batch, "second")
    with pytest.raises(RuntimeError, match="second was stopped"):
        totals.add(batch, "third")
    totals.add(batch, "second")
    assert_same_rows(totals.read(), [(MARCH, "ann", 2, to_decimal(2), True)])


@pytest.mark.parametrize("name", ["", "..", "../days", "_hidden"])
def test_delivery_name_is_validated_to_prevent_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name of a delivery"):
        DailyTotals(spark, str(tmp_path)).add(
            make_df(spark, [], TRANSACTIONS_SCHEMA), name
        )


def test_upsert_profiles_is_idempotent(spark, tmp_path):
    stored = [
        profile(1, "kept1", 9, email="old"),
        profile(2, "tied1", 5, email="old"),
        profile(3, None),
    ]
    body = document(
        {"username": "kept1"},
        {"username": "tied1"},
        {"username": "new1", "email": "new"},
        None,
    )
    responses = make_df(spark, [response(0, body, 5)], RESPONSES_SCHEMA)
    folder = str(tmp_path / "profiles")
    quarantine = str(tmp_path / "quarantine")

    merged = upsert_profiles(
        make_df(spark, stored, PROFILES_SCHEMA), responses, folder, quarantine
    )
    expected = [
        ("kept1", "old", "kept"),
        ("tied1", None, "updated"),
        ("new1", "new", "inserted"),
    ]
    assert_same_rows(merged.select("username", "email", "merge_action"), expected)
    assert_same_rows(
        spark.read.parquet(quarantine).select("profile_id", "result_index"),
        [(3, None), (None, 3)],
    )
    assert set(make_df(spark, [], PROFILES_SCHEMA).columns) <= set(merged.columns)

    first_merge = merged.collect()
    first_quarantine = spark.read.parquet(quarantine).collect()
    assert_same_rows(
        upsert_profiles(merged, responses, folder, quarantine), first_merge
    )
    assert_same_rows(spark.read.parquet(quarantine), first_quarantine)


def test_invalid_profile_is_quarantined_once_with_violated_rules(spark, tmp_path):
    profiles = make_df(
        spark, [profile(1, "ann"), profile(2, "12", email="a b@c")], PROFILES_SCHEMA
    )
    quarantine_invalid_profiles(
        profiles, str(tmp_path / "sound"), str(tmp_path / "unsound")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sound")), profiles.filter("profile_id = 1")
    )
    [invalid_row] = spark.read.parquet(str(tmp_path / "unsound")).collect()
    assert (invalid_row.profile_id, invalid_row.broken_rules) == (
        2,
        ["no_join_key", "bad_email"],
    )


def test_drop_credentials_is_noop_without_credential_columns(spark):
    assert drop_credentials(spark.range(1)).columns == ["id"]


def test_pseudonymization_secret_is_not_exposed_in_query_plan(spark):
    # The secret is a dummy test value.
    customers = make_df(spark, [profile(1, "ann")], PROFILES_SCHEMA).withColumn(
        "total", lit(1)
    )
    masked = mask_customers(customers, "made-up-secret")
    masked.collect()
    assert "made-up-secret" not in get_query_plan(masked)
    with pytest.raises(ValueError, match="secret"):
        mask_customers(customers, "")


def test_sample_selects_ten_percent_of_customers_with_all_their_rows(spark, tables):
    sources = [
        read(spark, tables) for read in (read_profiles, read_visits, read_transactions)
    ]
    usernames = [source.select("username").dropna().collect() for source in sources]
    counts = [
        Counter(re.sub("[0-9]", "", row.username) for row in rows) for rows in usernames
    ]
    n_keys = len(set().union(*counts))

    sampled = query_sample_customers(spark, tables).collect()
    assert abs(len(sampled) - n_keys / 10) <= 1.2 * math.sqrt(n_keys) + 1
    assert_same_rows(
        sampled,
        [
            (row.sample_key, *(count[row.sample_key] for count in counts))
            for row in sampled
        ],
    )
    assert_same_rows(
        sample_by_customer(sources[0].repartition(3)), sample_by_customer(sources[0])
    )
