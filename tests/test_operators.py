"""Test the generic operators against brute-force references on data with nulls, ties, duplicates and hot keys."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from custweave.operators import itemsets
from custweave.operators.aggregates import count_by, sum_by
from custweave.operators.columns import MissingColumnsError, preview, replace_column
from custweave.operators.components import connected_components
from custweave.operators.hot_keys import HotKeys, sample_fraction
from custweave.operators.joins import join_lookup, join_lookups, left_join_many_to_many
from custweave.operators.near_matches import join_one_edit_apart
from custweave.operators.nested import explode_array, flatten, parse_json
from custweave.operators.pagerank import pagerank
from custweave.operators.quantiles import exact_quantiles
from custweave.operators.ranking import rank_by_score
from custweave.operators.timeline import with_next, with_previous
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import at, make_df


def test_count_by_counts_non_null_values_including_duplicates(spark):
    df = make_df(
        spark,
        [("ann", "x"), ("ann", "x"), ("ann", None), ("bob", None), (None, "y")],
        "k string, v string",
    )
    assert_same_rows(count_by(df, ["k"], "v", "n"), [("ann", 2), ("bob", 0), (None, 1)])


def test_sum_by_ignores_non_numeric_strings(spark):
    df = make_df(
        spark, [("ann", "1.5"), ("ann", "ten"), ("bob", "n/a")], "k string, v string"
    )
    assert_same_rows(sum_by(df, ["k"], "v", "s"), [("ann", 1.5), ("bob", None)])


def test_replace_column_preserves_position_and_rejects_missing_columns(spark):
    df = make_df(spark, [(1, 2)], "a int, b int")
    assert_same_rows(replace_column(df, "a", "a + b"), [(3, 2)])
    with pytest.raises(MissingColumnsError):
        replace_column(df, "c", lit(0))


def test_preview_limits_rows_without_ordering(spark):
    assert preview(spark.range(100)).count() == 20


def test_explode_keeps_null_elements_and_drops_empty_arrays(spark):
    df = make_df(
        spark,
        [([1, None], "a"), ([], "b"), (None, "c")],
        "`the items` array<int>, k string",
    )
    assert_same_rows(explode_array(df, "the items"), [(1, "a"), (None, "a")])
    assert_same_rows(
        explode_array(df, "the items", index="i"), [(0, 1, "a"), (1, None, "a")]
    )


def test_flatten_uses_leaf_field_names_and_rejects_collisions(spark):
    df = spark.sql(
        "SELECT named_struct('b.c', 1, 'd', named_struct('e', 2)) AS a, 3 AS E"
    )
    assert flatten(df.select("a")).first().asDict() == {"b.c": 1, "e": 2}
    assert flatten(df, ["a.d.e"]).columns == ["e"]
    with pytest.raises(ValueError, match="named e"):
        flatten(df)


def test_parse_json_infers_merged_schema_from_valid_documents(spark):
    df = make_df(
        spark,
        [('{"a":\n1}',), ('{"a": "x", "b": [2]}',), ('{"c": 1',), (None,)],
        "text string",
    )
    parsed = parse_json(df, "text").select("parsed.*")
    assert parsed.dtypes == [("a", "string"), ("b", "array<bigint>")]
    assert [tuple(row) for row in parsed.collect()] == [
        ("1", None),
        ("x", [2]),
        (None, None),
        (None, None),
    ]


def make_keyed_df(spark, value_col: str, keys: list):
    return make_df(
        spark,
        [(i % 5, key) for i, key in enumerate(keys)],
        f"{value_col} int, k string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookups_match_plain_joins(spark, as_if_large, how):
    base = make_keyed_df(
        spark, "a", ["hot", None, "lonely"] * 15 + ["cold", "Cold", ""]
    )
    first = make_keyed_df(spark, "b", ["hot", "hot", "cold", None])
    second = make_keyed_df(spark, "c", ["hot", ""])
    salted = join_lookups(base, [first, second], ["k"], how)
    plain = base.join(first, "k", how).join(second, "k", how)
    assert salted.columns == plain.columns
    assert_same_rows(salted, plain)


def test_many_to_many_join_matches_plain_join(spark, as_if_large):
    left = make_keyed_df(
        spark, "a", ["both", "left", "lonely", None] * 12 + ["right", "one", "none"]
    )
    right = make_keyed_df(
        spark, "b", ["both", "right", "unused", None] * 9 + ["left", "one"]
    )
    assert_same_rows(
        left_join_many_to_many(left, right, ["k"]), left.join(right, "k", "left")
    )


def test_join_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        join_lookup(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 30 = 1 THEN 1 ELSE id END AS k"
    )
    cold_df, hot_df = HotKeys(df, ["k"]).split(df)
    assert_same_rows(hot_df.groupBy("k").count(), [(None, 200_000)])
    assert not HotKeys(cold_df, ["k"])


def get_max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_joins_distribute_single_hot_key_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "8"})
    skewed_df = spark.range(0, 3000, 1, 32).select(
        (col("id") / 5000).cast("int").alias("k")
    )
    lookup_df = spark.range(1).select(
        col("id").cast("int").alias("k"), col("id").alias("v")
    )
    assert get_max_partition_share(skewed_df.join(lookup_df, "k", "left")) == 1
    assert get_max_partition_share(join_lookup(skewed_df, lookup_df, ["k"])) < 0.35
    assert (
        get_max_partition_share(left_join_many_to_many(lookup_df, skewed_df, ["k"]))
        < 0.35
    )


def test_previous_and_next_values_span_time_buckets_and_gaps(spark, as_if_large):
    rng = random.Random(1)
    events = [
        ("hot", at(time), rng.choice([time, None, None]))
        for time in rng.sample(range(40_000), 60)
    ]
    events += [("cold", at(5), 1), ("cold", at(9000), 2), ("single", at(0), 3)]
    df = make_df(spark, events, "k string, time timestamp_ntz, v int")
    for operator, descending in ((with_previous, False), (with_next, True)):
        expected, last_non_null = [], {}
        for key, time, value in sorted(
            events, key=lambda event: event[1], reverse=descending
        ):
            expected.append((key, time, value, last_non_null.get(key)))
            if value is not None:
                last_non_null[key] = value
        assert_same_rows(operator(df, "k", ["time"], "v", "neighbour"), expected)


@pytest.mark.parametrize("n", [1, 4, 30_001])
def test_quantiles_are_exact_beyond_double_precision(spark, n):
    rng = random.Random(n)
    values = sorted(
        rng.choice([0, 10**20]) + Decimal(rng.randrange(n)) / 100 for _ in range(n)
    )
    df = make_df(
        spark, [(value,) for value in [*rng.sample(values, n), None]], "v decimal(28,2)"
    )
    assert exact_quantiles(df, col("v"), 5) == [
        values[-(-k * n // 5) - 1] for k in range(1, 5)
    ]


def test_rank_by_score_assigns_consecutive_ranks(spark, as_if_large):
    df = make_df(
        spark, [(n % 2, n * n % 7, n) for n in range(2000)], "k int, score int, id int"
    )
    ranked_rows = rank_by_score(df, "k", "score", "id", "place").collect()
    for key in (0, 1):
        ranking = sorted((row.place, row.score) for row in ranked_rows if row.k == key)
        assert [rank for rank, _ in ranking] == list(range(1, 1001))
        assert all(
            score >= next_score for (_, score), (_, next_score) in pairwise(ranking)
        )


def test_one_edit_join_finds_every_pair(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab🦊", repeat=length)
    ]

    def is_one_edit_apart(a: str, b: str) -> bool:
        skip_lengths = [(1, 1), (0, 1), (1, 0)]
        return a != b and any(
            a[:i] == b[:i] and a[i + x :] == b[i + y :]
            for i in range(5)
            for x, y in skip_lengths
        )

    df = make_df(spark, [(word,) for word in words], "a string")
    pairs = join_one_edit_apart(df, "a", df.toDF("b"), "b")
    assert_same_rows(
        pairs, [(a, b) for a, b in product(words, words) if is_one_edit_apart(a, b)]
    )


def test_one_edit_join_finds_edit_at_any_position_in_long_string(spark):
    text = "".join(random.Random(4).choices("abcé", k=700))
    edits = [("X", 1), ("X", 0), ("", 1)]
    variants = {
        text[:i] + inserted + text[i + n_deleted :]
        for i in range(len(text) + 1)
        for inserted, n_deleted in edits
    } - {text}
    candidates = make_df(
        spark,
        [(word,) for word in [*variants, text, "XX" + text[2:], text + "XX", None]],
        "a string",
    )
    pairs = join_one_edit_apart(
        candidates, "a", make_df(spark, [(text,), (None,)], "b string"), "b"
    )
    assert_same_rows(pairs, [(word, text) for word in variants])


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_connected_components_on_long_shuffled_chain_and_star(
    spark, as_if_large, edges_per_task
):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-300, 300), 600)),
        *((2**62, leaf) for leaf in range(400, 450)),
    ]
    edges += [(900, 901), (901, 900), (950, 950)]
    rng.shuffle(edges)
    expected = [
        (node, min(members), len(members))
        for node, members in brute_force.components(edges).items()
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "x long, y long"), edges_per_task),
        expected,
    )


def test_connected_components_partitions_small_graph_across_all_cores(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    chain = spark.range(100 * cores, numPartitions=1).select("id", col("id") + 1)
    map_in_arrow = type(chain).mapInArrow

    def record_partition_sizes(df, *args):
        partition_sizes.append(
            [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
        )
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(chain), "mapInArrow", record_partition_sizes)
    nodes = range(100 * cores + 1)
    assert_same_rows(
        connected_components(chain), [(node, 0, len(nodes)) for node in nodes]
    )
    assert len(partition_sizes[0]) == cores and max(partition_sizes[0]) < 200


def test_pagerank_with_hub_and_dangling_nodes(spark, as_if_large):
    weights = {("hub", f"leaf{n}"): n + 1 for n in range(20)} | {
        ("leaf0", "hub"): 1,
        ("", "leaf1"): 2,
    }
    edges = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "a string, b string, w long",
    )
    scores = {row.node: row.score for row in pagerank(edges).collect()}
    assert scores == pytest.approx(brute_force.pagerank(weights), rel=1e-8)


def test_frequent_itemsets_across_item_blocks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_BLOCK", 3)
    rng = random.Random(3)
    baskets = [rng.sample("abcdefgh", rng.randint(1, 6)) for _ in range(70)] + [
        list("abcdefghxyz")
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ] * 2 + [(None, "a"), (99, None)]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )
    itemsets_df = itemsets.find_frequent_itemsets(
        make_df(spark, rows, "b int, i string"), "b", "i", Fraction(1, 10)
    )
    assert_same_rows(
        [
            (tuple(items), count, support)
            for items, count, support in itemsets_df.collect()
        ],
        [(items, count, count / 71) for items, count in counts.items() if count >= 7.1],
    )


def test_hot_key_sample_size_is_independent_of_table_size(spark):
    sizes = {
        round(n_rows * sample_fraction(spark, n_rows, weight=100))
        for n_rows in (10**6, 10**9, 10**12)
    }
    assert sizes == {40_000}


def test_detects_hot_key_in_large_table_and_small_filtered_subset(spark):
    df = spark.range(30_000_000).withColumn(
        "k", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    for table in (df, df.filter("id % 500 = 0")):
        assert HotKeys(table, ["k"]).split(table.limit(30))[1].select(
            "k"
        ).distinct().collect() == [(-1,)]
