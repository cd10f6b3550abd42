"""Weighted PageRank by power iteration.

Teleportation is modelled as a transition through a virtual hub node. Each iteration is then one join and one aggregate,
with no global sum, so several iterations run as one Spark plan. Normalizing without the hub gives standard PageRank.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from custweave.operators.aggregates import count_rows, union_by_name
from custweave.operators.hot_keys import _SALTS_AT_THRESHOLD, hot_key_threshold
from custweave.operators.joins import join_lookup
from custweave.operators.sizing import get_shuffle_partitions
from custweave.settings import clone_session
from custweave.sinks.scratch import cached, materialize

_HUB_NODE_ID = -1
# The self-loop damps oscillation between the hub and dangling nodes, which would otherwise slow convergence.
_HUB_SELF_LOOP_PROBABILITY = 0.5
_ITERATIONS_PER_PLAN = 9
_MAX_PLANS = 100
_MIN_TRANSITIONS_PER_TASK = 50_000
_MAX_TRANSITIONS_PER_TASK = 1_000_000


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's weights, out-degree and numeric `id`. Ids may change on retry, so materialize before use."""
    endpoints = union_by_name(
        edges.select(col("source").alias("node"), col("weight").alias("outgoing")),
        edges.select(col("target").alias("node"), col("weight").alias("incoming")),
    )
    nodes = endpoints.groupBy("node").agg(
        coalesce(F.sum("incoming"), lit(0)).alias("in_weight"),
        coalesce(F.sum("outgoing"), lit(0)).alias("out_weight"),
        count("outgoing").alias("degree"),
    )
    return nodes.withColumn("id", monotonically_increasing_id())


def _build_hub_node(spark: SparkSession, n_nodes: int) -> DataFrame:
    return spark.range(_HUB_NODE_ID, _HUB_NODE_ID + 1, numPartitions=1).withColumn(
        "degree", lit(n_nodes)
    )


def _slices(degree: Column, max_degree: float) -> Column:
    return when(
        degree > max_degree, ceil(degree / max_degree * _SALTS_AT_THRESHOLD)
    ).otherwise(1)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float, max_degree: float
) -> DataFrame:
    """Build the transition table, with probabilities in `chance`. Nodes above `max_degree` are salted by `slice`.

    Each node also has a self-loop, marked by `own_slices`, which carries its salt count and previous rank forward.
    """
    node_id, degree = col("id"), col("degree")
    hub_id = lit(_HUB_NODE_ID).cast("long")
    hub_degree = lit(n_nodes)

    def to_transitions(
        df: DataFrame,
        source: Column,
        out_degree: Column,
        target: Column,
        probability: Column,
        self_loop=False,
    ) -> DataFrame:
        n_salts = _slices(out_degree, max_degree)
        columns = [
            source,
            pmod(xxhash64(target), n_salts),
            target,
            probability,
            when(lit(self_loop), n_salts),
        ]
        return df.select(*columns).toDF("id", "slice", "target", "chance", "own_slices")

    indexed_edges = join_lookup(
        edges, nodes.select("node", "id").toDF("target", "target_id"), ["target"]
    )
    indexed_edges = join_lookup(
        indexed_edges, nodes.withColumnRenamed("node", "source"), ["source"], like=edges
    )
    return union_by_name(
        to_transitions(
            indexed_edges,
            node_id,
            degree,
            col("target_id"),
            damping * col("weight") / col("out_weight"),
        ),
        to_transitions(
            nodes, node_id, degree, hub_id, when(degree > 0, 1 - damping).otherwise(1.0)
        ),
        to_transitions(nodes, node_id, degree, node_id, lit(0.0), self_loop=True),
        to_transitions(
            nodes,
            hub_id,
            hub_degree,
            node_id,
            lit((1 - _HUB_SELF_LOOP_PROBABILITY) / n_nodes),
        ),
        to_transitions(
            _build_hub_node(edges.sparkSession, n_nodes),
            hub_id,
            hub_degree,
            hub_id,
            lit(_HUB_SELF_LOOP_PROBABILITY),
            self_loop=True,
        ),
    )


def _initialize_ranks(
    nodes: DataFrame,
    n_nodes: int,
    total_weight: float,
    damping: float,
    max_degree: float,
) -> DataFrame:
    """Initialize ranks from incoming weight, which saves a few iterations compared with uniform ranks."""
    rank = damping * col("in_weight") / total_weight + (1 - damping) / n_nodes
    hub = _build_hub_node(nodes.sparkSession, n_nodes).withColumn(
        "rank", lit((1 - damping) / (1 - _HUB_SELF_LOOP_PROBABILITY))
    )
    all_nodes = union_by_name(nodes.withColumn("rank", rank), hub)
    return all_nodes.select(
        "id", "rank", _slices(col("degree"), max_degree).alias("slices")
    )


def _run_power_iterations(
    transitions: DataFrame, ranks: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the ranks after `_ITERATIONS_PER_PLAN` more iterations, with the previous iteration's in `last_rank`."""
    exploded_salts = explode(sequence(lit(0), col("slices") - 1))
    target = col("target").alias("id")
    aggregates = [
        F.sum(col("rank") * col("chance")).alias("rank"),
        F.max("own_slices").alias("slices"),
        F.max(when(col("own_slices").isNotNull(), col("rank"))).alias("last_rank"),
    ]
    for _ in range(_ITERATIONS_PER_PLAN):
        if "slice" in join_keys:
            ranks = ranks.withColumn("slice", exploded_salts)
        ranks = (
            transitions.join(ranks.hint("shuffle_hash"), join_keys)
            .groupBy(target)
            .agg(*aggregates)
        )
    return ranks


def _walk(
    transitions: DataFrame, ranks: DataFrame, join_keys: list[str], tolerance: float
) -> DataFrame:
    """Iterate until the relative L1 change is within `tolerance` and return `id` and `score`.

    Only the ranks are shuffled in each iteration.
    """
    rank = col("rank")
    convergence_metrics = [
        F.sum(F.abs(rank - col("last_rank"))),
        F.sum(when(col("id") != _HUB_NODE_ID, rank)),
    ]
    with cached(transitions.repartition(*join_keys)) as partitioned_transitions:
        for _ in range(_MAX_PLANS):
            ranks = materialize(
                _run_power_iterations(partitioned_transitions, ranks, join_keys)
            )
            l1_delta, total_rank = ranks.agg(*convergence_metrics).first()
            if l1_delta <= tolerance * total_rank:
                return ranks.select("id", (rank / total_rank).alias("score"))
    raise RuntimeError(
        f"PageRank did not converge within {_MAX_PLANS * _ITERATIONS_PER_PLAN} steps"
    )


def _choose_task_count(spark: SparkSession, n_moves: int) -> int:
    """Choose at most one task per core, unless that would make the tasks too large.

    Every task in every iteration reports metrics for the whole plan, so the overhead of extra tasks outweighs the gain.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = n_moves // (cores * _MAX_TRANSITIONS_PER_TASK) + 1
    return min(
        get_shuffle_partitions(spark),
        n_moves // _MIN_TRANSITIONS_PER_TASK + 2,
        cores * waves,
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `node`, `in_weight`, `out_weight` and `score` for an edge list of source, target and positive weight.

    Scores sum to 1. Dangling nodes (those without outgoing edges) always teleport.
    """
    spark = edges.sparkSession
    edges = materialize(edges.toDF("source", "target", "weight"))
    nodes = materialize(_build_nodes(edges))
    n_nodes, n_edges, total_weight = nodes.agg(
        count_rows(), F.sum("degree"), F.sum("in_weight")
    ).first()
    if not n_nodes:
        return nodes.select("node", "in_weight", "out_weight", lit(0.0).alias("score"))

    n_transitions = n_edges + 3 * n_nodes
    max_degree = hot_key_threshold(spark, table_rows=n_transitions)
    # Sizes are known and constant across iterations, so adaptive query execution would only add latency to each one.
    n_tasks = _choose_task_count(spark, n_transitions)
    iteration_session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_tasks),
        },
    )
    transitions = _build_transitions(edges, nodes, n_nodes, damping, max_degree)
    initial_ranks = _initialize_ranks(nodes, n_nodes, total_weight, damping, max_degree)
    join_keys = ["id", "slice"] if n_nodes > max_degree else ["id"]
    scores = _walk(
        materialize(transitions, iteration_session),
        materialize(initial_ranks, iteration_session),
        join_keys,
        tolerance,
    )
    return nodes.join(materialize(scores, spark), "id").select(
        "node", "in_weight", "out_weight", "score"
    )
