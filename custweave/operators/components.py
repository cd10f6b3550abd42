"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its own edges and proposes the minimum-hash node of each as a
label. Each node takes its minimum-hash proposal, and the next iteration runs on the graph of labels. An iteration is
expected to eliminate at least a quarter of the nodes, so the number of iterations is logarithmic even for long chains
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from custweave.operators.aggregates import count_rows
from custweave.operators.joins import join_lookup
from custweave.sinks.scratch import materialize
from custweave.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BUFFERED_EDGES = 2_000_000


def _label_local_components(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Label each node with the minimum-hash node of its component within `edges`, using union-find."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes, first_indices, node_indices = np.unique(
        pd.util.hash_array(endpoints ^ seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch(
        {
            "node": nodes,
            "label": nodes[root],
            "priority": (hashes[root] >> 1).astype(np.int64),
        }
    )


def _propose_labels(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield _label_local_components(pa.Table.from_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _label_local_components(pa.Table.from_batches(buffer), seed)


def _label_nodes(
    edges: DataFrame, seed: int, edges_per_task: int, min_tasks: int
) -> DataFrame:
    """Assign each node its minimum-hash label across all partitions.

    Larger partitions contract further, so small files of materialized edges are coalesced. Coalescing cannot add
    partitions, so edges that would fill fewer than `min_tasks` are repartitioned instead.
    """
    n_tasks = edges.count() // edges_per_task + 1
    partitioned_edges = (
        edges.coalesce(n_tasks)
        if n_tasks >= min_tasks
        else edges.repartition(min_tasks, "a", "b")
    )
    proposals = partitioned_edges.mapInArrow(
        lambda batches: _propose_labels(batches, seed),
        "node long, label long, priority long",
    )
    return proposals.groupBy("node").agg(min_by("label", "priority").alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, labels.toDF(endpoint, f"label_{endpoint}"), [endpoint]
        )
    cross_edges = edges.where(col("label_a") != col("label_b"))
    return (
        cross_edges.select(least("label_a", "label_b"), greatest("label_a", "label_b"))
        .toDF("a", "b")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = _MAX_BUFFERED_EDGES
) -> DataFrame:
    """Return `node`, `component` (its minimum node ID) and `size` for each node of a two-column bigint edge list."""
    edges = materialize(edges.toDF("a", "b"))
    levels = []
    while not levels or not edges.isEmpty():
        min_tasks = 1 if levels else edges.sparkSession.sparkContext.defaultParallelism
        levels.append(
            materialize(_label_nodes(edges, len(levels), edges_per_task, min_tasks))
        )
        edges = materialize(_contract_edges(edges, levels[-1]))

    labels = levels.pop()
    for finer_labels in reversed(levels):
        resolved_labels = join_lookup(
            finer_labels, labels.toDF("label", "coarser"), ["label"]
        )
        labels = materialize(
            resolved_labels.select("node", coalesce("coarser", "label").alias("label"))
        )

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count_rows().alias("size")
    )
    return join_lookup(labels, components, ["label"]).select(
        "node", "component", "size"
    )
