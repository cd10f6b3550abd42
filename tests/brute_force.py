"""Brute-force reference implementations of the graph algorithms and JSON parsing."""

import json

import numpy as np


def components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pagerank(weights: dict, damping: float = 0.85) -> dict:
    """Compute the stationary distribution by solving its linear system. `weights` is keyed by (source, target)."""
    node_index = {
        node: index
        for index, node in enumerate(
            sorted({endpoint for edge in weights for endpoint in edge})
        )
    }
    matrix = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        matrix[node_index[source], node_index[target]] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * matrix.T,
        np.full(len(node_index), (1 - damping) / len(node_index)),
    )
    return dict(zip(node_index, scores))


def get_json_value(value, *keys: str):
    """Return the value at a key path in nested JSON objects, or None."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_json_array(text: str | None, key: str) -> list | None:
    """Return the array under `key` in a complete JSON object, or None."""
    try:
        value = get_json_value(json.loads(text or ""), key)
    except ValueError:
        return None
    return value if isinstance(value, list) else None
