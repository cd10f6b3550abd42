"""Inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The sequences of a batch are concatenated into one chain, and `is_start` marks the first position of each. Arrays have
one row per label and one column per position.
"""

import math
from typing import NamedTuple

import numpy as np

# Scores are clipped to this floor, relative to each position's maximum, to keep products within float32 range.
_MIN_SCORE = -25.0


def _blocks(values: np.ndarray, block_size: int) -> np.ndarray:
    """Split the last axis into blocks of `block_size`, padded with ones: (..., position) becomes (step, ..., block)."""
    padding = np.ones(
        (*values.shape[:-1], -values.shape[-1] % block_size), values.dtype
    )
    blocks = np.concatenate([values, padding], axis=-1).reshape(
        *values.shape[:-1], -1, block_size
    )
    return np.ascontiguousarray(np.moveaxis(blocks, -1, 0))


def _propagate_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scale factor.

    A message is a product of matrices, so the chain can be split into blocks that are processed in parallel: compute
    each block's transfer matrix, propagate the message across block boundaries, then compute the messages within each
    block. The number of NumPy calls therefore grows with the square root of the chain length, however long any single
    sequence is.
    """
    num_labels, size = potentials.shape
    block_size = math.isqrt(size // 4) + 1
    potentials, is_start = _blocks(potentials, block_size), _blocks(
        is_start, block_size
    )
    restarts = [np.flatnonzero(flags) for flags in is_start]

    transfer_matrices = np.repeat(
        np.eye(num_labels, dtype=potentials.dtype)[:, :, None],
        is_start.shape[1],
        axis=2,
    )
    for potential, restart in zip(potentials, restarts):
        transfer_matrices[:, :, restart] = 1
        transfer_matrices = transition_potentials.T @ (transfer_matrices * potential)
        transfer_matrices /= transfer_matrices.sum(axis=(0, 1))

    message = np.ones_like(potentials[0])
    for block in range(is_start.shape[1] - 1):
        next_message = message[:, block] @ transfer_matrices[:, :, block]
        message[:, block + 1] = next_message / next_message.sum()

    messages = np.empty_like(potentials)
    for step, (potential, restart) in enumerate(zip(potentials, restarts)):
        message[:, restart] = 1
        messages[step] = message
        message = transition_potentials.T @ (message * potential)
        message /= message.sum(axis=0)
    return np.moveaxis(messages, 0, -1).reshape(num_labels, -1)[:, :size]


class Posterior(NamedTuple):
    """Marginal label probabilities per position (`labels`) and expected transition counts per label pair (`moves`)."""

    labels: np.ndarray
    moves: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior from the per-position label `scores` and the transition scores `transitions[from, to]`."""
    if not len(is_start):
        return Posterior(scores, np.zeros_like(transitions))
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
    transition_potentials = np.exp(transitions - transitions.max())
    forward = potentials * _propagate_messages(
        potentials, transition_potentials, is_start
    )
    backward = _propagate_messages(
        potentials[:, ::-1], transition_potentials.T, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    marginals = forward * backward

    forward /= forward.sum(axis=0)
    left = forward[:, :-1]
    right = potentials[:, 1:] * backward[:, 1:]
    weights = ~is_start[1:] / (left * (transition_potentials @ right)).sum(axis=0)
    return Posterior(
        marginals / marginals.sum(axis=0),
        transition_potentials * ((left * weights) @ right.T),
    )
