"""Compact window generation and passage matching for one batch of texts.

The Cartesian tree of a text's token hashes has the minimum hash at its root, and the tokens to its left and right as
subtrees. A node's hash is the min-hash of exactly the passages that contain it and lie within its subtree, so one
compact window represents all of them (Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language
model memorization evaluation", 2023).

Here a token is a word shingle. A passage has a fixed number of words and is identified by its start position.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from custweave.llm.arrays import (
    run_start_mask,
    count_range_coverage,
    splitmix64,
    odd_multipliers,
    lengths_to_offsets,
    parent_indices,
)

# The flattened tokens of several texts, and the offsets of each text.
Tokens = tuple[np.ndarray, np.ndarray]

_PASSAGES_PER_BATCH = 250
_SLOTS = 1 << 13
_STRETCHES_PER_BATCH = 20
# Multiplying positions by this breaks ties pseudo-randomly, which keeps trees over repetitive text shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class PassageMatchConfig:
    """Parameters for near-duplicate passage matching.

    Two passages of `words` words match if the Jaccard similarity of their shingle multisets is at least `similarity`.
    They become a candidate pair if at least `agreeing` of their `hashes` min-hashes are equal. With the defaults, recall
    is 100% for identical passages and 99% at the threshold.
    """

    words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.shingle_words <= self.words
            and 0 < self.agreeing <= self.hashes
        ):
            raise ValueError(
                "need 0 < similarity <= 1, 1 <= shingle_words <= words and 1 <= agreeing <= hashes"
            )

    @property
    def tokens(self) -> int:
        """Number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def shared_tokens(self) -> int:
        """Minimum number of shingles that two passages must share to match."""
        return math.ceil(
            round(2 * self.tokens * self.similarity / (1 + self.similarity), 6)
        )


class CompactWindows(NamedTuple):
    """Windows in which every passage starting from `first` to `last` has its minimum hash at token `centre`."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, passage_len: int
) -> CompactWindows:
    """Build the compact windows of all passages of `passage_len` tokens. Each passage belongs to exactly one window.

    The trees of all texts are built together, level by level, pruning subtrees that are too short to hold a passage.
    """
    tiebreakers = (
        np.arange(len(hashes), dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_BITS_MASK
    )
    keys = np.append(hashes >> 32 << 32 | tiebreakers, np.uint64(0))
    subtrees = np.stack([offsets[:-1], offsets[1:]], axis=1)
    levels = [np.empty((3, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= passage_len]):
        start, end = subtrees.T
        root = (
            np.minimum.reduceat(keys, subtrees.ravel())[::2] * _HASH_MULTIPLIER_INVERSE
            & _LOW_32_BITS_MASK
        ).view(np.int64)
        levels.append(
            [
                np.maximum(start, root - passage_len + 1),
                np.minimum(root, end - passage_len),
                root,
            ]
        )
        subtrees = np.stack([start, root, root + 1, end], axis=1).reshape(-1, 2)
    return CompactWindows(*np.hstack(levels))


class _TokenSegments:
    """Tokens of several text segments, salted by segment so that tokens from different segments never compare equal."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        self.stretch = parent_indices(np.diff(offsets))
        self.tokens = tokens + splitmix64(np.arange(len(offsets)))[self.stretch]

    def at(
        self, segment: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens at `positions` in the flat array, and a mask of the positions within the given segments."""
        in_bounds = (positions >= self.offsets[segment]) & (
            positions < self.offsets[segment + 1]
        )
        return self.tokens.take(positions, mode="clip"), in_bounds


def _rolling_passage_sums(flags: np.ndarray, passage_len: int) -> np.ndarray:
    """Count the set flags in the window of `passage_len` elements that starts at each position."""
    partial_sums = np.zeros(
        len(flags) + 2 * passage_len, np.min_scalar_type(passage_len)
    )
    partial_sums[: len(flags)] = flags
    sums = np.zeros(len(flags), partial_sums.dtype)
    for width in (1 << bit for bit in range(passage_len.bit_length())):
        if passage_len & width:
            sums += partial_sums[passage_len % width :][: len(flags)]
        partial_sums = partial_sums[:-width] + partial_sums[width:]
    return sums


def _count_multiset_overlap(
    positions: np.ndarray,
    values: np.ndarray,
    multiplicity: np.ndarray,
    passage_len: int,
    size: int,
) -> np.ndarray:
    """Return the size of the intersection between a multiset and each passage that starts before `size`.

    Equal `values` must be adjacent and ordered by `positions`. A token with `multiplicity` n in the multiset counts
    towards the passages that contain it but not its nth previous occurrence.
    """
    nth_prev = np.arange(len(positions)) - multiplicity
    has_nth_prev = (nth_prev >= 0) & (values.take(nth_prev, mode="clip") == values)
    return count_range_coverage(
        np.maximum(
            positions - passage_len + 1,
            (positions.take(nth_prev, mode="clip") + 1) * has_nth_prev,
        ),
        positions + 1,
        size,
    )


def _look_up(passages: np.ndarray, contexts: np.ndarray) -> list[np.ndarray]:
    """Map each token of both arrays to an index into its row's passage.

    Equal tokens map to the same occurrence in the passage. Tokens absent from the passage get an arbitrary index.
    """
    num_rows, passage_len = passages.shape
    row = np.arange(num_rows)[:, None]
    slots = [
        row * _SLOTS + (side.view(np.int64) & _SLOTS - 1)
        for side in (passages, contexts)
    ]
    hash_table = np.zeros(num_rows * _SLOTS, np.min_scalar_type(passage_len))
    hash_table[slots[0]] = np.arange(passage_len)
    indices = [hash_table.take(side) for side in slots]
    collision_rows = np.flatnonzero(
        (passages.take(row * passage_len + indices[0]) != passages).any(axis=1)
    )
    for side_indices, side in zip(indices, (passages, contexts)):
        side_indices[collision_rows] = (
            side[collision_rows, :, None] == passages[collision_rows, None, :]
        ).argmax(axis=2)
    return indices


def _compute_max_overlaps(
    passages: np.ndarray, contexts: np.ndarray, in_bounds: np.ndarray
) -> np.ndarray:
    """For each row, return the maximum multiset overlap between its passage and any in-bounds passage of its context."""
    (num_rows, width), passage_len = contexts.shape, passages.shape[1]
    (passage_indices, context_indices), row_offsets = (
        _look_up(passages, contexts),
        np.arange(num_rows)[:, None] * passage_len,
    )
    flat_indices = row_offsets + context_indices
    hits = np.flatnonzero(passages.take(flat_indices) == contexts)
    hits = hits[np.argsort(context_indices.take(hits), kind="stable")]
    flat_indices = flat_indices.take(hits)
    overlaps = _count_multiset_overlap(
        hits,
        flat_indices,
        np.bincount((row_offsets + passage_indices).ravel())[flat_indices],
        passage_len,
        contexts.size,
    )
    is_valid_start = (
        in_bounds[:, : width - passage_len + 1] & in_bounds[:, passage_len - 1 :]
    )
    return (
        overlaps.reshape(num_rows, width)[:, : is_valid_start.shape[1]] * is_valid_start
    ).max(axis=1)


def _passage_coverage_mask(start_mask: np.ndarray, passage_len: int) -> np.ndarray:
    """Return a mask of the positions covered by a passage whose start is set in `start_mask`."""
    return _rolling_passage_sums(start_mask[::-1], passage_len)[::-1] > 0


def find_matched_tokens(
    query: Tokens,
    source: Tokens,
    shifts: np.ndarray,
    matching: PassageMatchConfig,
    max_shifts: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of the query tokens that lie in a passage matching one in the corresponding source segment.

    Each passage is first compared token by token with the source passage at its segment's offset in `shifts`. If that
    fails, for example after an insertion, it is compared as a multiset with every passage overlapping the aligned one.
    Source passages shifted by more than the segment's value in `max_shifts` are ignored.
    """
    query = _TokenSegments(*query)
    source = _TokenSegments(*source)
    passage_len = matching.tokens
    min_overlap = matching.shared_tokens
    positions = np.arange(len(query.tokens))
    aligned_positions = (
        positions + (source.offsets[:-1] + shifts - query.offsets[:-1])[query.stretch]
    )
    last_start = aligned_positions + (
        passage_len if max_shifts is None else (max_shifts - shifts)[query.stretch]
    )
    aligned_tokens, in_bounds = source.at(query.stretch, aligned_positions)
    in_bounds &= aligned_positions <= last_start
    in_source = query.tokens == aligned_tokens
    is_passage_start = positions + passage_len <= query.offsets[query.stretch + 1]
    is_aligned_match = (
        is_passage_start
        & (_rolling_passage_sums(in_bounds, passage_len) == passage_len)
        & (_rolling_passage_sums(in_source, passage_len) >= min_overlap)
    )
    is_matched = _passage_coverage_mask(is_aligned_match, passage_len)

    sorted_source = np.sort(source.tokens)
    mismatched = query.tokens[~in_source]
    in_source[~in_source] = (
        sorted_source.take(np.searchsorted(sorted_source, mismatched), mode="clip")
        == mismatched
    )
    is_candidate = (
        is_passage_start
        & (_rolling_passage_sums(in_source, passage_len) >= min_overlap)
        & (last_start >= source.offsets[query.stretch])
    )
    is_candidate &= _rolling_passage_sums(is_matched, passage_len) < passage_len
    # Check multiplicities too: the source may contain every token of a repetitive passage, but too few times.
    probe_positions = np.flatnonzero(
        in_source & _passage_coverage_mask(is_candidate, passage_len)
    )
    probe_positions = probe_positions[
        np.argsort(query.tokens[probe_positions], kind="stable")
    ]
    values = query.tokens[probe_positions]
    multiplicity = np.searchsorted(sorted_source, values, "right") - np.searchsorted(
        sorted_source, values
    )
    is_candidate &= (
        _count_multiset_overlap(
            probe_positions, values, multiplicity, passage_len, len(positions)
        )
        >= min_overlap
    )

    pending = positions[is_candidate]
    token_offsets = np.arange(passage_len)
    while len(pending):
        # Check the passages at both ends of each run first, since they cover the ones in between.
        is_run_start = run_start_mask(pending - np.arange(len(pending))) | (
            pending % passage_len == 0
        )
        endpoints = np.flatnonzero(is_run_start | np.roll(is_run_start, -1))
        for starts in np.array_split(
            pending[endpoints, None], len(endpoints) // _PASSAGES_PER_BATCH + 1
        ):
            context_positions = aligned_positions[starts] + np.arange(
                1 - passage_len, 2 * passage_len - 1
            )
            contexts, in_bounds = source.at(query.stretch[starts], context_positions)
            in_bounds &= context_positions < last_start[starts] + passage_len
            is_matched[
                starts[
                    _compute_max_overlaps(
                        query.tokens[starts + token_offsets], contexts, in_bounds
                    )
                    >= min_overlap
                ]
                + token_offsets
            ] = True
        pending = np.delete(pending, endpoints)
        pending = pending[
            ~sliding_window_view(is_matched, passage_len)[pending].all(axis=1)
        ]
    return is_matched


def find_first_matches(
    passages: np.ndarray,
    segments: Tokens,
    ranges: np.ndarray,
    token_limit: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_overlap: int,
) -> np.ndarray:
    """For each row of `passages`, return the first segment in its range that has a matching passage, or -1 if none does.

    A match shares at least `min_overlap` tokens. `ranges` holds the starts and the ends; any two ranges must share a
    start or be disjoint. `token_limit` returns, for (row, segment) pairs, how many of the segment's tokens to consider,
    and must be non-increasing along a range. The first few segments are checked for all rows in lockstep. Each row
    still unmatched is then compared with all its remaining segments at once.
    """
    (flat_tokens, offsets), passage_len = segments, passages.shape[1]
    first_match = np.full(len(passages), -1)
    lengths = np.diff(offsets)
    token_offsets = np.arange(lengths.max(initial=passage_len))
    padded = np.zeros((len(lengths), len(token_offsets)), np.uint64)
    padded[token_offsets < lengths[:, None]] = flat_tokens
    group_ids = np.searchsorted(np.unique(ranges[0]), np.arange(len(lengths)), "right")
    distinct = np.sort(
        np.unique(
            padded @ odd_multipliers(len(token_offsets)) + splitmix64(group_ids),
            return_index=True,
        )[1]
    )
    low, high = np.searchsorted(distinct, ranges)

    def has_match(rows: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        in_bounds = (
            token_offsets
            < np.minimum(lengths[segment_ids], token_limit(rows, segment_ids))[:, None]
        )
        return (
            _compute_max_overlaps(passages[rows], padded[segment_ids], in_bounds)
            >= min_overlap
        )

    pending = np.flatnonzero(low < high)
    for step in range(_STRETCHES_PER_BATCH):
        for start in range(0, len(pending), _PASSAGES_PER_BATCH):
            rows = pending[start : start + _PASSAGES_PER_BATCH]
            segment_ids = distinct[low[rows] + step]
            first_match[rows] = np.where(has_match(rows, segment_ids), segment_ids, -1)
        pending = pending[
            (first_match[pending] < 0) & (low[pending] + step + 1 < high[pending])
        ]

    for start in np.unique(low[pending]):
        rows, start = pending[low[pending] == start], start + _STRETCHES_PER_BATCH
        remaining = distinct[start : high[rows].max()]
        vocabulary, token_ids = np.unique(
            padded[remaining].ravel(), return_inverse=True
        )
        for row in rows:
            vocab_indices = np.searchsorted(vocabulary, passages[row])
            in_passage = np.zeros(len(vocabulary), bool)
            in_passage[
                vocab_indices[
                    vocabulary.take(vocab_indices, mode="clip") == passages[row]
                ]
            ] = True
            # Counting every repeat of a token gives an upper bound on the overlap, so no match is filtered out.
            upper_bounds = _rolling_passage_sums(
                in_passage.take(token_ids[: (high[row] - start) * len(token_offsets)]),
                passage_len,
            )
            candidates = remaining[
                np.unique(
                    np.flatnonzero(upper_bounds >= min_overlap) // len(token_offsets)
                )
            ]
            for segment_ids in filter(
                len,
                np.split(candidates, range(1, len(candidates), _PASSAGES_PER_BATCH)),
            ):
                if len(
                    matched := segment_ids[
                        has_match(np.full(len(segment_ids), row), segment_ids)
                    ]
                ):
                    first_match[row] = matched[0]
                    break
    return first_match
