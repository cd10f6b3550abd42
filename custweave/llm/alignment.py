"""Bit-parallel longest common subsequence (LCS), with each dynamic programming (DP) row packed into one integer.

See Hyyro, "Bit-parallel LCS-length computation revisited", 2004.
"""

from collections.abc import Hashable, Sequence

import numpy as np

Symbols = Sequence[Hashable]

_INITIAL_BAND_WIDTH = 128


def _advance_lcs_row(state: int, row_symbols: Symbols, column_symbols: Symbols) -> int:
    """Advance the DP row `state` over `row_symbols`. Bit `j` of a row is 0 if column `j` increases the LCS length."""
    match_masks: dict[Hashable, tuple[int, int]] = {}
    for index, symbol in enumerate(column_symbols):
        first_index, mask = match_masks.get(symbol, (index, 0))
        match_masks[symbol] = first_index, mask | 1 << index - first_index
    all_columns_mask = (1 << len(column_symbols)) - 1
    for first_index, mask in filter(None, map(match_masks.get, row_symbols)):
        matched = state & mask << first_index
        state = (state + matched | state - matched) & all_columns_mask
    return state


def _banded_lcs_length(
    left: Symbols, right: Symbols, lower_width: int, upper_width: int
) -> int:
    """Return a lower bound on the LCS length, computed in a band around the diagonal.

    The result is at least the length of any common subsequence that stays within `lower_width` below and `upper_width`
    above the diagonal.
    """
    block_size = max(lower_width + upper_width, 4 * _INITIAL_BAND_WIDTH)
    prefix_matches = state = low = high = 0
    for row in range(0, len(left), block_size):
        new_low = min(max(row - lower_width, 0), high)
        new_high = min(row + block_size + upper_width, len(right))
        prefix_matches += new_low - low - (state & (1 << new_low - low) - 1).bit_count()
        state = (state | (1 << new_high - high) - 1 << high - low) >> new_low - low
        low, high = new_low, new_high
        state = _advance_lcs_row(state, left[row : row + block_size], right[low:high])
    return prefix_matches + high - low - state.bit_count()


def has_min_lcs_length(left: Symbols, right: Symbols, min_length: int) -> bool:
    """Check whether two sequences have a common subsequence of at least `min_length` symbols.

    Such an alignment cannot deviate from the diagonal by more than the number of unmatched symbols, so only that band
    is computed. Long sequences are tried with a narrow band first, which is enough for most near-duplicates.
    """
    lower_width = len(left) - min_length
    upper_width = len(right) - min_length
    if min(lower_width, upper_width) < 0:
        return False
    slack = min(lower_width, upper_width) - _INITIAL_BAND_WIDTH
    if (
        slack > 0
        and _banded_lcs_length(left, right, lower_width - slack, upper_width - slack)
        >= min_length
    ):
        return True
    return _banded_lcs_length(left, right, lower_width, upper_width) >= min_length


def _lcs_prefix_lengths(left: Symbols, right: Symbols) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    state_bytes = _advance_lcs_row((1 << len(right)) - 1, left, right).to_bytes(
        len(right) // 8 + 1, "little"
    )
    state_bits = np.unpackbits(
        np.frombuffer(state_bytes, np.uint8), count=len(right), bitorder="little"
    )
    return np.append(0, np.cumsum(state_bits == 0))


def find_lcs_indices(left: Symbols, right: Symbols) -> list[int]:
    """Return the indices in `left` of an LCS, using Hirschberg's algorithm to avoid storing the DP table."""
    if left == right:
        return list(range(len(left)))
    if set(left).isdisjoint(right):
        return []
    if len(left) == 1:
        return [0]
    mid = len(left) // 2
    head, tail = left[:mid], left[mid:]
    split = np.argmax(
        _lcs_prefix_lengths(head, right)
        + _lcs_prefix_lengths(tail[::-1], right[::-1])[::-1]
    )
    return find_lcs_indices(head, right[:split]) + [
        mid + index for index in find_lcs_indices(tail, right[split:])
    ]
