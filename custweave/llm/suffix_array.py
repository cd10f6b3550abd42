"""Build a shard's suffix array by prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007)."""

import numpy as np

from custweave.llm.arrays import run_start_mask, stable_argsort

TERMINATOR = 0


def append_terminators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a terminator to each string. Symbols must be positive."""
    return np.insert(symbols, offsets[1:], TERMINATOR)


def _pack_leading_symbols(
    symbols: np.ndarray, count: int, symbol_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each suffix's first `count` symbols into an integer key, and flag the suffixes that continue past them."""
    padded = np.concatenate([symbols, np.zeros(count, symbols.dtype)])
    keys = np.zeros(len(symbols), np.uint64)
    has_more = np.ones(len(symbols), bool)
    for shift in range(count):
        next_symbols = padded[shift : shift + len(symbols)] * has_more
        has_more = next_symbols != TERMINATOR
        keys <<= symbol_bits
        keys |= next_symbols
    return keys, has_more


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Expects unsigned symbols terminated by `append_terminators`. Each suffix ends at its terminator, and ties are
    broken by position.
    """
    rank_bits = len(symbols).bit_length()
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = min(8, max(1, (64 - rank_bits) // symbol_bits))
    keys, has_more = _pack_leading_symbols(symbols, prefix_length, symbol_bits)
    order = suffixes = stable_argsort(keys, prefix_length * symbol_bits)
    is_group_start = run_start_mask(keys[order]) | ~has_more[order]
    slots = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.uint32)
    while True:
        groups = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = groups
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied):
            return order
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            groups[tied].view(np.uint64) << rank_bits | ranks[suffixes + prefix_length]
        )
        refined_order = stable_argsort(keys, 2 * rank_bits)
        order[slots] = suffixes = suffixes[refined_order]
        is_group_start = run_start_mask(keys[refined_order])
        prefix_length *= 2
