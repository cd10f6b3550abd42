"""Run-length BWT index (r-index) for one shard (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal
text searching in BWT-runs bounded space", 2020).

The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at run
boundaries. The more repetitive a shard is, the fewer runs it has.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from custweave.llm.arrays import run_start_mask, sliding_uint64, lengths_to_offsets
from custweave.llm.suffix_array import (
    TERMINATOR,
    build_suffix_array,
    append_terminators,
)

_SYMBOL_BITS = 16


class Matches(NamedTuple):
    """A batch of matches: the text at each `position` equals the text at `other` for `length` bytes."""

    position: np.ndarray
    other: np.ndarray
    length: np.ndarray


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of positions, capped at that pair's limit."""
    blocks = sliding_uint64(symbols)
    lengths = np.zeros(len(left), np.int64)
    pending, offset = np.arange(len(left)), 0
    while len(pending):
        diff_bits = blocks[left[pending] + offset] ^ blocks[right[pending] + offset]
        lengths[pending] += np.bitwise_count(~diff_bits & diff_bits - 1) // _SYMBOL_BITS
        offset += 64 // _SYMBOL_BITS
        pending = pending[(diff_bits == 0) & (limits[pending] > offset)]
    return np.minimum(lengths, limits)


class RunIndex:
    """Run-length BWT index over concatenated byte strings. String `i` begins at position `starts[i]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, long_enough: int):
        """Build the index. Match lengths are exact up to `long_enough` bytes; longer matches report at least that."""
        alphabet = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
        symbols = append_terminators(alphabet[data], offsets)
        self.starts = offsets + np.arange(len(offsets))
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        is_run_start = run_start_mask(bwt)
        first_rows = np.flatnonzero(is_run_start)
        self.heads = bwt[first_rows]
        self.lengths = np.diff(first_rows, append=len(symbols))
        first_samples = suffixes[first_rows]
        last_samples = suffixes[first_rows + self.lengths - 1]

        self._run_bits = np.packbits(
            np.pad(is_run_start, (0, -len(symbols) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._run_bits))

        # The LF mapping (one step back in the text) keeps each run's rows contiguous and orders the runs by symbol.
        lf_order = np.argsort(self.heads, kind="stable")
        self._shifts, self._above = np.zeros((2, len(lf_order)), np.int64)
        self._shifts[lf_order] = (
            lengths_to_offsets(self.lengths[lf_order])[:-1] - first_rows[lf_order]
        )
        # Terminators are the exception: they sort by position, so the last one is at the end of the text.
        lf_last_samples = (
            np.where(self.heads == TERMINATOR, len(symbols), last_samples) - 1
        )
        self._above[lf_order[1:]] = lf_last_samples[lf_order[:-1]]

        suffix_lengths = np.repeat(
            self.starts[1:] - 1, np.diff(self.starts)
        ) - np.arange(len(symbols))
        limits = np.minimum(suffix_lengths[first_samples - 1], long_enough)
        self._shared = _common_prefix_lengths(
            symbols, first_samples - 1, self._above, limits
        )

    def _find_runs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's run index and whether the row starts that run."""
        bits = self._run_bits[rows >> 6] << (~rows & 63).view(np.uint64)
        return (
            self._runs_before[rows >> 6] + np.bitwise_count(bits) - 1,
            bits.view(np.int64) < 0,
        )

    def matching_statistics(self) -> Iterator[Matches]:
        """Yield matching statistics by traversing all strings backwards, one byte per string per step.

        Each position gets its longest match among the suffixes that sort before its own. Within a run, the match is
        extended by the byte just read; at the start of a run, it is reset from the sample at the end of an earlier run.
        """
        # The first rows correspond to the terminators, in string order.
        rows = np.arange(len(self.starts) - 1)
        matches = Matches(
            self.starts[1:] - 1, self.starts[:-1] - 1, np.zeros_like(rows)
        )
        while len(rows):
            runs, is_run_start = self._find_runs(rows)
            active = np.flatnonzero(self.heads[runs] != TERMINATOR)
            runs = runs[active]
            is_run_start = is_run_start[active]
            rows = rows[active] + self._shifts[runs]
            matches = Matches(
                matches.position[active] - 1,
                np.where(is_run_start, self._above[runs], matches.other[active] - 1),
                np.where(is_run_start, self._shared[runs], matches.length[active] + 1),
            )
            yield matches
