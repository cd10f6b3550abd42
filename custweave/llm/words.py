"""Split a batch of texts into words and word shingles.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Comparisons therefore ignore
differences in whitespace, ASCII punctuation and ASCII case.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custweave.llm.arrays import (
    build_binary_array,
    sliding_uint64,
    expand_ranges,
    flatten_binary,
    splitmix64,
    lengths_to_offsets,
    find_true_runs,
)


def build_lowercase_table(ascii_characters: str) -> bytes:
    """Build a translation table that lowercases the given characters, keeps non-ASCII bytes and zeroes the rest."""
    return bytes(
        byte if byte > 127 or chr(byte) in ascii_characters else 0
        for byte in range(256)
    ).lower()


_ALPHANUMERIC_TABLE = build_lowercase_table(string.ascii_letters + string.digits)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Words:
    """The words of a batch of non-null binary texts. Text `i` spans word indices `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes = _ALPHANUMERIC_TABLE):
        data, self._text_starts = flatten_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        self._folded = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        self._starts, self._ends = find_true_runs(self._folded != 0)
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each non-empty word range `[start, end)`, relative to its text."""
        base = self._text_starts[np.searchsorted(self.offsets, start, "right") - 1]
        return (self._starts[start] - base).astype(np.int32), (
            self._ends[end - 1] - base
        ).astype(np.int32)

    def spellings(self) -> pa.Array:
        return build_binary_array(
            self._folded[self._folded != 0],
            lengths_to_offsets(self._ends - self._starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self._folded)
        lengths = self._ends - self._starts
        hashes = splitmix64(
            blocks[self._starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * expand_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[self._starts[word_indices] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(tail_blocks + byte_offsets.view(np.uint64) * _GOLDEN_RATIO),
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `size`-word shingle hashes and per-text offsets. A text of 1 to `size` words yields one shingle."""
        padded_offsets = lengths_to_offsets(self.counts + size - 1)
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[expand_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        rolling_hashes = padded[:-size].copy()
        for shift in range(1, size):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes += padded[shift : shift - size]
        shingle_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return splitmix64(
            rolling_hashes[expand_ranges(padded_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)
