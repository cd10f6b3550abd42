"""NumPy and Arrow helpers for tasks. Lists of lists are held flat, as values plus the offsets at which lists begin."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the list to which each value belongs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All members of the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def count_range_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How many of the half-open ranges cover each position below `size`."""
    return np.cumsum(
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one. The constants are those of the SplitMix64 generator."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed multipliers, each of which turns well-mixed hashes into another hash function."""
    return splitmix64(np.arange(1, count + 1)) | 1


def stable_argsort(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """The order that sorts unsigned keys of so many bits, with ties in their given order."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        return np.argsort(keys, kind="stable")
    # Sorting values is several times faster than sorting indices.
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes that begin there as one integer. Zeros follow the last value."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values), "<u8", padded, strides=padded.strides)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary values without nulls, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each list as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.view("u1"))],
    )


def build_list_array(offsets: np.ndarray, **fields) -> pa.Array:
    """Lists of structs with the given fields."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose weight exceeds the limit by one row at most."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slices of whole texts. Working on one at a time keeps a task's memory independent of Arrow's batch size."""
    return iter_weighted_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by `text_slices` of their column `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes)
    )
