"""Helpers for converting between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def run_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, binary_values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list array without nulls."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def unflatten(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and list lengths. Inverse of ``flatten``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Slice a batch into chunks of about ``chunk_bytes`` to bound memory use. No text is split."""
    _, offsets = to_byte_buffer(texts)
    bounds = [*run_starts(offsets[:-1] // chunk_bytes).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])
