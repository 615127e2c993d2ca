"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array.

``bounds`` holds the offsets and always has one more entry than there are sequences; sequence ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into the flat array."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for an empty one. For booleans, count the true values."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values.dtype, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` selecting the positions covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], out=deltas[:-1]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class UniqueValues(NamedTuple):
    """Unique values in ascending order, with their first-occurrence indices, counts and inverse indices."""

    values: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    inverse: np.ndarray


def distinct(values: np.ndarray) -> UniqueValues:
    """Find unique values like ``np.unique_all``, but several times faster by avoiding a stable sort."""
    order = np.argsort(values)
    sorted_values = values[order]
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    bounds = np.append(run_starts, len(values))
    inverse = np.empty(len(values), np.int64)
    inverse[order] = bounds_to_parent_indices(bounds)
    return UniqueValues(
        sorted_values[run_starts],
        np.minimum.reduceat(order, run_starts),
        np.diff(bounds),
        inverse,
    )


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Convert the sequences to an Arrow list column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def blobs(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each sequence into an Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into bounds and values (the inverse of ``blobs``). Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values
