"""Ragged arrays stored as flat values plus ``bounds`` offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
from numpy.typing import ArrayLike, DTypeLike

# Fibonacci hashing constant (2 ** 64 / golden ratio): an odd multiplier that mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row along the last axis, using ``fill_value`` for empty rows."""
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    reduced = ufunc.reduceat(values, bounds[non_empty_rows], axis=-1)
    result = np.full((*values.shape[:-1], len(bounds) - 1), fill_value, reduced.dtype)
    result[..., non_empty_rows] = reduced
    return result


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return reduce_rows(np.add, values, bounds)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2 ** 64, starting at 1."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def to_byte_planes(values: np.ndarray) -> bytes:
    """Group the values' bytes by position (byte stream split) so that Spark's codecs can compress unused bytes away."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
        .tobytes()
    )


def from_byte_planes(planes: bytes, dtype: DTypeLike) -> np.ndarray:
    columns = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(list(columns), axis=1).reshape(-1).view(dtype)


def rows_to_byte_planes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate the :func:`to_byte_planes` encoding of every row, at a cost independent of the row count."""
    planes = np.zeros(values.nbytes, np.uint8)
    columns = values.view(np.uint8).reshape(-1, values.itemsize).T
    offsets, strides = _byte_plane_layout(bounds, values.itemsize)
    for plane, column in enumerate(columns):
        if column.any():
            planes[offsets + plane * strides] = column
    return planes


def rows_from_byte_planes(
    planes: np.ndarray, bounds: np.ndarray, dtype: DTypeLike
) -> np.ndarray:
    offsets, strides = _byte_plane_layout(bounds, itemsize := np.dtype(dtype).itemsize)
    return (
        np.stack(
            [planes[offsets + plane * strides] for plane in range(itemsize)], axis=1
        )
        .reshape(-1)
        .view(dtype)
    )


def _byte_plane_layout(
    bounds: np.ndarray, itemsize: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each value's first byte and the stride between its bytes."""
    lengths = np.diff(bounds)
    return concat_ranges(itemsize * bounds[:-1], lengths), np.repeat(lengths, lengths)
