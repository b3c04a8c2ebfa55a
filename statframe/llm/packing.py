"""Integer arrays as compact binary cells, so that one row carries thousands of values through a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, ordered: bool = True) -> bytes:
    """Byte planes of the values, which compress well where the upper bytes say little.

    ``ordered`` values change little from one to the next, so their differences are packed.
    """
    values = np.diff(values, prepend=values.dtype.type(0)) if ordered else values
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(cells: pa.ChunkedArray | pa.Array, kind: type, ordered: bool = True) -> np.ndarray:
    """The arrays of all non-null cells, end to end."""
    size, found = np.dtype(kind).itemsize, []
    for cell in cells:
        if cell.is_valid:
            values = np.ascontiguousarray(np.frombuffer(cell.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel()
            found.append(values.cumsum(dtype=kind) if ordered else values)
    return np.concatenate(found) if found else np.zeros(0, kind)


def lengths(cells: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Number of values in each non-null cell."""
    return np.array([cell.as_buffer().size // np.dtype(kind).itemsize for cell in cells if cell.is_valid], np.int64)


def shard_bounds(sorted_keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` equal ranges of 64-bit keys begins and ends."""
    cuts = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    return np.concatenate(([0], np.searchsorted(sorted_keys, cuts), [len(sorted_keys)]))


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    start = np.flatnonzero(np.concatenate((np.ones(min(len(sorted_keys), 1), bool), sorted_keys[1:] != sorted_keys[:-1])))
    return start, np.diff(start, append=len(sorted_keys))
