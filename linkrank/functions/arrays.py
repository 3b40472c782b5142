"""NumPy helpers for tasks that process rows in batches."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Compressed(NamedTuple):
    """A numeric array compressed with zstd for the shuffle.

    Spark's default codec only finds matches within a short window. One-dimensional arrays use
    byte stream split encoding, which groups similar bytes to improve compression.
    """

    data: bytes
    dtype: np.dtype
    shape: tuple[int, ...]

    @classmethod
    def of(cls, values: np.ndarray) -> "Compressed":
        raw = values.ravel().view(np.uint8)
        if values.ndim == 1:
            raw = raw.reshape(-1, values.itemsize).T.ravel()
        return cls(pa.compress(raw, "zstd", asbytes=True), values.dtype, values.shape)

    def array(self) -> np.ndarray:
        """Decompress the data into a new, writable array."""
        n_values = math.prod(self.shape)
        itemsize = self.dtype.itemsize
        raw = np.frombuffer(
            pa.decompress(self.data, n_values * itemsize, "zstd"), np.uint8
        )
        if len(self.shape) == 1:
            raw = raw.reshape(itemsize, n_values).T.ravel()
        return raw.view(self.dtype).reshape(self.shape)


def narrow(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    max_value = counts.max(initial=0)
    return counts.astype(
        np.min_scalar_type(max_value) if max_value < 2**32 else np.int64
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def positions_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with its ascending indices. Expects small non-negative ``keys``."""
    order = np.argsort(narrow(keys), kind="stable")
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching indices in ``sorted_values`` and a mask of the ``targets`` found."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return indices[found], found


def to_numpy_arrays(table: pa.Table, *column_names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in column_names]
