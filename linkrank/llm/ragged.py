"""Ragged arrays: variable-length rows in a flat NumPy array, for vectorized text processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Ragged":
        """Convert an Arrow string, binary or numeric list array.

        Strings and binaries become rows of bytes. Null list elements become -1.
        """
        if pa.types.is_list(array.type):
            offsets = array.offsets.to_numpy().astype(np.int64)
            return cls(array.flatten().fill_null(-1).to_numpy(), offsets - offsets[0])
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> "Ragged":
        values = np.concatenate([np.empty(0, dtype), *rows])
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_slices(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Build rows by copying slices of ``values``. The slices may overlap."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of all parts in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.from_slices(
            self.values, self.offsets[indices], self.lengths[indices]
        )

    def between(self, start: int, end: int) -> "Ragged":
        """Return a view of the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Sum ``data`` per row. It must be aligned with ``values``."""
        return self.reduce(np.add, data)

    def reduce(self, ufunc: np.ufunc, data: np.ndarray) -> np.ndarray:
        """Reduce ``data`` per row with ``ufunc``, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(data, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        runs = run_offsets(sorted_rows.values, self.row_numbers)
        distinct = Ragged(
            sorted_rows.values[runs[:-1]], np.searchsorted(runs, self.offsets)
        )
        return distinct, np.diff(runs)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    """Convert a 2D array to a ragged array with the same rows."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
