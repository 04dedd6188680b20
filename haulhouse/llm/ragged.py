"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized processing of blocks of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Texts are rows of UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Iterable[Sequence[int]], dtype: str) -> Self:
        """Build a ragged array from one Python list per row."""
        rows = list(rows)
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: str = "u1") -> Self:
        """Return a zero-copy view of a string or binary column as numeric rows. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def firsts(self) -> np.ndarray:
        """Return a boolean mask of the first value in each row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def regroup(self, values: np.ndarray, starts: np.ndarray) -> "Ragged":
        """Group one new value per span into this array's rows, given the spans' ascending start offsets."""
        return Ragged(values, np.searchsorted(starts, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices, in that order."""
        return Ragged.of_binary(self.to_binary().take(indices), self.values.dtype.str)

    def blocks(self, block_size: int) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield ``(row slice, block)`` for consecutive blocks of whole rows with about ``block_size`` values each."""
        boundaries = np.flatnonzero(np.diff(self.offsets[:-1] // block_size)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(self)]):
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Ragged(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array of each row's raw bytes."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., length - 1`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
