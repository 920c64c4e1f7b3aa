"""Variable-length rows stored in one flat NumPy array, using Arrow's layout for strings and lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where a run of equal values starts in any of the columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, rows: pa.Array | Iterable[str | bytes]) -> RaggedArray:
        """Build rows of bytes from strings or binary values, which must not be null."""
        array = (
            rows.cast(pa.large_binary())
            if isinstance(rows, pa.Array)
            else pa.array(rows, pa.large_binary())
        )
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_owned(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Build rows from values and their row indices. The values must already be ordered by row."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
        )

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of all parts, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Copy the given slices of ``values`` into a new array with one row per slice."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Return a copy of the given rows."""
        starts = self.offsets[rows]
        return self.slices(starts, self.offsets[rows + 1] - starts)

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive bounds into a single row."""
        return RaggedArray(self.values, self.offsets[bounds])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. The values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
