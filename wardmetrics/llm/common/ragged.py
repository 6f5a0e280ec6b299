"""Ragged arrays: variable-length rows stored in one flat array for vectorised NumPy operations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover ``values`` exactly."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build from each value's row index. ``row_indices`` must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def from_lists(
        cls, lists: Sequence[Sequence[int]], dtype: type = np.int32
    ) -> "Ragged":
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls.from_lengths(np.fromiter(chain.from_iterable(lists), dtype), lengths)

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(), lengths)

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = lengths_to_offsets(lengths)
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(offsets[-1])
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets.take(row_indices)
        value_indices = Ragged.ranges(
            starts, self.offsets[1:].take(row_indices) - starts
        )
        return value_indices.with_values(self.values.take(value_indices.values, axis=0))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def merge_rows(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows, using ``row_offsets`` as the group boundaries."""
        return Ragged(self.values, self.offsets[row_offsets])

    def append_to_rows(self, value: int) -> "Ragged":
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        non_empty = self.lengths > 0
        sums = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], axis=0, dtype=dtype
        )
        result = np.zeros((len(self), *sums.shape[1:]), sums.dtype)
        result[non_empty] = sums
        return result

    def to_arrow(self) -> pa.Array:
        return self.nest(pa.array(self.values))

    def nest(self, items: pa.Array) -> pa.Array:
        """Build an Arrow list array from ``items`` using this array's offsets."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), items)
