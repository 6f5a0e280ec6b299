"""Caching that runs expensive computations once per distinct word instead of per occurrence."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from wardmetrics.llm.common.hashing import HashIndex
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import Words

# The cache is cleared when full. At this capacity its index takes 48 MB.
MAX_CACHED_WORDS = 2**21

type PerWord = np.ndarray | Ragged


class WordCache:
    """Caches the results of ``compute``, which returns arrays with one row per word.

    When held in a broadcast variable, the cache is shared by all tasks on a Python worker.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], Sequence[PerWord]],
        words: int = MAX_CACHED_WORDS,
    ):
        self._describe = compute
        self._capacity = words
        self._index = HashIndex(words)
        self._columns: list[_GrowableArray | _GrowableRaggedArray] = []

    def lookup(self, words: Words) -> list[PerWord]:
        """Return the results for all ``words``, computing only the cache misses."""
        if self._index.size + len(words) > self._index.capacity:
            self._index, self._columns = HashIndex(max(self._capacity, len(words))), []
        word_ids, new_indices = self._index.add(words.hashes)
        computed = self._describe(words.strings(new_indices))
        if self._columns:
            for column, rows in zip(self._columns, computed, strict=True):
                column.extend(rows)
        else:
            self._columns = [
                (_GrowableRaggedArray if type(c) is Ragged else _GrowableArray)(c)
                for c in computed
            ]
        word_ids = word_ids.astype(np.intp)
        return [column.take(word_ids) for column in self._columns]


class _GrowableArray:
    """An array that grows by doubling."""

    def __init__(self, rows: np.ndarray):
        self._room, self._size = rows.copy(), len(rows)

    @property
    def filled(self) -> np.ndarray:
        return self._room[: self._size]

    def extend(self, rows: np.ndarray) -> None:
        end = self._size + len(rows)
        if end > len(self._room):
            new_buffer = np.empty((2 * end, *rows.shape[1:]), self._room.dtype)
            new_buffer[: self._size] = self.filled
            self._room = new_buffer
        self._room[self._size : end] = rows
        self._size = end

    def take(self, indices: np.ndarray) -> np.ndarray:
        return self.filled.take(indices, axis=0)


class _GrowableRaggedArray:
    """A ragged array that grows by doubling."""

    def __init__(self, rows: Ragged):
        self._values = _GrowableArray(rows.values)
        self._offsets = _GrowableArray(rows.offsets)

    def extend(self, rows: Ragged) -> None:
        self._offsets.extend(rows.offsets[1:] + len(self._values.filled))
        self._values.extend(rows.values)

    def take(self, indices: np.ndarray) -> Ragged:
        return Ragged(self._values.filled, self._offsets.filled).take(indices)
