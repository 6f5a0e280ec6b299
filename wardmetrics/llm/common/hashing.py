"""Vectorised 64-bit hash functions and hash tables."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and an odd base for polynomial hashes.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``size`` hashes, indexed by its start.

    For each bit of ``size`` after the first, the window doubles and grows by one if the bit is set.
    """
    if len(hashes) < size:
        return hashes[:0]
    windows, length = hashes, 1
    for bit in f"{size:b}"[1:]:
        windows = (
            windows[:-length] * np.uint64(pow(_BASE, length, 2**64)) + windows[length:]
        )
        length *= 2
        if bit == "1":
            windows = windows[:-1] * np.uint64(_BASE) + hashes[length:]
            length += 1
    return mix64(windows)


class HashIndex:
    """An open-addressing index that assigns sequential ids, from 0, to well-mixed hashes.

    Holds up to ``capacity`` hashes. The lowest bit marks an occupied slot, so 63 bits are compared.
    """

    def __init__(self, capacity: int):
        bits = (2 * max(capacity, 1) - 1).bit_length()
        self.capacity = capacity
        self.size = 0
        self._shift = 64 - bits
        self._keys = np.zeros(2**bits, np.uint64)
        self._numbers = np.zeros(2**bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or -1 if it is not in the index."""
        slots, _ = self._probe(hashes | np.uint64(1))
        return self._numbers.take(slots) - 1

    def add(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert hashes and return their ids, plus one input index per new id, in id order."""
        keys = hashes | np.uint64(1)
        slots, missing = self._probe(keys)
        ids = self._numbers.take(slots) - 1
        new_keys, first, inverse = np.unique(
            keys[missing], return_index=True, return_inverse=True
        )
        if self.size + len(new_keys) > self.capacity:
            raise OverflowError("The index is full")
        ids[missing] = self.size + inverse
        pending = np.arange(len(new_keys))
        while len(pending):
            slots, _ = self._probe(new_keys[pending])
            self._keys[slots] = new_keys[pending]
            inserted = self._keys[slots] == new_keys[pending]
            self._numbers[slots[inserted]] = self.size + pending[inserted] + 1
            pending = pending[~inserted]
        self.size += len(new_keys)
        return ids, missing[first]

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's matching or first free slot, and the indices of missing keys."""
        slots = (keys >> self._shift).view(np.int64)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        collisions = misses[self._keys[slots[misses]] != 0]
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self._keys) - 1
            )
            stored_keys = self._keys[next_slots]
            collisions = collisions[
                (stored_keys != 0) & (stored_keys != keys[collisions])
            ]
        return slots, misses[self._keys[slots[misses]] == 0]


class HashTable:
    """An immutable mapping from distinct hashes to numeric scalars or vectors."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float = 0):
        self._index = HashIndex(len(hashes))
        _, order = self._index.add(hashes)
        default_row = np.full((1, *values.shape[1:]), default, values.dtype)
        self._values = np.concatenate([values[order], default_row])

    def get(self, hashes: np.ndarray) -> np.ndarray:
        return self._values.take(self._index.find(hashes), axis=0)
