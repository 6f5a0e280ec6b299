"""A size-limited Bloom filter, built with Spark, that supports vectorised lookups."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# Log2 of the maximum size in bits (32 MB). At the cap, more keys raise the false positive rate.
MAX_ADDRESS_BITS = 28

_BITS_PER_KEY = 64
# Each probe derives its bit address by right-shifting the key by one of these amounts.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A set of well-mixed 64-bit keys that allows false positives but no false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str, count: int) -> "BloomFilter":
        size = 2 ** min((max(count, 1) * _BITS_PER_KEY).bit_length(), MAX_ADDRESS_BITS)
        probes = [
            shiftrightunsigned(key, shift).bitwiseAND(size - 1)
            for shift in _PROBE_SHIFTS
        ]
        addresses = df.select(explode(array(*probes)).alias("address"))
        by_word = addresses.groupBy(shiftright("address", 6))
        indices, values = (
            by_word.agg(expr("bit_or(1L << int(address & 63))")).toArrow().columns
        )
        words = np.zeros(size // 64, "<i8")
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words.view(np.uint8))

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        indices = np.flatnonzero(self._is_set(keys))
        for shift in _PROBE_SHIFTS[1:]:
            indices = indices[self._is_set(keys[indices] >> shift)]
        return indices

    def _is_set(self, keys: np.ndarray) -> np.ndarray:
        probed_bytes = self.bits.take((keys >> 3 & (len(self.bits) - 1)).view(np.int64))
        return (probed_bytes >> (keys.astype(np.uint8) & 7) & 1).view(bool)
