"""Words in a batch of texts, represented as byte offsets rather than Python strings."""

from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmetrics.llm.common.hashing import mix64
from wardmetrics.llm.common.ragged import Ragged

# Words up to this length use vectorised hashing in 8-byte blocks. Longer ones are hashed in a loop.
_LONG_WORD_BYTES = 48


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Nulls become empty rows."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def from_utf8(texts: Ragged) -> pa.Array:
    """Convert rows of UTF-8 bytes to an Arrow string array. The inverse of ``utf8_bytes``."""
    offsets = pa.py_buffer(texts.offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(texts.values))


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text. Texts must be non-null."""
    joined = utf8_bytes(texts).values.tobytes().decode()
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(points, pc.utf8_length(texts).to_numpy())


def wrap_texts(prefix: str, texts: pa.Array, suffix: str) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )


@dataclass(frozen=True)
class Words:
    """Word ``i`` spans bytes ``starts[i]`` to ``ends[i]`` of ``texts.values``.

    Text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]``.
    """

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, fold_case: bool = False) -> "Words":
        """Split on ASCII whitespace, lowercasing ASCII letters first if ``fold_case`` is set."""
        padded = wrap_texts("", texts, " ")
        content = utf8_bytes(pc.ascii_lower(padded) if fold_case else padded)
        is_whitespace = (content.values == 0x20) | (
            content.values - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        return cls(content, boundaries[0::2].copy(), boundaries[1::2].copy())

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each non-empty text as a single word."""
        content = utf8_bytes(texts)
        return cls(content, content.offsets[:-1], content.offsets[1:])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across processes."""
        data = self.texts.values
        lengths = self.ends - self.starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

        def load(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (np.maximum(8 - remaining, 0) << 3).view(
                np.uint64
            )

        seeds = mix64(np.arange(1, _LONG_WORD_BYTES + 2))
        hashes = mix64(seeds.take(lengths, mode="clip") ^ load(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for pos in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - pos
            hashes[pending] = mix64(
                hashes[pending] ^ load(self.starts[pending] + pos, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            digest = blake2b(
                data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return hashes

    def by_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values into one row per text."""
        return Ragged(values, self.offsets)

    def strings(self, indices: np.ndarray) -> pa.Array:
        starts = self.starts[indices]
        byte_indices = Ragged.ranges(starts, self.ends[indices] - starts)
        return from_utf8(
            byte_indices.with_values(self.texts.values[byte_indices.values])
        )

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(self.texts.values & 0xC0 == 0x80)
        starts = self.texts.offsets[text_indices]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - skipped


def window_starts(offsets: np.ndarray, size: int) -> Ragged:
    """Return the start indices of all sliding windows of ``size`` values in each ragged row."""
    return Ragged.ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
