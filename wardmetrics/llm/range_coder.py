"""An adaptive context-mixing range coder for token ids.

A frame consists of a header and equal-length blocks. Model and coder state are reset for every
block, so blocks decode independently and corruption in one does not affect the others. This also
allows all blocks of a frame to be processed in lockstep with vectorized array operations.

The probability of the next id is a weighted sum of three predictions:

- order 0: the id's frequency in the block, with its frequency in the frame as the prior;
- orders 1 and 2: the id that last followed the same one or two ids in the block.

Mixing weights adapt to how well each predictor performs. All arithmetic uses integers, so encoded
frames are portable across machines.

Layout, in little-endian 32-bit words::

    header: magic, id count, ids per block, prior[64], alphabet[...], CRC-32 of the preceding words
    block:  code[...], CRC-32 of its ids, CRC-32 of the preceding words

The alphabet lists the frame's ids by descending frequency; each id is encoded as its rank in it.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 4096
MAX_ID = 2**19 - 1

_MAGIC = int.from_bytes(b"WRC1", "little")
_WORD_DTYPE = np.dtype("<u4")

# Probabilities are fixed-point with a scale of 2**26, allocated to the predictors in 512 slots.
_PRECISION = 26
_SLOT_BITS = 17
_SLOTS = 2 ** (_PRECISION - _SLOT_BITS)
# The coder emits a word whenever its range falls below 2**31.
_RANGE_BITS = 31

# Order 0 counts ranks in buckets: frequent ids get their own bucket, and rare ids share buckets.
_BUCKETS = 64
# Weight of the frame-level prior, as a number of ids seen in the block. Counts are scaled by 16.
_PRIOR_IDS = 128
_COUNT_UNIT = 16
# Entries in the order-1 and order-2 hash tables. The tables of all blocks must fit in CPU cache.
_CONTEXTS = 512
# Number of ids between updates to the counts and weights.
_SPAN = 256
_CREDIT_UNIT = 256


class CorruptFrameError(ValueError):
    """A header or block does not match its checksum."""


@dataclass(frozen=True)
class Header:
    """Metadata shared by all blocks of a frame."""

    n_ids: int
    block_ids: int
    prior: np.ndarray
    alphabet: np.ndarray

    def to_bytes(self) -> bytes:
        words = np.concatenate(
            [[_MAGIC, self.n_ids, self.block_ids], self.prior, self.alphabet]
        )
        return _append_checksum(words.astype(_WORD_DTYPE).tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> "Header":
        words = _verify_and_strip_checksum(data, "The header")
        if words[0] != _MAGIC:
            raise CorruptFrameError("The header is not that of a token frame")
        prior, alphabet = np.split(words[3:], [_BUCKETS])
        return cls(int(words[1]), int(words[2]), prior.astype(np.int64), alphabet)


def encode_frame(
    ids: np.ndarray, block_ids: int = BLOCK_IDS
) -> tuple[bytes, list[bytes]]:
    """Encode a non-empty array of ids as a header and blocks of at most ``block_ids`` ids each."""
    if ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"Ids must lie between 0 and {MAX_ID}")
    counts = np.zeros(int(ids.max()) + 1, np.int64)
    np.add.at(counts, ids, 1)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    id_to_rank[alphabet] = np.arange(len(alphabet))

    n_blocks = -(-len(ids) // block_ids)
    ranks = np.zeros((n_blocks, -(-len(ids) // n_blocks)), id_to_rank.dtype)
    ranks.ravel()[: len(ids)] = id_to_rank[ids]
    rank_to_bucket, _, _ = _buckets(len(alphabet))
    prior = np.bincount(
        rank_to_bucket[: len(alphabet)], counts[alphabet], _BUCKETS
    ).astype(np.int64)
    prior = prior * (_PRIOR_IDS * _COUNT_UNIT) // len(ids)
    header = Header(len(ids), ranks.shape[1], prior, alphabet.astype(_WORD_DTYPE))

    codes = _encode(header, np.ascontiguousarray(ranks.T))
    return header.to_bytes(), [
        _append_checksum(code.tobytes() + _checksum(header.alphabet.take(block_ranks)))
        for code, block_ranks in zip(codes, ranks, strict=True)
    ]


def decode_frame(header: bytes, blocks: Sequence[bytes]) -> np.ndarray:
    """Decode all ids in a frame. Raises ``CorruptFrameError`` if data is corrupt or missing."""
    parsed_header = Header.from_bytes(header)
    if len(blocks) != -(-parsed_header.n_ids // parsed_header.block_ids):
        raise CorruptFrameError(
            "The frame does not have the blocks that its header announces"
        )
    return decode_blocks(parsed_header, blocks).ravel()[: parsed_header.n_ids]


def decode_blocks(header: Header, blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any subset of blocks into one row of ids each. The frame's last block is padded."""
    words = [
        _verify_and_strip_checksum(block, f"Block {index}")
        for index, block in enumerate(blocks)
    ]
    ranks = np.ascontiguousarray(_decode(header, [block[:-1] for block in words]).T)
    ids = np.empty(ranks.shape, _WORD_DTYPE)
    for index, block in enumerate(words):
        header.alphabet.take(ranks[index], mode="clip", out=ids[index])
        if zlib.crc32(ids[index]) != block[-1]:
            raise CorruptFrameError(
                f"Block {index} does not decode to the ids that were written"
            )
    return ids


class _ContextMixer:
    """Context-mixing models for all blocks of a frame. Arrays have one entry per block.

    The cumulative distribution is ordered by rank. A rank's interval size is its order-0 width
    plus the weight of each higher-order model that predicts it.
    """

    def __init__(self, header: Header, blocks: int):
        self._bucket_of, self._first_rank, self._bucket_ranks = _buckets(
            len(header.alphabet)
        )
        self._counts = np.tile(header.prior.astype(np.int32), (blocks, 1))
        self._credit = np.full((2, blocks), _SPAN * _CREDIT_UNIT // 16)
        self._followers = np.zeros(
            _CONTEXTS * 2 * blocks, np.min_scalar_type(len(self._bucket_of))
        )
        self._tables = np.arange(2 * blocks, dtype=np.int32).reshape(2, blocks)
        self._contexts = self._tables.copy()
        self._history = np.zeros((2, blocks), np.int32)
        self._predicted = np.zeros((2, blocks), np.int32)
        self._bucket_rows = np.arange(blocks) * _BUCKETS
        self._slot_rows = np.arange(blocks, dtype=np.int32) * _SLOTS
        self._zeros = np.zeros((2, blocks), np.int32)
        self._hits = np.empty((_SPAN, 2, blocks), bool)
        self._sizes = np.empty((_SPAN, blocks), np.int32)
        self._seen = np.empty((_SPAN, blocks), np.intp)
        self._deal_slots()

    def rank_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the rank whose interval contains each target cumulative probability."""
        if self._step == 0:
            boundaries = np.zeros((len(targets), _SLOTS), np.uint8)
            boundaries.ravel()[self._bucket_ends[:, :-1] + self._slot_rows[:, None]] = 1
            self._bucket_at = boundaries.cumsum(axis=1, dtype=np.uint8)
        _, starts, _ = self._order_zero(self._predicted)
        order2_is_lower = self._predicted[1] < self._predicted[0]
        starts[0] += self._weights[1] * order2_is_lower
        starts[1] += self._weights[0] * ~order2_is_lower
        weight_below = np.minimum(
            np.maximum(targets - starts, self._zeros), self._weights
        )
        targets = targets - weight_below[0] - weight_below[1]
        buckets = self._bucket_at.take(
            self._slot_rows + (targets >> _SLOT_BITS), mode="clip"
        )
        intercepts, widths = self._lines.take(self._bucket_rows + buckets, axis=0).T
        return (targets - intercepts) // widths

    def advance(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each rank's interval, then update the models."""
        self._seen[self._step], starts, widths = self._order_zero(ranks)
        weight_below = self._weights * (self._predicted < ranks)
        hit_weight = self._weights * np.equal(
            self._predicted, ranks, out=self._hits[self._step]
        )
        starts += weight_below[0] + weight_below[1]
        sizes = np.add(
            hit_weight[0] + hit_weight[1], widths, out=self._sizes[self._step]
        )

        order1, order2 = self._contexts
        self._followers[order1] = self._followers[order2] = ranks.astype(
            self._followers.dtype
        )
        self._history[1] = self._history[0] * 197 + ranks
        self._history[0] = ranks
        contexts = (self._history & (_CONTEXTS - 1)) * self._tables.size + self._tables
        self._contexts = contexts.astype(np.intp)
        self._predicted[:] = self._followers.take(self._contexts)

        self._step += 1
        if self._step == _SPAN:
            self._learn()
            self._deal_slots()
        return starts, sizes

    def _order_zero(
        self, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each rank's bucket, interval start and width under the order-0 model alone."""
        buckets = self._bucket_of.take(ranks, mode="clip")
        buckets += self._bucket_rows
        coeffs = self._lines.take(buckets, axis=0)
        return buckets, coeffs[..., 0] + ranks * coeffs[..., 1], coeffs[..., 1]

    def _learn(self) -> None:
        """Update counts for a span, and credit predictors with their probability share per hit."""
        span_counts = np.bincount(
            self._seen.ravel(), minlength=self._counts.size
        ).astype(np.int32)
        self._counts += _COUNT_UNIT * span_counts.reshape(self._counts.shape) - (
            self._counts >> 2
        )
        step, predictor = np.divmod(np.flatnonzero(self._hits), self._credit.size)
        interval_sizes = self._sizes[step, predictor % len(self._counts)]
        hit_credit = (
            self._weights.take(predictor).astype(np.int64)
            * _CREDIT_UNIT
            // interval_sizes
        )
        np.add.at(self._credit.ravel(), predictor, hit_credit)
        self._credit >>= 1

    def _deal_slots(self) -> None:
        """Allocate slots to higher-order models by credit, and the remainder to buckets by count.

        Within a bucket, the interval start is a linear function of the rank. The intercept may
        overflow int32, but the wraparound cancels out when the start is computed.
        """
        weights = 1 + self._credit * (_SLOTS - _BUCKETS - 2) // (_SPAN * _CREDIT_UNIT)
        cum_counts = self._counts.cumsum(axis=1, dtype=np.int32)
        slots_per_count = (
            (_SLOTS - _BUCKETS - weights.sum(axis=0)) << 20
        ) // cum_counts[:, -1]
        ends = (cum_counts * slots_per_count.astype(np.int32)[:, None]) >> 20
        ends += np.arange(1, _BUCKETS + 1, dtype=np.int32)
        slots = np.diff(ends, prepend=np.int32(0))
        widths = (slots << _SLOT_BITS) // self._bucket_ranks
        intercepts = ((ends - slots) << _SLOT_BITS) - self._first_rank * widths
        self._lines = np.stack([intercepts.ravel(), widths.ravel()], axis=1)
        self._weights = weights.astype(np.int32) << _SLOT_BITS
        self._bucket_ends, self._step = ends, 0


def _buckets(n_ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each rank's bucket, and each bucket's first rank and (geometrically growing) size."""
    for divisor in range(_BUCKETS, 0, -1):
        edges = [0]
        for _ in range(_BUCKETS):
            edges.append(edges[-1] + 1 + edges[-1] // divisor)
        if edges[-1] >= n_ranks:
            break
    edges = np.array(edges, np.int32)
    return np.repeat(np.arange(_BUCKETS), np.diff(edges)), edges[:-1], np.diff(edges)


def _encode(header: Header, ranks_by_step: np.ndarray) -> list[np.ndarray]:
    """Range-encode each column of ranks into an array of code words."""
    n_blocks = ranks_by_step.shape[1]
    mixer = _ContextMixer(header, n_blocks)
    low = np.zeros(n_blocks, np.uint64)
    width = np.full(n_blocks, 2**63 - 1)
    # An emitted word may have a 33rd (carry) bit, propagated to the previous word at the end.
    words = np.zeros((len(ranks_by_step) + 2) * n_blocks, np.uint64)
    cursor = np.arange(n_blocks)
    for ranks in ranks_by_step:
        starts, sizes = mixer.advance(ranks.astype(np.int32))
        width >>= _PRECISION
        low += (starts * width).view(np.uint64)
        width *= sizes
        (renorm_blocks,) = (width < 2**_RANGE_BITS).nonzero()
        pending = low.take(renorm_blocks)
        positions = cursor.take(renorm_blocks)
        words[positions] = pending >> _RANGE_BITS
        cursor[renorm_blocks] = positions + n_blocks
        low[renorm_blocks] = (pending & (2**_RANGE_BITS - 1)) << 32
        width[renorm_blocks] <<= 32
    words[cursor] = low >> _RANGE_BITS
    words[cursor + n_blocks] = (low & (2**_RANGE_BITS - 1)) << 1

    lengths = cursor // n_blocks + 2
    words = words.reshape(-1, n_blocks)[: lengths.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 32
    return [
        code[:length]
        for code, length in zip(words.astype(_WORD_DTYPE).T, lengths, strict=True)
    ]


def _decode(header: Header, codes: list[np.ndarray]) -> np.ndarray:
    """Decode each block's code words into one column of ranks."""
    mixer = _ContextMixer(header, len(codes))
    words = np.concatenate(codes)
    cursor = np.cumsum([2] + [len(code) for code in codes[:-1]])
    # Offset of the code value from the start of the range, with one more bit than the range has.
    offset = (words[cursor - 2].astype(np.uint64) << 32) | words[cursor - 1]
    width = np.full(len(codes), 2**63 - 1)
    decoded = np.empty(
        (header.block_ids, len(codes)), np.min_scalar_type(len(header.alphabet))
    )
    for row in decoded:
        width >>= _PRECISION
        row[:] = ranks = mixer.rank_at(
            ((offset >> 1).view(np.int64) // width).astype(np.int32)
        )
        starts, sizes = mixer.advance(ranks)
        offset -= (starts * width).view(np.uint64) << 1
        width *= sizes
        (renorm_blocks,) = (width < 2**_RANGE_BITS).nonzero()
        positions = cursor.take(renorm_blocks)
        offset[renorm_blocks] = (offset.take(renorm_blocks) << 32) | words.take(
            positions, mode="clip"
        )
        cursor[renorm_blocks] = positions + 1
        width[renorm_blocks] <<= 32
    return decoded


def _checksum(data: bytes | np.ndarray) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def _append_checksum(data: bytes) -> bytes:
    return data + _checksum(data)


def _verify_and_strip_checksum(data: bytes, label: str) -> np.ndarray:
    if len(data) < 16 or _checksum(data[:-4]) != data[-4:]:
        raise CorruptFrameError(f"{label} does not match its checksum")
    return np.frombuffer(data, _WORD_DTYPE)[:-1]
