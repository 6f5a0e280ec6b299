"""Shingle sets, MinHash signatures, and an inverted index for searching signatures.

A signature is stored as postings: one integer per (coordinate, minimum hash) pair. Two sets share
a given posting with probability equal to their Jaccard similarity (Broder, 1997).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from wardmetrics.llm.common.hashing import mix64, window_hashes
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import Words


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    Words are ASCII case-folded. A text shorter than one shingle yields a single shingle of all its
    words. ``miss_chance`` bounds the false negative probability for a pair right at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6

    @cached_property
    def least_collisions(self) -> int:
        """The minimum number of shared postings for a pair to become a candidate."""
        n = self.coordinates
        threshold = self.percent / 100
        pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    @property
    def prefix_length(self) -> int:
        """The prefix filter length: any subset of this many postings overlaps every match."""
        return self.coordinates - self.least_collisions + 1

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(texts, fold_case=True)
        lengths = np.diff(words.offsets)
        size = self.shingle_words
        hashes = np.zeros(len(words), np.uint64)
        hashes[: max(len(words) - size + 1, 0)] = window_hashes(words.hashes, size)
        for n_words in np.unique(lengths[(lengths > 0) & (lengths < size)]).tolist():
            starts = words.offsets[:-1][lengths == n_words]
            word_hashes = words.hashes[starts[:, None] + np.arange(n_words)].ravel()
            hashes[starts] = window_hashes(word_hashes, n_words)[::n_words]

        indices = Ragged.ranges(
            words.offsets[:-1], np.maximum(lengths - size + 1, lengths > 0)
        )
        shingles = indices.with_values(hashes[indices.values])
        for text_idx in range(len(shingles)):
            shingles[text_idx].sort()
        is_new = np.append(True, shingles.values[1:] != shingles.values[:-1])[
            : len(indices.values)
        ]
        is_new[shingles.offsets[:-1][lengths > 0]] = True
        return shingles.where(is_new)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one row of postings per set. The row for an empty set is meaningless."""
        multipliers = mix64(np.arange(1, self.coordinates + 1)) | np.uint64(1)
        non_empty = np.flatnonzero(sets.lengths)
        minima = np.zeros((len(sets), self.coordinates), np.uint64)
        permuted = np.empty_like(sets.values)
        for coordinate, multiplier in enumerate(multipliers):
            np.multiply(sets.values, multiplier, out=permuted)
            minima[non_empty, coordinate] = np.minimum.reduceat(
                permuted, sets.offsets[non_empty]
            )
        return (minima ^ multipliers).view(np.int64)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact similarity of two complete, non-empty sets against the threshold."""
        if 100 * min(len(left), len(right)) < self.percent * max(len(left), len(right)):
            return False
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self.is_enough(overlap, len(left), len(right))

    def is_enough(self, overlap, left_size, right_size):
        """Check whether an overlap meets the Jaccard threshold. Also accepts arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


class PostingIndex:
    """An inverted index from postings to the signatures that contain them."""

    def __init__(self, signatures: np.ndarray, similarity: Similarity):
        order = signatures.ravel().argsort()
        self._postings = signatures.ravel()[order]
        self._listed = order // similarity.coordinates
        self._signatures = signatures
        self._similarity = similarity

    def matches(self, signature: np.ndarray) -> np.ndarray:
        """Return the indices of signatures that meet the collision threshold, best match first.

        Uses the DivideSkip merge (Li, Lu and Lu, 2008). Only the shortest posting lists (the
        prefix) are merged. The long lists are skipped, then probed only for the candidates
        whose prefix count can still reach the threshold.
        """
        starts = self._postings.searchsorted(signature)
        lengths = self._postings.searchsorted(signature, side="right") - starts
        prefix, skipped = np.split(lengths.argsort(), [self._similarity.prefix_length])
        skipped = skipped[lengths[skipped] > 0]
        min_collisions = self._similarity.least_collisions

        counts = np.bincount(
            self._listed[Ragged.ranges(starts[prefix], lengths[prefix]).values]
        )
        candidates = np.flatnonzero(counts >= min_collisions - len(skipped))
        probe_hits = (
            self._signatures[candidates[:, None], skipped] == signature[skipped]
        )
        collisions = counts[candidates] + probe_hits.sum(axis=1)
        order = (-collisions).argsort(kind="stable")
        return candidates[order[: np.count_nonzero(collisions >= min_collisions)]]
