"""Forward-backward inference in a linear-chain conditional random field (Lafferty et al., 2001).

All sequences in a batch are processed together. They are packed in time-major order, longest first,
so the active sequences at each time step form a contiguous slice and no padding is needed.
"""

from itertools import pairwise

import numpy as np

from wardmetrics.llm.common.ragged import Ragged, lengths_to_offsets

# Log potentials are clipped to at most this far below the best label's to prevent underflow.
_MAX_GAP = 30.0


class Posterior:
    """The posterior distribution over label sequences for a batch.

    ``scores`` has one row of emission scores per token. The log weight of a label sequence is the
    sum of its emission scores and of ``transitions[a, b]`` wherever label ``b`` follows ``a``.
    """

    def __init__(self, scores: Ragged, transitions: np.ndarray):
        self._moves = np.exp(transitions - transitions.max()).astype(
            scores.values.dtype
        )
        self._ones = np.ones((len(transitions), 1), scores.values.dtype)
        active_counts = len(scores) - np.bincount(scores.lengths).cumsum()[:-1]
        self._bounds = lengths_to_offsets(active_counts)
        length_rank = np.argsort(np.argsort(-scores.lengths, kind="stable"))
        positions = Ragged.ranges(
            np.zeros(len(scores), np.int64), scores.lengths
        ).values
        self._places = self._bounds[positions] + np.repeat(length_rank, scores.lengths)

        by_label = np.ascontiguousarray(scores.values.T)
        potentials = np.exp(np.maximum(by_label - by_label.max(axis=0), -_MAX_GAP))
        order = np.empty_like(self._places)
        order[self._places] = np.arange(len(order))
        self._potentials = np.ascontiguousarray(potentials.T).take(order, axis=0)
        self._forward, self._backward = self._sweep(forward=True), self._sweep(
            forward=False
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        joint = self._forward / self._potentials * self._backward
        joint /= joint @ self._ones
        return joint.take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        next_indices = np.arange(self._bounds[1], self._bounds[-1])
        active_counts = np.diff(self._bounds)
        alpha = self._forward[
            next_indices - np.repeat(active_counts[:-1], active_counts[1:])
        ]
        beta = self._backward[next_indices]
        return self._moves * (
            alpha.T @ (beta / ((alpha @ self._moves * beta) @ self._ones))
        )

    def _sweep(self, forward: bool) -> np.ndarray:
        """Compute normalised forward or backward messages, including each token's own potential."""
        messages = self._potentials.copy()
        bounds = self._bounds.tolist()
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, start), (_, end) in pairwise(pairwise(bounds))
        ]
        transitions = self._moves if forward else self._moves.T.copy()
        for source, target in steps if forward else map(reversed, reversed(steps)):
            incoming = messages[source].dot(transitions)
            incoming *= messages[target]
            np.divide(incoming, incoming.dot(self._ones), messages[target])
        return messages
