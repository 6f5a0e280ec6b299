"""Lattices of all segmentations of strings into vocabulary pieces, with n-best path search.

A forward Viterbi pass, vectorised over all strings, computes the best path score up to each
position. That score is an exact heuristic for a backward A* search (Nagata, 1994), which therefore
yields paths in score order and never explores a dead end.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from itertools import count, islice
from typing import NamedTuple

import numpy as np

from wardmetrics.llm.common.hashing import HashTable, mix64
from wardmetrics.llm.common.ragged import Ragged

_NUM_CODE_POINTS = 0x110000
_UNREACHABLE_SCORE = -(2**60)
# With at most this many active strings, a scalar loop is faster than vectorised steps.
_SMALL_BATCH_THRESHOLD = 12
_POSITIONS_PER_BATCH = 2**15


class PieceTrie:
    """A character trie of vocabulary pieces, with their ids and integer scores.

    An out-of-vocabulary character falls back to the ``unknown`` id with score ``unknown_score``.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unknown_score: int):
        self.unknown = len(scores)
        self.absent = len(scores) + 1
        self.scores = np.append(scores, [unknown_score, _UNREACHABLE_SCORE])
        self.longest = max(map(len, ids))
        children, piece_by_node = {}, {}
        for piece, piece_id in ids.items():
            node = 0
            for character in piece:
                edge_key = node * (_NUM_CODE_POINTS + 1) + ord(character)
                node = children.setdefault(edge_key, len(children) + 1)
            piece_by_node[node] = piece_id
        self._children = HashTable(
            mix64(np.array(list(children))), np.array(list(children.values()))
        )
        self._piece_at = np.full(
            len(children) + 1, self.absent, np.min_scalar_type(self.absent)
        )
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def pieces_ending(self, code_points: np.ndarray) -> np.ndarray:
        """Return a table of matching piece ids indexed by ``[end, length - 1]``, ``end`` exclusive.

        ``code_points`` must end with a sentinel that is not a valid code point.
        """
        pieces_by_end = np.full(
            (len(code_points), self.longest), self.absent, self._piece_at.dtype
        )
        pieces_by_end[:, 0] = self.unknown
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for length in range(1, self.longest + 1):
            edge_keys = (
                nodes * (_NUM_CODE_POINTS + 1) + code_points[starts + length - 1]
            )
            nodes = self._children.get(mix64(edge_keys))
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces != self.absent)
            pieces_by_end[starts[matched] + length, length - 1] = pieces[matched]
        return pieces_by_end


class Arc(NamedTuple):
    """A lattice edge, identified by its end position and piece id."""

    end: int
    piece: int


class Lattice:
    """Segmentation lattices for strings given as code points, each with its own start and end.

    ``words`` optionally splits the same code points into words. Pieces never cross word boundaries.
    """

    def __init__(self, trie: PieceTrie, strings: Ragged, words: Ragged | None = None):
        terminated = strings.append_to_rows(_NUM_CODE_POINTS)
        self.points = terminated.values
        self.starts = terminated.offsets[:-1]
        self.ends = terminated.offsets[1:] - 1
        self._trie, self._ending = trie, trie.pieces_ending(self.points)
        if words is not None:
            prefix_lengths = Ragged.ranges(
                np.ones_like(words.lengths), words.lengths
            ).values
            max_lengths = np.roll(
                strings.with_values(prefix_lengths).append_to_rows(1).values, 1
            )
            self._ending[np.arange(trie.longest) >= max_lengths[:, None]] = trie.absent

        self._forward = np.zeros(len(self.points), np.int64)
        self._last_length = np.zeros(len(self.points), np.int64)
        self._margin = np.full(len(self.points), -_UNREACHABLE_SCORE // 2)
        # Score gap between the best and second-best incoming arcs at each position.
        self._slack = np.zeros(len(self.points), np.int64)
        longest_first = np.argsort(-strings.lengths)
        starts = self.starts[longest_first]
        ends = self.ends[longest_first]
        active_counts = len(strings) - np.bincount(strings.lengths).cumsum()[:-1]
        for position, num_active in enumerate(active_counts.tolist(), start=1):
            if num_active <= _SMALL_BATCH_THRESHOLD:
                for start, end in zip(
                    starts[:num_active].tolist(), ends.tolist(), strict=False
                ):
                    self._advance_alone(start + position, end)
                break
            self._advance(starts[:num_active] + position, min(position, trie.longest))

    @property
    def best_scores(self) -> np.ndarray:
        return self._forward[self.ends]

    @property
    def margins(self) -> np.ndarray:
        """The score gap between each string's two best paths; very large if it has only one."""
        return self._margin[self.ends]

    def best_paths(self) -> tuple[Ragged, np.ndarray]:
        """Return the pieces on each string's best path and their end positions."""
        on_path = np.zeros(len(self.points), bool)
        positions = self.ends
        while len(positions := positions[self._last_length[positions] > 0]):
            on_path[positions] = True
            positions = positions - self._last_length[positions]
        ends = np.flatnonzero(on_path)
        pieces = self._ending[ends, self._last_length[ends] - 1]
        return (
            Ragged(
                pieces, np.searchsorted(ends, np.append(self.starts, len(self.points)))
            ),
            ends,
        )

    def paths(
        self, string_index: int, limit: float = math.inf
    ) -> Iterator[tuple[int, list[Arc]]]:
        """Yield up to ``limit`` of a string's paths with their scores, best first.

        The first path matches ``best_paths``. The best incoming arc leaves the A* estimate
        unchanged, so it is followed immediately. Because estimates are exact, the heap can be
        pruned to its best ``limit`` entries.
        """
        start = int(self.starts[string_index])
        end = int(self.ends[string_index])
        forward = memoryview(self._forward)
        slack = memoryview(self._slack)
        tiebreaker = count()
        cost_cutoff = -_UNREACHABLE_SCORE // 2
        heap = [(-forward[end], next(tiebreaker), end, None)]
        while heap and limit > 0:
            cost, _, pos, tail = heapq.heappop(heap)
            while pos != start:
                best_length = self._last_length.item(pos)
                if cost + slack[pos] < cost_cutoff:
                    for length, piece in enumerate(self._ending[pos].tolist(), start=1):
                        if piece != self._trie.absent and length != best_length:
                            score = self._trie.scores.item(piece)
                            extra_cost = forward[pos] - forward[pos - length] - score
                            entry = (
                                cost + extra_cost,
                                next(tiebreaker),
                                pos - length,
                                (pos, piece, tail),
                            )
                            heapq.heappush(heap, entry)
                    if len(heap) > 2 * limit:
                        heap = sorted(heap)[:limit]
                        cost_cutoff = heap[-1][0]
                tail = (pos, self._ending.item(pos, best_length - 1), tail)
                pos = pos - best_length
            yield -cost, list(_iter_linked_arcs(tail))
            limit -= 1

    def _advance(self, ends: np.ndarray, max_length: int) -> None:
        """Select the best incoming arc for each of ``ends``, preferring the longest on a tie."""
        lengths = np.arange(max_length, 0, -1)
        rows = np.arange(len(ends))
        totals = self._forward.take(ends[:, None] - lengths)
        totals += self._trie.scores.take(
            self._ending.take(ends, axis=0)[:, max_length - 1 :: -1]
        )
        best_arcs = totals.argmax(axis=1)
        self._forward[ends] = best = totals[rows, best_arcs]
        self._last_length[ends] = best_lengths = lengths[best_arcs]
        totals[rows, best_arcs] = _UNREACHABLE_SCORE
        second_best = totals[rows, totals.argmax(axis=1)]
        self._slack[ends] = best - second_best
        self._margin[ends] = np.minimum(
            self._margin[ends - best_lengths], best - second_best
        )

    def _advance_alone(self, first: int, last: int) -> None:
        """Run a scalar ``_advance`` over one string, from ``first`` to ``last`` inclusive."""
        forward = memoryview(self._forward)
        margin = memoryview(self._margin)
        slack = memoryview(self._slack)
        last_length = memoryview(self._last_length)
        for batch_start in range(first, last + 1, _POSITIONS_PER_BATCH):
            pieces = self._ending[
                batch_start : min(batch_start + _POSITIONS_PER_BATCH, last + 1)
            ]
            rows, columns = np.nonzero(pieces != self._trie.absent)
            scores = self._trie.scores[pieces[rows, columns]].tolist()
            arcs = zip((columns + 1).tolist(), scores, strict=True)
            for pos, in_degree in enumerate(
                np.bincount(rows).tolist(), start=batch_start
            ):
                best = second_best = _UNREACHABLE_SCORE
                for length, score in islice(arcs, in_degree):
                    total = forward[pos - length] + score
                    if total >= best:
                        best, second_best, best_length = total, best, length
                    elif total > second_best:
                        second_best = total
                forward[pos], last_length[pos], slack[pos] = (
                    best,
                    best_length,
                    best - second_best,
                )
                margin[pos] = min(margin[pos - best_length], best - second_best)


def _iter_linked_arcs(tail: tuple | None) -> Iterator[Arc]:
    while tail:
        end, piece, tail = tail
        yield Arc(end, piece)
