"""Align a document span with a benchmark item to detect contamination.

Matching windows that are consecutive in both texts form a *run*. Greedy string tiling (Wise, 1993)
selects non-overlapping *tiles* in the document, longest runs first. Tiles that are close together
and in the same order in both texts form a *chain*. Alignment runs once on the verbatim words and
once on the templates, so surrounding text cannot cause a verbatim match to be rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wardmetrics.llm.templates import WordKind, Template

# Approximate number of window pairs compared per batch.
_PAIRS_AT_ONCE = 2**22


@dataclass(frozen=True)
class OverlapThresholds:
    """Overlap required to flag a leak. An item shorter than a word threshold must match in full.

    Attributes:
        window_words: Minimum run length, in words.
        gap_words: Maximum number of words between consecutive tiles of a chain, in either text.
        least_words: Minimum number of matched words for a verbatim chain to count as a leak.
        least_share: Fraction of the item that a chain with changed slot values must also cover.
        ample_words: Number of matched words that is sufficient in place of ``least_share``.
        least_literals: Minimum number of literal (non-slot) words in a template match.
        slots_per_clash: A template match may have at most one conflict per this many slots.
        telling_words: Matches of items with fewer words than this are reported but inconclusive.
    """

    window_words: int = 8
    gap_words: int = 16
    least_words: int = 13
    least_share: float = 0.5
    ample_words: int = 26
    least_literals: int = 3
    slots_per_clash: int = 10
    telling_words: int = 4


class Match(NamedTuple):
    """A chain spanning document word positions ``first`` to ``last``, inclusive."""

    first: int
    last: int
    matched_words: int
    changed_slots: int


class _Run(NamedTuple):
    start: int
    item_start: int
    length: int


def find_best_match(
    item: Template, text: Template, thresholds: OverlapThresholds
) -> Match | None:
    """Return the longest leaking chain, breaking ties by fewest changed slots, then position."""
    words = len(item.values)
    size = min(words, thresholds.window_words)
    min_words = min(words, thresholds.least_words)
    min_template_words = max(
        min_words, min(thresholds.least_share * words, thresholds.ample_words)
    )
    window_keys = [np.stack(template.window_keys(size)) for template in (item, text)]
    matches = []
    for by_template in (False, True):
        runs = _find_matching_runs(
            *(keys[: 1 + by_template] for keys in window_keys), size
        )
        for text_positions, item_positions in _chains(
            _select_tiles(runs, len(text.values), size), size, thresholds
        ):
            covered, first_indices, counts = np.unique(
                item_positions, return_index=True, return_counts=True
            )
            # Skip item words covered by multiple tiles, as their replacement is ambiguous.
            slot_mask = (item.kinds[covered] != WordKind.LITERAL) & (counts == 1)
            old = item.values[covered[slot_mask]]
            new = text.values[text_positions[first_indices[slot_mask]]]
            is_leak = len(covered) >= min_words
            if by_template:
                conflicts = _count_slot_conflicts(
                    item.kinds[covered[slot_mask]], old, new
                )
                is_leak = (
                    len(covered) >= min_template_words
                    and (item.kinds[covered] == WordKind.LITERAL).sum()
                    >= thresholds.least_literals
                    and conflicts * thresholds.slots_per_clash <= len(old)
                )
            if is_leak:
                matches.append(
                    Match(
                        text_positions[0],
                        text_positions[-1],
                        len(covered),
                        (old != new).sum(),
                    )
                )
    return min(
        matches, key=lambda m: (-m.matched_words, m.changed_slots, m), default=None
    )


def _find_matching_runs(
    item_keys: np.ndarray, text_keys: np.ndarray, size: int
) -> list[_Run]:
    """Return the maximal runs of windows that match on any key, longest first."""
    num_item_windows = item_keys.shape[1]
    num_text_windows = text_keys.shape[1]
    batch_size = max(_PAIRS_AT_ONCE // max(num_text_windows, 1), 1)
    edges = []
    previous_row = np.zeros((1, num_text_windows), bool)
    for offset in range(0, num_item_windows + 1, batch_size):
        matches = (
            item_keys[:, offset : offset + batch_size, None] == text_keys[:, None]
        ).any(axis=0)
        padded = np.pad(
            np.vstack([previous_row, matches]),
            ((0, int(len(matches) < batch_size)), (1, 1)),
        )
        edges.append(np.argwhere(padded[1:, 1:] != padded[:-1, :-1]) + [offset, 0])
        previous_row = matches[-1:]
    rows, columns = np.concatenate(edges).T
    # Along each diagonal, edges alternate between the start and the end of a run.
    starts, ends = np.lexsort((rows, columns - rows)).reshape(-1, 2).T
    runs = np.column_stack(
        [columns[starts], rows[starts], rows[ends] - rows[starts] + size - 1]
    )
    return sorted(map(_Run._make, runs.tolist()), key=lambda run: (-run.length, run))


def _select_tiles(runs: list[_Run], words: int, size: int) -> list[_Run]:
    """Greedily select non-overlapping tiles of at least half a window, sorted in document order."""
    covered, tiles = bytearray(words), []
    for start, item_start, length in runs:
        num_uncovered = covered.count(0, start, start + length)
        if 2 * num_uncovered >= size:
            tile_start = covered.index(0, start)
            covered[tile_start : tile_start + num_uncovered] = b"\1" * num_uncovered
            tiles.append(
                _Run(tile_start, item_start + tile_start - start, num_uncovered)
            )
    return sorted(tiles)


def _chains(
    tiles: list[_Run], size: int, thresholds: OverlapThresholds
) -> Iterator[np.ndarray]:
    """Group tiles into chains and yield each as two rows: document and item word positions."""
    chains: list[list[_Run]] = []
    for previous, tile in zip([None, *tiles], tiles, strict=False):
        if not (
            previous
            and tile.start - previous.start - previous.length <= thresholds.gap_words
            and -size
            < tile.item_start - previous.item_start - previous.length
            <= thresholds.gap_words
        ):
            chains.append([])
        chains[-1].append(tile)
    for chain in chains:
        yield np.hstack(
            [np.add.outer(tile[:2], np.arange(tile.length)) for tile in chain]
        )


def _count_slot_conflicts(kinds: np.ndarray, old: np.ndarray, new: np.ndarray) -> int:
    """Count slots that replace a value inconsistently or map two names to the same replacement."""
    replacements, originals, conflicts = {}, {}, 0
    for kind, value, replacement in zip(
        kinds.tolist(), old.tolist(), new.tolist(), strict=True
    ):
        is_name_collision = (
            kind == WordKind.NAME and originals.setdefault(replacement, value) != value
        )
        conflicts += (
            replacements.setdefault(value, replacement) != replacement
            or is_name_collision
        )
    return conflicts
