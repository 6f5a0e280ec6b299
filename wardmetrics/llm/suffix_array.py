"""Remove passages that already occur in an earlier document, using a sparse suffix array.

1. **Select** the minimiser (Roberts et al., 2004) of every window of ``min_words`` words: the
   suffix whose *head*, its first ``head_words`` words, has the lowest hash. Identical windows
   select the same suffix, so no duplicate is missed, and only about one suffix in twenty is kept.
2. **Sort** the suffixes by head, then by the words that follow it, then by document.
3. **Compare** each suffix with its neighbour, which shares the longest prefix, and **extend** the
   match left and right. A match of at least ``min_words`` words is marked as a duplicate in the
   later of the two documents.

Comparing neighbours does not resolve every window: they may differ to the left, belong to later
documents, or be in another partition, since frequent heads are split. Unresolved windows get an
exact check by fingerprint, so the result is exact apart from hash collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardmetrics.llm.common.batches import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    to_struct_array,
    make_text_udf,
)
from wardmetrics.llm.common.counts import find_rows_with_duplicate_key
from wardmetrics.llm.common.documents import (
    KEY,
    KEY_SCHEMA,
    join_decisions,
    key_columns,
)
from wardmetrics.llm.common.hashing import HashTable, mix64, window_hashes
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import Words, from_utf8, window_starts
from wardmetrics.storage.scratch import materialize, materialize_with_count

# Suffixes with the same head are sorted in chunks of roughly this size.
RUN_CHUNK_SIZE = 256
# Build contexts in batches: where minimisers are dense, they are much larger than the text itself.
_CONTEXT_BATCH_SIZE = 10_000

_REMOVAL_SCHEMA = "text string, words long, spans array<struct<start: int, end: int>>, emptied boolean"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    head_words: int = 16,
    run_chunk_size: int = RUN_CHUNK_SIZE,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a lower id.

    Returns all rows and columns, with ``text`` and ``n_chars`` (if present) updated. Adds
    ``removed_words`` and ``removed_spans`` (code point offsets in the original text), replacing any
    existing columns with those names. Whitespace after a passage is removed with it. Matching
    requires identical words but ignores the whitespace between them.

    Passages are not deduplicated within a text or between rows with the same id. Rows with a null
    id are ordered last. A null text stays null.
    """
    row = (
        col("row")
        .withField("removed_words", col("cut.words"))
        .withField("removed_spans", col("cut.spans"))
    )
    rows = _remove_repeats_from_rows(docs, min_words, head_words, run_chunk_size)
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, head_words: int = 16
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows that lose every word."""
    rows = _remove_repeats_from_rows(docs, min_words, head_words, RUN_CHUNK_SIZE)
    return rows.where(~col("cut.emptied")).select("row.*")


def _remove_repeats_from_rows(
    docs: DataFrame, min_words: int, head_words: int, run_chunk_size: int
) -> DataFrame:
    """Return each updated document as a ``row`` struct, with removal details in ``cut``."""
    spans = find_repeated_spans(docs, min_words, head_words, run_chunk_size)
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    rows = join_decisions(
        docs, materialize(spans.groupBy(*KEY).agg(sorted_spans)), "left"
    )

    has_repeats = col("spans").isNotNull()
    # Mark the UDF nondeterministic so it is evaluated once, even when a filter reads its result.
    removal_udf = make_text_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()
    rows = rows.withColumn(
        "cut", removal_udf(when(has_repeats, col("row.text")), "spans")
    )
    updated_row = col("row").withField("text", col("cut.text"))
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return rows.select(
        when(has_repeats, updated_row).otherwise(col("row")).alias("row"), "cut"
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int, head_words: int, run_chunk_size: int
) -> DataFrame:
    """Return the maximal repeated word spans, ``start`` to ``end``, for each document ``KEY``."""
    if not 0 < head_words < min_words:
        raise ValueError("A suffix's head must be shorter than the shortest repeat")
    suffix_array = _SparseSuffixArray(min_words, head_words)
    texts = docs.select(*key_columns(), "text")

    suffixes, row_count = materialize_with_count(
        map_chunks(texts, suffix_array.select, f"{KEY_SCHEMA}, head long, copies int")
    )
    duplicate_heads = find_rows_with_duplicate_key(
        suffixes, row_count, "head", F.sum("copies").alias("run")
    )
    candidate_heads = collect_set(struct("head", "run")).alias("wanted")
    with_context = map_partitions(
        texts.join(duplicate_heads.groupBy(*KEY).agg(candidate_heads), list(KEY)),
        suffix_array.add_context,
        f"{KEY_SCHEMA}, head long, run long, start int, lead int, tail int, words array<int>",
    )

    salt = pmod(xxhash64(*KEY, "start"), ceil(col("run") / max(run_chunk_size, 2)))
    following = F.slice("words", col("lead") + head_words + 1, min_words)
    partitioned = with_context.repartition("head", salt).withColumn(
        "following", following
    )
    sorted_suffixes = partitioned.sortWithinPartitions("head", "following", "id").drop(
        "following"
    )
    candidate_spans, row_count = materialize_with_count(
        map_partitions(
            sorted_suffixes,
            suffix_array.compare,
            f"{KEY_SCHEMA}, start int, end int, window long",
        )
    )
    is_unresolved = col("window").isNotNull()
    first_id = F.min("id").alias("first")
    duplicate_windows = find_rows_with_duplicate_key(
        candidate_spans.where(is_unresolved), row_count, "window", first_id
    )
    confirmed_spans = duplicate_windows.where(col("id") > col("first")).select(
        *candidate_spans.columns
    )
    return _merge_spans(candidate_spans.where(~is_unresolved).union(confirmed_spans))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("passage", count_if("after_gap").over(doc_window))
        .groupBy(*KEY, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


class _Minimisers(NamedTuple):
    """Suffixes selected from a batch of texts. Each covers ``windows`` windows from ``first`` on.

    In periodic text, a suffix also represents its duplicates within the next ``tail`` words.
    """

    text: np.ndarray
    word: np.ndarray
    head: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    tail: np.ndarray


@dataclass(frozen=True)
class _SparseSuffixArray:
    min_words: int
    head_words: int

    def select(self, chunk: pa.RecordBatch) -> Columns:
        """Return each text's distinct heads, with the number of minimisers per head."""
        minimisers = self._minimisers(Words.split(chunk["text"]))
        salted_heads = _salt_hashes_by_text(minimisers.head, minimisers.text)
        _, rows, counts = np.unique(salted_heads, return_index=True, return_counts=True)
        rows, counts = np.sort(rows), counts[rows.argsort()]
        return {
            **_keys(chunk, minimisers.text[rows]),
            "head": minimisers.head[rows],
            "copies": counts,
        }

    def add_context(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each minimiser whose head is in ``wanted``, with its windows' hashed ``words``.

        The context begins at word ``start`` of the text, and ``lead`` words precede the suffix.
        ``run`` is the number of suffixes in the corpus that have the same head.
        """
        for chunk in iter_chunks(batches):
            words, candidate_heads = Words.split(chunk["text"]), chunk["wanted"]
            heads, run_lengths = (
                field.to_numpy() for field in candidate_heads.flatten().flatten()
            )
            run_lookup = HashTable(
                _salt_hashes_by_text(
                    heads, candidate_heads.value_parent_indices().to_numpy()
                ),
                run_lengths,
            )
            minimisers, hashes = self._minimisers(words), words.hashes.astype(np.int32)
            run_lengths = run_lookup.get(
                _salt_hashes_by_text(minimisers.head, minimisers.text)
            )
            candidate_idx = np.flatnonzero(run_lengths)
            for batch_idx in np.array_split(
                candidate_idx, 1 + len(candidate_idx) // _CONTEXT_BATCH_SIZE
            ):
                selected = _Minimisers(*(field[batch_idx] for field in minimisers))
                context = Ragged.ranges(
                    selected.first, selected.windows + self.min_words - 1
                )
                yield {
                    **_keys(chunk, selected.text),
                    "head": selected.head,
                    "run": run_lengths[batch_idx],
                    "start": selected.first - words.offsets[selected.text],
                    "lead": selected.word - selected.first,
                    "tail": selected.tail,
                    "words": context.nest(pa.array(hashes.take(context.values))),
                }

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Compare adjacent sorted suffixes, yielding duplicate spans and unresolved windows."""
        carryover = []
        for batch in batches:
            suffixes = pa.concat_batches([*carryover, batch])
            yield from self._compare(suffixes, np.arange(len(carryover), len(suffixes)))
            carryover = [suffixes[-1:]]

    def _compare(self, suffixes: pa.RecordBatch, rows: np.ndarray) -> Iterator[Columns]:
        ids, heads, run_lengths, starts, leads, tails = (
            suffixes[name].to_numpy()
            for name in ("id", "head", "run", "start", "lead", "tail")
        )
        words = Ragged.from_arrow(suffixes["words"])
        pair_rows = 1 + np.flatnonzero(
            (heads[1:] == heads[:-1]) & (ids[1:] != ids[:-1])
        )
        anchors = words.offsets[:-1] + leads
        left = _common_match_length(
            words.values, anchors - 1, leads, pair_rows, step=-1
        )
        right = _common_match_length(
            words.values, anchors, words.lengths - leads, pair_rows, step=1
        )

        later_rows = pair_rows - (ids[pair_rows] < ids[pair_rows - 1])
        is_duplicate = left + right >= self.min_words
        later_rows = later_rows[is_duplicate]
        left = left[is_duplicate]
        right = right[is_duplicate]
        suffix_starts = starts[later_rows] + leads[later_rows]
        yield {
            **_keys(suffixes, later_rows),
            "start": suffix_starts - left,
            "end": suffix_starts + right + tails[later_rows],
            "window": pa.nulls(len(later_rows)),
        }

        # Heads that occur only twice are fully resolved by the pairwise comparison.
        rows = rows[run_lengths[rows] > 2]
        is_unresolved = np.zeros(len(words.values), bool)
        is_unresolved[
            window_starts(words.offsets, self.min_words).take(rows).values
        ] = True
        is_unresolved[
            Ragged.ranges(
                anchors[later_rows] - left, left + right - self.min_words + 1
            ).values
        ] = False
        windows = np.flatnonzero(is_unresolved)
        parent_rows = words.owners[windows]
        start = starts[parent_rows] + windows - words.offsets[parent_rows]
        yield {
            **_keys(suffixes, parent_rows),
            "start": start,
            "end": start + self.min_words + tails[parent_rows],
            "window": window_hashes(mix64(words.values), self.min_words)[windows].view(
                np.int64
            ),
        }

    def _minimisers(self, words: Words) -> _Minimisers:
        heads = window_hashes(words.hashes, self.head_words)
        # Pack the position into the low bits so ties between hashes go to the leftmost head.
        window_min = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
        width = 1
        heads_per_window = self.min_words - self.head_words + 1
        while width < heads_per_window:
            shift = min(width, heads_per_window - width)
            window_min = np.minimum(window_min[:-shift], window_min[shift:])
            width = width + shift

        windows = window_starts(words.offsets, self.min_words).values
        min_positions = (window_min[windows] & 0xFFFFFFFF).view(np.int64)
        changes = np.flatnonzero(np.diff(min_positions, prepend=-1))
        word_idx = min_positions[changes]
        text_idx = np.searchsorted(words.offsets, word_idx, side="right") - 1
        head = heads[word_idx].view(np.int64)
        first = windows[changes]
        n_windows = np.diff(changes, append=len(min_positions))

        # A suffix's first and last windows together cover its entire context.
        fingerprints = window_hashes(words.hashes, self.min_words).view(np.int64)
        context = np.stack(
            [
                text_idx,
                word_idx - first,
                n_windows,
                fingerprints[first],
                fingerprints[first + n_windows - 1],
            ]
        )
        run_starts = np.flatnonzero(np.diff(context, prepend=-1).any(axis=0))
        tail = (
            word_idx[np.append(run_starts, len(word_idx))[1:] - 1]
            - word_idx[run_starts]
        )
        return _Minimisers(
            text_idx[run_starts],
            word_idx[run_starts],
            head[run_starts],
            first[run_starts],
            n_windows[run_starts],
            tail,
        )


def _keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in KEY}


def _salt_hashes_by_text(heads: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return heads.view(np.uint64) ^ mix64(texts)


def _common_match_length(
    words: np.ndarray,
    starts: np.ndarray,
    max_lengths: np.ndarray,
    rows: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive words from ``starts`` where each of ``rows`` matches the previous row."""
    lengths = np.zeros(len(rows), np.int64)
    limits = np.minimum(max_lengths[rows], max_lengths[rows - 1])
    active, distance = np.flatnonzero(limits), 0
    while len(active):
        pos = starts[rows[active]] + step * distance
        prev_pos = starts[rows[active] - 1] + step * distance
        active = active[words[pos] == words[prev_pos]]
        distance = distance + 1
        lengths[active] = distance
        active = active[limits[active] > distance]
    return lengths


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the word ``spans`` from each text, returning the new text and removal details."""
    words = Words.split(texts)
    text_idx = spans.value_parent_indices().to_numpy()
    start, stop = (
        field.to_numpy() + words.offsets[text_idx]
        for field in spans.flatten().flatten()
    )

    text_ends = words.texts.offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, text_ends[-1])[stop], text_ends[text_idx]
    )
    keep_mask = np.ones(len(words.texts.values), bool)
    keep_mask[text_ends] = False
    keep_mask[
        Ragged.ranges(words.starts[start], byte_ends - words.starts[start]).values
    ] = False

    removed = Ragged.from_owners(stop - start, text_idx, len(texts))
    char_spans = to_struct_array(
        start=words.characters_before(words.starts[start], text_idx),
        end=words.characters_before(byte_ends, text_idx),
    )
    return to_struct_array(
        text=from_utf8(words.texts.where(keep_mask)),
        words=removed.sums(),
        spans=removed.nest(char_spans),
        emptied=(removed.lengths > 0) & (removed.sums() == np.diff(words.offsets)),
    )
