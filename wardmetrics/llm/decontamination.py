"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are converted to templates and hash-joined on sliding windows. A match with
substituted values counts only if its slots are consistent: values that are equal in the item are
equal in the document, and distinct names stay distinct. So "Omar gives Lea 7 pens, and Lea thanks
Omar" matches "Anna gives Ben 3 pens, and Ben thanks Anna", but not a text whose second clause names
two other people.

A Bloom filter of the benchmark's windows reduces the corpus to candidate *spans* of nearby hits.
Spans are deduplicated before the join and alignment, so a phrase shared by many documents and many
items does not cause a many-to-many join explosion.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc,
    asc_nulls_last,
    coalesce,
    collect_list,
    desc,
    exists,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from wardmetrics.llm.alignment import Match, OverlapThresholds, find_best_match
from wardmetrics.llm.common.batches import Columns, iter_chunks, map_partitions
from wardmetrics.llm.common.bloom import BloomFilter
from wardmetrics.llm.common.documents import (
    KEY,
    KEY_SCHEMA,
    join_decisions,
    key_columns,
)
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import window_starts
from wardmetrics.llm.templates import Canonicaliser, WordKind, Template, TemplateBatch
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
)

_WORD_COLUMNS = ["values", "kinds"]
_SPAN_SCHEMA = """
    size int, values array<long>, kinds array<byte>, by_value array<long>, by_template array<long>
"""


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the ``matches`` for each row.

    ``benchmark`` has an integer ``item_id`` and a ``text``; duplicate rows are ignored. Each match
    has the ``item_id``, the code point offsets ``start`` and ``end`` in the document, and the
    item's ``matched_words`` and ``changed_slots``. Only an item's longest match is reported. If
    several items match exactly the same words, the closest is kept, with ties broken by lowest id.

    Items and texts of any length are supported, but null or empty ones never match. A match shorter
    than ``overlap.telling_words`` is reported but does not flag the document as contaminated.
    """
    joined = join_decisions(
        docs, _find_matches_by_document(docs, benchmark, overlap), "left"
    )
    joined = joined.withColumn("matches", coalesce("matches", array()))
    return joined.select(
        "row.doc_id", _is_contaminated(overlap).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the rows not flagged by ``flag_contaminated``, preserving all columns."""
    contaminated = _find_matches_by_document(docs, benchmark, overlap).where(
        _is_contaminated(overlap)
    )
    return join_decisions(docs, contaminated, "left_anti").select("row.*")


def _is_contaminated(overlap: OverlapThresholds) -> Column:
    return exists(
        "matches", lambda match: match["matched_words"] >= overlap.telling_words
    )


def _find_matches_by_document(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    def find_matches() -> DataFrame:
        items = _build_item_spans(benchmark, overlap).withColumn(
            "item", monotonically_increasing_id()
        )
        items = materialize(items)
        windows, num_windows = materialize_with_count(
            items.select("item", _explode_keys())
        )
        min_words = least(F.min(F.size("values")), lit(overlap.least_words))
        min_words_by_size = dict(items.groupBy("size").agg(min_words).collect())
        spans = _find_candidate_spans(
            docs,
            min_words_by_size,
            BloomFilter.of(windows, "key", num_windows),
            overlap,
        )
        spans = materialize(
            spans.withColumn("stretch", xxhash64("size", *_WORD_COLUMNS))
        )

        span_matches = _align_spans(spans, items, windows, overlap)
        doc_matches = lookup_join(spans, span_matches, ["stretch"], "inner")
        offsets = get("starts", "first").alias("start"), get("ends", "last").alias(
            "end"
        )
        doc_matches = doc_matches.select(
            *KEY, "item_id", *offsets, "matched_words", "changed_slots"
        )
        best_matches = get_top_rows(
            doc_matches, [*KEY, "item_id"], [*_best_match_order(), "start", "end"]
        )
        match = struct(*doc_matches.columns[len(KEY) :])
        return best_matches.groupBy(*KEY).agg(
            sort_array(collect_list(match)).alias("matches")
        )

    return materialize_and_clean_up(docs.sparkSession, find_matches)


def _align_spans(
    spans: DataFrame, items: DataFrame, windows: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Compute the ``Match`` between each distinct span and each item it shares a window with."""
    unique_spans = materialize(
        spans.drop(*KEY, "starts", "ends").dropDuplicates(["stretch"])
    )
    hits = lookup_join(
        unique_spans.select("stretch", _explode_keys()), windows, ["key"], "inner"
    )
    pairs = materialize(hits.select("stretch", "item").distinct())
    span_words = unique_spans.select("stretch", struct(*_WORD_COLUMNS).alias("words"))
    items = items.select("item", "item_id", struct(*_WORD_COLUMNS).alias("item_words"))
    pairs = lookup_join(
        lookup_join(pairs, span_words, ["stretch"], "inner"), items, ["item"], "inner"
    )
    schema = ", ".join(
        ["stretch long, item_id long", *[f"{name} int" for name in Match._fields]]
    )
    matches = map_partitions(pairs, partial(_align_batches, overlap), schema)
    return materialize(
        get_top_rows(matches, ["stretch", "first", "last"], _best_match_order())
    )


def _align_batches(
    overlap: OverlapThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_templates(words: pa.StructArray) -> Iterator[Template]:
        values, kinds = map(Ragged.from_arrow, words.flatten())
        return (
            Template(values[row].view(np.uint64), kinds[row])
            for row in range(len(words))
        )

    for batch in batches:
        pairs = zip(
            iter_templates(batch["item_words"]),
            iter_templates(batch["words"]),
            strict=True,
        )
        matches = [find_best_match(item, span, overlap) for item, span in pairs]
        matched = batch.filter([match is not None for match in matches])
        yield {name: matched[name] for name in ("stretch", "item_id")} | {
            name: [getattr(match, name) for match in matches if match]
            for name in Match._fields
        }


def _best_match_order() -> list[Column]:
    return [desc("matched_words"), asc("changed_slots"), asc_nulls_last("item_id")]


def _explode_keys() -> Column:
    return explode(array_union("by_value", "by_template")).alias("key")


def _build_item_spans(benchmark: DataFrame, overlap: OverlapThresholds) -> DataFrame:
    """Build one span per item that has words. Short items use their length as window ``size``."""

    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        canonicalise = Canonicaliser()
        for chunk in iter_chunks(batches):
            templates = canonicalise(chunk["text"])
            offsets = templates.places.offsets
            lengths = templates.places.lengths
            sizes = np.minimum(lengths, overlap.window_words)
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                positions = Ragged.ranges(offsets[rows], lengths[rows])
                yield {
                    "item_id": chunk["item_id"].take(rows),
                    **_build_span_columns(templates, positions, size),
                }

    items = benchmark.select("item_id", "text").distinct()
    return map_partitions(items, build_spans, f"item_id long, {_SPAN_SCHEMA}")


def _find_candidate_spans(
    docs: DataFrame,
    min_words_by_size: Mapping[int, int],
    bloom_filter: BloomFilter,
    overlap: OverlapThresholds,
) -> DataFrame:
    """Return the spans that may contain a match, with their word offsets.

    ``min_words_by_size`` maps each window size to the minimum number of words in a match.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Canonicaliser(), bloom_filter)
    )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        canonicalise, benchmark_filter = broadcast_state.value
        for chunk in iter_chunks(batches):
            templates = canonicalise(chunk["text"])
            for size, min_words in min_words_by_size.items():
                positions = _find_candidate_positions(
                    templates, benchmark_filter, size, min_words, overlap
                )
                yield _build_span_columns(
                    templates, positions, size
                ) | _build_offset_columns(chunk, templates, positions)

    schema = f"{KEY_SCHEMA}, starts array<int>, ends array<int>, {_SPAN_SCHEMA}"
    return map_partitions(docs.select(*key_columns(), "text"), find_spans, schema)


def _find_candidate_positions(
    templates: TemplateBatch,
    bloom_filter: BloomFilter,
    window_size: int,
    min_words: int,
    overlap: OverlapThresholds,
) -> Ragged:
    value_hits, template_hits = map(
        bloom_filter.candidates, templates.window_keys(window_size)
    )
    hits = np.union1d(value_hits, template_hits)
    hits = hits[templates.is_window(hits, window_size)]
    is_span_start = np.diff(templates.text_of(hits), prepend=-1) != 0
    is_span_start[1:] |= np.diff(hits) > window_size + overlap.gap_words
    first_hits = hits[is_span_start]
    last_hits = hits[np.roll(is_span_start, -1)]
    positions = Ragged.ranges(first_hits, last_hits - first_hits + window_size)

    literal_counts = positions.with_values(
        templates.kinds[positions.values] == WordKind.LITERAL
    ).sums(int)
    has_value_hit = np.searchsorted(
        value_hits, last_hits, side="right"
    ) > np.searchsorted(value_hits, first_hits)
    is_candidate = (positions.lengths >= min_words) & (
        has_value_hit | (literal_counts >= overlap.least_literals)
    )
    return positions.take(np.flatnonzero(is_candidate))


def _build_span_columns(
    templates: TemplateBatch, positions: Ragged, window_size: int
) -> Columns:
    """Build the ``_SPAN_SCHEMA`` columns from rows of consecutive word positions."""
    template = Template(
        templates.values[positions.values], templates.kinds[positions.values]
    )
    starts = window_starts(positions.offsets, window_size)
    keys = [
        starts.with_values(key[starts.values].view(np.int64))
        for key in template.window_keys(window_size)
    ]
    return {
        "size": np.full(len(positions), window_size),
        "values": positions.with_values(template.values.view(np.int64)).to_arrow(),
        "kinds": positions.with_values(template.kinds).to_arrow(),
        "by_value": keys[0].to_arrow(),
        "by_template": keys[1].to_arrow(),
    }


def _build_offset_columns(
    chunk: pa.RecordBatch, templates: TemplateBatch, positions: Ragged
) -> Columns:
    words = templates.words
    word_indices = templates.places.values[positions.values]
    text_indices = templates.text_of(positions.values)
    offsets = words.characters_before(
        np.stack([words.starts[word_indices], words.ends[word_indices]]), text_indices
    )
    starts, ends = (positions.with_values(row).to_arrow() for row in offsets)
    keys = {
        name: chunk[name].take(text_indices[positions.offsets[:-1]]) for name in KEY
    }
    return keys | {"starts": starts, "ends": ends}
