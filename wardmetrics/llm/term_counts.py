"""Compute exact term counts per document group, reading term text only when it is needed.

Each task pre-aggregates its documents into one row per language and term, with a 64-bit digest.
The global aggregation then shuffles only digests and numbers. The text of frequent digests is read
once to detect hash collisions: if its minimum and maximum differ, several terms share the digest.
Only those rows are re-aggregated by text and disambiguated with a ``variant`` number.

A collision can only inflate a digest's frequency, so no frequent term is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardmetrics.llm.common.batches import (
    Columns,
    iter_chunks,
    map_partitions,
    to_struct_array,
)
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import from_utf8, wrap_texts, utf8_bytes
from wardmetrics.storage.scratch import materialize, release

TERM_KEY = ["digest", "variant"]

# A task merges its buffered counts above this many rows, and flushes if over half this many remain.
_HELD_COUNTS = 2**21

_PARTIAL_COUNTS_SCHEMA = """
    language long, term string, documents long, count long,
    uses array<struct<group long, count long>>
"""


@dataclass(frozen=True)
class TermCounts:
    """Materialized counts of the terms that meet a minimum document frequency in their language.

    Attributes:
        vocabulary: The ``language``, text (``term``) and total ``count`` per ``TERM_KEY``.
        uses: The ``count`` and ``language_count`` per ``TERM_KEY`` and ``group`` it occurs in.
    """

    vocabulary: DataFrame
    uses: DataFrame

    @classmethod
    def of(
        cls, texts: DataFrame, least_documents: int, digest_bits: int = 64
    ) -> "TermCounts":
        """Count the terms in ``text`` by integer ``language`` id and, within it, ``group`` id.

        A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Every row is
        a document. Reducing ``digest_bits`` causes more collisions but does not change the counts.
        """
        digest = shiftrightunsigned(xxhash64("language", "term"), 64 - digest_bits)
        partial_counts = map_partitions(
            texts.select("language", "group", "text"),
            _count_partition_terms,
            _PARTIAL_COUNTS_SCHEMA,
        )
        partial_counts = materialize(partial_counts.withColumn("digest", digest))
        totals = [F.sum(name).alias(name) for name in ("documents", "count")]
        is_frequent = col("documents") >= least_documents

        # A digest has at most one row per term and flush, so there are no hot keys.
        frequent = materialize(
            partial_counts.groupBy("digest").agg(*totals).where(is_frequent)
        )
        term_struct = struct("language", "term")
        digest_terms = materialize(
            partial_counts.join(frequent, "digest", "left_semi")
            .groupBy("digest")
            .agg(
                F.min(term_struct).alias("least"), F.max(term_struct).alias("greatest")
            )
            .join(frequent, "digest")
            .select("digest", "least.*", "count", expr("least != greatest AS collides"))
        )
        vocabulary = (
            digest_terms.where("NOT collides")
            .drop("collides")
            .withColumn("variant", lit(0))
        )
        group_counts = _sum_group_term_counts(partial_counts, vocabulary, ["digest"])

        if not digest_terms.where("collides").isEmpty():
            collisions = partial_counts.join(
                digest_terms.where("collides"), "digest", "left_semi"
            )
            terms = (
                collisions.groupBy("digest", "language", "term")
                .agg(*totals)
                .where(is_frequent)
            )
            variant = row_number().over(
                Window.partitionBy("digest").orderBy(term_struct)
            )
            resolved_terms = materialize(
                terms.drop("documents").withColumn("variant", variant)
            )
            vocabulary = vocabulary.unionByName(resolved_terms)
            group_counts = group_counts.union(
                _sum_group_term_counts(
                    collisions, resolved_terms, ["digest", "language", "term"]
                )
            )
        group_counts = materialize(group_counts)
        release(partial_counts, frequent)
        return cls(vocabulary, group_counts)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into terms, returning the terms and the index of each term's text."""
    content = utf8_bytes(pc.ascii_lower(wrap_texts("", texts, " ")))
    is_term_byte = (content.values - np.uint8(ord("a")) < 26) | (content.values >= 0x80)
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    terms = from_utf8(Ragged.from_lengths(content.values[is_term_byte], ends - starts))
    return terms, Ragged(starts, np.searchsorted(starts, content.offsets)).owners


def _sum_group_term_counts(
    partial_counts: DataFrame, vocabulary: DataFrame, join_keys: list[str]
) -> DataFrame:
    term_lookup = vocabulary.select(
        *join_keys, "variant", col("count").alias("language_count")
    )
    return (
        partial_counts.select(*join_keys, "uses")
        .join(term_lookup, join_keys)
        .select(*TERM_KEY, "language_count", inline("uses"))
        .groupBy(*TERM_KEY, "group", "language_count")
        .agg(F.sum("count").alias("count"))
    )


def _count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: list[pa.Table] = []
    for chunk in iter_chunks(batches):
        buffer.append(_count_terms_by_document(chunk))
        if sum(map(len, buffer)) > _HELD_COUNTS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > _HELD_COUNTS // 2:
                yield _group_by_term(buffer.pop())
    if any(map(len, buffer)):
        yield _group_by_term(_merge_counts(buffer))


def _count_terms_by_document(chunk: pa.RecordBatch) -> pa.Table:
    """Count terms per document, keyed by their exact text using Arrow dictionary encoding."""
    terms, text_idx = split_terms(chunk["text"])
    encoded = terms.dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(chunk) + text_idx
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    term_idx, text_idx = np.divmod(pair_keys, len(chunk))
    columns = {name: chunk[name].take(text_idx) for name in ("language", "group")}
    term = pa.DictionaryArray.from_arrays(
        term_idx.astype(np.int32), encoded.dictionary, safe=False
    )
    return pa.table(
        columns | {"term": term, "documents": np.ones_like(counts), "count": counts}
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(tables).unify_dictionaries()
    groups = combined.group_by(["language", "group", "term"], use_threads=False)
    sums = groups.aggregate([("documents", "sum"), ("count", "sum")])
    return sums.rename_columns(combined.column_names)


def _group_by_term(counts: pa.Table) -> Columns:
    terms = counts["term"].combine_chunks()
    keys = np.stack([counts["language"].to_numpy(), terms.indices.to_numpy()])
    order = np.lexsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
    runs = Ragged(order, np.append(run_starts, len(order)))
    group, documents, count = (
        counts[name].to_numpy()[order] for name in ("group", "documents", "count")
    )
    return {
        "language": keys[0, order[run_starts]],
        "term": terms.take(order[run_starts]).dictionary_decode(),
        "documents": runs.with_values(documents).sums(),
        "count": runs.with_values(count).sums(),
        "uses": runs.nest(to_struct_array(group=group, count=count)),
    }
