"""Word unigram model with an unbounded vocabulary, used as the baseline for language-model scores.

A text is tokenised into its words, with A-Z lowercased, plus one end token. A token that occurs
``c`` times in ``N`` tokens with vocabulary size ``V`` has probability
``(c + 0.5) / (N + 0.5 * (V + 1))``.

Frequent words are broadcast as hashes and scored map-side. Only the remaining words are joined to
the counts table, which keeps that join small. The join is salted to handle skew from words that are
frequent only in the texts being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from wardmetrics.llm.common.batches import Columns, map_partitions
from wardmetrics.llm.common.counts import count_words_per_partition
from wardmetrics.llm.common.hashing import HashTable
from wardmetrics.llm.common.words import Words
from wardmetrics.operators.skew import salted_join
from wardmetrics.storage.scratch import materialize

# A word is frequent if its share of tokens is at least 1 / this value, so at most this many qualify.
MAX_FREQUENT_WORDS = 2**21

PARTIAL_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)

_END_TOKEN = ""
_SMOOTHING = 0.5


class FrequentWords:
    """Count lookup for the frequent words and the end token."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, end_count: int):
        self._hashes = hashes.view(np.uint64)
        self._counts = counts
        self._end_count = end_count

    def partial_scores(self, words: Words) -> Columns:
        """Compute the ``PARTIAL_SCHEMA`` columns, scoring ``rare_words`` as unseen."""
        counts = self._table.get(words.hashes)
        rare_indices = words.by_text(np.arange(len(words))).where(counts == 0)
        log_counts = words.by_text(np.log10(counts + _SMOOTHING))
        return {
            "n_tokens": log_counts.lengths + 1,
            "n_known": log_counts.lengths
            - rare_indices.lengths
            + (self._end_count > 0),
            "log_counts": log_counts.sums() + math.log10(self._end_count + _SMOOTHING),
            "rare_words": rare_indices.nest(words.strings(rare_indices.values)),
        }

    @cached_property
    def _table(self) -> HashTable:
        return HashTable(self._hashes, self._counts)


@dataclass(frozen=True)
class Unigrams:
    """Materialised ``count`` per ``word``, with the total token count and vocabulary size.

    The end token is stored as the empty string.
    """

    counts: DataFrame
    tokens: int
    kinds: int
    frequent: Broadcast

    @classmethod
    def count(
        cls, docs: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS
    ) -> "Unigrams":
        num_docs = docs.count()
        word_counts = count_words_per_partition(
            docs.select("text", lit(0).alias("label"))
        ).drop("label")
        end_token_df = docs.sparkSession.range(min(num_docs, 1), numPartitions=1)
        # Counts are already aggregated per partition, so a map-side combine would gain nothing.
        partial_counts = word_counts.union(
            end_token_df.select(lit(_END_TOKEN), lit(num_docs))
        ).repartition("word")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_tokens, vocab_size = counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()

        is_frequent = (col("count") >= num_tokens / max_frequent) & (
            col("word") != _END_TOKEN
        )
        hashed_counts = map_partitions(
            counts.where(is_frequent), _hash_words, "hash long, count long"
        ).toArrow()
        frequent_words = FrequentWords(
            hashed_counts["hash"].to_numpy(),
            hashed_counts["count"].to_numpy(),
            num_docs,
        )
        return cls(
            counts,
            num_tokens,
            vocab_size,
            docs.sparkSession.sparkContext.broadcast(frequent_words),
        )

    def complete(self, partial_scores: DataFrame) -> DataFrame:
        """Replace the ``PARTIAL_SCHEMA`` columns with final scores, preserving other columns.

        The final columns are ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens) and
        ``base_score`` (the total log10 probability of all tokens).
        """
        scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        gain = log10((col("count") + _SMOOTHING) / _SMOOTHING)
        # Hashes are much faster to shuffle and sort than the words themselves.
        join_key = xxhash64("word").alias("key")
        rare_words = scores.select("row", explode("rare_words").alias("word")).select(
            "row", join_key
        )
        corrections = (
            salted_join(rare_words, self.counts.select(join_key, "count"), ["key"])
            .groupBy("row")
            .agg(F.count("*").alias("found"), F.sum(gain).alias("gain"))
        )
        log_denominator = math.log10(self.tokens + _SMOOTHING * (self.kinds + 1))
        base_score = (
            col("log_counts") + zeroifnull("gain") - col("n_tokens") * log_denominator
        )
        return (
            scores.join(corrections, "row", "left")
            .withColumn("n_known", col("n_known") + zeroifnull("found"))
            .withColumn("base_score", base_score)
            .drop("row", "log_counts", "rare_words", "found", "gain")
        )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "hash": Words.whole(batch["word"]).hashes.view(np.int64),
            "count": batch["count"],
        }
