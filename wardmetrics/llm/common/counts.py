"""Corpus-wide counts that tolerate key skew."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from wardmetrics.llm.common.batches import Columns, iter_chunks, map_partitions
from wardmetrics.llm.common.hashing import HashIndex, mix64
from wardmetrics.llm.common.words import Words
from wardmetrics.operators.skew import HotKeys, salted_join
from wardmetrics.storage.scratch import materialize

# A task flushes its partial counts when the next chunk could take it past this many distinct words.
_WORD_COUNTER_CAPACITY = 2**20


def count_words_per_partition(df: DataFrame) -> DataFrame:
    """Return partial word counts of ASCII-lowercased ``text`` for each integer ``label``.

    Counts are aggregated map-side, so a frequent word shuffles only a few rows. Sum ``count`` by
    ``label`` and ``word`` for the totals.
    """
    return map_partitions(
        df, _count_partition_words, "label int, word string, count long"
    )


def find_rows_with_duplicate_key(
    df: DataFrame, row_count: int, key: str, *aggs: Column
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the key's ``frequency``.

    ``row_count`` is the number of rows in ``df``, and ``aggs`` are additional per-key aggregates.
    ``df`` is read twice.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("frequency"), *aggs)
    duplicate_keys = materialize(key_counts.where(col("frequency") > 1))
    hot_keys = HotKeys.from_counts(duplicate_keys, "frequency", row_count, key)
    return salted_join(df, duplicate_keys, [key], hot=hot_keys)


class _WordCounter:
    def __init__(self, capacity: int):
        self._index = HashIndex(capacity)
        self._counts = np.zeros(capacity, np.int64)
        self._labels = [np.empty(0, np.int32)]
        self._words = [pa.array([], pa.string())]

    def has_room_for(self, words: Words) -> bool:
        return self._index.size + len(words) <= self._index.capacity

    def add(self, words: Words, labels: np.ndarray) -> None:
        lengths = np.diff(words.offsets)
        word_ids, new_indices = self._index.add(
            words.hashes ^ np.repeat(mix64(labels), lengths)
        )
        np.add.at(self._counts, word_ids, 1)
        self._labels.append(np.repeat(labels, lengths)[new_indices])
        self._words.append(words.strings(new_indices))

    def columns(self) -> Columns:
        return {
            "label": np.concatenate(self._labels),
            "word": pa.concat_arrays(self._words),
            "count": self._counts[: self._index.size],
        }


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counter = _WordCounter(_WORD_COUNTER_CAPACITY)
    for chunk in iter_chunks(batches):
        words = Words.split(chunk["text"], fold_case=True)
        if not counter.has_room_for(words):
            yield counter.columns()
            counter = _WordCounter(max(_WORD_COUNTER_CAPACITY, len(words)))
        counter.add(words, chunk["label"].to_numpy())
    yield counter.columns()
