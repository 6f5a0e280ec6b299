"""Tests for the array helpers and Spark utilities shared by the corpus operators."""

import bisect
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import documents, fold_case, generate_text, words_of
from tests.support import rows, table
from wardmetrics.llm.common import bloom
from wardmetrics.llm.common.balanced_tree import BalancedTree
from wardmetrics.llm.common.counts import count_words_per_partition
from wardmetrics.llm.common.hashing import HashIndex, mix64, window_hashes
from wardmetrics.llm.common.memo import WordCache
from wardmetrics.llm.common.training import sample_cost, sample_texts
from wardmetrics.llm.common.vocabularies import read_vocabulary
from wardmetrics.llm.common.words import Words, utf8_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB é\x00\t\n\x0b\x0c\r\x1c 😀"), min_size=1))
def test_word_split_matches_reference_regex(texts):
    words = Words.split(pa.array(["ignored", *texts], pa.string())[1:], fold_case=True)
    actual = words.by_text(words.strings(np.arange(len(words))).to_pylist())
    assert [actual[i] for i in range(len(texts))] == [
        words_of(fold_case(text)) for text in texts
    ]


def test_word_hashes_match_only_for_equal_words_of_any_length():
    tokens = [
        stem * size + suffix
        for stem in "a\x00"
        for size in range(70)
        for suffix in "b\x00"
    ]
    words = Words.split(pa.array([" ".join(tokens), "\n\n".join(tokens)]))
    first_hashes, second_hashes = np.split(words.hashes, 2)
    assert list(first_hashes) == list(second_hashes)
    assert len(set(first_hashes)) == len(set(tokens))


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13])
def test_window_hashes_match_only_for_equal_windows(size):
    values = np.random.default_rng(0).integers(1, 3, 3000)
    windows = [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]
    pairs = set(zip(windows, window_hashes(mix64(values), size), strict=True))
    assert (
        len(pairs)
        == len(set(windows))
        == len({window_hash for _, window_hash in pairs})
    )


def test_full_hash_index_finds_only_inserted_hashes():
    index = HashIndex(1024)
    hashes = mix64(np.arange(2000))
    ids, first_indices = index.add(np.tile(hashes[:1024], 2))
    assert list(ids[first_indices]) == list(range(1024))
    assert list(index.find(hashes)) == [*ids[:1024], *[-1] * 976]
    with pytest.raises(OverflowError):
        index.add(hashes)


def test_word_cache_computes_each_word_once_and_handles_overflow():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return [utf8_bytes(words)]

    cache = WordCache(encode_words, words=8)
    for text in ["a bb a", "bb ccc", "", generate_text(1, 40), "a"]:
        (encoded,) = cache.lookup(Words.split(pa.array([text])))
        assert [
            encoded[i].tobytes().decode() for i in range(len(encoded))
        ] == text.split()
    assert (
        sorted(cache_misses[:3]) == ["a", "bb", "ccc"] and cache_misses.count("bb") == 1
    )


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(1)
    tree = BalancedTree()
    sorted_keys = list(range(2000))
    for key in sorted_keys:
        tree.add(key)
    for _ in range(1500):
        index = bisect.bisect_left(sorted_keys, bound := rng.uniform(0, 2100))
        assert tree.pop_at_least(bound) == (
            sorted_keys.pop(index) if index < len(sorted_keys) else None
        )
        assert tree.height <= 1.45 * math.log2(len(sorted_keys) + 2)
    assert tree.pop_greatest() == sorted_keys[-1]


@pytest.mark.parametrize("address_bits, most_strangers", [(28, 20), (8, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, address_bits, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", address_bits)
    keys = mix64(np.arange(20_000))
    members_df = table(spark, zip(keys[:500].view(np.int64).tolist()), "key long")
    candidates = bloom.BloomFilter.of(members_df, "key", 500).candidates(keys)
    assert (
        list(candidates[:500]) == list(range(500))
        and len(candidates) - 500 <= most_strangers
    )


def test_partition_word_counts_sum_to_totals_per_label(spark):
    texts = [None, "A a É é", *(generate_text(seed, 50) for seed in range(20))]
    labelled_df = documents(spark, texts).withColumn(
        "label", (col("doc_id") % 3).cast("int")
    )
    expected = Counter(
        (i % 3, w) for i, t in enumerate(texts) for w in words_of(fold_case(t))
    )
    totals = rows(
        count_words_per_partition(labelled_df).groupBy("label", "word").sum("count")
    )
    assert {(label, word): count for label, word, count in totals} == expected


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = ["y" * 50_000, *(generate_text(seed, 20) for seed in range(600))]
    imbalanced_label = (col("doc_id") % 20 == 7).cast("int").alias("label")
    examples_df = documents(spark, texts).select("*", imbalanced_label, sample_cost())
    sample = sample_texts(examples_df, 20_000, balanced=True)
    assert sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 20_000
    assert min(Counter(sample["label"].to_pylist()).values()) >= 20
    assert sample_texts(examples_df.repartition(3), 20_000, balanced=True) == sample


def test_read_vocabulary_requires_path_or_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary(None, "any.json")
