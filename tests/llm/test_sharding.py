"""Tests for best-fit-decreasing sharding, checked against sequential bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support import nulls_first, rows
from wardmetrics.catalog import get_module_commands
from wardmetrics.cli import main
from wardmetrics.llm import queries
from wardmetrics.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    compute_balanced_capacity,
)


def pack_sequentially(weights: list[int], capacity: int) -> list[int]:
    remaining_capacities, assignments = [], []
    for weight in sorted(weights, reverse=True):
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(remaining_capacities)
            if remaining >= weight
        ]
        remaining, shard = min(
            candidates, default=(capacity, len(remaining_capacities))
        )
        remaining_capacities[shard : shard + 1] = [remaining - weight]
        assignments.append(shard)
    return assignments


def get_shard_sizes(sharded_df) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in rows(sharded_df, "shard", "slot", "size"):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    return [sum(sizes_by_shard[shard]) for shard in range(len(sizes_by_shard))]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    weights = rng.choices(rng.sample(range(1, 130), 12), k=rng.randint(1, 200))
    histogram = sorted(Counter(weights).items(), reverse=True)
    plan = best_fit_decreasing(histogram, 100)
    assignments = [p.shard for p in plan for _ in range(p.first, p.last + 1)]
    assert assignments == pack_sequentially(weights, 100)

    totals = [0] * 7
    capacity = compute_balanced_capacity(histogram, 7)
    for weight, first, last, shard in best_fit_decreasing(histogram, capacity, 7):
        totals[shard] += weight * (last - first + 1)
    assert sum(totals) == sum(weights) and max(totals) - min(totals) <= max(weights)


def test_small_group_is_assigned_by_best_fit_not_first_fit(spark):
    texts = [
        letter * (size - 16) for letter, size in zip("abcde", [120, 90, 85, 25, 20])
    ]
    sharded_df = assign_shards(documents(spark, texts), capacity=200)
    assert rows(sharded_df, "doc_id", "shard") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_skewed_group_gets_dedicated_shard(spark):
    docs_df = documents(
        spark, ["same" if i % 3 == 0 else f"{i:04d}" for i in range(1500)]
    )
    sharded_df = assign_shards(docs_df, shards=5)
    assert get_shard_sizes(sharded_df) == [10_000, 5000, 5000, 5000, 5000]
    assert rows(assign_shards(docs_df.repartition(3), shards=5)) == rows(sharded_df)


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    sizes = get_shard_sizes(sharded_df)
    assert len(sizes) == 40 and sorted(sizes)[-2] - min(sizes) < 100
    joined_df = sharded_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert len(set(rows(joined_df, "text", "shard"))) == len(
        set(rows(joined_df, "text"))
    )


def test_assigns_slots_to_all_edge_case_rows_with_custom_group_column(spark):
    sharded_df = assign_shards(
        create_edge_case_documents(spark), shards=40, group="source"
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in encoded_docs
    ]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == sorted(
        expected, key=nulls_first
    )
    assert len(get_shard_sizes(sharded_df)) == 2


def test_cli_writes_shards(spark, tmp_path):
    documents(spark, ["a", "b", "c"]).write.parquet(f"{tmp_path}/documents.parquet")
    options = ["--input", str(tmp_path), "--output", str(tmp_path), "--shards", "3"]
    main(["balanced_shards", *options], spark, get_module_commands(queries))
    assert get_shard_sizes(spark.read.parquet(f"{tmp_path}/balanced_shards")) == [
        17,
        17,
        17,
    ]


def test_empty_table_and_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), shards=3, capacity=10)
