"""Sharding by best-fit-decreasing bin packing (Johnson, 1974).

Groups of documents that must be co-located are processed from largest to smallest. Each is assigned
to the fullest shard that can still fit it. Shards are kept in a balanced tree keyed by free space.

The packing depends only on the number of groups of each size, so it runs on that histogram, which
has at most ``sqrt(2 * total bytes)`` rows. Spark ranks the groups and applies the plan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType

from wardmetrics.llm.common.balanced_tree import BalancedTree
from wardmetrics.operators.ranking import number_rows
from wardmetrics.operators.skew import HotKeys, lookup_join, salted_join
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.storage.scratch import materialize, materialize_with_count

# Per-record overhead in a shard, in addition to the text: an id and a length.
RECORD_BYTES = 16

# The plan is joined on buckets of this many ranks, so that a common size does not become a hot key.
_RANKS_PER_BUCKET = 256


class Placement(NamedTuple):
    """Assigns the groups ranked ``first`` to ``last``, all of the same ``weight``, to ``shard``."""

    weight: int
    first: int
    last: int
    shard: int


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Bin-pack documents into shards of ``capacity`` bytes, or evenly into a number of ``shards``.

    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus ``RECORD_BYTES``), ``text_crc32``,
    ``shard`` and ``slot``, the row's zero-based index within its shard.

    Rows with equal values of ``group``, including null, share a shard and have adjacent slots. A
    null text has length 0 and checksum 0. Groups of equal size are ordered by a hash, so the result
    does not depend on partitioning. Duplicate rows and rows with a null id each get their own slot.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    rows, row_count = materialize_with_count(
        docs.select(
            "doc_id",
            (length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(group).alias("group"),
            monotonically_increasing_id().alias("row"),
        )
    )
    groups = rows.groupBy("group").agg(
        F.sum("size").alias("weight"), F.count("*").alias("rows")
    )
    groups, _ = number_rows(
        groups.withColumn("rise", -col("weight")), ["rise", "group"], "rank"
    )

    counts = groups.groupBy("weight").count().toArrow().to_pydict()
    histogram = sorted(
        zip(counts["weight"], counts["count"], strict=True), reverse=True
    )
    plan = best_fit_decreasing(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    )

    hot_keys = HotKeys.from_counts(groups, "rows", row_count, "group")
    assigned_df = materialize(
        salted_join(rows, _apply_placements(plan, groups), ["group"], hot=hot_keys)
    )
    return _with_slots(assigned_df).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int, max_shards: int | None = None
) -> list[Placement]:
    """Pack groups, given as ``(weight, count)`` pairs in descending weight order and ranked from 1.

    A group that fits in no open shard starts a new one, dedicated to it if it exceeds ``capacity``.
    Once ``max_shards`` are open, it goes to the least loaded shard instead, exceeding its capacity.
    """
    shards_by_space = BalancedTree()
    plan = []
    n_shards = 0
    rank = 1
    for weight, count in histogram:
        while count:
            if best_fit := shards_by_space.pop_at_least((weight, 0)):
                free_space, shard = best_fit
            elif n_shards == max_shards:
                free_space, shard = shards_by_space.pop_greatest()
            else:
                free_space = capacity
                shard = n_shards
                n_shards = n_shards + 1
            # The shard remains the best fit as it fills, so assign as many same-size groups as fit.
            n_assigned = min(count, max(free_space // weight, 1))
            plan.append(Placement(weight, rank, rank + n_assigned - 1, shard))
            shards_by_space.add((free_space - n_assigned * weight, shard))
            rank = rank + n_assigned
            count = count - n_assigned
    return plan


def compute_balanced_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Return the mean weight per shard, rounded up, after oversized groups get dedicated shards."""
    total_weight = sum(weight * count for weight, count in histogram)
    for weight, count in histogram:
        if weight * shards <= total_weight:
            break
        total_weight = total_weight - weight * count
        shards = shards - count
    return -(-total_weight // shards)


def _apply_placements(plan: list[Placement], groups: DataFrame) -> DataFrame:
    """Return the ``shard`` that the plan assigns to each ``group``."""

    def get_bucket(rank_col: str) -> Column:
        return expr(f"{rank_col} div {_RANKS_PER_BUCKET}")

    schema = DataType.fromDDL("weight long, first long, last long, shard int")
    placements = from_rows(groups.sparkSession, plan, schema)
    buckets = explode(sequence(get_bucket("first"), get_bucket("last")))
    return (
        groups.withColumn("stretch", get_bucket("rank"))
        .join(placements.withColumn("stretch", buckets), ["weight", "stretch"])
        .where(col("rank").between(col("first"), col("last")))
        .select("group", "shard")
    )


def _with_slots(df: DataFrame) -> DataFrame:
    """Number the rows in each shard with a global sort, as a shard may be too large for one task."""
    numbered_df, _ = number_rows(
        df, ["shard", "group", "doc_id", "text_crc32", "row"], "number"
    )
    shard_offsets = materialize(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    slot = col("number") - col("first")
    return lookup_join(numbered_df, shard_offsets, ["shard"], "inner").withColumn(
        "slot", slot
    )
