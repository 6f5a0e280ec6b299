"""Hot key detection and skew-aware joins.

A new placeholder pseudonym or a faulty data delivery can put a third of a table under one key. The
set of hot keys affects only how work is distributed, never the result, so sampling is sufficient.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wardmetrics.operators.sizes import (
    plan_cache_key,
    get_or_compute,
    source_bytes,
    source_rows,
)

# Keys with fewer rows than this threshold are not worth salting. One task sorts the default
# number of rows in about a second, which is less than the salting overhead.
HOT_ROWS_SETTING = "spark.wardmetrics.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000_000

# Maximum stored size and row count for broadcasting a lookup table.
MAX_LOOKUP_BYTES = 8 * 2**20
MAX_LOOKUP_ROWS = 1_000_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 100
# Use several salt buckets per task, because hash partitioning assigns buckets to tasks unevenly.
_PIECES_PER_TASK = 4
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, and the number of salt buckets (``pieces``) to use.

    Values are stored as hashes. A collision only salts a key unnecessarily.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    pieces: int = 1

    @classmethod
    def find(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Eagerly sample ``rows`` for keys above both the threshold and the mean partition size.

        There are at most as many hot keys as shuffle partitions. Results are cached per session for
        the same data and key columns, and sampling is skipped if the source tables have too few
        rows to contain a hot key. Pass a DataFrame upstream of any expensive join.
        """
        spark = rows.sparkSession
        min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        if source_rows(rows) < min_rows:
            return cls(columns)
        keys = rows.select(*columns)
        num_partitions = get_shuffle_partitions(spark)
        cache_key = (plan_cache_key(keys), columns, min_rows, num_partitions)
        return get_or_compute(
            spark, cache_key, lambda: cls._sample(keys, min_rows, num_partitions)
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, count: str, total: int, *columns: str
    ) -> "HotKeys":
        """Find keys that exceed one task's share of ``total`` rows, using precomputed counts."""
        rows_per_task = max(total / get_shuffle_partitions(counts.sparkSession), 1)
        hot_counts = counts.where(col(count) > rows_per_task).select(
            xxhash64(*columns), count
        )
        return cls._of_sizes(columns, dict(hot_counts.collect()), rows_per_task)

    @classmethod
    def _sample(cls, keys: DataFrame, min_rows: int, num_partitions: int) -> "HotKeys":
        fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_rows)
        sample = keys.sample(fraction, seed=0).select(
            xxhash64(*keys.columns).alias("key")
        )
        candidates = (
            sample.rollup("key").count().where(col("count") >= min_rows * fraction)
        )
        counts = dict(candidates.orderBy(desc("count")).take(num_partitions + 1))
        rows_per_task = max(min_rows * fraction, counts.pop(None, 0) / num_partitions)
        hot = {key: count for key, count in counts.items() if count >= rows_per_task}
        return cls._of_sizes(tuple(keys.columns), hot, rows_per_task)

    @classmethod
    def _of_sizes(
        cls, columns: tuple[str, ...], hot: dict, rows_per_task: float
    ) -> "HotKeys":
        num_buckets = math.ceil(_PIECES_PER_TASK * sum(hot.values()) / rows_per_task)
        return cls(columns, tuple(hot), max(num_buckets, 1))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Whether a row has a hot key."""
        return xxhash64(*self.columns).isin(*self.hashes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_unless_skewed(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Repartition by key so that downstream operations on that key share one shuffle.

    If any key is hot, return ``rows`` unchanged so those operations can reduce it before shuffling.
    """
    return rows if hot else rows.repartition(*hot.columns)


def salted_join(
    many: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return ``many.join(other, on, how)``, salting the hot keys of ``many`` to mitigate skew.

    Spark's adaptive skew join does not apply when one side comes directly from an aggregation on
    the join key, which is the usual case here. ``hot`` may cover a subset of ``on``; if omitted,
    ``many`` is sampled. Falls back to a regular join when there are no hot keys.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    on = list(on)
    hot = HotKeys.find(many, *on) if hot is None else hot
    if not hot:
        return many.join(other, on, how)

    # The partition ID spreads exact duplicates across buckets and, unlike a random salt, is
    # deterministic across task retries.
    salt = pmod(F.hash(*many.columns, spark_partition_id()), lit(hot.pieces))
    max_salt = when(hot.matches, hot.pieces - 1).otherwise(0)
    salted = many.withColumn(_SALT, when(hot.matches, salt).otherwise(0))
    replicated = other.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    if how != "right":
        return salted.join(replicated, [*on, _SALT], how).drop(_SALT)

    # An empty salt bucket does not mean its key is unmatched, so check hot keys separately.
    joined = salted.withColumn("_matched", lit(True)).join(
        replicated, [*on, _SALT], how
    )
    joined = joined.where(col("_matched") | ~hot.matches).drop(_SALT, "_matched")
    left_hot_keys = many.where(hot.matches).select(*on).distinct()
    unmatched = other.where(hot.matches).join(left_hot_keys, on, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def many_to_many_join(left: DataFrame, right: DataFrame, hot: HotKeys) -> DataFrame:
    """Inner join on ``hot.columns``, handling skew on both sides.

    ``hot`` holds the hot keys of ``right``. Those of ``left`` are detected by sampling.
    """
    on = hot.columns
    if not hot:
        return salted_join(left, right, on)
    hot_joined = salted_join(
        right.where(hot.matches), left.where(hot.matches), on, hot=hot
    )
    return salted_join(left, right.where(~hot.matches), on).unionByName(hot_joined)


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the sources of ``rows`` are known to be small enough to broadcast.

    Assumes ``rows`` is selected or aggregated from stored or cached tables.
    """
    return (
        source_bytes(rows) <= MAX_LOOKUP_BYTES and source_rows(rows) <= MAX_LOOKUP_ROWS
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table that is expected to be small, or to an aggregate of one.

    The lookup is broadcast if its sources are small enough, which avoids skew from hot keys.
    Otherwise this falls back to ``salted_join``.
    """
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)
