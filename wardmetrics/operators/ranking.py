"""Rank buckets, group shares, top-N selection and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
)

from wardmetrics.operators.skew import HotKeys, get_shuffle_partitions, salted_join
from wardmetrics.storage.scratch import checkpoint

# Spark pads partition IDs in file names to five digits, so only this many files sort correctly.
_MAX_ORDERED_FILES = 100_000
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def rank_bucket(
    value: Column,
    group_cols: Sequence[str],
    num_buckets: int = 100,
    descending: bool = False,
) -> Column:
    """Return a value's bucket within its group: ``floor(num_buckets * rank / (n + 1))``.

    Ties share their mean rank and therefore their bucket, which ``ntile`` does not guarantee. Nulls
    are not ranked. Intended for aggregated data, such as one row per facility, because each group
    is a single window partition.
    """
    order_by = value.desc_nulls_last() if descending else value.asc_nulls_last()
    window = Window.partitionBy(*group_cols)
    min_rank = rank().over(window.orderBy(order_by))
    max_rank = count(value).over(window.orderBy(order_by))
    group_size = count(value).over(window)
    bucket = call_function(
        "div", num_buckets * (min_rank + max_rank), 2 * (group_size + 1)
    )
    return when(value.isNotNull(), bucket.cast("int"))


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total.

    Intended for aggregated data, because each group is a single window partition.
    """
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def get_top_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    numbered_as: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, optionally with a 1-based row number column.

    Spark also applies the limit before the shuffle, so a hot key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    top_df = df.withColumn("_number", row_number).where(col("_number") <= limit)
    return (
        top_df.withColumnRenamed("_number", numbered_as)
        if numbered_as
        else top_df.drop("_number")
    )


def get_latest_rows(
    df: DataFrame, key: Sequence[str], version_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return all rows with the highest non-null ``version_col`` per key. Keys must be non-null."""
    hot = HotKeys.find(df, *key) if hot is None else hot
    if hot:
        max_versions = df.groupBy(*key).agg(F.max(version_col).alias(version_col))
        return salted_join(df, max_versions, [*key, version_col], hot=hot).select(
            *df.columns
        )
    with_max_version = df.withColumn(
        "_greatest", F.max(version_col).over(Window.partitionBy(*key))
    )
    return with_max_version.where(col(version_col) == col("_greatest")).drop(
        "_greatest"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the sorted DataFrame with consecutive 1-based row numbers, and its row count.

    Each partition numbers its rows locally, offset by the row count of the preceding partitions.
    If the result is written without repartitioning, file names follow ``order_by``.
    """
    num_partitions = min(get_shuffle_partitions(df.sparkSession), _MAX_ORDERED_FILES)
    sorted_df = checkpoint(
        df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
    )

    partition_sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    *offsets, total = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=0
    )
    partition_offset = get(lit(np.array(offsets, dtype=np.int64)), spark_partition_id())
    local_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(output_col, partition_offset + local_index + 1), total
