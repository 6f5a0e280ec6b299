"""Frequent itemset mining by pattern growth over projected baskets (Pei et al., 2001).

Itemsets grow by one item per pass, in sort order. A basket containing a frequent itemset is
projected to that prefix (``stem``) and a suffix of the remaining items (``rest``), pruned of those
that cannot extend the prefix. Identical rows are aggregated, and itemsets, counts and baskets all
stay in DataFrames.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return itemsets of two or more items that occur in at least ``min_count`` baskets.

    Each result row has the sorted ``items`` and their support ``count``. ``baskets`` must be a
    materialized table whose ``items`` column is an array of distinct strings.
    """
    projected = baskets.select(
        array().cast("array<string>").alias("stem"),
        sort_array("items").alias("rest"),
        lit(1).cast("long").alias("count"),
    )
    levels = [_find_frequent_extensions(projected, min_count)]
    while not levels[-1].isEmpty():
        projected = _project(projected, levels[-1])
        levels.append(_find_frequent_extensions(projected, min_count))
    itemsets = reduce(DataFrame.union, levels[1:] or levels)
    return itemsets.select(array_append("stem", col("item")).alias("items"), "count")


def _find_frequent_extensions(projected: DataFrame, min_count: int) -> DataFrame:
    """Return each ``stem`` and extension ``item`` that occur in at least ``min_count`` baskets."""
    candidates = projected.select("stem", explode("rest").alias("item"), "count")
    counts = candidates.groupBy("stem", "item").agg(F.sum("count").alias("count"))
    return materialize(counts.where(col("count") >= min_count))


def _project(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend ``stem`` with each frequent item in ``rest``, keeping later items as the suffix."""
    frequent_items = extensions.groupBy("stem").agg(
        collect_list("item").alias("allowed")
    )
    df = lookup_join(
        projected, frequent_items.where(size("allowed") > 1), ["stem"], "inner"
    )
    df = df.withColumn("rest", array_intersect("allowed", "rest"))
    df = df.select("stem", "count", sort_array("rest").alias("rest"))
    suffix = F.slice("rest", col("place") + 2, size("rest"))
    return materialize(
        df.select("*", posexplode("rest").alias("place", "item"))
        .where(col("place") + 1 < size("rest"))
        .groupBy(array_append("stem", col("item")).alias("stem"), suffix.alias("rest"))
        .agg(F.sum("count").alias("count"))
    )
