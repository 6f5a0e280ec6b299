"""Size estimates for a DataFrame's sources, based on metadata rather than a data scan."""

import math
from collections.abc import Callable, Hashable
from contextlib import closing
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Tables above this size are assumed to have many rows and are not counted.
_MAX_COUNTED_BYTES = 64 * 2**20
# Above this many files, Parquet footers are read by a Spark job instead of serially on the driver.
_MAX_FOOTERS = 32
# Streaming queries add new keys in every micro-batch, so the cache is reset above this size.
_MAX_CACHE_ENTRIES = 1024

_session_cache: WeakKeyDictionary[SparkSession, dict] = WeakKeyDictionary()


def get_or_compute[T](
    spark: SparkSession, cache_key: Hashable, compute: Callable[[], T]
) -> T:
    """Return the session's cached value for ``cache_key``, calling ``compute`` on a cache miss."""
    cache = _session_cache.setdefault(spark, {})
    if cache_key not in cache:
        cache[cache_key] = compute()
    if len(cache) > _MAX_CACHE_ENTRIES:
        _session_cache[spark] = {}
    return cache[cache_key]


def plan_cache_key(df: DataFrame) -> Hashable:
    """Return a cache key shared by DataFrames with equivalent plans and the same source size."""
    return df.semanticHash(), source_bytes(df)


def source_bytes(df: DataFrame) -> int:
    """Return the total stored size of the source tables of ``df``, in bytes."""
    return sum(int(source.stats().sizeInBytes()) for source in _get_plan_leaves(df))


def source_rows(df: DataFrame) -> float:
    """Return the total row count of the source tables of ``df``, or infinity if unknown.

    Byte size is not a reliable proxy: millions of duplicate rows compress to almost nothing.
    """
    return sum(
        _count_source_rows(df.sparkSession, source) for source in _get_plan_leaves(df)
    )


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _count_source_rows(spark: SparkSession, source) -> float:
    stats = source.stats()
    if source.nodeName() == "LogicalRelation":
        cache_key = ("rows", source.semanticHash(), int(stats.sizeInBytes()))
        return get_or_compute(
            spark,
            cache_key,
            partial(_count_rows_from_footers, spark, source.relation()),
        )
    row_count = stats.rowCount()
    return int(row_count.get()) if row_count.isDefined() else math.inf


def _count_rows_from_footers(spark: SparkSession, relation) -> float:
    if relation.toString() != "parquet" or relation.sizeInBytes() > _MAX_COUNTED_BYTES:
        return math.inf
    if len(paths := relation.inputFiles()) > _MAX_FOOTERS:
        return spark._jsparkSession.baseRelationToDataFrame(relation).count()
    java_class = partial(getattr, spark._jvm)
    to_uri = java_class("java.net.URI")
    to_path = java_class("org.apache.hadoop.fs.Path")
    open_file = java_class("org.apache.parquet.hadoop.ParquetFileReader").open
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        with closing(open_file(hadoop_conf, to_path(to_uri(path)))) as reader:
            total += reader.getRecordCount()
    return total
