"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into its first
neighbour in a pseudo-random order. Every pass removes a constant fraction of the nodes, so even one
long chain takes a logarithmic number of passes.

The first passes order by node ID instead. That contracts a clique, or a star centred on its
smallest node, in a single pass, and most groups of duplicates have one of these shapes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize_compact, release

# Reuse each ordering for a few passes: the first node of a star then absorbs the centre in one pass
# and all other nodes in the next, whereas a new ordering per pass would only halve the star.
_PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` linked to another with the smallest node ID in its ``component``."""
    edges = _stored(edges.select(col(src_col).alias("a"), col(dst_col).alias("b")))
    passes = []
    while not edges.isEmpty():
        leaders = materialize_compact(
            _choose_leaders(edges, len(passes) // _PASSES_PER_ORDER)
        )
        passes.append(leaders)
        contracted = _remap_column(_remap_column(edges, "a", leaders), "b", leaders)
        prev_edges = edges
        edges = _stored(contracted, distinct=len(passes) % _PASSES_PER_ORDER == 0)
        release(prev_edges)
    if not passes:
        return edges.toDF("node", "component")

    labels = passes[-1]
    for leaders in reversed(passes[:-1]):
        prev_labels = labels
        labels = materialize_compact(_remap_column(leaders, "leader", labels))
        release(prev_labels, leaders)
    if len(passes) <= _PASSES_PER_ORDER:
        # When ordering by node ID, the final leader is already the smallest node.
        return labels.toDF("node", "component")
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["leader"], "inner").select(
        "node", "component"
    )


def _stored(edges: DataFrame, distinct: bool = False) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    canonical_edges = edges.where(col("a") != col("b")).select(*endpoints)
    return materialize_compact(
        canonical_edges.distinct() if distinct else canonical_edges
    )


def _choose_leaders(edges: DataFrame, order: int) -> DataFrame:
    """Map each node to its ``leader``: whichever of itself and its neighbours sorts first.

    An ``order`` of 0 sorts by node ID. Any other value seeds a pseudo-random ordering.
    """

    def get_sort_key(node: Column) -> Column:
        priority = xxhash64(lit(order), node) if order else lit(0)
        return struct(priority.alias("lot"), node.alias("id"))

    endpoints = [col("a"), col("b")]
    candidate = least(*map(get_sort_key, endpoints)).alias("offer")
    candidates = edges.select(explode(array(*endpoints)).alias("node"), candidate)
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using a materialized old-to-new ``mapping``, keeping unmatched values."""
    joined = lookup_join(df, mapping.toDF(column, "_new"), [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
