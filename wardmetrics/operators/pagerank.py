"""Weighted PageRank using iterative joins.

A dangling node (one without outgoing edges) distributes its score uniformly, just like
teleportation. This only scales all scores by the same factor, so one constant can represent both
for several iterations, which then need no global sum and run as a single query plan.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from wardmetrics.operators.skew import HotKeys, salted_join
from wardmetrics.storage.scratch import materialize, materialize_with_count, release

# Materialize scores after enough iterations to shrink the error by at least this factor.
_SHRINK_PER_CHECKPOINT = 0.4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and a positive ``weight``, and is read three
    times. Scores sum to 1, with a total error of at most about ``tolerance``.
    """
    hot = HotKeys.find(edges, "source")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    damped_share = (damping * col("weight") / col("total")).alias("share")
    transitions = salted_join(edges, out_weights, ["source"], hot=hot).select(
        "source", "target", damped_share
    )
    transitions = materialize(transitions)
    endpoints = transitions.select(
        posexplode(array("target", "source")).alias("exits", "node")
    )
    nodes = endpoints.groupBy("node").agg(F.max("exits").alias("exits"))
    initial = {"score": lit(1.0), "before": lit(math.inf)}
    scores, num_nodes = materialize_with_count(nodes.withColumns(initial))
    if not num_nodes:
        return scores.select("node", "score")

    score = col("score")
    agg_exprs = [
        F.sum(score),
        F.sum(score * col("exits")),
        F.sum(F.abs(score - col("before"))),
    ]
    prev_delta = None
    while True:
        total, non_dangling_total, delta = scores.agg(*agg_exprs).first()
        if delta <= tolerance:
            return scores.select("node", (score / total).alias("score"))
        teleport = lit((1 - damping * non_dangling_total / total) / num_nodes).alias(
            "score"
        )
        initial = score / total
        if prev_delta:
            # Deltas decay geometrically, so extrapolate the rest of the series on alternate passes.
            ratio = min(delta / prev_delta, _SHRINK_PER_CHECKPOINT)
            initial += (initial - col("before")) * ratio / (1 - ratio)
        prev_delta = None if prev_delta else delta
        teleport_scores = scores.select(
            "node", "exits", initial.alias("before"), teleport
        )
        prev_scores = scores
        scores = scores.withColumn("score", initial)
        for _ in range(math.ceil(math.log(_SHRINK_PER_CHECKPOINT, damping))):
            scores = _step(scores, teleport_scores, transitions, hot)
        scores = materialize(scores)
        release(prev_scores)


def _step(
    scores: DataFrame, teleport_scores: DataFrame, transitions: DataFrame, hot: HotKeys
) -> DataFrame:
    """Run one iteration, adding each node's incoming contributions to its teleport score."""
    source_scores = scores.select(col("node").alias("source"), "score")
    scored_edges = salted_join(transitions, source_scores, ["source"], hot=hot)
    contributions = scored_edges.selectExpr("target AS node", "share * score AS score")
    return (
        teleport_scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("exits", "before", "score")))
    )
