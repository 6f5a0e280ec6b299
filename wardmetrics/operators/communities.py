"""Community detection in a weighted, undirected graph by local search on modularity (Newman, 2004).

Starting from an initial assignment, three operations are applied until convergence: moving a node,
merging two communities, and splitting a disconnected community. Each iteration applies a batch that
is guaranteed to increase modularity, so the result is at least as good as the initial assignment.

Gains are scaled by ``2 * W**2``, where W is the total weight, to keep them integers.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from wardmetrics.operators.components import connected_components
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize, materialize_and_clean_up, release

# A gain below this fraction of the mover's maximum possible gain is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12
# Maximum moves out of or into one community per iteration. The rest are deferred to the next one.
_MOVES_PER_COMMUNITY = 1000


def find_communities(edges: DataFrame, initial_members: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by its smallest node ID.

    ``edges`` has ``node``, ``other`` and ``weight``, lists each edge in both directions and has no
    self-loops. ``initial_members`` has the initial ``community`` of every ``node``.
    """
    edges = materialize(edges.select("node", "other", col("weight").cast("double")))
    (total,) = edges.agg(F.sum("weight")).first()
    members = materialize(initial_members.select("node", "community"))
    while True:
        members = _optimise_communities(edges, members, total or 0.0)
        split_members = _split_disconnected_communities(edges, members)
        if _count_communities(split_members) == _count_communities(members):
            return split_members
        members = split_members


def _optimise_communities(
    edges: DataFrame, members: DataFrame, total: float
) -> DataFrame:
    """Move nodes and merge communities until neither increases modularity."""
    while True:
        candidates = materialize_and_clean_up(
            edges.sparkSession, partial(_find_improving_moves, edges, members, total)
        )
        if candidates.isEmpty():
            return members
        selected = materialize(_select_compatible_moves(candidates))
        moves = selected.select(
            col("mover").alias("node"), col("target").alias("moved_to")
        )
        merges = selected.where(col("mover").isNull()).select("community", "target")
        joined = lookup_join(members, moves.dropna(), ["node"], "left")
        joined = lookup_join(joined, merges, ["community"], "left")
        new_community = coalesce("moved_to", "target", "community").alias("community")
        prev_members = members
        members = materialize(joined.select("node", new_community))
        release(prev_members, candidates, selected)


def _split_disconnected_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    internal_edges = _with_communities(edges, members).where(
        col("community") == col("target")
    )
    components = connected_components(internal_edges, "node", "other")
    new_community = coalesce("component", "node").alias("community")
    return materialize(
        members.join(components, "node", "left").select("node", new_community)
    )


def _count_communities(members: DataFrame) -> int:
    return members.select("community").distinct().count()


def _with_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    with_source = lookup_join(edges, members, ["node"], "inner")
    return lookup_join(with_source, members.toDF("other", "target"), ["other"], "inner")


def _find_improving_moves(
    edges: DataFrame, members: DataFrame, total: float
) -> DataFrame:
    """Return the ``target`` with the best positive gain for each ``mover`` of a ``community``.

    A null ``mover`` means that the whole community merges into the target.
    """

    def compute_gain(
        weight: Column, strength: Column, other_strength: Column
    ) -> Column:
        return total * weight - strength * other_strength

    links = _with_communities(edges, members).groupBy("node", "community", "target")
    links = materialize(links.agg(F.sum("weight").alias("link")))
    is_internal = col("community") == col("target")
    node_stats = links.groupBy("node").agg(
        F.sum("link").alias("strength"),
        F.sum(when(is_internal, col("link")).otherwise(0)).alias("home_link"),
    )
    sizes = links.groupBy("community").agg(F.sum("link").alias("size"))
    external = lookup_join(links.where(~is_internal), sizes, ["community"], "inner")
    external = lookup_join(
        external, sizes.toDF("target", "target_size"), ["target"], "inner"
    )

    strength = col("strength")
    size = col("size")
    target_size = col("target_size")
    gain = compute_gain(col("link"), strength, target_size)
    loss = compute_gain(col("home_link"), strength, size - strength)
    moves = lookup_join(external, node_stats, ["node"], "inner").select(
        "community",
        "target",
        col("node").alias("mover"),
        strength,
        (gain - loss).alias("gain"),
    )
    merges = external.groupBy("community", "target").agg(
        F.max(size).alias("strength"),
        compute_gain(F.sum("link"), F.max(size), F.max(target_size)).alias("gain"),
    )
    candidates = moves.unionByName(merges, allowMissingColumns=True)
    candidates = candidates.where(col("gain") > _ROUNDING_TOLERANCE * total * strength)
    return get_top_rows(candidates, ["community", "mover"], [desc("gain"), "target"])


def _select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Select moves that still increase modularity when applied together, including the best one.

    Each community is limited to the role it has in its best move: receiving nodes, losing nodes, or
    merging into another. Moves can then interfere only through their cumulative strength at a
    shared source or target.
    """
    order = [desc("gain"), "community", "target", "mover"]
    source_role = when(col("mover").isNull(), "merges").otherwise("gives")
    endpoints = moves.withColumn("end", explode(array("community", "target")))
    role = (
        when(col("end") == col("target"), "takes").otherwise(source_role).alias("role")
    )
    roles = get_top_rows(endpoints, ["end"], order).select("end", role)
    moves = moves.withColumns({"own_role": source_role, "role": lit("takes")})
    for join_key in (["community", "own_role"], ["target", "role"]):
        moves = lookup_join(moves, roles.toDF(*join_key), join_key, "left_semi")

    for side in ("community", "target"):
        window = (
            Window.partitionBy(side)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        moves = get_top_rows(moves, [side], order, _MOVES_PER_COMMUNITY)
        moves = moves.withColumn(
            f"{side}_load", zeroifnull(F.sum("strength").over(window))
        )
    return moves.where("gain > strength * (community_load + target_load)")
