"""K-means from an initial cluster assignment, which MLlib's estimator does not support."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    desc,
    lit,
    posexplode,
    sqrt,
    struct,
    zip_with,
)

# Distances up to this tolerance are treated as floating-point error.
_EPSILON = 1e-12


def refine_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and add each point's ``distance`` to its centroid.

    ``points`` must be a materialized table with a ``features`` array and an initial cluster in
    ``group``. The sum of squared distances never exceeds that of the initial assignment. There are
    fewer than ``num_clusters`` clusters only if there are fewer distinct points. Only centroids are
    collected to the driver.
    """
    centroids = _means(points)
    if not centroids:
        return points.withColumn("distance", lit(0.0))
    while True:
        assigned = _assign_nearest_centroid(points, centroids)
        means = _means(assigned)
        if len(means) < len(centroids) or not np.allclose(
            means, centroids, rtol=0, atol=_EPSILON
        ):
            centroids = means
            continue
        if len(centroids) >= num_clusters:
            return assigned
        farthest_point = assigned.orderBy(desc("distance"), "features").first()
        if farthest_point["distance"] <= _EPSILON:
            return assigned
        centroids.append(np.array(farthest_point["features"]))


def _means(points: DataFrame) -> list[np.ndarray]:
    means_df = (
        points.select("group", posexplode("features"))
        .groupBy("group", "pos")
        .avg("col")
    )
    means: dict[int, list[float]] = {}
    for cluster_id, _, mean in sorted(means_df.collect()):
        means.setdefault(cluster_id, []).append(mean)
    return [np.array(mean) for mean in means.values()]


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[np.ndarray]
) -> DataFrame:
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squared_diffs = zip_with(
            "features", lit(centroid), lambda a, b: (a - b) * (a - b)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("group"))
        )
    assigned = points.drop("group").withColumn(
        "_closest", array_min(array(*candidates))
    )
    return assigned.select("*", "_closest.*").drop("_closest")
