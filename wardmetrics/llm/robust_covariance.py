"""Minimum covariance determinant (MCD) estimation per group, using DataFrame operations.

A group's MCD is the mean and covariance of the fixed-size subset of its points whose covariance has
the smallest determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen,
1999): compute each point's distance from the current estimate, then refit on the nearest points.
Two initial estimates are tried, the mean and the median, and the better result is reweighted.

Each C-step is one aggregation. Tasks sum the moments of their points by group and narrow distance
bin, and the nearest bins are then combined, so a group's points are never sorted or collected.
Matrices are stored as flat arrays in row-major order.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    struct,
    to_json,
)

from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize

# An estimate has converged once a C-step lowers its log-determinant by less than this.
_TOLERANCE = 0.02
# Number of distance bins per unit of log(1 + squared distance).
_BANDS = 16
# Reweighting keeps the points within this quantile of the fitted normal distribution.
_REWEIGHTING_QUANTILE = 0.975
# Key of the group that contains every point. All other group keys are JSON objects.
_GLOBAL_GROUP = "all"


def add_robust_distances(
    df: DataFrame,
    group: Column,
    features: Sequence[Column],
    noise: Sequence[Column],
    support: float = 0.75,
    min_group_size: int = 30,
) -> DataFrame:
    """Add each row's squared Mahalanobis ``distance`` from the reweighted MCD of its ``group``.

    ``df`` must be materialized, ``group`` must be a struct and features must be non-null. ``noise``
    gives each row's positive measurement variance for each feature. A covariance is regularized
    only if it is near singular: when a feature's variance conditional on the preceding features is
    below the group's mean noise, it is raised to that floor. Groups with fewer than
    ``min_group_size`` rows fall back to the global estimate, which is computed only when needed.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must lie between a half and all of a group")
    estimator = _MCDEstimator(len(features), support)
    input_cols = [
        feature.cast("double").alias(f"x{i}") for i, feature in enumerate(features)
    ]
    input_cols += [
        variance.cast("double").alias(f"v{i}") for i, variance in enumerate(noise)
    ]
    features_df = df.select(
        struct("*").alias("row"), to_json(group).alias("own"), *input_cols
    )
    no_small_groups = (
        features_df.groupBy("own")
        .count()
        .where(col("count") < min_group_size)
        .isEmpty()
    )
    group_key = (
        col("own") if no_small_groups else explode(array("own", lit(_GLOBAL_GROUP)))
    )
    points = features_df.withColumn("group", group_key)
    estimates = estimator.fit(points.drop("row", "own"), min_group_size)

    fitted_groups = estimates.select(col("group").alias("own"), "group")
    features_df = lookup_join(features_df, fitted_groups, ["own"], "left").fillna(
        _GLOBAL_GROUP, "group"
    )
    joined_df = lookup_join(features_df, estimates, ["group"], "inner")
    return joined_df.selectExpr("row.*", f"{estimator.distance} AS distance")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class _MCDEstimator:
    """Fits an MCD per ``group`` to features ``x0, x1, ...`` with noise variances ``v0, v1, ...``.

    An estimate has a ``centre``, the inverse covariance ``precision``, ``log_determinant``, and the
    group's mean ``noise``.
    """

    def __init__(self, size: int, support: float):
        self._support, self._size = support, size
        self._axes = range(self._size)
        pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self._axes}
        self._moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in pairs}
        self.distance = " + ".join(
            f"{1 + (i != j)} * precision[{i * self._size + j}]"
            f" * (x{i} - centre[{i}]) * (x{j} - centre[{j}])"
            for i, j in pairs
        )

    def fit(self, points: DataFrame, min_group_size: int) -> DataFrame:
        unconverged = materialize(self._starts(points, min_group_size))
        iterations = []
        while not iterations or not unconverged.isEmpty():
            iterations.append(materialize(self._concentrate(points, unconverged)))
            unconverged = iterations[-1].where(
                f"previous - log_determinant >= {_TOLERANCE}"
            )
        candidates = reduce(DataFrame.union, iterations)
        best = materialize(
            get_top_rows(candidates, ["group"], ["log_determinant", "start"])
        )
        return materialize(self._reweight(points, best))

    def _starts(self, points: DataFrame, min_group_size: int) -> DataFrame:
        """Build two initial estimates: mean and covariance, and medians with IQR-based variances."""
        quartiles = [
            percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in self._axes
        ]
        noise = array(*[avg(f"v{i}") for i in self._axes]).alias("noise")
        stats = points.groupBy("group").agg(*self._sums(), *quartiles, noise)
        stats = stats.where(
            (col("n") >= min_group_size) | (col("group") == _GLOBAL_GROUP)
        )
        medians = _array_sql(f"q{i}[1]" for i in self._axes)
        iqr_cov = self._matrix(
            lambda i, j: f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else 0
        )
        initial_estimates = stats.selectExpr(
            "group",
            "noise",
            f"stack(2, 'mean', {self._means()}, {self._covariance(1.0)},"
            f" 'median', {medians}, {iqr_cov}) AS (start, centre, covariance)",
        )
        return self._inverted(initial_estimates).withColumn(
            "log_determinant", lit(math.inf)
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest points, giving the last bin a fractional weight."""
        keys = ["group", "start"]
        estimates = estimates.drop("previous").withColumnRenamed(
            "log_determinant", "previous"
        )
        bin_col = expr(f"floor({_BANDS} * log1p(greatest({self.distance}, 0)))").alias(
            "band"
        )
        bins = lookup_join(points, estimates, ["group"], "inner").groupBy(
            *keys, bin_col
        )
        partition_clause = f"PARTITION BY {', '.join(keys)}"
        support_size = f"ceil({self._support} * sum(n) OVER ({partition_clause}))"
        preceding_count = f"sum(n) OVER ({partition_clause} ORDER BY band) - n"
        bin_weight = expr(
            f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n))"
        )
        sums = [expr(f"sum(part * {name}) AS {name}") for name in self._moments]
        moments = (
            bins.agg(*self._sums())
            .withColumn("part", bin_weight)
            .groupBy(*keys)
            .agg(*sums)
        )
        moments = lookup_join(
            moments, estimates.select(*keys, "previous", "noise"), keys, "inner"
        )
        return self._estimates(moments, [*keys, "previous"], self._support)

    def _reweight(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        joined_df = lookup_join(points, estimates, ["group"], "inner")
        moments = (
            joined_df.where(f"{self.distance} <= {cutoff}")
            .groupBy("group")
            .agg(*self._sums())
        )
        moments = lookup_join(
            moments, estimates.select("group", "noise"), ["group"], "inner"
        )
        return self._estimates(moments, ["group"], _REWEIGHTING_QUANTILE)

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _estimates(
        self, moments: DataFrame, keys: list[str], fraction: float
    ) -> DataFrame:
        """Estimate from the moments of the central ``fraction``, correcting for truncation bias."""
        cutoff = chi_square_quantile(fraction, self._size)
        covariance = self._covariance(fraction / chi_square_cdf(cutoff, self._size + 2))
        estimate_exprs = f"{self._means()} AS centre", f"{covariance} AS covariance"
        return self._inverted(moments.selectExpr(*keys, "noise", *estimate_exprs))

    def _means(self) -> str:
        return _array_sql(f"s{i} / n" for i in self._axes)

    def _covariance(self, factor: float) -> str:
        return self._matrix(
            lambda i, j: f"{factor}D * (s{i}_{j} - s{i} * s{j} / n) / n"
        )

    def _matrix(self, upper_entry: Callable[[int, int], object]) -> str:
        """Build the SQL expression for a symmetric matrix from its upper triangle."""
        return _array_sql(
            str(upper_entry(*sorted(index))) for index in product(self._axes, repeat=2)
        )

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Invert ``covariance`` by Gauss-Jordan elimination; the pivot product is the determinant.

        Each pivot is a feature's variance given the earlier ones, so the noise floor applies to it.
        """
        size = self._size
        pivot = f"greatest(state.matrix[k * {size + 1}], noise[k])"
        row, column = f"int(at / {size})", f"at % {size}"
        cross_term = (
            f"state.matrix[{row} * {size} + k] * state.matrix[k * {size} + {column}]"
        )
        sweep_sql = f"""aggregate(
            sequence(0, {size - 1}),
            named_struct('matrix', CAST(covariance AS array<double>), 'log', log(1D)),
            (state, k) -> named_struct(
                'matrix', transform(state.matrix, (entry, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN entry / {pivot}
                    WHEN {column} = k THEN -entry / {pivot}
                    ELSE entry - {cross_term} / {pivot} END),
                'log', state.log + log({pivot})))"""
        output_cols = {
            "precision": col("swept.matrix"),
            "log_determinant": col("swept.log"),
        }
        estimates = estimates.withColumn("swept", expr(sweep_sql))
        return estimates.withColumns(output_cols).drop("swept", "covariance")


def _array_sql(entries: Iterable[str]) -> str:
    return f"array({', '.join(entries)})"
