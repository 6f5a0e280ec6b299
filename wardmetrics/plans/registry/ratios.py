"""Standardised admission ratios that distinguish outlier areas from small-sample noise.

A directly standardised rate depends on an area's own rate in every stratum, so one admission in a
sparse stratum can double it. Indirect standardisation needs only the area's total, which is
compared with the count expected at national rates.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, struct, try_divide, when

from wardmetrics.functions.logic import first_matching_label
from wardmetrics.operators.skew import lookup_join
from wardmetrics.plans.registry.person_time import AREA_KEY, STRATUM_KEY
from wardmetrics.storage.scratch import materialize

CONFIDENCE_LEVEL = 0.95


def admission_ratios(
    strata: DataFrame, confidence: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Compute observed-to-expected admission ratios per year and department from stored strata.

    ``ratio`` and its confidence limits ``low`` and ``high`` are null when ``expected`` is zero.
    ``level`` is ``high`` or ``low`` if the confidence interval excludes 1, and otherwise ``usual``.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1")
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    observed = col("admissions")
    expected = col("expected")
    variance = col("variance")
    areas = materialize(_compute_expected_admissions(strata))
    return (
        lookup_join(
            areas, _estimate_between_area_variance(areas), ["study_year"], "inner"
        )
        .select(
            *areas.columns,
            try_divide(observed, expected).alias("ratio"),
            try_divide(_poisson_confidence_limit(observed, -z_score), expected).alias(
                "low"
            ),
            try_divide(
                _poisson_confidence_limit(observed + 1, z_score), expected
            ).alias("high"),
            ((1 + variance * observed) / (1 + variance * expected)).alias(
                "shrunk_ratio"
            ),
        )
        .withColumn(
            "level",
            first_matching_label("usual", high=col("low") > 1, low=col("high") < 1),
        )
    )


def _compute_expected_admissions(strata: DataFrame) -> DataFrame:
    """Compute each area's ``admissions`` and the count ``expected`` at same-year national rates."""
    strata = strata.withColumn("stratum", struct("study_year", *STRATUM_KEY))
    national_rates = strata.groupBy("stratum").agg(
        (F.sum("admissions") / F.sum("days")).alias("rate")
    )
    expected = F.sum(col("days") * col("rate")).alias("expected")
    by_area = lookup_join(strata, national_rates, ["stratum"], "inner").groupBy(
        *AREA_KEY
    )
    return by_area.agg(F.sum("admissions").alias("admissions"), expected)


def _estimate_between_area_variance(areas: DataFrame) -> DataFrame:
    """Estimate the yearly variance of ratios around 1, net of sampling noise (Marshall, 1991)."""
    chi_square_term = try_divide((col("admissions") - col("expected")) ** 2, "expected")
    excess_variance = try_divide(
        F.sum(chi_square_term) - F.count(chi_square_term), F.sum("expected")
    )
    return areas.groupBy("study_year").agg(
        greatest(excess_variance, lit(0.0)).alias("variance")
    )


def _poisson_confidence_limit(count: Column, z_score: float) -> Column:
    """Return Byar's approximation of a Poisson confidence limit (Breslow and Day, 1987)."""
    cube_root = 1 - 1 / (9 * count) + z_score / (3 * sqrt(count))
    return when(count > 0, count * greatest(cube_root, lit(0.0)) ** 3).otherwise(0.0)
