"""Re-estimate the Charlson weights from in-hospital mortality."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    exp,
    flatten,
    lit,
    transform,
    zip_with,
)

from wardmetrics.functions import charlson
from wardmetrics.functions.stays import died
from wardmetrics.models.features import decades_over_60
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.plans.comorbidity.stays import with_comorbidity_mask
from wardmetrics.sources.schemas import COUNT, RATIO, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize


def mortality_weights_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age-adjusted odds ratio of in-hospital death for each Charlson category.

    The logistic regression has a standard normal prior on every coefficient except the intercept,
    which shrinks the odds ratios of rare categories towards 1. ``age`` is per decade, and the
    intercept is the odds at age 60. Identical stays are aggregated into weighted rows, so the
    training set remains small at any input size. Odds ratios are null unless there are both deaths
    and survivors.
    """
    data = HospitalData(spark, data_dir)
    stays = data.without_duplicates(data.stays).dropna(subset=["age", "exit_mode"])
    label = died().cast("int").alias("label")
    cells = materialize(
        with_comorbidity_mask(stays, data).groupBy("age", "mask", label).count()
    )

    flags = charlson.category_flags(F.col("mask"))
    indicators = {"intercept": lit(1), "age": lit(1), **flags, "deaths": F.col("label")}
    totals = cells.agg(
        *[F.sum(F.col("count") * flag).alias(name) for name, flag in indicators.items()]
    )
    counts = totals.fillna(0).first().asDict()

    deaths = counts.pop("deaths")
    odds_ratios = [None] * len(counts)
    if 0 < deaths < counts["intercept"]:
        cells = cells.withColumn("terms", array(decades_over_60(), *flags.values()))
        odds_ratios = np.exp(
            _refine_coefficients(
                cells, _fit_logistic_regression(cells, counts["intercept"])
            )
        )
    rows = zip(counts, counts.values(), odds_ratios, strict=True)
    return from_rows(spark, rows, schema(term=TEXT, stay_count=COUNT, odds_ratio=RATIO))


def _fit_logistic_regression(cells: DataFrame, num_stays: int) -> np.ndarray:
    """Return the fitted intercept and coefficients.

    MLlib regularises the mean loss rather than the sum, so the penalty is divided by ``num_stays``.
    """
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / num_stays,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    model = regression.fit(
        cells.withColumn("features", array_to_vector(F.col("terms")))
    )
    return np.array([model.intercept, *model.coefficients])


def _refine_coefficients(cells: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Apply one Newton step to stabilise the last digits, which vary between MLlib runs."""
    terms = array_prepend("terms", lit(1.0))
    products = zip_with(
        terms, lit(coefficients), lambda term, coefficient: term * coefficient
    )
    probability = 1 / (1 + exp(-aggregate(products, lit(0.0), lambda acc, x: acc + x)))
    cells = cells.select(
        terms.alias("terms"),
        (F.col("count") * (probability - F.col("label"))).alias("residual"),
        (F.col("count") * probability * (1 - probability)).alias("variance"),
    )

    def scale_terms(factor: Column) -> Column:
        return transform("terms", lambda term: factor * term)

    outer_product = flatten(transform(scale_terms(F.col("variance")), scale_terms))
    sums = [
        Summarizer.sum(array_to_vector(col))
        for col in (scale_terms(F.col("residual")), outer_product)
    ]
    gradient, hessian = (vector.toArray() for vector in cells.agg(*sums).first())
    prior = np.diag([0.0] + [1.0] * (len(coefficients) - 1))
    step = np.linalg.solve(
        hessian.reshape(prior.shape) + prior, gradient + prior @ coefficients
    )
    return coefficients - step
