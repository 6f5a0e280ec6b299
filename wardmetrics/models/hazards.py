"""Cox proportional hazards regression (Cox, 1972) and concordance index for cohorts of any size.

Both take aggregated survival *cells*: the number of ``persons`` whose follow-up ends on a ``day``
with given covariate values, and the ``deaths`` among them. A censored person counts as surviving
every earlier day. Spark aggregates the cells to one row per day, and only those rows are collected.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    exp,
    explode,
    getbit,
    lit,
    raise_error,
    sequence,
    when,
)

# Exclusive upper bound on the zero-based day (179 years). Limits the rows collected to the driver.
MAX_DAYS = 2**16

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so stop once a step changes all risk scores by less.
_STEP_TOLERANCE = 1e-5
# Round each term's effect so that Spark's summation order cannot break ties between risk scores.
_DECIMALS = 12


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def build_survival_cells(
    persons: DataFrame, day: Column, died: Column, terms: Sequence[str]
) -> DataFrame:
    """Aggregate person-level rows into cells. Materialize them, as each iteration reads them."""
    valid_day = when(day.between(0, MAX_DAYS - 1), day).otherwise(
        raise_error("Day out of range")
    )
    return persons.groupBy(valid_day.cast("int").alias("day"), *terms).agg(
        count("*").alias("persons"), count_if(died).alias("deaths")
    )


def fit_cox_model(
    cells: DataFrame, terms: Sequence[str], penalty: float = 1.0
) -> dict[str, float]:
    """Return the coefficients that maximise the ridge-penalised log partial likelihood.

    Ties use Breslow's method. The ridge term is ``penalty / 2`` times the sum of squared
    coefficients. ``penalty`` must be positive, which guarantees a unique finite solution. With no
    deaths, all coefficients are zero.
    """
    covariates = [col(term).cast("double") for term in terms]
    weight = col("persons")
    stat_exprs = [
        array(F.sum(x * weight) / F.sum(weight), F.max(x) - F.min(x))
        for x in covariates
    ]
    means, ranges = np.nan_to_num(np.array(cells.agg(*stat_exprs).first(), float)).T
    centred = [
        covariate - mean
        for covariate, mean in zip(covariates, means.tolist(), strict=True)
    ]

    def evaluate_objective(beta: np.ndarray) -> _Likelihood:
        log_likelihood, gradient, information = _partial_likelihood(
            cells, centred, beta
        )
        ridge = penalty * np.eye(len(beta))
        return _Likelihood(
            log_likelihood - beta @ ridge @ beta / 2,
            gradient - ridge @ beta,
            information + ridge,
        )

    coefficients = np.zeros(len(terms))
    current = evaluate_objective(coefficients)
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(current.information, current.gradient)
        if np.abs(step) @ ranges < _STEP_TOLERANCE:
            effects = np.round((coefficients + step) * ranges, _DECIMALS)
            return dict(
                zip(
                    terms, (effects / np.where(ranges, ranges, 1)).tolist(), strict=True
                )
            )
        min_objective = current.value - 1e-10 * (1 + abs(current.value))
        while (
            current := evaluate_objective(coefficients + step)
        ).value < min_objective:
            step /= 2
        coefficients += step
    raise ArithmeticError(
        f"The hazards model did not converge in {_MAX_ITERATIONS} steps"
    )


def concordance(cells: DataFrame, coefficients: Mapping[str, float]) -> float | None:
    """Return the concordance index (C-index), or None if there are no comparable pairs.

    A pair is comparable if one person dies and the other survives past that day. Tied risk scores
    count as half. Pairs are counted without a self-join: the highest bit in which two days differ
    assigns each pair to exactly one block of days, with the death in its earlier half. Within a
    block, a running sum ordered by risk score counts the pairs.
    """
    (max_day,) = cells.agg(F.max("day")).first()
    risk = sum(col(term) * coefficient for term, coefficient in coefficients.items())
    bit = explode(sequence(lit(0), lit((max_day or 1).bit_length() - 1)))
    in_later_half = getbit("day", col("bit"))
    block = call_function("shiftright", col("day"), col("bit") + 1).alias("block")
    block_counts = (
        cells.withColumn("bit", bit)
        .where((in_later_half == 1) | (col("deaths") > 0))
        .groupBy("bit", block, risk.alias("risk"))
        .agg(
            F.sum(col("deaths") * (1 - in_later_half))
            .cast("decimal(18, 0)")
            .alias("dying"),
            F.sum(col("persons") * in_later_half).alias("outliving"),
        )
    )
    running_window = Window.partitionBy("bit", "block").orderBy("risk")
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doubled_score = 2 * F.sum("outliving").over(running_window) - col("outliving")
    pair_counts = block_counts.select(
        (col("dying") * doubled_score).alias("half_points"),
        (col("dying") * F.sum("outliving").over(block_window)).alias("pairs"),
    )
    doubled_total, num_pairs = pair_counts.agg(
        F.sum("half_points"), F.sum("pairs")
    ).first()
    return float(doubled_total / (2 * num_pairs)) if num_pairs else None


def _partial_likelihood(
    cells: DataFrame, terms: list[Column], beta: np.ndarray
) -> _Likelihood:
    """Compute the log partial likelihood, gradient and information matrix at ``beta``.

    Hazards are scaled by their running maximum (the log-sum-exp trick) to avoid overflow.
    """
    moments = [lit(1.0), *terms]
    risk = sum(
        term * float(coefficient) for term, coefficient in zip(terms, beta, strict=True)
    )
    hazard = col("persons") * exp(risk - col("peak"))
    daily_stats = (
        cells.withColumn("peak", F.max(risk).over(Window.partitionBy("day")))
        .groupBy("day")
        .agg(
            F.max("peak"),
            array(*[F.sum(col("deaths") * moment) for moment in moments]),
            array(
                *[
                    F.sum(hazard * left * right)
                    for left, right in product(moments, repeat=2)
                ]
            ),
        )
    )
    num_terms = len(terms)
    log_likelihood = 0.0
    gradient = np.zeros(num_terms)
    information = np.zeros((num_terms, num_terms))
    at_risk = np.zeros((num_terms + 1, num_terms + 1))
    log_scale = -np.inf
    for _, max_risk, (deaths, *observed), day_moments in sorted(
        daily_stats.collect(), reverse=True
    ):
        prev_log_scale = log_scale
        log_scale = max(log_scale, max_risk)
        at_risk *= np.exp(prev_log_scale - log_scale)
        at_risk += np.reshape(day_moments, at_risk.shape) * np.exp(max_risk - log_scale)
        if deaths:
            total_hazard = at_risk[0, 0]
            mean = at_risk[0, 1:] / total_hazard
            log_likelihood += beta @ observed - deaths * (
                np.log(total_hazard) + log_scale
            )
            gradient += observed - deaths * mean
            information += deaths * (
                at_risk[1:, 1:] / total_hazard - np.outer(mean, mean)
            )
    return _Likelihood(log_likelihood, gradient, information)
