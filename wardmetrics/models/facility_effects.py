"""Estimate risk-standardised readmission rates with a hierarchical logistic model.

A stay's log odds of readmission are the patient-level log odds plus a facility random effect drawn
from a shared normal distribution. The two levels are fitted sequentially.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    raise_error,
    sequence,
    sqrt,
    struct,
    var_pop,
    when,
)

from wardmetrics.functions.logic import first_matching_label
from wardmetrics.models.features import categorical_case_features, numeric_case_features
from wardmetrics.models.readmission import EFFECT_SIZE, build_index_examples
from wardmetrics.models.training import Z_95, ModelSpec
from wardmetrics.plans.readmission.selection import STUDY_YEARS
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize

# Candidate standard deviations of the facility effects, and the scale of their half-normal prior.
_STDDEV_GRID = np.geomspace(0.001, 4, 400)
_PRIOR_SCALE = 0.5
# Number of equally likely points used to approximate the posterior of the variance.
_VARIANCE_POINTS = 16
_MAX_NEWTON_STEPS, _NEWTON_TOLERANCE = 100, 1e-9


def facility_effects(stays: DataFrame) -> DataFrame:
    """Fit an ``effect`` per ``facility_id`` from stays with a ``label`` and a ``predicted`` risk.

    The posterior shrinks the effects of small facilities towards 0. Shrinkage depends on the
    between-facility variance, which is itself uncertain, so effects and their errors are averaged
    over its posterior.
    """
    facilities = materialize(_build_risk_histograms(stays))
    (national_rate,) = facilities.agg(F.sum("observed") / F.sum("index_stays")).first()

    def standardise_rate(effect: Column) -> Column:
        return lit(national_rate) * _expected_readmissions(effect) / col("expected")

    variance, mode = col("variance"), col("mode")
    posterior_variance = avg(
        variance / (variance * _fisher_information(mode) + 1)
    ) + var_pop(mode)
    posteriors = (
        facilities.withColumn(
            "variance", explode(lit(_posterior_variance_quantiles(facilities)))
        )
        .withColumn("mode", _posterior_mode(variance))
        .groupBy("facility_id")
        .agg(
            avg(mode).alias("effect"), sqrt(posterior_variance).alias("standard_error")
        )
    )
    effect = col("effect")
    standard_error = col("standard_error")
    lower_bound = effect - Z_95 * standard_error
    upper_bound = effect + Z_95 * standard_error
    return facilities.join(posteriors, "facility_id").select(
        "facility_id",
        "index_stays",
        "observed",
        "expected",
        "effect",
        "standard_error",
        standardise_rate(effect).alias("standardised_rate"),
        standardise_rate(lower_bound).alias("rate_low"),
        standardise_rate(upper_bound).alias("rate_high"),
        first_matching_label(
            "as_expected", higher=lower_bound > 0, lower=upper_bound < 0
        ).alias("verdict"),
    )


def _posterior_mode(variance: Column) -> Column:
    """Find the posterior mode with Newton's method, failing the job if it does not converge.

    The maximum step size decays with each iteration to prevent oscillation around the mode.
    """

    def has_converged(state: Column) -> Column:
        return F.abs(state["step"]) < _NEWTON_TOLERANCE

    def apply_newton_step(state: Column, iteration: Column) -> Column:
        effect = state["effect"]
        max_step = 2 * F.pow(lit(0.9), iteration)
        scaled_gradient = (
            variance * (col("observed") - _expected_readmissions(effect)) - effect
        )
        step = greatest(
            least(
                scaled_gradient / (variance * _fisher_information(effect) + 1), max_step
            ),
            -max_step,
        )
        next_state = struct((effect + step).alias("effect"), step.alias("step"))
        return when(has_converged(state), state).otherwise(next_state)

    def get_effect_or_raise(state: Column) -> Column:
        error_message = concat(lit("No convergence for facility "), "facility_id")
        return when(has_converged(state), state["effect"]).otherwise(
            raise_error(error_message)
        )

    initial_state = struct(lit(0.0).alias("effect"), lit(1.0).alias("step"))
    return aggregate(
        sequence(lit(1), lit(_MAX_NEWTON_STEPS)),
        initial_state,
        apply_newton_step,
        get_effect_or_raise,
    )


def _build_risk_histograms(stays: DataFrame) -> DataFrame:
    """Aggregate to one row per facility, binning stays by log odds to keep ``risks`` bounded."""
    log_odds = log(col("predicted") / (1 - col("predicted")))
    return (
        stays.groupBy("facility_id", F.round(log_odds, 2))
        .agg(
            count("*").alias("stays"),
            F.sum("label").alias("events"),
            avg(log_odds).alias("log_odds"),
        )
        .groupBy("facility_id")
        .agg(
            F.sum("stays").alias("index_stays"),
            F.sum("events").cast("long").alias("observed"),
            collect_list(struct("log_odds", "stays")).alias("risks"),
        )
        .withColumns(
            {
                "expected": _expected_readmissions(lit(0.0)),
                "weight": _fisher_information(lit(0.0)),
            }
        )
    )


def _posterior_variance_quantiles(facilities: DataFrame) -> np.ndarray:
    """Return evenly spaced posterior quantiles of the between-facility variance.

    A facility's excess readmissions are approximated as normal, with variance equal to the sampling
    variance plus the variance contributed by the facility effect.
    """
    weight = col("weight")
    excess = col("observed") - col("expected")
    variance = weight + (col("spread") * weight) ** 2
    by_stddev = facilities.withColumn("spread", explode(lit(_STDDEV_GRID))).groupBy(
        "spread"
    )
    deviances = dict(
        by_stddev.agg(F.sum(log(variance) + excess**2 / variance)).collect()
    )
    penalised_deviances = (
        np.array([deviances.get(s, 0.0) for s in _STDDEV_GRID])
        + (_STDDEV_GRID / _PRIOR_SCALE) ** 2
    )
    cumulative_mass = np.cumsum(
        np.exp((penalised_deviances.min() - penalised_deviances) / 2)
        * np.gradient(_STDDEV_GRID)
    )
    quantile_levels = (np.arange(_VARIANCE_POINTS) + 0.5) / _VARIANCE_POINTS
    return (
        _STDDEV_GRID[
            np.searchsorted(cumulative_mass / cumulative_mass[-1], quantile_levels)
        ]
        ** 2
    )


def _expected_readmissions(effect: Column) -> Column:
    """Return a facility's expected number of readmissions for the given ``effect``."""
    return _sum_over_stays(effect, lambda probability: probability)


def _fisher_information(effect: Column) -> Column:
    return _sum_over_stays(effect, lambda probability: probability * (1 - probability))


def _sum_over_stays(effect: Column, term_fn: Callable[[Column], Column]) -> Column:
    def add_bin(acc: Column, risk_bin: Column) -> Column:
        return acc + risk_bin["stays"] * term_fn(
            1 / (1 + exp(-risk_bin["log_odds"] - effect))
        )

    return aggregate("risks", lit(0.0), add_bin)


def readmission_facility_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
) -> DataFrame:
    """Estimate each facility's risk-standardised readmission rate, with a 95% interval.

    ``expected`` is the number of readmissions its patients would have at an average facility.
    ``standardised_rate`` is the national rate times the ratio of readmissions predicted with the
    facility's effect to ``expected``. ``verdict`` flags facilities whose interval excludes the
    national rate.
    """
    model_spec = ModelSpec(
        col("readmitted"),
        True,
        categorical_case_features(),
        numeric_case_features(),
        EFFECT_SIZE,
    )
    stays = build_index_examples(HospitalData(spark, data_dir), years)
    examples = materialize(stays.select("facility_id", *model_spec.inputs()))
    output = OutputFolder(spark, output_dir)
    fitted_model = model_spec.fit(examples, output.path("case_mix_model"))
    return output.replace(
        "facility_effects", facility_effects(model_spec.predict(fitted_model, examples))
    )
