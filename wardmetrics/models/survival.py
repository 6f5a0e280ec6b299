"""Validate the person-level Charlson score as a predictor of mortality."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, lit, zeroifnull

from wardmetrics.functions.logic import holds
from wardmetrics.functions.stays import FEMALE
from wardmetrics.models.hazards import concordance, fit_cox_model, build_survival_cells
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.operators.tasks import map_concurrently
from wardmetrics.plans.comorbidity.evidence import STUDY_YEAR
from wardmetrics.plans.comorbidity.persons import scored_population
from wardmetrics.sources.schemas import COUNT, RATIO, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize, scratch_scope

FOLLOW_UP_END = date(2024, 12, 31)

MODELS = {"base": ("age", "sex"), "scored": ("age", "sex", "score")}
VALIDATION_SCHEMA = schema(
    model=TEXT,
    term=TEXT,
    hazard_ratio=RATIO,
    persons=COUNT,
    deaths=COUNT,
    concordance=RATIO,
)


def build_follow_up_cells(data: HospitalData, year: int, until: date) -> DataFrame:
    """Build survival cells for the scored population, followed from ``year`` through ``until``.

    ``age`` is in decades, and ``sex`` is 1 for female and 0 otherwise.
    """
    start_date = date(year, 1, 1)
    persons = scored_population(data, year).withColumns(
        {
            "age": (year - col("birth_year").cast("long")) / 10,
            "sex": col("sex").eqNullSafe(FEMALE).cast("int"),
        }
    )
    exit_day = least(
        datediff("death_date", lit(start_date)), lit((until - start_date).days + 1)
    )
    return build_survival_cells(
        persons, exit_day, holds(col("death_date") <= until), MODELS["scored"]
    )


def comorbidity_survival_validation(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    until: date = FOLLOW_UP_END,
) -> DataFrame:
    """Measure how much the Charlson score adds to age and sex in predicting survival.

    Fits two proportional hazards models: ``base`` without the score and ``scored`` with it.
    ``hazard_ratio`` is reported per ten years of age, for female sex, and per point of the score.
    ``concordance`` is the C-index: the probability that, of two persons, the model assigns the
    higher hazard to the one who dies first.
    """
    with scratch_scope():
        cells = materialize(
            build_follow_up_cells(HospitalData(spark, data_dir), year, until)
        )
        totals = cells.agg(
            *[zeroifnull(F.sum(name)) for name in ("persons", "deaths")]
        ).first()

        def fit_and_evaluate(model_name: str) -> list[tuple]:
            coefficients = fit_cox_model(cells, MODELS[model_name])
            c_index = concordance(cells, coefficients)
            return [
                (model_name, term, math.exp(beta), *totals, c_index)
                for term, beta in coefficients.items()
            ]

        results = map_concurrently(spark, fit_and_evaluate, MODELS)
    return from_rows(
        spark, [row for rows in results for row in rows], VALIDATION_SCHEMA
    )
