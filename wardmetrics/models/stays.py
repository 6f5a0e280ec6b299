"""Predictive models for length of stay and same-day surgery propensity.

Case group severity is assigned after discharge and depends on the length of stay, so only the case
group root is used, to avoid target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, when

from wardmetrics.functions.case_groups import kind_of_care
from wardmetrics.models.features import categorical_case_features, numeric_case_features
from wardmetrics.models.training import ModelSpec, train_and_score
from wardmetrics.plans.comorbidity.stays import with_comorbidity_mask
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS, find_surgical_stays
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder

LAST_TRAINING_YEAR = 2022


def stay_length_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a length-of-stay model on case mix and facility, and score later file years.

    Length of stay is highly skewed, so the label is ``ln(1 + nights)``.
    """
    data = HospitalData(spark, data_dir)
    stays = data.without_duplicates(data.stays).where(col("los_days") >= 0)
    decades = (col("file_year") - learn_until) / 10
    spec = ModelSpec(
        label=log1p("los_days"),
        binary=False,
        categories=categorical_case_features("facility_id", "entry_mode"),
        numbers=numeric_case_features(
            trend=decades, surgery_trend=when(kind_of_care() == "C", decades)
        ),
    )
    scores = train_and_score(
        spec,
        with_comorbidity_mask(stays, data),
        training=col("file_year") <= learn_until,
        keep=[*STAY_KEY, "los_days"],
        output=OutputFolder(spark, output_dir),
        name="stay_length",
    )
    nights = greatest(expm1("predicted"), lit(0.0))
    return scores.select(*STAY_KEY, "los_days", nights.alias("predicted_days"))


def same_day_propensity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURGERY_YEARS,
    learn_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a same-day propensity model on surgical stays and score later file years.

    An overnight stay with a high ``probability`` is one that could have been same-day.
    """
    data = HospitalData(spark, data_dir).of_files(years)
    spec = ModelSpec(
        label=col("same_day"),
        binary=True,
        categories=categorical_case_features("facility_id", "sector", "entry_mode"),
        numbers=numeric_case_features(trend=(col("file_year") - learn_until) / 10),
    )
    scores = train_and_score(
        spec,
        with_comorbidity_mask(find_surgical_stays(data), data),
        training=col("file_year") <= learn_until,
        keep=[*STAY_KEY, "same_day"],
        output=OutputFolder(spark, output_dir),
        name="same_day_propensity",
    )
    return scores.withColumnRenamed("predicted", "probability")
