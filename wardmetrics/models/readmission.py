"""Predict a patient's risk of readmission after surgery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from wardmetrics.models.features import categorical_case_features, numeric_case_features
from wardmetrics.models.training import ModelSpec, train_and_score
from wardmetrics.plans.comorbidity.stays import with_comorbidity_mask
from wardmetrics.plans.readmission.selection import STUDY_YEARS, select_study_files
from wardmetrics.plans.readmission.study import ReadmissionStudy
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder

LAST_TRAINING_YEAR = 2020

# Prior scale of the coefficients. Readmission is hard to predict, so no single feature is expected
# to shift the log odds by much more than this.
EFFECT_SIZE = 0.2


def build_index_examples(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Return surgical index stays with the ``readmitted`` label and features known at discharge."""
    stays = ReadmissionStudy(data, years, keep=["age", "sex", "los_days"]).index_stays()
    return with_comorbidity_mask(stays, select_study_files(data, years))


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
    learn_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a readmission risk model on surgical index stays and score later study years."""
    spec = ModelSpec(
        label=col("readmitted"),
        binary=True,
        categories=categorical_case_features("facility_id"),
        numbers=numeric_case_features(length=log1p("los_days")),
        effect_size=EFFECT_SIZE,
    )
    scores = train_and_score(
        spec,
        build_index_examples(HospitalData(spark, data_dir), years),
        training=col("study_year") <= learn_until,
        keep=["study_year", *STAY_KEY, "readmitted"],
        output=OutputFolder(spark, output_dir),
        name="readmission_risk",
    )
    return scores.withColumnRenamed("predicted", "risk")
