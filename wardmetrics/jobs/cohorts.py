"""Jobs that write surgical patient cohorts for downstream studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_encode

from wardmetrics.jobs.comorbidity import CONDITION_INPUTS
from wardmetrics.jobs.surgery import STAY_INPUTS
from wardmetrics.plans.comorbidity.evidence import STUDY_YEAR
from wardmetrics.plans.surgery import controls, followup
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize, scratch_scope


def surgery_cohort_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURGERY_YEARS,
    days: int = followup.FOLLOW_UP_DAYS,
) -> DataFrame:
    """Build and score a patient cohort per surgery type, and measure follow-up hospital use.

    A patient enters the cohort for a case group ``root`` at their first validly linked operation
    with that root; ``score`` is that stay's Charlson score. Within ``days`` of discharge,
    ``later_stays`` counts their admissions and ``hospital_days`` counts their days in hospital.
    Follow-up is ``complete`` if it finishes by the end of the last year in ``years``.

    Overwrites ``surgery_followup`` and ``surgery_cohorts`` together. Each partition of the latter,
    such as ``cohort=08C48``, can be used as the ``cohort`` for ``stay_comorbidity_score``.
    """
    data = HospitalData(spark, data_dir)
    data.verify(*STAY_INPUTS, "diagnoses")
    output = OutputFolder(spark, output_dir)
    with scratch_scope(), output.changing() as txn:
        followup_df = followup.build_follow_up_cohorts(data, years, days)
        followup_df.write.parquet(txn.replace("surgery_followup"))
        members = spark.read.schema(followup_df.schema).parquet(
            txn.staged("surgery_followup")
        )
        # URL-encode the root, since malformed values may contain characters invalid in a path.
        members = members.select(
            *followup.COHORT_MEMBER_KEY, url_encode("root").alias("cohort")
        )
        cohort_writer = members.hint("rebalance", "cohort").write.partitionBy("cohort")
        cohort_writer.parquet(txn.replace("surgery_cohorts"))
    return output.read("surgery_followup", followup_df.schema)


def matched_controls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
    caliper: int = controls.CALIPER_YEARS,
    file_years: Sequence[int] = SURGERY_YEARS,
) -> DataFrame:
    """Match people admitted for surgery in a year to similar controls who were not.

    Pairs match exactly on sex, department and Charlson score, with birth years at most ``caliper``
    apart. Matching is one-to-one and maximises the number of pairs; unmatched cases have a null
    ``control_id``. Overwrites the year's partition of ``matched_cohort``, which also includes the
    control's birth year, and of ``matching_balance``.
    """
    data = HospitalData(spark, data_dir)
    data.verify(*CONDITION_INPUTS, "facilities")
    output = OutputFolder(spark, output_dir)
    with scratch_scope():
        candidates = materialize(controls.candidates(data, year, file_years))
        pairs = controls.match_controls(candidates, caliper)
        pairs = output.replace_year("matched_cohort", pairs, "study_year", year)
    output.replace_year(
        "matching_balance", controls.compute_match_balance(pairs), "study_year", year
    )
    return pairs.drop("control_birth_year")


def matched_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
    caliper: int = controls.CALIPER_YEARS,
    file_years: Sequence[int] = SURGERY_YEARS,
) -> DataFrame:
    """Compare a year's surgical patients with their matched controls over the following year.

    The outcomes are ``admissions``, ``hospital_days`` and ``dead`` by the end of the follow-up
    year. Writes the cohort via ``matched_controls`` and overwrites the study year's partition of
    ``matched_outcomes``.
    """
    pairs = matched_controls(spark, data_dir, output_dir, year, caliper, file_years)
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    with scratch_scope():
        outcomes = controls.compare_follow_up_outcomes(data, pairs, year + 1)
        return output.replace_year("matched_outcomes", outcomes, "study_year", year)
