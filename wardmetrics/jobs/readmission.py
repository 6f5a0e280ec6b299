"""Jobs that build a study year's readmission cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmetrics.functions import case_groups
from wardmetrics.functions.stays import died
from wardmetrics.plans.readmission.rules import MEDICAL, SURGICAL, CohortRules
from wardmetrics.plans.readmission.selection import STUDY_YEARS
from wardmetrics.plans.readmission.study import (
    BASE_COLUMNS,
    COHORT_COLUMNS,
    ReadmissionStudy,
)
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder


def readmission_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
) -> DataFrame:
    """Write the base table: gaps between stays, patient exclusions and next year's follow-up stay.

    ``gap_prev`` and ``gap_next`` are days from a discharge to the next admission, negative when
    stays overlap. ``excluded`` flags all stays of a patient with a disqualifying stay that year.

    Overwrites only the given study year partitions of ``readmission_base``. The stored table also
    includes the exclusion reasons, the next discharge year and the care type.
    """
    study = ReadmissionStudy(HospitalData(spark, data_dir), years, keep=["los_days"])
    base_df = _build_labelled_base(study).drop("cohort")
    output = OutputFolder(spark, output_dir)
    output.replace_years("readmission_base", base_df, "study_year", years)
    return output.read_years("readmission_base", base_df.schema, "study_year", years)[
        BASE_COLUMNS
    ]


def write_cohort(
    data: HospitalData, output: OutputFolder, rules: CohortRules, year: int
) -> DataFrame:
    """Overwrite one year partition of the ``<cohort>_base`` and ``<cohort>_cohort`` tables.

    The stored cohort is enriched with each stay's death flag, case group components and care type.
    """
    study = ReadmissionStudy(data, [year], [rules], keep=["los_days"])
    base_df = output.replace_year(
        f"{rules.name}_base", _build_labelled_base(study), "study_year", year
    )
    enriched_df = study.cohort(base_df).withColumns(
        {
            "died": died(),
            "major": case_groups.major(),
            "root": case_groups.root(),
            "severity": case_groups.severity(),
            "care_type": case_groups.care_type(),
        }
    )
    sorted_df = enriched_df.orderBy("patient_id", "couple")
    return output.replace_year(f"{rules.name}_cohort", sorted_df, "study_year", year)


def readmission_surgical_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEARS[0],
) -> DataFrame:
    """Build a year's cohort of surgical index stays and their readmissions within 30 days.

    Each patient has either their first index stay that was followed by a readmission (``couple`` 1)
    and that readmission (2), or just their first index stay (0). Patients are excluded entirely if
    they have a palliative stay, are under 18, live abroad or have an imprecise address.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return write_cohort(data, output, SURGICAL, year).select(*COHORT_COLUMNS)


def readmission_medical_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEARS[0],
) -> DataFrame:
    """Build a year's cohort of non-surgical index stays and their readmissions within 30 days.

    Unlike in the surgical cohort, exclusions drop individual stays rather than patients, and
    only stays that ended in the study year can count as readmissions.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return write_cohort(data, output, MEDICAL, year).select(*COHORT_COLUMNS)


def _build_labelled_base(study: ReadmissionStudy) -> DataFrame:
    labels = {
        "care_type": case_groups.care_type(),
        "same_day": col("los_days").eqNullSafe(0),
    }
    return study.explained_base().withColumns(labels)
