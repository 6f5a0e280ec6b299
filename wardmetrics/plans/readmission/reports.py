"""Readmission rate and breakdown reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    substring,
    try_divide,
)

from wardmetrics.functions.case_groups import major, root
from wardmetrics.functions.logic import first_matching_label
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.functions.stays import normalise_diagnosis, is_service_stay
from wardmetrics.operators.ranking import share_of_group, get_top_rows
from wardmetrics.operators.skew import salted_join
from wardmetrics.plans.comorbidity.persons import (
    STUDY_YEAR,
    build_condition_masks,
    person_scores,
)
from wardmetrics.plans.readmission.rules import (
    MEDICAL,
    SURGICAL,
    get_exclusion_conditions,
)
from wardmetrics.plans.readmission.selection import (
    STUDY_YEARS,
    get_valid_links,
    get_study_stays,
)
from wardmetrics.plans.readmission.study import READMISSION, ReadmissionStudy
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize


def compute_readmission_rates(
    outcomes: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute the index stay count (``patients``), ``readmitted`` count and ``rate`` per group."""
    counts = outcomes.groupBy(*group_cols).agg(
        F.count("*").alias("patients"), count_if("readmitted").alias("readmitted")
    )
    return counts.withColumn("rate", col("readmitted") / col("patients"))


def _pooled_rate(*partition_cols: str) -> Column:
    """Return the pooled rate per window partition of ``compute_readmission_rates`` output."""
    window = Window.partitionBy(*partition_cols)
    return F.sum("readmitted").over(window) / F.sum("patients").over(window)


def readmission_rates(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Report yearly facility and national readmission rates for both cohorts.

    A readmission is attributed to the facility of the index stay, wherever it took place.
    """
    study = ReadmissionStudy(HospitalData(spark, data_dir), years, (SURGICAL, MEDICAL))
    facility_rates = compute_readmission_rates(
        study.outcomes(), "cohort", "study_year", "facility_id"
    )
    return facility_rates.withColumn(
        "national_rate", _pooled_rate("cohort", "study_year")
    )


def readmission_standardised_ratio(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Compare each facility's surgical readmissions with those expected from its case mix.

    Uses indirect standardisation: each patient's expected readmission risk is that year's national
    rate for their sex, ten-year age band and case group root.
    """
    study = ReadmissionStudy(HospitalData(spark, data_dir), years, keep=["sex", "age"])
    outcomes = study.outcomes().withColumns(
        {"decade": floor(col("age") / 10), "root": root()}
    )
    stratum_cols = ["study_year", "sex", "decade", "root"]
    return (
        compute_readmission_rates(outcomes, *stratum_cols, "facility_id")
        .withColumn("expected", col("patients") * _pooled_rate(*stratum_cols))
        .groupBy("study_year", "facility_id")
        .agg(
            F.sum("patients").alias("patients"),
            F.sum("readmitted").alias("observed"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("ratio", try_divide("observed", "expected"))
    )


def readmission_attrition(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Count each file year's stays by the first rule that excludes them, or by their cohort role.

    Each study step receives only the stays that passed the previous one. Its counts can therefore
    be computed independently and subtracted from the previous stage, which avoids joining the
    steps on the stay key.
    """
    data = HospitalData(spark, data_dir)
    year_data = data.of_files(years)
    stays = year_data.duplicate_facilities.flag(
        year_data.stays, "facility_id", "duplicate"
    )
    stays = stays.join(get_valid_links(year_data), STAY_KEY, "left")
    study = ReadmissionStudy(data, years)
    histories = materialize(study.histories())

    selection_stage = first_matching_label(
        "case_group",
        duplicate_facility=col("duplicate"),
        type_b=is_service_stay(),
        unlinked=col("patient_id").isNull(),
    )
    history_stage = first_matching_label(
        "not_selected", other_year=~col("in_base"), excluded_patient=col("excluded")
    )
    cohort_stage = first_matching_label(
        "index", readmission=col("couple") == READMISSION
    )

    def build_stage_deltas(
        df: DataFrame, source_stage: str, target_stage: Column
    ) -> DataFrame:
        deltas = explode_rows(
            dict(stage=source_stage, stays=-1), dict(stage=target_stage, stays=1)
        )
        return df.where(col("file_year") == col("study_year")).select(
            "file_year", deltas
        )

    return (
        stays.select("file_year", selection_stage.alias("stage"), lit(1).alias("stays"))
        .unionByName(build_stage_deltas(histories, "case_group", history_stage))
        .unionByName(
            build_stage_deltas(
                study.cohort(histories.where("in_base")), "not_selected", cohort_stage
            )
        )
        .groupBy(col("file_year").alias("study_year"), "stage")
        .agg(F.sum("stays").alias("stay_count"))
        .where(col("stay_count") > 0)
        .withColumn("share", share_of_group("stay_count", "study_year"))
    )


def readmission_exclusions(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """List the patients excluded from each year's surgical cohort, with the exclusion reasons.

    Each reason has a column that counts the patient's matching stays in that year.
    """
    exclusions = get_exclusion_conditions()
    return (
        get_study_stays(HospitalData(spark, data_dir), years)
        .where(col("discharge_year") == col("study_year"))
        .groupBy("study_year", "patient_id")
        .agg(
            F.count("*").alias("year_stays"),
            *[
                count_if(condition).alias(reason)
                for reason, condition in exclusions.items()
            ],
        )
        .where(greatest(*exclusions) > 0)
    )


def readmission_timing(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Count each cohort's readmissions by days since discharge.

    Early readmissions suggest a problem with the discharge. ``elsewhere`` counts readmissions to
    another facility, which do not appear in the index facility's own records.
    """
    study = ReadmissionStudy(HospitalData(spark, data_dir), years, (SURGICAL, MEDICAL))
    cohort_window = Window.partitionBy("cohort")
    running_total = F.sum("readmissions").over(cohort_window.orderBy("gap_days"))
    return (
        study.outcomes()
        .where("readmitted")
        .groupBy("cohort", "gap_days")
        .agg(
            F.count("*").alias("readmissions"),
            count_if(col("next_facility_id") != col("facility_id")).alias("elsewhere"),
        )
        .withColumn(
            "share_so_far", running_total / F.sum("readmissions").over(cohort_window)
        )
    )


def top_readmission_causes(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = STUDY_YEARS,
    count: int = 10,
) -> DataFrame:
    """Find the most frequent causes of readmission for each major category of surgery.

    A cause is the three-character category of the readmission's principal diagnosis.
    """
    study = ReadmissionStudy(
        HospitalData(spark, data_dir), years, keep=["principal_dx"]
    )
    cause = coalesce(
        substring(normalise_diagnosis("next_principal_dx"), 1, 3), lit("unknown")
    )
    cause_counts = (
        study.index_stays()
        .where("readmitted")
        .groupBy(major().alias("major"), cause.alias("cause"))
        .agg(F.count("*").alias("pairs"))
        .withColumn("share", share_of_group("pairs", "major"))
    )
    top_causes = get_top_rows(
        cause_counts, ["major"], [desc("pairs"), "cause"], count, numbered_as="place"
    )
    return top_causes.select("major", "place", "cause", "pairs", "share")


def readmission_by_comorbidity(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Report surgical readmission rates by Charlson score band at the start of the year.

    When several persons share a patient id (e.g. twins), the highest score is used.
    """
    data = HospitalData(spark, data_dir)
    id_mapping = data.usable(data.beneficiaries).select("person_id", "patient_id")
    patient_scores = (
        salted_join(
            id_mapping, person_scores(build_condition_masks(data, year)), ["person_id"]
        )
        .groupBy("patient_id")
        .agg(F.max("score").alias("score"))
    )
    score = col("score")
    bands = {"0": score == 0, "1-2": score <= 2, "3-4": score <= 4, "5+": score > 4}
    outcomes = (
        ReadmissionStudy(data, [year])
        .outcomes()
        .join(patient_scores, "patient_id", "left")
    )
    return compute_readmission_rates(
        outcomes, first_matching_label("unknown", **bands).alias("band")
    )
