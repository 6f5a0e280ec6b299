"""Follow-up cohorts by surgery type, starting from each patient's first operation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    first,
    least,
    lit,
    row_number,
    struct,
    when,
)

from wardmetrics.functions import case_groups, charlson
from wardmetrics.functions.dates import last_day_of_year
from wardmetrics.functions.stays import has_valid_linkage, has_valid_dates
from wardmetrics.operators.intervals import summarise_period_activity
from wardmetrics.plans.comorbidity.stays import (
    STAY_DETAIL_COLUMNS,
    with_comorbidity_mask,
)
from wardmetrics.plans.pathways.survival import cumulative_incidence
from wardmetrics.plans.surgery.reports import get_uniquely_linked_patients
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS, find_surgical_stays
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

FOLLOW_UP_DAYS = 365

COHORT_MEMBER_KEY = ["root", "patient_id"]


def get_valid_stays(data: HospitalData) -> DataFrame:
    """Return stays with valid linkage, dates and patient ids, excluding duplicate submissions."""
    links = data.usable(data.stay_links.where(has_valid_linkage() & has_valid_dates()))
    stays = data.without_duplicates(data.stays).join(links, STAY_KEY)
    return stays.select(*STAY_KEY, "patient_id", *STAY_DETAIL_COLUMNS)


def get_first_operations(
    operations: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return each patient's first operation per case group ``root``, with its ``reoperation_day``.

    ``reoperation_day`` is the first day, from 1 to ``days`` after discharge, with an admission for
    the same root. Only the first operation per admission date is kept, so each window partition has
    at most one row per calendar day.
    """
    operation = struct("discharge_date", *STAY_KEY, "age", "ghm", "birth_rank")
    member_window = Window.partitionBy(*COHORT_MEMBER_KEY).orderBy("admit_date")
    full_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_days = col("waited")
    return (
        operations.groupBy(case_groups.root().alias("root"), "patient_id", "admit_date")
        .agg(F.min(operation).alias("operation"))
        .select(*COHORT_MEMBER_KEY, "admit_date", "operation.*")
        .withColumn("number", row_number().over(member_window))
        .withColumn(
            "waited", datediff("admit_date", first("discharge_date").over(full_window))
        )
        .withColumn(
            "reoperation_day",
            F.min(when(gap_days.between(1, days), gap_days)).over(full_window),
        )
        .where(col("number") == 1)
        .drop("number", "waited")
    )


def build_follow_up_cohorts(
    data: HospitalData, years: Sequence[int] = SURGERY_YEARS, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return first operations in the given file years, with Charlson scores and follow-up metrics.

    Follow-up lasts ``days`` and includes later stays from any file year. Days covered by
    overlapping stays are counted once.
    """
    stays = materialize(get_valid_stays(data))
    members = get_first_operations(
        _filter_surgical_stays(stays, data.of_files(years)), days
    )
    members = materialize(members.withColumn("opens", date_add("discharge_date", 1)))

    intervals = stays.withColumnsRenamed(
        {"admit_date": "start_date", "discharge_date": "end_date"}
    )
    activity = summarise_period_activity(
        members, intervals, ["patient_id"], "opens", days
    )
    cohorts = with_comorbidity_mask(members, data).join(
        activity, ["patient_id", "opens"]
    )
    return cohorts.select(
        *COHORT_MEMBER_KEY,
        *STAY_KEY,
        *STAY_DETAIL_COLUMNS,
        charlson.score(col("mask")).alias("score"),
        (date_add("discharge_date", days) <= last_day_of_year(max(years))).alias(
            "complete"
        ),
        col("begun").alias("later_stays"),
        col("covered_days").alias("hospital_days"),
        "reoperation_day",
    )


def reoperation_incidence(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = SURGERY_YEARS,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Estimate the cumulative incidence of reoperation, and of death before it, per surgery type.

    For each ``root``, follow-up starts at discharge from the first operation and is censored after
    ``days`` or at the end of the last of the ``years``. Death is a competing risk: treating it as
    censoring would overstate the risk of reoperation. Only patient ids linked to exactly one person
    are included, and only if that person survived past the discharge date.
    """
    data = HospitalData(spark, data_dir).of_files(years)
    members = get_first_operations(
        _filter_surgical_stays(materialize(get_valid_stays(data)), data), days
    )
    event_days = {
        "reoperation": col("reoperation_day"),
        "death": datediff("death_date", "discharge_date"),
    }
    censoring_day = least(
        lit(days), datediff(last_day_of_year(max(years)), "discharge_date")
    )
    # Each patient has one row per root, so this join has no hot keys.
    subjects = members.join(get_uniquely_linked_patients(data), "patient_id")
    return cumulative_incidence(subjects, "root", event_days, censoring_day)


def _filter_surgical_stays(stays: DataFrame, data: HospitalData) -> DataFrame:
    """Filter the output of ``get_valid_stays`` to surgical stays."""
    return find_surgical_stays(data.with_tables(stay_links=stays.drop("age", "ghm")))
