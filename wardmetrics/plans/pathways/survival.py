"""Time-to-event estimators and readmission-free survival after discharge home."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    least,
    lit,
    product,
)

from wardmetrics.functions.case_groups import major
from wardmetrics.functions.logic import first_matching_label
from wardmetrics.functions.stays import HOME_MODE
from wardmetrics.operators.as_of import join_as_of
from wardmetrics.operators.skew import HotKeys
from wardmetrics.plans.pathways.episodes import get_dated_stays
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData

LAST_OBSERVED_DAY = date(2024, 12, 31)


def kaplan_meier(subjects: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's Kaplan-Meier survival curve from ``days_out`` and ``returned``.

    Subjects with no readmission are censored. Window functions run on one row per group and day.
    """
    asc_window = Window.partitionBy(group_col).orderBy("days_out")
    desc_window = Window.partitionBy(group_col).orderBy(desc("days_out"))
    return (
        subjects.groupBy(group_col, "days_out")
        .agg(count("*").alias("leaving"), count_if("returned").alias("returned"))
        .select(
            group_col,
            "days_out",
            F.sum("leaving").over(desc_window).alias("at_risk"),
            "returned",
        )
        .where(col("returned") > 0)
        .withColumn(
            "survival", product(1 - col("returned") / col("at_risk")).over(asc_window)
        )
    )


def cumulative_incidence(
    subjects: DataFrame,
    group_col: str,
    events: Mapping[str, Column],
    follow_up_days: Column,
) -> DataFrame:
    """Estimate each group's cumulative incidence of competing events (Aalen and Johansen, 1978).

    ``events`` maps each event name to its day, or null. A subject exits at the earliest event, with
    ties broken by mapping order, or is censored if ``follow_up_days`` ends first. Subjects who exit
    before day 1 are excluded.

    Returns one row per group and ``day`` with an event. An event named ``death`` yields that day's
    ``deaths`` and the cumulative ``death_risk``. Window functions run on one row per group and day.
    """
    exit_day = least(follow_up_days, *events.values())
    cause = first_matching_label(
        "censored", **{name: day == exit_day for name, day in events.items()}
    )
    count_cols = {name: f"{name}s" for name in events}
    asc_window = Window.partitionBy(group_col).orderBy("day")
    desc_window = Window.partitionBy(group_col).orderBy(desc("day"))
    hazard = sum(map(col, count_cols.values())) / col("at_risk")
    prev_survival = lag(product(1 - hazard).over(asc_window), default=1.0).over(
        asc_window
    )
    risks = {
        f"{name}_risk": F.sum(col("weight") * col(count_cols[name])) for name in events
    }
    return (
        subjects.where(exit_day > 0)
        .groupBy(group_col, exit_day.alias("day"))
        .agg(
            count("*").alias("leaving"),
            *[
                count_if(cause == name).alias(count_col)
                for name, count_col in count_cols.items()
            ],
        )
        .select(
            group_col,
            "day",
            F.sum("leaving").over(desc_window).alias("at_risk"),
            *count_cols.values(),
        )
        .where(hazard > 0)
        .withColumn("weight", prev_survival / col("at_risk"))
        .withColumns({name: risk.over(asc_window) for name, risk in risks.items()})
        .drop("weight")
    )


def readmission_free_curve(
    spark: SparkSession,
    data_dir: str,
    days: int = 365,
    end_date: date = LAST_OBSERVED_DAY,
) -> DataFrame:
    """Estimate readmission-free survival by day after discharge home, per major category.

    Follow-up is censored after ``days`` or at ``end_date``. Deaths at home are not observed.
    """
    data = HospitalData(spark, data_dir)
    stays = get_dated_stays(data)
    home_discharges = data.stays.where(col("exit_mode") == HOME_MODE).dropna(
        subset="ghm"
    )
    discharges = stays.where(col("discharge_date") < lit(end_date)).join(
        home_discharges, STAY_KEY
    )

    # Reverse the time axis so that the backward as-of join finds the next admission.
    days_to_end = datediff(lit(end_date), "discharge_date")
    subjects = join_as_of(
        discharges.select(
            "patient_id",
            "discharge_date",
            major().alias("major"),
            (days_to_end - 1).alias("moment"),
        ),
        stays.withColumn("moment", datediff(lit(end_date), "admit_date")),
        key=["patient_id"],
        moment="moment",
        value="admit_date",
        hot=HotKeys.find(stays, "patient_id"),
    )
    follow_up_days = least(lit(days), days_to_end)
    gap_days = datediff("admit_date", "discharge_date")
    outcomes = {
        "days_out": least(gap_days, follow_up_days),
        "returned": gap_days <= follow_up_days,
    }
    return kaplan_meier(subjects.withColumns(outcomes), "major")
