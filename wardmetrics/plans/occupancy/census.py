"""Gap-free daily inpatient census across all units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit

from wardmetrics.functions.dates import (
    explode_date_range,
    first_day_of_year,
    last_day_of_year,
    week_start,
)
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.functions.stays import department, has_valid_dates
from wardmetrics.plans.occupancy.beds import OCCUPANCY_YEARS
from wardmetrics.sources.tables import HospitalData

# The departments of Brittany.
DEFAULT_REGION = ("35", "29", "56", "22")


def overlaps_years(years: Sequence[int]) -> Column:
    """Return whether a stay has valid dates that overlap the span of ``years``."""
    admitted_by_end = col("admit_date") <= last_day_of_year(max(years))
    return (
        has_valid_dates()
        & admitted_by_end
        & (col("discharge_date") >= first_day_of_year(min(years)))
    )


def build_census_calendar(
    stays: DataFrame, groups: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count stays ``present``, ``admissions`` and ``discharges`` per group for every calendar day.

    ``groups`` holds the distinct values of the grouping columns, which must also be in ``stays``.
    ``present`` is derived from a running sum of daily totals, to avoid exploding stays into days.
    """
    group_cols = groups.columns
    events = explode_rows(
        dict(census_date=col("admit_date"), admissions=1, discharges=0),
        dict(census_date=col("discharge_date"), admissions=0, discharges=1),
    )
    dates = explode_date_range(
        first_day_of_year(min(years)), last_day_of_year(max(years))
    )
    date_spine = groups.select(
        *group_cols, dates.alias("census_date"), lit(True).alias("wanted")
    )

    running_window = Window.partitionBy(*group_cols).orderBy("census_date")
    overnight_count = F.sum(col("admissions") - col("discharges")).over(running_window)
    return (
        stays.where(overlaps_years(years))
        .select(*group_cols, events)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*group_cols, "census_date")
        .agg(
            count_if(col("admissions") == 1).alias("admissions"),
            count_if(col("discharges") == 1).alias("discharges"),
            bool_or("wanted").alias("wanted"),
        )
        .withColumn("present", overnight_count + col("discharges"))
        .where("wanted")
        .select(*group_cols, "census_date", "present", "admissions", "discharges")
    )


def regional_census_calendar(
    spark: SparkSession,
    data_dir: str,
    departments: Sequence[str] = DEFAULT_REGION,
    years: Sequence[int] = OCCUPANCY_YEARS,
) -> DataFrame:
    """Report the daily census, admissions and discharges for each department in a region."""
    stays = HospitalData(spark, data_dir).stay_links.withColumn(
        "department", department()
    )
    region = spark.range(1).select(explode(lit(list(departments))).alias("department"))
    calendar = build_census_calendar(
        stays.where(col("department").isin(*departments)), region, years
    )
    return calendar.select(
        "department",
        "census_date",
        week_start("census_date").alias("week_start"),
        "present",
        "admissions",
        "discharges",
    )
