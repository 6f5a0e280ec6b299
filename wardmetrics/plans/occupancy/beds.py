"""Daily and weekly bed occupancy per facility and unit type."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from wardmetrics.functions.dates import (
    to_year_ranges,
    first_day_of_year,
    last_day_of_year,
    week_start,
    extract_year,
    year_range,
)
from wardmetrics.functions.stays import department, has_valid_dates
from wardmetrics.operators import intervals
from wardmetrics.operators.skew import lookup_join
from wardmetrics.plans.occupancy.units import get_dated_segments
from wardmetrics.sources.schemas import COUNT, DATE, RATIO, STAY_KEY, TEXT, schema
from wardmetrics.sources.tables import HospitalData

OCCUPANCY_YEARS = year_range(2018, 2023)

# Resuscitation, intensive care and continuous monitoring.
CRITICAL_CARE_UNITS = ("01A", "02B", "03A")

UNIT = ["facility_id", "unit_type"]
DAILY_SCHEMA = schema(
    facility_id=TEXT,
    unit_type=TEXT,
    census_date=DATE,
    patients=COUNT,
    beds=COUNT,
    occupancy=RATIO,
)


@dataclass(frozen=True)
class FacilityScope:
    """A filter that matches facilities by id or department. An empty scope matches all of them."""

    facilities: Sequence[str] = ()
    departments: Sequence[str] = ()

    def restrict(
        self,
        data: HospitalData,
        tables: Sequence[str] = ("stay_links", "unit_segments", "unit_beds"),
    ) -> HospitalData:
        if not self.facilities and not self.departments:
            return data
        in_scope = col("facility_id").isin(list(self.facilities))
        in_scope |= department().isin(list(self.departments))
        return data.with_tables(
            **{name: data.table(name).where(in_scope) for name in tables}
        )


ALL_FACILITIES = FacilityScope()


def get_study_stays(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Return the stays in each ``study_year``'s file, plus next-file stays admitted by year end.

    ``entry_year`` and ``exit_year`` are extracted from the raw date strings, and are null unless
    they are four digits. Reversed dates give negative ``stay_nights`` and zero ``nights_in_year``.
    """
    data = data.of_files({*years, *(year + 1 for year in years)})
    year = col("study_year")
    admit_date = col("admit_date")
    discharge_date = col("discharge_date")
    year_start = first_day_of_year(year)
    next_year_start = first_day_of_year(year + 1)
    nights = datediff(
        least(discharge_date, next_year_start), greatest(admit_date, year_start)
    )
    return (
        data.stay_links.withColumn("later", explode(lit([0, 1])))
        .withColumn("study_year", col("file_year") - col("later"))
        .where(
            year.isin(list(years))
            & ((col("later") == 0) | (admit_date < next_year_start))
        )
        .select(
            year,
            *STAY_KEY,
            admit_date,
            discharge_date,
            extract_year("admit_text").alias("entry_year"),
            extract_year("discharge_text").alias("exit_year"),
            datediff(discharge_date, admit_date).alias("stay_nights"),
            when(has_valid_dates() & (nights > 0), nights)
            .otherwise(0)
            .alias("nights_in_year"),
        )
    )


def compute_daily_census(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Count the stays present per unit and ``census_date``, over the span of ``years``.

    Segment bounds are inclusive, so a stay counts in both units on a transfer day, but never twice
    in the same unit. Each file contributes to its own year and the previous one.
    """
    first_year, last_year = min(years), max(years)
    data = data.of_files(year_range(first_year, last_year + 1))
    file_year = col("file_year")
    clipped_segments = intervals.clip(
        get_dated_segments(data),
        first_day_of_year(greatest(file_year - 1, lit(first_year))),
        last_day_of_year(least(file_year, lit(last_year))),
    )
    disjoint_segments = intervals.remove_overlaps(
        clipped_segments, [*STAY_KEY, "unit_type"]
    )
    return intervals.count_per_day(disjoint_segments, UNIT, "census_date", "patients")


def with_bed_occupancy(census: DataFrame, unit_beds: DataFrame) -> DataFrame:
    """Add the year's declared ``beds`` and ``occupancy`` (null if ``beds`` is zero or missing)."""
    beds = unit_beds.groupBy("file_year", *UNIT).agg(F.sum("bed_count").alias("beds"))
    census = census.withColumn("file_year", F.year("census_date"))
    daily = lookup_join(census, beds, ["file_year", *UNIT], "left")
    return daily.withColumn("occupancy", try_divide("patients", "beds")).select(
        DAILY_SCHEMA.names
    )


def daily_occupancy(
    data: HospitalData, years: Sequence[int] = OCCUPANCY_YEARS
) -> DataFrame:
    """Compute the daily census and bed occupancy for ``years``, which need not be consecutive."""
    census = reduce(
        DataFrame.union,
        [compute_daily_census(data, span) for span in to_year_ranges(years)],
    )
    return with_bed_occupancy(census, data.unit_beds)


def weekly_occupancy(daily: DataFrame) -> DataFrame:
    """Average occupancy by week (starting Sunday), keeping weeks with a rate on all seven days."""
    return (
        daily.groupBy(*UNIT, week_start("census_date").alias("week_start"))
        .agg(avg("occupancy").alias("occupancy"), count("occupancy").alias("days"))
        .where(col("days") == 7)
        .drop("days")
    )


def occupancy_series(
    weekly: DataFrame, unit_types: Sequence[str] = CRITICAL_CARE_UNITS
) -> DataFrame:
    """Compute the unweighted mean weekly occupancy across facilities for each of ``unit_types``."""
    return (
        weekly.where(col("unit_type").isin(list(unit_types)))
        .groupBy("unit_type", "week_start")
        .agg(avg("occupancy").alias("occupancy"), count("*").alias("facility_count"))
    )


def bed_saturation_spells(
    spark: SparkSession, data_dir: str, years: Sequence[int] = OCCUPANCY_YEARS
) -> DataFrame:
    """Find the runs of consecutive days on which a unit type was at or above capacity."""
    daily = daily_occupancy(HospitalData(spark, data_dir), years)
    saturated_days = daily.where((col("beds") > 0) & (col("patients") >= col("beds")))
    # Gaps and islands: with at most one row per unit and day, date - row number is constant per run.
    row_number = F.row_number().over(Window.partitionBy(*UNIT).orderBy("census_date"))
    return (
        saturated_days.withColumn("run", date_sub("census_date", row_number))
        .groupBy(*UNIT, "run")
        .agg(
            F.min("census_date").alias("first_date"),
            F.max("census_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.max("occupancy").alias("peak_occupancy"),
            F.sum(col("patients") - col("beds")).alias("excess_bed_days"),
        )
        .drop("run")
    )
