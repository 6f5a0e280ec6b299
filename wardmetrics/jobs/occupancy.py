"""Jobs that write daily and weekly bed occupancy tables and time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmetrics.plans.occupancy import beds
from wardmetrics.plans.occupancy.beds import (
    DAILY_SCHEMA,
    ALL_FACILITIES,
    OCCUPANCY_YEARS,
    FacilityScope,
)
from wardmetrics.sources.digests import fingerprint_yearly_inputs
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker

INPUTS = ("stay_links", "unit_segments", "unit_beds")
YEARS_PER_PASS = 2


def occupancy_stays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = OCCUPANCY_YEARS,
    scope: FacilityScope = ALL_FACILITIES,
) -> DataFrame:
    """List the stays counted in each year's occupancy, with length of stay and nights in that year.

    A ``study_year`` includes all stays in that year's file, plus stays in the next year's file
    admitted by the end of the study year. Overwrites these years in ``occupancy_stays``.
    """
    stays = beds.get_study_stays(
        scope.restrict(HospitalData(spark, data_dir), ["stay_links"]), years
    )
    output = OutputFolder(spark, output_dir)
    output.replace_years("occupancy_stays", stays, "study_year", years)
    return output.read_years("occupancy_stays", stays.schema, "study_year", years)


def bed_occupancy_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = OCCUPANCY_YEARS,
    scope: FacilityScope = ALL_FACILITIES,
    years_per_pass: int = YEARS_PER_PASS,
) -> DataFrame:
    """Compute the daily census per facility and unit type, relative to that year's bed capacity.

    Years are written to ``daily_occupancy`` in batches because each input file feeds two years.
    Only years that are incomplete or whose input rows have changed are computed, and each
    overwrites its own partition.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return _write_daily_occupancy(data, output, years, scope, years_per_pass)


def bed_occupancy_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = OCCUPANCY_YEARS,
    scope: FacilityScope = ALL_FACILITIES,
) -> DataFrame:
    """Compute each facility's weekly bed occupancy per unit type.

    Refreshes the daily table first, then overwrites ``weekly_occupancy``. Weeks start on Sunday
    and are included only if all seven days have a rate.
    """
    output = OutputFolder(spark, output_dir)
    daily_df = _write_daily_occupancy(
        HospitalData(spark, data_dir), output, years, scope, YEARS_PER_PASS
    )
    return output.replace("weekly_occupancy", beds.weekly_occupancy(daily_df))


def bed_occupancy_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = OCCUPANCY_YEARS,
    scope: FacilityScope = ALL_FACILITIES,
    unit_types: Sequence[str] = beds.CRITICAL_CARE_UNITS,
) -> DataFrame:
    """Write weekly occupancy for the critical-care unit types, averaged across facilities."""
    daily_df = beds.daily_occupancy(
        scope.restrict(HospitalData(spark, data_dir)), years
    )
    series = beds.occupancy_series(beds.weekly_occupancy(daily_df), unit_types)
    output = OutputFolder(spark, output_dir)
    return output.replace("occupancy_series", series, order=["unit_type", "week_start"])


def _write_daily_occupancy(
    data: HospitalData,
    output: OutputFolder,
    years: Sequence[int],
    scope: FacilityScope,
    years_per_pass: int,
) -> DataFrame:
    data.verify(*INPUTS)

    def write_years(batch_years: Sequence[int]) -> None:
        daily_df = beds.daily_occupancy(scope.restrict(data), batch_years)
        daily_df = daily_df.withColumn("year", F.year("census_date"))
        output.replace_years(
            "daily_occupancy", daily_df, "year", batch_years, DAILY_SCHEMA
        )

    file_fingerprints = fingerprint_yearly_inputs(
        data, output, INPUTS, {*years, *(year + 1 for year in years)}
    )
    fingerprints = {
        year: file_fingerprints[year] + file_fingerprints[year + 1] for year in years
    }
    ProgressTracker(output, "daily_occupancy", scope, per_step=fingerprints).finish(
        years, write_years, years_per_pass
    )
    return output.read_years("daily_occupancy", DAILY_SCHEMA, "year", years)
