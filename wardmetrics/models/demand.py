"""Forecast the daily patient census for each facility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    greatest,
    lit,
    month,
    regr_r2,
    regr_slope,
    try_divide,
    var_samp,
)

from wardmetrics.functions.dates import year_range
from wardmetrics.plans.occupancy.census import build_census_calendar, overlaps_years
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

HISTORY_YEARS = year_range(2018, 2022)


def forecast_next_year(census: DataFrame, last_year: int) -> DataFrame:
    """Return the census rows for the year after ``last_year`` with a ``forecast`` column.

    ``census`` must have no missing dates for any facility. The forecast is the facility's mean
    census multiplied by trend, month and weekday factors. The factors are estimated nationally
    because a single facility has too few patients for reliable estimates.
    """
    census_date = col("census_date")
    season_cols = {"month": month(census_date), "weekday": dayofweek(census_date)}
    census = census.withColumns({"year": F.year(census_date), **season_cols})
    history = census.where(col("year") <= last_year)

    levels = history.groupBy("facility_id").agg(avg("present").alias("level"))
    forecast_df = census.where(col("year") == last_year + 1).join(levels, "facility_id")
    forecast = col("level") * coalesce(
        _estimate_trend(history, last_year + 1).scalar(), lit(1.0)
    )
    for season_col in season_cols:
        forecast_df = forecast_df.join(
            _estimate_seasonal_factors(history, season_col), season_col, "left"
        )
        forecast *= coalesce(f"{season_col}_factor", lit(1.0))
    return forecast_df.withColumn("forecast", greatest(forecast, lit(0.0)))


def _estimate_trend(history: DataFrame, year: int) -> DataFrame:
    """Estimate the level of ``year`` relative to the mean, damping a linear trend by R-squared."""
    linear_trend = try_divide(
        regr_slope("level", "year") * (year - avg("year")), avg("level")
    )
    yearly_levels = history.groupBy("year").agg(avg("present").alias("level"))
    return yearly_levels.agg(1 + linear_trend * regr_r2("level", "year"))


def _estimate_seasonal_factors(history: DataFrame, season_col: str) -> DataFrame:
    """Estimate each season's level relative to its year, shrinking noisy factors towards 1."""
    relative_level = try_divide("level", avg("level").over(Window.partitionBy("year")))
    deviation = avg("relative") - 1
    sampling_variance = var_samp("relative") / count("relative")
    factor = 1 + deviation * try_divide(deviation**2, deviation**2 + sampling_variance)
    return (
        history.groupBy("year", season_col)
        .agg(avg("present").alias("level"))
        .withColumn("relative", relative_level)
        .groupBy(season_col)
        .agg(factor.alias(f"{season_col}_factor"))
    )


def bed_demand_forecast(
    spark: SparkSession, data_dir: str, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Return each facility's ``forecast`` and ``actual`` daily census for the year after ``years``.

    Facilities with no patients in ``years`` are excluded.
    """
    data = HospitalData(spark, data_dir)
    first_year, last_year = min(years), max(years)
    stays = data.without_duplicates(data.stay_links)
    facilities = stays.where(overlaps_years(years)).select("facility_id").distinct()
    census = materialize(
        build_census_calendar(stays, facilities, year_range(first_year, last_year + 1))
    )
    return forecast_next_year(census, last_year).select(
        "facility_id", "census_date", col("present").alias("actual"), "forecast"
    )
