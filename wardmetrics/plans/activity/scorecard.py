"""Scorecard of key indicators per facility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from wardmetrics.plans.occupancy.beds import (
    OCCUPANCY_YEARS,
    daily_occupancy,
    weekly_occupancy,
)
from wardmetrics.plans.readmission.reports import compute_readmission_rates
from wardmetrics.plans.readmission.study import ReadmissionStudy
from wardmetrics.plans.surgery.index import performance_index
from wardmetrics.plans.surgery.volumes import count_volumes
from wardmetrics.sources.tables import HospitalData


def facility_scorecard(
    spark: SparkSession, data_dir: str, years: Sequence[int] = OCCUPANCY_YEARS
) -> DataFrame:
    """Return each facility's yearly stays, surgical readmission rate, occupancy and surgery index.

    Every listed facility is included. Missing indicators are null, except ``stay_count``, which is 0.
    """
    data = HospitalData(spark, data_dir)
    period_data = data.of_files(years)
    join_keys = ["file_year", "facility_id"]

    readmission = compute_readmission_rates(
        ReadmissionStudy(data, years).outcomes(), "study_year", "facility_id"
    )
    occupancy = weekly_occupancy(daily_occupancy(data, years))
    surgery = performance_index(count_volumes(period_data))
    indicators = {
        "stay_count": period_data.stays.groupBy(*join_keys).count(),
        "readmission_rate": readmission.select("study_year", "facility_id", "rate"),
        "mean_occupancy": occupancy.groupBy(year("week_start"), "facility_id").avg(
            "occupancy"
        ),
        "performance_index": surgery.select(
            "file_year", "reporting_id", "performance_index"
        ),
    }
    scorecard = data.without_duplicates(period_data.facilities).select(
        *join_keys, "facility_name"
    )
    for name, indicator_df in indicators.items():
        scorecard = scorecard.join(
            indicator_df.toDF(*join_keys, name), join_keys, "left"
        )
    return scorecard.fillna(0, ["stay_count"])
