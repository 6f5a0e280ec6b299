"""Total and same-day volumes of surgical stays and their procedures."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wardmetrics.functions.case_groups import SURGICAL_ROOTS
from wardmetrics.functions.dates import year_range
from wardmetrics.functions.logic import sum_where
from wardmetrics.functions.stays import same_day, unit_order
from wardmetrics.functions.text import contains_any
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join, salted_join
from wardmetrics.sources.schemas import COUNT, FACILITY_KEY, INT, STAY_KEY, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

SURGERY_YEARS = year_range(2013, 2024)

REPORTING_FACILITY_KEY = ["file_year", "reporting_id"]
ACT_KEY = ["file_year", "act_code"]
STACKED_SCHEMA = schema(
    file_year=INT,
    grain=TEXT,
    reporting_id=TEXT,
    act_code=TEXT,
    total=COUNT,
    same_day=COUNT,
)


class Volumes(NamedTuple):
    """Yearly total and same-day counts at facility, facility-procedure and procedure grain."""

    facility: DataFrame
    facility_act: DataFrame
    act: DataFrame

    def stacked(self) -> DataFrame:
        """Union the three DataFrames, adding a ``grain`` column to identify each."""
        tagged_dfs = [
            df.withColumn("grain", lit(name)) for name, df in self._asdict().items()
        ]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union_by_name, tagged_dfs).select(*STACKED_SCHEMA.names)

    @classmethod
    def unstack(cls, stacked: DataFrame) -> "Volumes":
        return cls(
            *[stacked.where(col("grain") == name).drop("grain") for name in cls._fields]
        )


def get_surgical_segments(data: HospitalData) -> DataFrame:
    """Return unit segments of linked surgical stays at known facilities, excluding duplicate sites.

    The result has the columns of ``stays``, ``stay_links`` and ``facilities``, plus ``site_id``,
    ``same_day`` and ``reporting_id`` (the facility, or the site if the facility is a duplicate).
    """
    return _with_reporting_columns(
        data,
        salted_join(
            _get_segment_sites(data), _get_linked_surgical_stays(data), STAY_KEY
        ),
    )


def find_surgical_stays(data: HospitalData) -> DataFrame:
    """Return each stay's first row of ``get_surgical_segments``, which sets its reporting facility.

    The first segment is selected before the join to avoid hot keys.
    """
    first_segments = get_top_rows(
        _get_segment_sites(data), STAY_KEY, ["unit_order", "site_id"]
    )
    return _with_reporting_columns(
        data, first_segments.join(_get_linked_surgical_stays(data), STAY_KEY)
    )


def _get_linked_surgical_stays(data: HospitalData) -> DataFrame:
    stays = data.stays.where(contains_any(col("ghm"), ["C", *SURGICAL_ROOTS]))
    stays = lookup_join(stays, data.facilities, FACILITY_KEY, "inner")
    return stays.join(data.stay_links, STAY_KEY)


def _get_segment_sites(data: HospitalData) -> DataFrame:
    segments = data.duplicate_facilities.exclude(data.unit_segments, "site_id")
    return segments.select(*STAY_KEY, unit_order().alias("unit_order"), "site_id")


def _with_reporting_columns(data: HospitalData, segments: DataFrame) -> DataFrame:
    flagged = data.duplicate_facilities.flag(segments, "facility_id", "duplicate")
    reporting_id = coalesce(when(col("duplicate"), col("site_id")), "facility_id")
    return flagged.withColumns({"reporting_id": reporting_id, "same_day": same_day()})


def get_weighted_stays(data: HospitalData, per_passage: bool = False) -> DataFrame:
    """Return surgical stays with the ``weight`` each contributes to a ``reporting_id``'s counts.

    The weight is 1, or the number of unit segments if ``per_passage`` enables legacy counting.
    """
    columns = [*STAY_KEY, "reporting_id", "same_day"]
    if per_passage:
        return (
            get_surgical_segments(data)
            .groupBy(*columns)
            .agg(count("*").alias("weight"))
        )
    return find_surgical_stays(data).select(*columns, lit(1).alias("weight"))


def facility_volumes(stays: DataFrame) -> DataFrame:
    """Sum ``get_weighted_stays`` into total and same-day counts per year and reporting facility."""
    return _volumes(stays, *REPORTING_FACILITY_KEY)


def facility_act_volumes(stays: DataFrame, stay_acts: DataFrame) -> DataFrame:
    """Count total and same-day procedures of weighted stays by year, reporting facility and code."""
    acts = stay_acts.dropna(subset="act_code")
    return _volumes(
        salted_join(acts, stays, STAY_KEY), *REPORTING_FACILITY_KEY, "act_code"
    )


def act_volumes(facility_acts: DataFrame) -> DataFrame:
    """``facility_act_volumes`` added up over all facilities."""
    totals = [F.sum(column).alias(column) for column in ("total", "same_day")]
    return facility_acts.groupBy(*ACT_KEY).agg(*totals)


def count_volumes(data: HospitalData, per_passage: bool = False) -> Volumes:
    """Compute volumes at all three grains, reading and joining the yearly files only once."""
    stays = materialize(get_weighted_stays(data, per_passage))
    facility_acts = materialize(facility_act_volumes(stays, data.stay_acts))
    return Volumes(facility_volumes(stays), facility_acts, act_volumes(facility_acts))


def _volumes(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        F.sum("weight").alias("total"),
        sum_where(col("same_day"), col("weight")).alias("same_day"),
    )


def surgical_stays(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURGERY_YEARS
) -> DataFrame:
    """List the surgical stays, each with its site, its reporting facility and a same-day flag."""
    stays = find_surgical_stays(HospitalData(spark, data_dir).of_files(years))
    return stays.select(*STAY_KEY, "ghm", "site_id", "reporting_id", "same_day")
