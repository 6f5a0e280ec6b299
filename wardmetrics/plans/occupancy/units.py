"""Medical unit segments and transfers within a stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, date_add, ifnull, lit, when

from wardmetrics.functions.reshape import explode_rows
from wardmetrics.functions.stays import bed_type, unit_order
from wardmetrics.operators.histories import (
    Histories,
    count_before,
    following,
    position,
    sum_before,
)
from wardmetrics.operators.skew import HotKeys, salted_join
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData

SEGMENT_ORDER = ["unit_order", "unit_type", "unit_days"]


def _get_unit_segments(data: HospitalData) -> DataFrame:
    segments = data.unit_segments.withColumn("unit_order", unit_order())
    return segments.select(*STAY_KEY, *SEGMENT_ORDER)


def get_dated_segments(data: HospitalData) -> DataFrame:
    """Derive each linked stay's segment dates from its admission date and cumulative durations.

    A segment with a null duration ends at discharge, and later segments get null dates. A stay
    without segments is treated as a single segment from admission to discharge in an unknown unit.
    """
    hot_keys = HotKeys.find(data.unit_segments, *STAY_KEY)
    stays = data.stay_links.select(*STAY_KEY, "admit_date", "discharge_date")
    segments = Histories.of(
        _get_unit_segments(data), STAY_KEY, SEGMENT_ORDER, hot_keys
    ).scan(
        seq=position(),
        elapsed=sum_before("unit_days"),
        unknown_before=count_before(col("unit_days").isNull()),
    )
    segments = salted_join(segments.rows, stays, STAY_KEY, "right", hot_keys)
    segments = segments.fillna({"seq": 1, "elapsed": 0, "unknown_before": 0})
    elapsed_days = when(col("unknown_before") == 0, col("elapsed").try_cast("int"))
    start_date = date_add("admit_date", elapsed_days)
    end_date = coalesce(date_add(start_date, col("unit_days")), "discharge_date")
    return segments.select(
        *STAY_KEY,
        col("seq").cast("int"),
        bed_type().alias("unit_type"),
        start_date.alias("start_date"),
        when(start_date.isNotNull(), end_date).alias("end_date"),
    )


def unit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end date of every medical unit segment.

    Durations are not validated, so an interval may be reversed or extend past discharge.
    """
    return get_dated_segments(HospitalData(spark, data_dir))


def unit_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between unit types within stays, including ``entry`` and ``exit``.

    ``mean_days`` is the mean time spent in the source unit.
    """
    unit = coalesce(bed_type(), lit("unknown"))
    segments = Histories.of(
        _get_unit_segments(HospitalData(spark, data_dir)), STAY_KEY, SEGMENT_ORDER
    )
    transitions = explode_rows(
        dict(from_type=when(col("seq") == 1, "entry"), to_type=unit, days=None),
        dict(
            from_type=unit,
            to_type=ifnull("next_unit", lit("exit")),
            days=col("unit_days"),
        ),
    )
    return (
        segments.scan(seq=position(), next_unit=following(unit))
        .rows.select("file_year", transitions)
        .dropna(subset="from_type")
        .groupBy("file_year", "from_type", "to_type")
        .agg(count("*").alias("moves"), avg("days").alias("mean_days"))
    )
