"""Episodes of care and successive index stays, over a patient's whole history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    datediff,
    element_at,
    posexplode,
    sort_array,
    struct,
    when,
)

from wardmetrics.functions.logic import holds
from wardmetrics.functions.stays import has_valid_dates
from wardmetrics.operators.as_of import join_as_of
from wardmetrics.operators.histories import Histories, max_before
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import HotKeys, repartition_unless_skewed
from wardmetrics.plans.readmission.rules import READMISSION_DAYS
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData

DATE_ORDER = ["admit_date", "discharge_date", *STAY_KEY]


def get_dated_stays(data: HospitalData) -> DataFrame:
    """Return the stays with a usable patient id and valid dates, excluding duplicates."""
    links = data.usable(
        data.without_duplicates(data.stay_links).where(has_valid_dates())
    )
    return links.select(*STAY_KEY, "patient_id", "admit_date", "discharge_date")


def patient_histories(stays: DataFrame) -> Histories:
    """Build each patient's chronological history from the output of ``get_dated_stays``."""
    return Histories.of(stays, ["patient_id"], DATE_ORDER)


def build_episodes(data: HospitalData) -> DataFrame:
    """Merge each patient's stays from ``get_dated_stays`` that share a day into episodes."""
    gap_days = datediff("admit_date", "covered_until")
    new_start = when(~holds(gap_days <= 0), col("admit_date"))
    stays = patient_histories(get_dated_stays(data))
    # Use the running maximum discharge date, since a nested stay ends before its enclosing stay.
    stays = stays.scan(covered_until=max_before("discharge_date")).scan(
        opened=max_before(new_start)
    )
    return stays.rows.groupBy(
        "patient_id", coalesce(new_start, "opened").alias("start_date")
    ).agg(
        F.max("discharge_date").alias("end_date"),
        count("*").alias("stay_count"),
        count_distinct("facility_id").alias("facility_count"),
        F.max(when(gap_days > 0, gap_days)).alias("gap_days"),
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a patient's stays that share a day, directly or transitively, into episodes.

    ``gap_days`` is the number of days since the patient's previous episode ended.
    """
    return build_episodes(HospitalData(spark, data_dir))


def index_stays_with_washout(
    spark: SparkSession, data_dir: str, days: int = READMISSION_DAYS
) -> DataFrame:
    """Select successive index stays and assign to each the later stays in its washout window.

    The window ends ``days`` after the index discharge and is not extended by the stays within it,
    so each selection depends on the previous one. Only the first stay of each admission date is a
    candidate, which limits the array being folded to one element per patient and calendar day.
    """
    stays = get_dated_stays(HospitalData(spark, data_dir))
    hot_keys = HotKeys.find(stays, "patient_id")
    stays = repartition_unless_skewed(stays, hot_keys)
    stay_struct = struct(*DATE_ORDER)

    def append_if_past_washout(acc: Column, stay: Column) -> Column:
        days_after_index = datediff(
            stay["admit_date"], element_at(acc, -1)["discharge_date"]
        )
        return when(days_after_index > days, concat(acc, array(stay))).otherwise(acc)

    selected_stays = aggregate(
        "firsts", F.slice("firsts", 1, 1), append_if_past_washout
    )
    index_stays = (
        get_top_rows(stays, ["patient_id", "admit_date"], DATE_ORDER[1:])
        .groupBy("patient_id")
        .agg(sort_array(collect_list(stay_struct)).alias("firsts"))
        .select("patient_id", posexplode(selected_stays).alias("earlier", "stay"))
        .select(
            "patient_id", "stay.admit_date", struct("earlier", "stay").alias("index")
        )
    )
    is_index = col("index.stay") == stay_struct
    days_after_index = datediff("admit_date", "index.stay.discharge_date")
    return join_as_of(
        stays, index_stays, ["patient_id"], "admit_date", "index", hot_keys
    ).select(
        *STAY_KEY,
        "patient_id",
        is_index.alias("is_index"),
        (col("index.earlier") + 1).alias("index_number"),
        when(~is_index, days_after_index).alias("days_after_index"),
    )
