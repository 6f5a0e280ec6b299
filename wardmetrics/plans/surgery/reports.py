"""Surgery trends and outcomes per facility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff

from wardmetrics.functions.logic import holds
from wardmetrics.functions.stays import died
from wardmetrics.operators.skew import HotKeys, salted_join
from wardmetrics.plans.registry.population import get_latest_demographics
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS, find_surgical_stays
from wardmetrics.sources.schemas import FACILITY_KEY
from wardmetrics.sources.tables import HospitalData


def same_day_surgery_trend(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURGERY_YEARS
) -> DataFrame:
    """Compare each facility's same-day surgery share with its previous-year and sector shares."""
    data = HospitalData(spark, data_dir).of_files(years)
    counts = (
        data.without_duplicates(find_surgical_stays(data))
        .groupBy(*FACILITY_KEY, "sector")
        .agg(count("*").alias("total"), count_if("same_day").alias("same_day"))
    )
    share = col("same_day") / col("total")
    prior_year_window = (
        Window.partitionBy("facility_id").orderBy("file_year").rangeBetween(-1, -1)
    )
    sector_window = Window.partitionBy("file_year", "sector")
    return counts.select(
        *FACILITY_KEY,
        "sector",
        "total",
        share.alias("share"),
        F.max(share).over(prior_year_window).alias("previous_share"),
        (
            F.sum("same_day").over(sector_window) / F.sum("total").over(sector_window)
        ).alias("sector_share"),
    )


def get_uniquely_linked_patients(data: HospitalData) -> DataFrame:
    """Return each ``patient_id`` linked to exactly one person, with their ``death_date``."""
    beneficiaries = data.beneficiaries
    earliest_death = F.min("death_date").alias("death_date")
    deaths = (
        get_latest_demographics(beneficiaries).groupBy("person_id").agg(earliest_death)
    )
    person_links = data.usable(beneficiaries).select("person_id", "patient_id")
    return (
        salted_join(person_links, deaths, ["person_id"])
        .groupBy("patient_id")
        .agg(count_distinct("person_id").alias("holders"), earliest_death)
        .where(col("holders") == 1)
        .drop("holders")
    )


def post_discharge_mortality(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = SURGERY_YEARS,
    days: int = 30,
) -> DataFrame:
    """Compute mortality within ``days`` of a live discharge after surgery, using registry deaths.

    Only patient ids linked to exactly one person are included, since a death is ambiguous when
    twins share an id. Stays that end after the recorded death are excluded as linkage errors.
    """
    data = HospitalData(spark, data_dir).of_files(years)
    live_discharges = (
        data.usable(data.without_duplicates(find_surgical_stays(data)))
        .where(~died() & col("discharge_date").isNotNull())
        .select(*FACILITY_KEY, "patient_id", "discharge_date")
    )
    hot_keys = HotKeys.find(data.usable(data.stay_links), "patient_id")
    days_to_death = datediff("death_date", "discharge_date")
    return (
        salted_join(
            live_discharges,
            get_uniquely_linked_patients(data),
            ["patient_id"],
            hot=hot_keys,
        )
        .where(~holds(days_to_death < 0))
        .groupBy(*FACILITY_KEY)
        .agg(
            count("*").alias("discharges"),
            count_if(days_to_death <= days).alias("deaths"),
        )
        .withColumn("rate", col("deaths") / col("discharges"))
    )
