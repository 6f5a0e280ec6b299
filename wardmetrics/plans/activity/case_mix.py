"""Case mix and length-of-stay reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from wardmetrics.functions.case_groups import care_type, major, root
from wardmetrics.functions.logic import sum_where
from wardmetrics.functions.stays import died
from wardmetrics.sources.tables import HospitalData

PERCENTILES = (50, 90, 99)


def case_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each year's stays by major category and type of care; ``all`` marks subtotals."""
    data = HospitalData(spark, data_dir)
    base_aggregates = (
        data.without_duplicates(data.stays)
        .groupBy(
            "file_year",
            coalesce(major(), lit("unknown")).alias("major"),
            care_type().alias("care_type"),
        )
        .agg(
            F.count("*").alias("stays"),
            count_if(died()).alias("deaths"),
            F.sum("los_days").alias("nights"),
            F.count("los_days").alias("timed_stays"),
        )
    )
    # Roll up pre-aggregated rows to avoid expanding every stay once per grouping set.
    group_cols = ["file_year", "major", "care_type"]
    return (
        base_aggregates.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            F.sum("stays").alias("stay_count"),
            F.sum("deaths").alias("deaths"),
            try_divide(F.sum("nights"), F.sum("timed_stays")).alias("mean_los"),
        )
        .fillna("all", ["major", "care_type"])
    )


def compute_los_percentiles(stays: DataFrame) -> DataFrame:
    """Compute the ``PERCENTILES`` and maximum of ``los_days`` per case group root.

    Lengths of stay are whole days, so each root's histogram is small and the percentiles are exact.
    """
    root_window = Window.partitionBy("root")
    histogram = (
        stays.groupBy(root().alias("root"), "los_days")
        .count()
        .withColumn("up_to", F.sum("count").over(root_window.orderBy("los_days")))
        .withColumn("stays", F.sum("count").over(root_window))
    )
    percentiles = [
        F.min(when(100 * col("up_to") >= p * col("stays"), col("los_days"))).alias(
            f"p{p}"
        )
        for p in PERCENTILES
    ]
    return histogram.groupBy("root").agg(
        F.sum("count").alias("stay_count"),
        *percentiles,
        F.max("los_days").alias("longest"),
    )


def _load_stays_with_los(spark: SparkSession, data_dir: str) -> DataFrame:
    data = HospitalData(spark, data_dir)
    return data.without_duplicates(data.stays).dropna(subset=["ghm", "los_days"])


def stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of length of stay per case group root."""
    return compute_los_percentiles(_load_stays_with_los(spark, data_dir))


def long_stay_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each facility's stays that exceed the 90th percentile length for their case group root.

    ``excess_nights`` sums the nights above that threshold, showing where beds could be freed first.
    """
    stays = _load_stays_with_los(spark, data_dir)
    facility_key = ["file_year", "facility_id"]
    count = col("count")
    excess_nights = greatest(col("los_days") - col("p90"), lit(0))
    return (
        stays.groupBy(*facility_key, root().alias("root"), "los_days")
        .count()
        .join(compute_los_percentiles(stays), "root")
        .groupBy(*facility_key)
        .agg(
            F.sum(count).alias("stay_count"),
            sum_where(excess_nights > 0, count).alias("long_stays"),
            F.sum(count * col("los_days")).alias("nights"),
            F.sum(count * excess_nights).alias("excess_nights"),
        )
    )
