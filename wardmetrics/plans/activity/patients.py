"""Approximate distinct patient counts using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from wardmetrics.sources.tables import HospitalData

# Log2 of the sketch sizes, giving standard errors of 0.8% and 0.4% respectively.
_HLL_LG_K = 14
_THETA_LG_K = 16


def patient_summaries(data: HospitalData) -> DataFrame:
    """Compute ``stay_count`` and a HyperLogLog ``sketch`` of patients per year and facility."""
    return (
        data.usable(data.stay_links)
        .groupBy("file_year", "facility_id")
        .agg(
            count("*").alias("stay_count"),
            hll_sketch_agg(xxhash64("patient_id"), _HLL_LG_K).alias("sketch"),
        )
    )


def patient_totals(summaries: DataFrame) -> DataFrame:
    """Cube stay counts and estimated ``patients`` by year and facility; null keys mark totals."""
    return summaries.cube("file_year", "facility_id").agg(
        F.sum("stay_count").alias("stay_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )


def returning_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the patient union and intersection for each pair of file years.

    Builds one theta sketch per year in a single scan. Unlike HyperLogLog, these support intersection,
    so the overlap is estimated directly rather than as a small difference of large estimates.
    """
    data = HospitalData(spark, data_dir)
    links = data.usable(data.stay_links)
    sketch = theta_sketch_agg(xxhash64("patient_id"), _THETA_LG_K).alias("sketch")
    yearly_sketches = sort_array(collect_list(struct("file_year", "sketch"))).alias(
        "years"
    )
    later_years = F.slice("years", col("place") + 2, size("years"))
    year_pairs = (
        links.groupBy("file_year")
        .agg(sketch)
        .agg(yearly_sketches)
        .select("years", posexplode("years").alias("place", "first"))
        .select("first", explode(later_years).alias("second"))
    )
    sketches = col("first.sketch"), col("second.sketch")
    return year_pairs.select(
        col("first.file_year").alias("first_year"),
        col("second.file_year").alias("second_year"),
        theta_sketch_estimate(theta_union(*sketches, _THETA_LG_K)).alias("either_year"),
        theta_sketch_estimate(theta_intersection(*sketches)).alias("both_years"),
    )
