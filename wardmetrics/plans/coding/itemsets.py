"""Frequent itemset mining over associated diagnoses."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, lit, size, try_divide

from wardmetrics.functions.stays import normalise_diagnosis
from wardmetrics.operators.itemsets import find_frequent_itemsets
from wardmetrics.operators.skew import lookup_join
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize


def diagnosis_itemsets(
    spark: SparkSession,
    data_dir: str,
    support_denominator: int = 500,
    min_stays: int = 10,
) -> DataFrame:
    """Find all frequent itemsets of two or more associated diagnoses, with no maximum size.

    ``support`` is an itemset's share of the stays that have a diagnosis. To qualify, it must occur
    in at least ``min_stays`` stays and have a support of at least ``1 / support_denominator``.
    """
    data = HospitalData(spark, data_dir)
    codes = data.without_duplicates(data.diagnoses).withColumn(
        "code", normalise_diagnosis("code")
    )
    codes = materialize(codes.dropna().distinct())
    total_stays = codes.select(*STAY_KEY).distinct().count()
    min_count = max(min_stays, math.ceil(total_stays / support_denominator))

    # Collect only frequent codes, so a malformed stay with many rows cannot inflate its basket.
    frequent_codes = codes.groupBy("code").count().where(col("count") >= min_count)
    codes = lookup_join(codes, materialize(frequent_codes), ["code"], "left_semi")
    baskets = codes.groupBy(*STAY_KEY).agg(collect_list("code").alias("items"))
    itemsets = find_frequent_itemsets(materialize(baskets.select("items")), min_count)
    return itemsets.select(
        array_join("items", ",").alias("codes"),
        size("items").alias("set_size"),
        col("count").alias("stay_count"),
        try_divide("count", lit(total_stays)).alias("support"),
    )
