"""Peer groups of facilities with a similar case mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from wardmetrics.functions.case_groups import kind_of_care
from wardmetrics.operators.kmeans import refine_clusters
from wardmetrics.operators.ranking import number_rows
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize


def build_case_mix_profiles(stays: DataFrame) -> DataFrame:
    """Compute each facility's ``stay_count``, ``surgical_share`` and ``features``.

    The feature vector holds the facility's share of stays for each combination of major category
    and care type. The classification has about a hundred such combinations.
    """
    ghm_prefix = substring("ghm", 1, 3).alias("kind")
    count = col("count")
    prefix_counts = materialize(
        stays.dropna(subset="ghm").groupBy("facility_id", ghm_prefix).count()
    )
    all_prefixes = prefix_counts.agg(sort_array(collect_set("kind"))).scalar()
    surgical_count = when(kind_of_care("kind") == "C", count).otherwise(0)
    totals = prefix_counts.groupBy("facility_id").agg(
        F.sum(count).alias("stay_count"),
        (F.sum(surgical_count) / F.sum(count)).alias("surgical_share"),
        map_from_entries(collect_list(struct("kind", count))).alias("counts"),
    )
    shares = transform(
        "kinds",
        lambda prefix: coalesce(col("counts")[prefix], lit(0)) / col("stay_count"),
    )
    return (
        totals.withColumn("kinds", all_prefixes)
        .withColumn("features", shares)
        .drop("counts", "kinds")
    )


def facility_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster facilities by case mix so that indicators can be compared between peers.

    K-means is initialized with equal-sized groups by surgical share, so it needs no random seed.
    Groups are numbered in order of their minimum facility ID, and ``distance`` measures how
    typical a facility is of its group.
    """
    data = HospitalData(spark, data_dir)
    profiles = build_case_mix_profiles(data.without_duplicates(data.stays))
    ranked, facility_count = number_rows(
        profiles, ["surgical_share", "facility_id"], "place"
    )
    initial_group = floor(groups * (col("place") - 1) / max(facility_count, 1))
    points = materialize(ranked.withColumn("group", initial_group).hint("rebalance"))
    clustered = refine_clusters(points, groups)

    min_facility_ids = clustered.groupBy("group").agg(
        F.min("facility_id").alias("founder")
    )
    group_order = [
        group
        for group, _ in sorted(min_facility_ids.collect(), key=lambda row: row.founder)
    ]
    peer_group = array_position(lit(group_order).cast("array<int>"), col("group")).cast(
        "int"
    )
    return clustered.select(
        "facility_id", "stay_count", peer_group.alias("peer_group"), "distance"
    )
