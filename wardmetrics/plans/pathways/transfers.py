"""The network of patient transfers between facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wardmetrics.functions.reshape import explode_rows
from wardmetrics.functions.stays import TRANSFER_MODES, department
from wardmetrics.operators.communities import find_communities
from wardmetrics.operators.histories import following
from wardmetrics.operators.pagerank import page_rank
from wardmetrics.plans.pathways.episodes import get_dated_stays, patient_histories
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize


def transfers(data: HospitalData) -> DataFrame:
    """Return stays whose next stay starts at another facility (``to_facility``) by discharge day."""
    stays = patient_histories(get_dated_stays(data)).scan(
        to_facility=following("facility_id"), next_admission=following("admit_date")
    )
    facility_changed = col("to_facility") != col("facility_id")
    transferred = stays.rows.where(
        facility_changed & (col("next_admission") <= col("discharge_date"))
    )
    return transferred.select(*STAY_KEY, "patient_id", "to_facility")


def _build_transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ``source`` to ``target`` edge list, with the transfer count as ``weight``."""
    flows = (
        transfers(HospitalData(spark, data_dir))
        .groupBy("facility_id", "to_facility")
        .count()
    )
    return materialize(flows.toDF("source", "target", "weight"))


def facility_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date-inferred transfers per facility pair, and how many were declared at discharge."""
    data = HospitalData(spark, data_dir)
    declared_transfers = data.stays.where(col("exit_mode").isin(*TRANSFER_MODES))
    return (
        transfers(data)
        .join(declared_transfers, STAY_KEY, "left")
        .groupBy(col("facility_id").alias("from_facility"), "to_facility")
        .agg(
            count("*").alias("transfers"),
            count("exit_mode").alias("declared"),
            count_distinct("patient_id").alias("patients"),
        )
    )


def transfer_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities as referral centres, by their weighted PageRank in the transfer network."""
    edges = _build_transfer_edges(spark, data_dir)
    endpoints = explode_rows(
        dict(node=col("target"), transfers_in=col("weight"), transfers_out=None),
        dict(node=col("source"), transfers_in=None, transfers_out=col("weight")),
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("transfers_in", "transfers_out")]
    totals = edges.select(endpoints).groupBy("node").agg(*agg_exprs).fillna(0)
    return (
        page_rank(edges).join(totals, "node").withColumnRenamed("node", "facility_id")
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of facilities that mostly transfer patients among themselves.

    Communities are initialized by department and then refined. ``strength`` is a facility's total
    inbound and outbound transfers, and ``community_id`` is the community's lowest facility id.
    """
    directed_edges = _build_transfer_edges(spark, data_dir)
    symmetric = directed_edges.union(
        directed_edges.select("target", "source", "weight")
    )
    edges = (
        symmetric.groupBy("source", "target")
        .sum("weight")
        .toDF("node", "other", "weight")
    )
    nodes = symmetric.groupBy("source").sum("weight").toDF("node", "strength")
    communities = find_communities(
        edges, nodes.withColumn("community", department("node"))
    )
    return nodes.join(communities, "node").toDF(
        "facility_id", "strength", "community_id"
    )
