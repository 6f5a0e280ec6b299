"""Entity resolution for registry person ids that likely refer to the same individual."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wardmetrics.operators.components import connected_components
from wardmetrics.operators.skew import salted_join
from wardmetrics.sources.tables import HospitalData


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster persons transitively connected by shared patient ids, without merging twins.

    Persons are linked when they share a patient id and twin rank. Each gets an edge only to the
    minimum person id for that key, so the edge count is linear in the number of persons sharing it.
    The cluster id is the minimum person id in the cluster.
    """
    data = HospitalData(spark, data_dir)
    records = data.beneficiaries
    identity_key = ["patient_id", "twin_rank"]
    id_mapping = data.usable(records).dropna(subset="twin_rank")
    id_mapping = id_mapping.select(*identity_key, "person_id")
    shared_ids = (
        id_mapping.groupBy(*identity_key)
        .agg(F.min("person_id").alias("least"), F.max("person_id").alias("greatest"))
        .where(col("least") != col("greatest"))
        .drop("greatest")
    )
    edges = salted_join(id_mapping, shared_ids, identity_key)
    clusters = connected_components(edges, "person_id", "least").toDF(
        "person_id", "cluster_id"
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return (
        records.select("person_id")
        .distinct()
        .join(salted_join(clusters, cluster_sizes, ["cluster_id"]), "person_id", "left")
        .select(
            "person_id",
            coalesce("cluster_id", "person_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
