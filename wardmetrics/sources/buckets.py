"""Stay tables partitioned by year and bucketed identically, so stay key joins avoid a shuffle.

Spark only reads bucketing metadata from its catalog. The bucket count is therefore stored in a
sidecar file, which lets any session register the directory as an external table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.storage import files

_BUCKET_COUNT_FILE = "_buckets"
# A bucketing column cannot also be a partition column, so partition by a copy of the year.
_FOLDER_YEAR = "folder_year"


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one file per year and bucket, sorted by stay key, to a new directory."""
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    table_name = f"wardmetrics_{uuid.uuid4().hex}"
    repartitioned = df.withColumn(_FOLDER_YEAR, col("file_year")).repartition(
        num_buckets, *STAY_KEY
    )
    writer = (
        repartitioned.write.partitionBy(_FOLDER_YEAR)
        .bucketBy(num_buckets, *STAY_KEY)
        .sortBy(*STAY_KEY)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    spark.sql(f"DROP TABLE {table_name}")
    files.write_text(spark, files.join(path, _BUCKET_COUNT_FILE), str(num_buckets))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read a ``write_bucketed`` table from its current ``path``, or return None if not bucketed."""
    count_file = files.join(path, _BUCKET_COUNT_FILE)
    if files.is_file(spark, path) or not (
        num_buckets := files.read_text(spark, count_file)
    ):
        return None
    table_name = f"wardmetrics_{files.fingerprint(spark, count_file)[:24]}"
    key = ", ".join(STAY_KEY)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}, {_FOLDER_YEAR} INT) USING parquet "
        f"PARTITIONED BY ({_FOLDER_YEAR}) "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(num_buckets)} BUCKETS LOCATION {{path}}",
        path=files.qualify_path(spark, path),
    )
    spark.catalog.recoverPartitions(table_name)
    # This equality lets Spark prune partitions when a query filters on file_year.
    return (
        spark.table(table_name)
        .where(col("file_year") == col(_FOLDER_YEAR))
        .drop(_FOLDER_YEAR)
    )
