"""Streaming ingestion of linkage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date

from wardmetrics.functions.logic import first_matching_label
from wardmetrics.functions.stays import has_valid_chaining, has_valid_dates
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.streaming.runner import AVAILABLE_NOW, TriggerConfig

LATE_AFTER_DAYS = 60


def stream_stay_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each linkage record exactly once to ``accepted_links`` or ``quarantined_links``.

    Accepted records are partitioned by year. Invalid records are quarantined with the first
    matching status: ``undated``, ``reversed`` or ``unlinked``.
    Returns the total and late-arriving counts of stored records per year and status.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    status = first_matching_label(
        "accepted",
        undated=has_valid_dates().isNull(),
        reversed=~has_valid_dates(),
        unlinked=~(col("usable") & has_valid_chaining()),
    )
    links = data.stream("stay_links", trigger.files_per_batch)
    links = (
        data.placeholders.flag_usable(links).withColumn("status", status).drop("usable")
    )
    is_accepted = col("status") == "accepted"
    writers = {
        "accepted_links": links.where(is_accepted).writeStream.partitionBy("file_year"),
        "quarantined_links": links.where(~is_accepted).writeStream,
    }
    queries = [
        trigger.start(
            writer.format("parquet").option("path", output.path(name)),
            checkpoint=output.path("_checkpoints", name),
        )
        for name, writer in writers.items()
    ]
    try:
        # Poll each query with a short timeout so that a failure in either stops both.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()

    stored_links = DataFrame.unionByName(
        *[output.read(name, links.schema) for name in writers]
    )
    received_date = to_date("received_at")
    return stored_links.groupBy("file_year", "status").agg(
        count("*").alias("stay_count"),
        count_if(datediff(received_date, "discharge_date") > LATE_AFTER_DAYS).alias(
            "late_count"
        ),
        F.max(received_date).alias("last_received"),
    )
