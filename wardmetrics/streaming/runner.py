"""Exactly-once streaming writes to a versioned table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardmetrics.storage import files
from wardmetrics.storage.scratch import scratch_scope
from wardmetrics.storage.versioned import VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum input files per micro-batch. Defaults to all available files.
        every: Processing-time interval, such as ``"10 minutes"``. If set, the query runs until
            stopped. By default it terminates after processing all available data.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def update_table_from_stream(
    table: VersionedTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Call ``process_batch(batch, version)`` for each micro-batch, then return the table's rows.

    ``process_batch`` must write that version of the table as its final step. Spark replays the
    in-flight batch after a restart, and a batch whose version is already committed is skipped.
    """

    def process_batch_once(batch: DataFrame, version: int) -> None:
        if table.version >= version:
            # A stateful stream only commits its state once the batch has been read.
            batch.write.format("noop").mode("append").save()
            return
        batch.persist()
        try:
            with scratch_scope():
                process_batch(batch, version)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    trigger.start(writer, files.join(table.path, "_checkpoint")).awaitTermination()
    return table.read()


def get_batch_file_years(batch: DataFrame) -> list[int]:
    """Return the distinct file years in a batch, used to prune reads of the static tables."""
    return [year for (year,) in batch.select("file_year").distinct().collect()]
