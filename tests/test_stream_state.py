"""Tests that streaming state store row counts stay low regardless of key cardinality."""

from pathlib import Path

from pyspark.sql import DataFrame

from wardmetrics.streaming.recall import with_key_history
from wardmetrics.streaming.runner import AVAILABLE_NOW
from wardmetrics.streaming.succession import track_span_endpoints

NUM_ROWS = 3000


def create_file_stream(df: DataFrame, folder: Path) -> DataFrame:
    df.coalesce(1).write.parquet(str(folder / "landing"))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(folder / "landing"))


def count_state_rows(stream_df: DataFrame, folder: Path) -> int:
    writer = stream_df.writeStream.outputMode("update").format("noop")
    query = AVAILABLE_NOW.start(writer, str(folder / "checkpoint"))
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_span_tracking_shares_state_rows_across_keys(spark, tmp_path):
    input_df = spark.range(NUM_ROWS).selectExpr(
        "id", "date_from_unix_date(int(id * 2000)) AS date"
    )
    spans_df = track_span_endpoints(
        create_file_stream(input_df, tmp_path), ["id"], ["date"]
    )
    assert 0 < count_state_rows(spans_df, tmp_path) < NUM_ROWS / 2


def test_key_history_shares_state_rows_across_keys(spark, tmp_path):
    input_df = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS person", "id % 7 AS value"
    )
    assert (
        0
        < count_state_rows(
            with_key_history(create_file_stream(input_df, tmp_path), "person"), tmp_path
        )
        < NUM_ROWS / 2
    )
