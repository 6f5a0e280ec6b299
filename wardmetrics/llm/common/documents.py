"""Helpers for reading corpus tables and joining per-document decisions back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage import files

# Composite join key that distinguishes documents even when ids are duplicated or null.
KEY = ("id", "version")
KEY_SCHEMA = "id long, version int"

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def key_columns() -> list[Column]:
    """Return the document id and text hash. Null ids become a sentinel that sorts last."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        F.hash("text").alias("version"),
    ]


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents with a materialized table that has at most one row per ``KEY``.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    Texts are shuffled only if ``decisions`` is too large to broadcast.
    """
    return lookup_join(
        docs.select(*key_columns(), struct("*").alias("row")), decisions, KEY, how
    )
