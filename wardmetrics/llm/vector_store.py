"""Store compressed embeddings together with the codebooks needed to decode them."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardmetrics.llm.common.documents import read_table
from wardmetrics.llm.vector_codes import Codebooks, QuantisationConfig, fit_codes
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import scratch_scope

_CODEBOOKS_SCHEMA = "shape array<int>, components array<long>, scale int, sha256 string"


def compress_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quantisation: QuantisationConfig = QuantisationConfig(),
    codebooks: DataFrame | None = None,
) -> DataFrame:
    """Compress embeddings to one byte per subvector and write them with their codebooks.

    The ``codes`` and ``codebooks`` tables are overwritten together. Passing ``codebooks`` from an
    earlier run skips fitting and produces codes comparable with that run's. Rows with a null or
    non-finite vector are dropped, and empty input produces no codes.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    output = OutputFolder(spark, output_dir)
    with scratch_scope():
        if codebooks is None:
            fitted_codebooks, encoded_df = fit_codes(embeddings, quantisation)
        else:
            fitted_codebooks = read_codebooks(codebooks)
            if not fitted_codebooks.entries.size:
                raise ValueError(
                    "These codebooks were fitted on no rows, so they can code none"
                )
            encoded_df = fitted_codebooks.encode(embeddings)
        with output.changing() as transaction:
            encoded_df.write.parquet(transaction.replace("codes"))
            _codebooks_to_df(spark, fitted_codebooks).write.parquet(
                transaction.replace("codebooks")
            )
    return spark.read.schema(encoded_df.schema).parquet(output.path("codes"))


def restore_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct approximate embeddings from a folder written by ``compress_embeddings``."""
    folder = OutputFolder(spark, data_dir)
    codebooks = read_codebooks(spark.read.parquet(folder.path("codebooks")))
    encoded_df = spark.read.parquet(folder.path("codes"))
    return encoded_df.withColumn("embedding", codebooks.decode(col("code"))).drop(
        "code"
    )


def read_codebooks(codebooks_df: DataFrame) -> Codebooks:
    """Load a ``codebooks`` table, raising ``ValueError`` if its row count or checksum is wrong."""
    rows = codebooks_df.take(2)
    if len(rows) != 1:
        raise ValueError("A table of codebooks must have exactly one row")
    (row,) = rows
    codebooks = Codebooks(
        np.array(row.components, np.int64).reshape(row.shape), row.scale
    )
    if codebooks.sha256 != row.sha256:
        raise ValueError("The codebooks do not match their digest")
    return codebooks


def _codebooks_to_df(spark: SparkSession, books: Codebooks) -> DataFrame:
    row = books.entries.shape, books.entries.ravel(), books.scale, books.sha256
    return from_rows(spark, [row], StructType.fromDDL(_CODEBOOKS_SCHEMA))
