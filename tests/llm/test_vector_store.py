"""Tests for the embedding compression round trip and codebook reuse on later batches."""

import numpy as np
import pytest
from pyspark.sql.functions import reverse

from tests.support import rows, table
from wardmetrics.llm.vector_codes import QuantisationConfig
from wardmetrics.llm.vector_store import compress_embeddings, restore_embeddings

SETTINGS = QuantisationConfig(parts=4, entries=8, scale=100, iterations=1)


def write_input_folder(spark, data: list[tuple], folder) -> str:
    input_df = table(spark, data, "vec_id long, embedding array<double>")
    input_df.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_reconstruction_error_matches_stored_error_and_codebooks_are_reusable(
    spark, tmp_path
):
    vectors = np.random.default_rng(1).normal(size=(60, 8))
    data = [*enumerate(vectors.tolist()), (60, None)]
    encoded_df = compress_embeddings(
        spark, write_input_folder(spark, data, tmp_path), tmp_path, SETTINGS
    )
    _, errors, restored = zip(*rows(restore_embeddings(spark, tmp_path)), strict=True)
    residuals = np.floor(SETTINGS.scale * vectors) - np.floor(
        SETTINGS.scale * np.array(restored)
    )
    assert (residuals**2).sum(axis=1).tolist() == list(errors)

    next_batch_dir = write_input_folder(spark, data[40:], tmp_path / "later")
    codebooks_df = spark.read.parquet(f"{tmp_path}/codebooks")
    assert (
        rows(compress_embeddings(spark, next_batch_dir, codebooks=codebooks_df))
        == rows(encoded_df)[40:]
    )
    corrupted_df = codebooks_df.withColumn("components", reverse("components"))
    with pytest.raises(ValueError, match="digest"):
        compress_embeddings(spark, next_batch_dir, codebooks=corrupted_df)


def test_empty_input_round_trips_and_empty_codebooks_are_rejected(spark, tmp_path):
    compress_embeddings(
        spark, write_input_folder(spark, [], tmp_path), tmp_path, SETTINGS
    )
    assert restore_embeddings(spark, tmp_path).collect() == []
    with pytest.raises(ValueError, match="no rows"):
        compress_embeddings(
            spark, tmp_path, codebooks=spark.read.parquet(f"{tmp_path}/codebooks")
        )
