"""Tests for product quantisation with active centroids, against brute-force Lloyd's algorithm."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import nulls_first, rows, table
from wardmetrics.llm import queries, vector_codes
from wardmetrics.llm.vector_codes import Codebooks, QuantisationConfig, fit_codes

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_kmeans(
    vectors: list[list[float]], config: QuantisationConfig
) -> tuple[list, list]:
    """Return the codebooks and each vector's (code, error), seeding from the first vectors."""
    subvector_dim = len(vectors[0]) // config.parts
    codebooks, assignments = [], []
    for start in range(0, len(vectors[0]), subvector_dim):
        points = [
            [math.floor(config.scale * x) for x in v[start : start + subvector_dim]]
            for v in vectors
        ]
        centroids = points[: config.entries]
        for iterations_left in reversed(range(config.iterations + 1)):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(p, c)), i)
                    for i, c in enumerate(centroids)
                )
                for p in points
            ]
            for index in range(len(centroids)) if iterations_left else []:
                if cluster := [
                    p
                    for p, (_, cluster_id) in zip(points, nearest)
                    if cluster_id == index
                ]:
                    centroids[index] = [
                        sum(values) // len(cluster) for values in zip(*cluster)
                    ]
        codebooks.append(centroids)
        assignments.append(nearest)
    return codebooks, [
        (bytes(i for _, i in pairs), sum(d for d, _ in pairs))
        for pairs in zip(*assignments)
    ]


@pytest.mark.parametrize("iterations", [0, 2, 9])
def test_codes_match_reference_kmeans_with_many_ties(spark, iterations):
    rng = random.Random(iterations)
    config = QuantisationConfig(3, 12, scale=4, iterations=iterations)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(200)]
    vectors[1::3] = [vectors[0]] * len(vectors[1::3])
    input_df = table(spark, list(enumerate(vectors))[::-1], VECTORS_SCHEMA).repartition(
        5
    )
    codebooks, encoded_df = fit_codes(input_df, config)
    expected_codebooks, expected_codes = reference_kmeans(vectors, config)
    assert codebooks.entries.tolist() == expected_codebooks
    assert [row[1:] for row in rows(encoded_df)] == expected_codes
    assert rows(codebooks.encode(input_df)) == rows(encoded_df)


def test_reassign_searches_only_moved_centroids_if_assigned_centroid_is_unchanged(
    monkeypatch,
):
    points = np.array([0, 4, 5, 10, 15, 16, 21, 29]).reshape(-1, 1, 1)
    old, new = (
        Codebooks(np.reshape(c, (1, 4, 1)), 1)
        for c in ([-9, 10, 30, 23], [0, 10, 30, 20])
    )
    before = old.assign(points)
    expected = new.assign(points)
    searches = []
    original_nearest = vector_codes._nearest

    def spy_nearest(subvectors, centroids):
        searches.append((subvectors.ravel().tolist(), centroids.ravel().tolist()))
        return original_nearest(subvectors, centroids)

    monkeypatch.setattr(vector_codes, "_nearest", spy_nearest)
    after = new.reassign(points, before, np.array([[True, False, False, True]]))
    assert searches == [([4, 5, 10, 15, 16, 29], [0, 20]), ([0, 21], [0, 10, 30, 20])]
    assert after.codes.ravel().tolist() == [0, 0, 0, 1, 1, 3, 3, 2]
    assert np.array_equal(after, expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 0.0], [0.0, math.inf], [-math.inf]]
    valid_rows = [
        (1, [-0.001, 0.5, 0.25]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (None, [1.0, 1.0, 1.0]),
    ]
    input_df = table(
        spark,
        [*((0, vector) for vector in invalid_vectors), *valid_rows[::-1]],
        VECTORS_SCHEMA,
    )
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "vector",
        "distances",
        "dotted.name",
        "_0",
    ]
    input_df = input_df.withColumns(
        dict.fromkeys([*extra_columns, "code", "Error"], lit("mine"))
    )
    config = QuantisationConfig(parts=2, entries=4)
    codebooks, encoded_df = fit_codes(input_df, config)

    expected_codebooks, expected_codes = reference_kmeans(
        [(v + [0] * 4)[:4] for _, v in valid_rows], config
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert encoded_df.columns == ["vec_id", *extra_columns, "code", "error"]
    expected_rows = [
        (vec_id, *["mine"] * len(extra_columns), *encoded)
        for (vec_id, _), encoded in zip(valid_rows, expected_codes)
    ]
    assert rows(encoded_df) == sorted(expected_rows, key=nulls_first)


def test_large_components_are_clipped_and_empty_input_gives_empty_codebooks(spark):
    input_df = table(spark, [(1, [1e308] * 64), (2, [-1e308] * 64)], VECTORS_SCHEMA)
    _, encoded_df = fit_codes(input_df, QuantisationConfig(entries=1, iterations=0))
    assert 2**62 < rows(encoded_df, "error")[1][0] < 2**63
    codebooks, encoded_df = fit_codes(input_df.limit(0))
    assert encoded_df.isEmpty() and codebooks.sha256 == hashlib.sha256().hexdigest()


def test_decode_error_is_within_half_a_quantisation_step_with_one_centroid_per_vector(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(200, 32))
    input_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    codebooks, encoded_df = fit_codes(input_df, QuantisationConfig(entries=256))
    decoded = [
        vector
        for _, vector in rows(
            encoded_df.select("vec_id", codebooks.decode(col("code")))
        )
    ]
    assert np.abs(decoded - vectors).max() <= 0.5 / 256


def test_sample_report_matches_reference_kmeans(spark, sample_dir, tmp_path):
    sample = (
        pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    ids = sample["vec_id"]
    labels = [label or None for label in sample["label"]]
    input_df = table(
        spark,
        zip(ids, sample["embedding"], labels),
        "vec_id long, embedding array<float>, label int",
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    codebooks, expected_codes = reference_kmeans(
        sample["embedding"], QuantisationConfig()
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, (_, error) in zip(labels, expected_codes):
        error_by_label[label] += error
    assert rows(queries.vector_codes(spark, tmp_path)) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, (code, error) in zip(ids, labels, expected_codes)
    ]
