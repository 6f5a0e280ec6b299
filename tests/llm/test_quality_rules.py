"""Tests for text statistics and minimum covariance determinant (MCD) outlier detection."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, struct

from tests.llm.corpus import (
    SYLLABLES,
    run_sql_definition,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_table, rows, table
from wardmetrics.llm.quality_rules import apply_quality_rules, text_statistics
from wardmetrics.llm.queries import quality_outliers
from wardmetrics.llm.robust_covariance import chi_square_quantile, add_robust_distances

POINTS_SCHEMA = "n int, group string, x double, y double"


def test_text_statistics_match_hand_computed_values(spark):
    multiline_text = "x<y 😀\n \n \nx<y 😀\nx<y 😀 "
    texts = [None, " \n\x0b", "a b c d a b c", "a a a a", multiline_text, "A b c a b c"]
    stats_df = text_statistics(documents(spark, texts))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert rows(stats_df, "doc_id", *count_columns) == [
        (0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
        (2, 7, 7, 0, 0, 6),
        (3, 4, 4, 0, 0, 4),
        (4, 6, 12, 3, 1, 6),
        (5, 6, 6, 0, 0, 0),
    ]


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def compute_robust_distances_2d(points_df, noise_variance: float = 1e-4):
    return add_robust_distances(
        points_df, struct("group"), [col("x"), col("y")], [lit(noise_variance)] * 2
    )


def brute_force_distances(points: np.ndarray) -> np.ndarray:
    """Compute squared reweighted MCD distances for 2D points by searching every 75% subset."""

    def compute_distances(subset: np.ndarray, fraction: float) -> np.ndarray:
        # Proportion of variance retained by the central `fraction` of a bivariate normal.
        variance_ratio = 1 + (1 - fraction) * np.log(1 - fraction) / fraction
        deviations = points - subset.mean(axis=0)
        return variance_ratio * np.sum(
            deviations @ np.linalg.inv(np.cov(subset.T, bias=True)) * deviations, axis=1
        )

    subsets = points[list(combinations(range(len(points)), len(points) * 3 // 4))]
    centred = subsets - subsets.mean(axis=1, keepdims=True)
    best_subset = subsets[np.linalg.det(centred.mT @ centred).argmin()]
    return compute_distances(
        points[compute_distances(best_subset, 0.75) <= -2 * np.log(0.025)], 0.975
    )


def test_distances_match_brute_force_and_degenerate_group_uses_noise_variance(spark):
    rng, groups = np.random.default_rng(1), {}
    for name in "abcdef":
        angles = rng.uniform(0, 0.3, 15) + np.arange(15) * 2 * np.pi / 15
        ring = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(
            0.8, 1, (15, 1)
        )
        outliers = rng.normal([6, 0], 1, (5, 2))
        groups[name] = np.vstack([ring, outliers]) @ (
            np.eye(2) + rng.uniform(-0.4, 0.4, (2, 2))
        )
    expected = [
        distance
        for points in groups.values()
        for distance in brute_force_distances(points)
    ]
    groups["flat"] = np.array([[3.0, 3.0]] * 19 + [[3.0, 3.1]])
    expected += [0] * 19 + [0.1**2 / 1e-4]

    point_rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = table(
        spark, [(n, *p) for n, p in enumerate(point_rows)] * 2, POINTS_SCHEMA
    )
    actual = dict(rows(compute_robust_distances_2d(points_df), "n", "distance"))
    assert list(actual.values()) == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_outliers_are_detected_per_source(spark):
    def make_text(seed: int, suffixes: list[str]) -> str:
        return generate_text(
            seed,
            300,
            [syllable + suffix for syllable in SYLLABLES for suffix in suffixes],
        )

    short_suffixes, long_suffixes = [""], ["n", "nt"]
    docs = [
        (n, "xx", "short", make_text(n, short_suffixes if n else long_suffixes))
        for n in range(40)
    ]
    docs += [(40 + n, "xx", "long", make_text(n, long_suffixes)) for n in range(40)]
    quality_df = apply_quality_rules(
        table(spark, docs, "doc_id long, lang string, source string, text string")
    )
    assert rows(quality_df.where("NOT kept"), "doc_id") == [(0,)]


def test_per_group_covariance_is_robust_to_20_percent_outliers(spark):
    rng, points, expected = np.random.default_rng(0), [], []
    for group, correlation in [("rising", 0.9), (None, -0.9)]:
        covariance = np.array([[1, correlation], [correlation, 1]])
        inliers = rng.multivariate_normal([0, 0], covariance, 1600)
        # These points are typical on each axis and in the other group, but violate their own group's correlation.
        outliers = rng.normal([1.5, -1.5 * correlation], 0.1, (400, 2))
        group_points = np.vstack([inliers, outliers])
        points += [(group, x, y) for x, y in group_points.tolist()]
        expected += list(
            np.einsum(
                "ni,ij,nj->n", group_points, np.linalg.inv(covariance), group_points
            )
        )
    points += [("tiny", 0.0, 0.0), ("tiny", 40.0, 0.0)]

    point_rows = [(i, *point) for i, point in enumerate(points)]
    points_df = table(spark, point_rows, POINTS_SCHEMA)
    distances_df = compute_robust_distances_2d(points_df)
    *actual, inlier_distance, outlier_distance = [
        distance for _, distance in rows(distances_df, "n", "distance")
    ]
    assert actual == pytest.approx(expected, rel=0.25, abs=0.3)
    assert inlier_distance < 1 and outlier_distance > 100


def test_sample_statistics_match_sql_definition_and_kept_flags_match_labels(
    spark, sample_dir
):
    quality_df = quality_outliers(spark, sample_dir)
    stats = quality_df.drop("kept", "distance").toArrow()
    assert_same_table(stats, run_sql_definition("text_statistics", sample_dir))
    labelled_df = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    acceptance_rate_col = avg(col("kept").cast("int"))
    acceptance_rates = dict(
        rows(
            labelled_df.where("NOT base_failed")
            .groupBy("quality")
            .agg(acceptance_rate_col)
        )
    )
    assert acceptance_rates[0] < 0.05 and acceptance_rates[1] > 0.98


def test_all_edge_case_rows_are_evaluated_without_python_udfs(spark):
    docs_df = create_edge_case_documents(spark)
    quality_df = apply_quality_rules(docs_df)
    actual = rows(quality_df, "doc_id", "base_failed", "kept")
    assert [doc_id for doc_id, failed, _ in actual if failed] == [
        None,
        -5,
        1,
        2,
        3,
        4,
        5,
        7,
    ]
    assert [doc_id for doc_id, _, kept in actual if kept] == [None, 6, 8, 8, 9, 9]
    for df in (quality_df, text_statistics(docs_df)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert apply_quality_rules(create_edge_case_documents(spark).limit(0)).isEmpty()
