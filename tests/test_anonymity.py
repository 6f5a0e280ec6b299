"""Brute-force checks that equivalence classes are k-anonymous, disjoint and cannot be split."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import Tables
from tests.support import nulls_first, rows, count_shuffled_rows, query_rows, table
from wardmetrics.jobs import publication
from wardmetrics.operators.anonymity import generalise

MEMBERS_SCHEMA = "key int, subject string, class int, cell string, row int"
QUASI_IDENTIFIERS = ["class", "cell", "row"]

ELIGIBLE_STAYS_SQL = """
SELECT file_year, facility_id, stay_id, patient_id, file_year, sex, age, residence, los_days
FROM stays JOIN stay_links USING (file_year, facility_id, stay_id)
WHERE patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX')
  AND facility_id NOT IN (SELECT code FROM code_lists WHERE list_name = 'duplicate_facility')
"""


def assert_valid_anonymisation(
    records: list[tuple], generalised: list[tuple], k: int
) -> None:
    """Assert that the equivalence classes are k-anonymous, disjoint and cannot be split.

    Each record holds a subject and its quasi-identifiers. The matching generalised row holds
    the ranges of its class, followed by the class's row count and distinct subject count.
    """
    subjects, *quasi_identifiers = zip(*records, strict=True)
    domains = [
        sorted(set(values), key=lambda value: nulls_first([value]))
        for values in quasi_identifiers
    ]
    ranks = [{value: rank for rank, value in enumerate(domain)} for domain in domains]
    points = np.array(
        [list(map(rank.get, values)) for rank, values in zip(ranks, quasi_identifiers)]
    ).T
    classes = defaultdict(list)
    for index, (_, class_key) in enumerate(zip(records, generalised, strict=True)):
        classes[class_key].append(index)

    lows = np.array([points[indices].min(axis=0) for indices in classes.values()])
    highs = np.array([points[indices].max(axis=0) for indices in classes.values()])
    for (class_key, indices), low, high in zip(
        classes.items(), lows, highs, strict=True
    ):
        class_subjects = np.array([subjects[index] for index in indices])
        ranges = [
            domain[bound]
            for domain, *bounds in zip(domains, low, high)
            for bound in bounds
        ]
        assert (
            class_key == (*ranges, len(indices), len(set(class_subjects)))
            and len(set(class_subjects)) >= k
        )
        assert ((lows <= high) & (highs >= low)).all(axis=1).sum() == 1
        for values in points[indices].T:
            for split in set(values):
                assert (
                    min(
                        len(set(class_subjects[values <= split])),
                        len(set(class_subjects[values > split])),
                    )
                    < k
                )


def test_classes_are_valid_and_independent_of_partitioning(spark):
    rng = random.Random(3)

    def make_record(index: int) -> tuple:
        subject = "frequent" if index % 3 == 0 else f"s{rng.randrange(150)}"
        values = [
            rng.choice([None, *range(9)]),
            rng.choice([None, *"aBé😀￿"]),
            index % 50,
        ]
        return (subject, *([4, "a", None] if index % 3 == 1 else values))

    records = list(map(make_record, range(600)))
    input_df = table(
        spark, [(key, *values) for key, values in enumerate(records)], MEMBERS_SCHEMA
    )
    single_task_rows = rows(generalise(input_df, QUASI_IDENTIFIERS, "subject", 5))
    assert_valid_anonymisation(records, [row[5:] for row in single_task_rows], 5)
    assert (
        rows(generalise(input_df.repartition(3), QUASI_IDENTIFIERS, "subject", 5, 90))
        == single_task_rows
    )


def test_rows_are_shuffled_once_regardless_of_split_depth(spark):
    num_rows = 16_000
    input_df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id", "id % 97 AS a", "id % 89 AS b"
    )

    def run_generalise() -> None:
        assert (
            generalise(input_df, ["a", "b"], "id", 5, num_rows // 6).count() == num_rows
        )

    assert num_rows <= count_shuffled_rows(spark, run_generalise) < 1.5 * num_rows


@pytest.mark.parametrize(
    "subjects, classes", [(0, []), (4, []), (5, [(20, 5)]), (9, [(36, 9)])]
)
def test_k_threshold_counts_distinct_subjects_not_rows(spark, subjects, classes):
    data = [(0, f"s{index}", index, "a", None) for index in range(subjects)] * 4
    generalised_df = generalise(
        table(spark, data, MEMBERS_SCHEMA), QUASI_IDENTIFIERS, "subject", 5
    )
    assert (
        rows(generalised_df.select("class_rows", "class_subjects").distinct())
        == classes
    )


def test_research_extract_is_k_anonymous_and_omits_identifiers(
    spark, sample_dir, shuffled_dir, tmp_path
):
    stays = query_rows(sample_dir, ELIGIBLE_STAYS_SQL)
    actual = rows(publication.research_stay_extract(spark, sample_dir, tmp_path))
    assert [row[:3] for row in actual] == [stay[:3] for stay in stays]
    assert_valid_anonymisation(
        [stay[3:] for stay in stays], [row[3:] for row in actual], 11
    )
    assert rows(publication.research_stay_extract(spark, shuffled_dir)) == actual

    published_df = spark.read.parquet(f"{tmp_path}/research_stays")
    assert published_df.columns == [*publication.RANGE_COLUMNS, "ghm"]
    assert rows(published_df.drop("ghm")) == sorted(
        (row[3:-2] for row in actual), key=nulls_first
    )


def test_nothing_is_published_if_k_anonymity_is_violated(spark, tmp_path, monkeypatch):
    def skip_generalisation(stays_df, quasi_identifiers, *_):
        return stays_df.withColumns(
            {
                f"{c}_{bound}": col(c)
                for c in quasi_identifiers
                for bound in ("low", "high")
            }
        )

    tables = Tables()
    for patient in range(12):
        tables.stay(
            f"p{patient}", "2020-05-01", "2020-05-02", age=40 if patient else 99
        )
    monkeypatch.setattr(publication, "generalise", skip_generalisation)
    with pytest.raises(publication.DisclosureError, match="too few"):
        publication.research_stay_extract(
            spark, tables.write(tmp_path), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()
