"""Check approximate counts, audit sampling and peer groups against exact results."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
from pytest import approx

from tests.builders import FACILITY, Tables
from tests.support import rows, query_rows
from wardmetrics.jobs.exports import distinct_patients_approx
from wardmetrics.plans.activity.patients import returning_patients_approx
from wardmetrics.plans.activity.peers import facility_peer_groups
from wardmetrics.plans.quality.audit import coding_audit_sample
from wardmetrics.sources.schemas import SCHEMAS

USABLE_LINKS_SQL = (
    "stay_links WHERE patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX')"
)


def test_distinct_patient_counts_are_within_tolerance_at_every_cube_level(
    spark, sample_dir
):
    exact = query_rows(
        sample_dir,
        "SELECT file_year, facility_id, count(*), count(DISTINCT patient_id) "
        f"FROM {USABLE_LINKS_SQL} GROUP BY CUBE (file_year, facility_id)",
    )
    expected = [(*row[:3], approx(row[3], rel=0.03, abs=1)) for row in exact]
    assert rows(distinct_patients_approx(spark, sample_dir)) == expected


def test_patient_counts_exclude_null_and_placeholder_ids(spark, tmp_path):
    tables = Tables()
    for patient in ("a", "a", "A", "", None, "xxxxxxxxxxxxxxxxx"):
        tables.stay(patient, "2020-01-01", "2020-01-01")
    for patient in ("b", "xxxxxxxxxxxxxxxxx"):
        tables.stay(patient, "2022-01-01", "2022-01-01")
    input_dir = tables.write(tmp_path)
    assert (2020, FACILITY, 4, 3) in rows(distinct_patients_approx(spark, input_dir))
    assert rows(returning_patients_approx(spark, input_dir)) == [(2020, 2022, 4, 0)]


def test_returning_patient_counts_are_within_tolerance_beyond_sketch_capacity(
    spark, tmp_path
):
    patients = {
        2020: range(300_000),
        2021: range(200_000, 500_000),
        2022: range(499_000, 700_000),
    }
    for year, ids in patients.items():
        links = spark.range(ids.start, ids.stop).selectExpr("string(id) AS patient_id")
        links = links.to(SCHEMAS["stay_links"]).drop("file_year")
        links.write.parquet(f"{tmp_path}/stay_links.parquet/file_year={year}")
    expected = []
    for year_a, year_b in combinations(patients, 2):
        overlap = len(set(patients[year_a]).intersection(patients[year_b]))
        union = len(patients[year_a]) + len(patients[year_b]) - overlap
        expected.append(
            (year_a, year_b, approx(union, rel=0.02), approx(overlap, abs=0.01 * union))
        )
    assert rows(returning_patients_approx(spark, tmp_path)) == expected


def test_audit_sample_has_expected_size_and_weight_per_stratum(spark, sample_dir):
    stays = query_rows(sample_dir, "SELECT file_year, facility_id, stay_id FROM stays")
    expected = {}
    for stratum, stratum_size in Counter(stay[:2] for stay in stays).items():
        sample_size = min(stratum_size, max(5, math.ceil(stratum_size / 100)))
        expected[*stratum, stratum_size, stratum_size / sample_size] = sample_size
    sampled_rows = rows(coding_audit_sample(spark, sample_dir))
    assert Counter((*row[:2], *row[3:]) for row in sampled_rows) == expected
    assert len({row[:3] for row in sampled_rows} & set(stays)) == len(sampled_rows)


def test_peer_groups_converge_and_fit_no_worse_than_surgery_share_quartiles(
    spark, sample_dir
):
    stays = query_rows(
        sample_dir,
        "SELECT facility_id, left(ghm, 3) FROM stays "
        "WHERE ghm IS NOT NULL AND facility_id NOT IN (SELECT code FROM code_lists)",
    )
    counts = pd.crosstab(*map(np.array, zip(*stays, strict=True)))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    peers = (
        facility_peer_groups(spark, sample_dir)
        .toPandas()
        .set_index("facility_id")
        .sort_index()
    )
    assert list(peers.peer_group.unique()) == [1, 2, 3, 4]
    assert peers.stay_count.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(peers.peer_group).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(peers.distance) == approx(
        distances[range(len(peers)), peers.peer_group - 1]
    )
    assert list(peers.distance) == approx(distances.min(axis=1))

    surgery_share = counts.filter(regex="C$").sum(axis=1) / counts.sum(axis=1)
    quartiles = 4 * (surgery_share.rank(method="first") - 1) // len(surgery_share)
    baseline_residuals = (
        profiles - profiles.groupby(quartiles).transform("mean")
    ).to_numpy()
    assert (peers.distance**2).sum() <= (baseline_residuals**2).sum()
