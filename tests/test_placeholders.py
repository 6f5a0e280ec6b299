"""Tests for placeholder ID tables and the rerun that detects new placeholder IDs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, md5

from tests.builders import Tables
from tests.support import (
    connect_duckdb,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
    table,
)
from wardmetrics import HospitalData
from wardmetrics.cli import main
from wardmetrics.definitions import get_sql_definition
from wardmetrics.jobs.placeholders import find_extended_placeholders, placeholder_rerun
from wardmetrics.operators import skew
from wardmetrics.plans.comorbidity import evidence, persons
from wardmetrics.plans.comorbidity.stays import get_cohort_stays, stay_scores
from wardmetrics.plans.pathways.episodes import build_episodes
from wardmetrics.plans.quality.linkage import linkage_quality
from wardmetrics.streaming.ingest import stream_stay_ingest

PLACEHOLDER_PATIENT_ID = "xxxxxxxxxxxxxxxxx"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = Tables()
    histories = {
        "both sexes": [("1", 40), ("2", 41)],
        "three years apart": [("1", 40), ("1", 44)],
        "two years apart": [("1", 40), ("9", 43)],
        "unstated": [("2", 40), (None, None)],
        PLACEHOLDER_PATIENT_ID: [("1", 1), ("2", 90)],
    }
    for patient, stays in histories.items():
        for year, (sex, age) in enumerate(stays, start=2016):
            tables.stay(patient, f"{year}-05-01", f"{year}-05-02", sex=sex, age=age)
    return tables.write(tmp_path_factory.mktemp("suspects"))


def test_flags_ids_with_conflicting_sex_or_birth_year(spark, folder):
    assert rows(
        find_extended_placeholders(
            HospitalData(spark, folder, [PLACEHOLDER_PATIENT_ID])
        )
    ) == [
        ("both sexes", "sex"),
        ("three years apart", "birth"),
        (PLACEHOLDER_PATIENT_ID, "declared"),
    ]


def test_placeholder_table_applies_to_all_jobs_in_session(spark, folder, tmp_path):
    ids_path = f"{tmp_path}/ids"
    session = spark.newSession()
    table(spark, [("both sexes",)] * 2 + [(None,)], "patient_id string").write.parquet(
        ids_path
    )
    options = [
        "--input",
        folder,
        "--output",
        str(tmp_path),
        "--placeholder-table",
        ids_path,
    ]
    main(["care_episodes", *options], session)
    assert spark.read.parquet(f"{tmp_path}/care_episodes").count() == 6
    assert (
        rows(linkage_quality(session, folder), "stay_count", "unusable") == [(5, 2)] * 2
    )
    assert "unlinked" in str(rows(stream_stay_ingest(session, folder)))
    reasons = dict(rows(find_extended_placeholders(HospitalData(session, folder))))
    assert (
        reasons["both sexes"] == "declared" and reasons["three years apart"] == "birth"
    )
    assert (
        HospitalData(session, folder).fingerprint()
        != HospitalData(spark, folder).fingerprint()
    )


def test_large_placeholder_table_is_not_broadcast_or_inlined(spark, folder, tmp_path):
    synthetic_ids_df = spark.range(1_000_000).select(
        md5(col("id").cast("string")).alias("patient_id")
    )
    synthetic_ids_df.union(table(spark, [("unstated",)], "id string")).write.parquet(
        f"{tmp_path}/ids"
    )
    data = HospitalData(spark, folder).with_placeholder_table(f"{tmp_path}/ids")
    usable_df = data.usable(data.stay_links)
    assert (
        len(usable_df.collect()) == 6 and usable_df.columns == data.stay_links.columns
    )
    plan = usable_df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "unstated" not in plan


def test_both_runs_and_comparison_share_one_history_shuffle(spark, tmp_path):
    tables, num_patients = Tables(), 1000
    for patient in range(num_patients):
        tables.stay(f"p{patient}", "2013-05-01", "2013-05-02")
    session = spark.newSession()
    folder = tables.write(tmp_path)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Detecting suspect IDs requires three additional shuffles.
    assert (
        num_patients
        <= count_shuffled_rows(session, lambda: placeholder_rerun(session, folder))
        < 5 * num_patients
    )


@pytest.mark.parametrize("name, scans", [("diagnoses", 1), ("care_findings", 2)])
def test_both_runs_share_evidence_scans(spark, tmp_path, name, scans):
    tables, num_rows = Tables(), 2000
    tables.person("p")
    # These codes match no code list, so they never reach a result and only input scans are counted.
    tables.stay("p", "2016-05-01", "2016-05-02", diagnoses=["R05", "R51"])
    for origin in ("ATC", "GHM"):
        tables.add("care_findings", person_id="p", origin=origin, category=5)
    tables.rows[name] *= num_rows // 2
    folder = tables.write(tmp_path)
    assert (
        count_scanned_rows(spark, lambda: placeholder_rerun(spark, folder)) // num_rows
        == scans
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_both_runs_match_standalone_runs_with_null_shared_and_duplicate_ids(
    spark, splitting_spark, tmp_path, monkeypatch, crowded
):
    tables = Tables()
    for patient, codes in {
        "mixed": ["C78", "I21"],
        "sound": ["C50", "I21"],
        None: ["I50"],
    }.items():
        for year, sex in [(2016, "1"), (2023, "2" if patient == "mixed" else None)] * 3:
            stay = dict(diagnoses=codes * 2, sex=sex, age=year - 1970)
            tables.stay(patient, f"{year}-05-01", f"{year}-05-02", **stay)
        tables.person("holds all", patient_id=patient)
    for person in ("twin", "twin", None, "undated"):
        tables.person(
            person, None if person == "undated" else "2015-01-01", patient_id="mixed"
        )
        tables.add("long_term_conditions", person_id=person, code="E119")
        tables.add("care_findings", person_id=person, origin="GHM", category=2)
    session = splitting_spark if crowded else spark
    folder = tables.write(tmp_path / "in")
    with monkeypatch.context() as patch:
        if crowded:
            patch.setattr(skew, "MAX_LOOKUP_ROWS", 0)
        report = rows(placeholder_rerun(session, folder, tmp_path / "out"))

    def run_standalone(data: HospitalData) -> dict[str, Counter]:
        condition_masks = persons.build_condition_masks(data)
        results = {
            "person_conditions": persons.masks_to_pairs(condition_masks),
            "person_comorbidity_score": persons.person_scores(condition_masks),
            "lookback_evidence": evidence.get_lookback_records(data),
            "stay_comorbidity_score": stay_scores(
                get_cohort_stays(data.of_files([2023]))
            ),
            "care_episodes": build_episodes(data),
        }
        return {job: Counter(rows(result_df)) for job, result_df in results.items()}

    first_results = run_standalone(HospitalData(spark, folder))
    rerun_results = run_standalone(HospitalData(spark, folder, ["mixed"]))
    assert len(report) == 5
    for job, *counts in report:
        old, new = first_results[job], rerun_results[job]
        assert old != new
        assert counts == [
            1,
            *(counter.total() for counter in (old, new, old - new, new - old)),
        ]
        for run_name, expected in {"first": old, "rerun": new}.items():
            assert (
                Counter(rows(spark.read.parquet(f"{tmp_path}/out/{run_name}/{job}")))
                == expected
            )


def test_rerun_matches_sql_definitions_with_suspect_ids_masked(
    spark, sample_dir, tmp_path
):
    report = rows(placeholder_rerun(spark, sample_dir, tmp_path))
    jobs = [job for job, *_ in report]
    with connect_duckdb(sample_dir) as conn:
        first_results = [
            Counter(conn.sql(get_sql_definition(job)).fetchall()) for job in jobs
        ]
        conn.sql(get_sql_definition("suspect_patients")).to_table("suspects")
        suspect_ids = sorted(conn.table("suspects").fetchall())
        for name in ("stay_links", "beneficiaries"):
            mask_expr = f"if(patient_id IN (FROM suspects), '{PLACEHOLDER_PATIENT_ID}', patient_id) AS patient_id"
            conn.sql(f"SELECT * REPLACE ({mask_expr}) FROM {name}").to_table(
                f"new_{name}"
            )
            conn.table(f"new_{name}").create_view(name)
        rerun_results = [
            Counter(conn.sql(get_sql_definition(job)).fetchall()) for job in jobs
        ]

    assert len(report) == 5 and suspect_ids
    for report_row, job, old, new in zip(
        report, jobs, first_results, rerun_results, strict=True
    ):
        counts = [counter.total() for counter in (old, new, old - new, new - old)]
        assert report_row == (job, len(suspect_ids), *counts)
        for run_name, expected in {"first": old, "rerun": new}.items():
            assert (
                Counter(rows(spark.read.parquet(f"{tmp_path}/{run_name}/{job}")))
                == expected
            )
    placeholders_df = spark.read.parquet(f"{tmp_path}/placeholders")
    assert (
        rows(placeholders_df.where("reason != 'declared'"), "patient_id") == suspect_ids
    )
    assert placeholders_df.count() == len(suspect_ids) + 2
