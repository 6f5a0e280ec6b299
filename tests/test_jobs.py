"""Tests for batch job outputs, failure recovery and reruns."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import FACILITY, Tables, day
from tests.support import (
    list_data_files,
    files_by_year,
    find_rewritten_years,
    rows,
    fail_after_year,
    fail_after_call,
)
from wardmetrics import HospitalData
from wardmetrics.cli import main
from wardmetrics.jobs import (
    comorbidity,
    exports,
    indicators,
    occupancy,
    population,
    surgery,
)
from wardmetrics.jobs.readmission import readmission_surgical_cohort
from wardmetrics.plans.comorbidity.persons import compute_corrections
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.versioned import VersionedTable


def hospital() -> Tables:
    tables = Tables()
    tables.stay("p", "2012-03-01", "2012-03-05", ghm="08C481")
    tables.stay("p", "2012-03-20", "2012-03-20", exit_mode="9")
    tables.stay(
        "p", "2016-05-01", "2016-05-02", diagnoses=["I21", "E119", "C50", "C78"]
    )
    for year in (2018, 2019, 2020, 2023):
        stay_date = f"{year}-06-01"
        tables.stay(
            "p", stay_date, stay_date, ghm="08C481", acts=["X"], diagnoses=["I21"]
        )
    tables.person("p")
    return tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return hospital().write(tmp_path_factory.mktemp("hospital"))


def read_column_in_file_order(path, column):
    return [
        value
        for file in list_data_files(path)
        for value in pq.read_table(file)[column].to_pylist()
    ]


def test_cohort_job_writes_base_and_enriched_cohort_idempotently(
    spark, folder, tmp_path
):
    for _ in range(2):
        readmission_surgical_cohort(spark, folder, tmp_path)
    assert rows(spark.read.parquet(f"{tmp_path}/surgical_base"), "seq", "excluded") == [
        (1, False),
        (2, False),
    ]
    cohort = spark.read.parquet(f"{tmp_path}/surgical_cohort")
    assert rows(cohort, "couple", "died", "major", "root", "severity", "care_type") == [
        (1, False, "08", "08C48", "1", "CH"),
        (2, True, "04", "04M05", "1", "X0"),
    ]


def test_occupancy_resumes_from_incomplete_years(spark, folder, tmp_path):
    with fail_after_year(2023):
        occupancy.bed_occupancy_daily(spark, folder, tmp_path)
    before = files_by_year(tmp_path / "daily_occupancy")
    resumed = occupancy.bed_occupancy_daily(spark, folder, tmp_path)
    assert rows(resumed, "census_date", "patients") == [
        (day(f"{year}-06-01"), 1) for year in (2018, 2019, 2020, 2023)
    ]
    assert find_rewritten_years(tmp_path / "daily_occupancy", before) == [2023]


def test_correction_with_same_file_size_recomputes_only_affected_years(spark, tmp_path):
    input_dir = hospital().write(tmp_path / "in", without="unit_beds")
    output = tmp_path / "out"

    def write_unit_beds(year: int, bed_count: int) -> int:
        path = Path(
            input_dir, "unit_beds.parquet", f"file_year={year}", "units.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        unit = {"facility_id": [FACILITY], "unit_type": ["01A"]}
        pq.write_table(
            pa.table(unit | {"bed_count": pa.array([bed_count], pa.int32())}), path
        )
        return path.stat().st_size

    file_sizes = {year: write_unit_beds(year, 2) for year in (2018, 2023)}
    occupancy.bed_occupancy_daily(spark, input_dir, output)
    before = files_by_year(output / "daily_occupancy")
    assert write_unit_beds(2023, 4) == file_sizes[2023]
    corrected = occupancy.bed_occupancy_daily(spark, input_dir, output)
    assert [count for _, count in rows(corrected, "census_date", "beds")] == [
        2,
        None,
        None,
        4,
    ]
    assert find_rewritten_years(output / "daily_occupancy", before) == [2023]


def test_volumes_resume_without_duplicates_and_overwrite_previous_run(
    spark, folder, tmp_path
):
    def run(**options):
        surgery.surgery_volume_tables(spark, folder, tmp_path, **options)
        return rows(spark.read.parquet(f"{tmp_path}/facility_act_volumes"))

    with fail_after_year(2023):
        run()
    before = files_by_year(tmp_path / "facility_volumes")
    expected = [(FACILITY, "X", 1, 1, year) for year in (2018, 2019, 2020, 2023)]
    assert run() == expected
    assert find_rewritten_years(tmp_path / "facility_volumes", before) == [2023]
    assert run(years=[2020]) == expected[2:3]
    assert run(years=[2018, 2019]) == expected[:2]


def test_missing_column_fails_job_before_writing(spark, tmp_path):
    input_dir = hospital().write(tmp_path / "in")
    (stays_file,) = Path(input_dir, "stays.parquet").iterdir()
    pq.write_table(pq.read_table(stays_file).drop_columns("age"), stays_file)
    for job in (readmission_surgical_cohort, comorbidity.person_conditions):
        with pytest.raises(ValueError, match="stays.age should be int but is missing"):
            job(spark, input_dir, tmp_path / "out")
    with pytest.raises(ValueError, match="stays.age"):
        HospitalData(spark, input_dir).stream("stays")
    assert not (tmp_path / "out").exists()


def test_stored_stay_scores_include_stay_attributes(spark, folder, tmp_path):
    comorbidity.stay_comorbidity_score(spark, folder, tmp_path)
    stored = spark.read.parquet(f"{tmp_path}/stay_scores")
    actual = rows(
        stored, "score", "admit_date", "discharge_date", "age", "ghm", "birth_rank"
    )
    assert actual == [(1, day("2023-06-01"), day("2023-06-01"), 40, "08C481", None)]


def test_refresh_rewrites_only_affected_year_partitions(spark, tmp_path):
    output = tmp_path / "out"
    surgery.surgery_volumes_refresh(
        spark, hospital().write(tmp_path / "before"), output
    )
    unaffected_files = list_data_files(output / "current_volumes" / "file_year=2018")

    tables = hospital()
    late_received_at = tables.rows["stay_links"][-1]["received_at"].replace(year=2025)
    tables.stay(
        "q", "2019-02-01", "2019-02-03", ghm="08C481", received_at=late_received_at
    )
    input_dir = tables.write(tmp_path / "after")
    for _ in range(2):
        stored = surgery.surgery_volumes_refresh(
            spark, input_dir, output, since=day("2025-01-01")
        )
        assert rows(stored, "file_year", "total", "added")[:2] == [
            (2018, 1, 0),
            (2019, 2, 1),
        ]
    assert (
        list_data_files(output / "current_volumes" / "file_year=2018")
        == unaffected_files
    )


def test_upsert_recovers_from_failure_and_ignores_stale_batch(spark, tmp_path):
    tables = Tables()
    tables.person("unchanged", None)
    for person, years in {"updated": (2017, 2018), "inserted": (2018, 2019)}.items():
        for year in years:
            tables.person(person, f"{year}-01-01", commune=str(year))
    input_dir = tables.write(tmp_path / "in")
    output = OutputFolder(spark, tmp_path / "out")
    expected = [("inserted", "2019"), ("unchanged", None), ("updated", "2018")]

    with fail_after_call(VersionedTable, "update", call=1):
        population.beneficiaries_upsert(spark, input_dir, output.root)
    resumed = population.beneficiaries_upsert(spark, input_dir, output.root)
    assert rows(resumed, "outcome", "commune") == expected

    table = VersionedTable(output, "current_beneficiaries", key=["person_id"])
    stale_batch = HospitalData(spark, input_dir).beneficiaries.where("commune = '2018'")
    population.upsert_records(table, stale_batch)
    assert rows(table.read(), "outcome", "commune") == expected


def test_merge_preserves_log_after_failure_and_applies_all_corrections(
    spark, folder, tmp_path
):
    with fail_after_call(VersionedTable, "update", call=1):
        comorbidity.condition_corrections_merge(spark, folder, tmp_path)
    assert rows(comorbidity.condition_corrections_merge(spark, folder, tmp_path)) == [
        ("p", 10, "delete", "complication"),
        ("p", 13, "insert", "complication"),
        ("p", 14, "delete", "hierarchy"),
    ]
    stored = VersionedTable(OutputFolder(spark, tmp_path), "merged_conditions").read()
    assert rows(stored) == [("p", 1), ("p", 13), ("p", 16)]
    assert compute_corrections(stored).isEmpty()


def test_indicator_run_skips_completed_tables_after_failure(spark, folder, tmp_path):
    with fail_after_call(indicators.index, "performance_index", call=1):
        indicators.indicator_run(spark, folder, tmp_path)
    assert not (tmp_path / "same_day_surgery_index").exists()
    completed_files = set(list_data_files(tmp_path))

    assert dict(rows(indicators.indicator_run(spark, folder, tmp_path))) == {
        "readmission_surgical_cohort": 2,
        "readmission_medical_cohort": 0,
        "bed_occupancy_weekly": 0,
        "surgery_volume_tables": 12,
        "same_day_surgery_index": 4,
        "stay_comorbidity_score": 1,
        "study_population": 1,
        "person_conditions": 3,
    }
    new_files = set(list_data_files(tmp_path)) ^ completed_files
    assert {path.relative_to(tmp_path).parts[0] for path in new_files} == {
        "same_day_surgery_index"
    }


def test_indicator_run_writes_nothing_if_input_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="stays is missing"):
        indicators.indicator_run(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_export_rows_are_globally_sorted_across_files(spark, sample_dir, tmp_path):
    count = exports.patient_history_export(spark, sample_dir, tmp_path).count()
    assert len(list_data_files(tmp_path)) > 1
    assert read_column_in_file_order(tmp_path, "row_no") == list(range(1, count + 1))


def test_population_job_writes_sorted_crosswalk_and_frequency_checks(
    spark, sample_dir, tmp_path
):
    total = population.study_population(spark, sample_dir, tmp_path).count()
    person_ids = read_column_in_file_order(tmp_path / "crosswalk", "person_id")
    assert person_ids == sorted(person_ids)
    for column in ("id_status", "department", "sex"):
        assert (
            sum(
                read_column_in_file_order(
                    tmp_path / f"population_by_{column}", "frequency"
                )
            )
            == total
        )


def test_cli_runs_job_with_options(spark, folder, tmp_path):
    options = ["--years", "2019", "2020", "--departments", "35"]
    main(
        ["bed_occupancy_daily", "--input", folder, "--output", str(tmp_path), *options],
        spark,
    )
    assert rows(spark.read.parquet(f"{tmp_path}/daily_occupancy"), "year") == [
        (2019,),
        (2020,),
    ]


def test_cli_writes_query_result(spark, folder, tmp_path):
    name = "index_stays_with_washout"
    main([name, "--input", folder, "--output", str(tmp_path), "--days", "10"], spark)
    assert all(read_column_in_file_order(Path(tmp_path, name), "is_index"))
