"""Tests for delivery schema validation, change detection and indicator restatement."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import DUPLICATE_FACILITY, FACILITY, Tables, write_shuffled_copy
from tests.support import (
    list_data_files,
    files_by_year,
    find_rewritten_years,
    rows,
    count_scanned_rows,
    fail_after_call,
    table,
)
from wardmetrics import HospitalData
from wardmetrics.jobs.loading import bucketed_input_copy
from wardmetrics.jobs.restatement import OCCUPANCY, apply_delivery, restate_indicators
from wardmetrics.jobs.surgery import surgery_volume_tables
from wardmetrics.operators.differences import find_changed_keys, count_differences
from wardmetrics.sources import digests, footers
from wardmetrics.sources.schemas import SCHEMAS
from wardmetrics.sources.tables import InputError
from wardmetrics.storage import files
from wardmetrics.storage.outputs import OutputFolder

YEARS = [2018, 2019, 2020, 2021]


def delivery() -> Tables:
    tables = Tables()
    for year in YEARS:
        tables.stay(
            f"p{year}", f"{year}-06-01", f"{year}-06-02", ghm="08C481", acts=["X"]
        )
        tables.rows["regroupings"][-1]["ghm_version"] = str(year)
    return tables


def alter_middle_file(input_dir: Path, name: str, **columns: pa.Array | None) -> str:
    """Write three files per table and override columns in the middle file of `name`.

    Each given column is replaced or added, or dropped if its value is None.
    """
    for part in ("a", "b c", "d"):
        delivery().write(input_dir, part)
    path = input_dir / f"{name}.parquet" / "b c.parquet"
    original = pq.read_table(path)
    altered = dict(zip(original.column_names, original.columns, strict=True)) | columns
    pq.write_table(
        pa.table({col: values for col, values in altered.items() if values}), path
    )
    return str(input_dir)


@pytest.mark.parametrize(
    "name, columns, fault",
    [
        (
            "stays",
            {"age": None},
            "stays.age should be int but is missing in .*b c.parquet",
        ),
        ("stays", {"ghm": None}, "stays.ghm should be string but is missing in"),
        (
            "stays",
            {"age": pa.array(["4"] * 4)},
            "stays.age should be int but is string in .*b c",
        ),
        (
            "stays",
            {"age": pa.array([date(2020, 1, 1)] * 4)},
            "stays.* in some files and",
        ),
        (
            "stay_links",
            {"admit_date": None},
            "admit_date should be date but is missing in",
        ),
        (
            "stay_links",
            {"received_at": None},
            "received_at should be timestamp_ntz but is missing",
        ),
        (
            "unit_segments",
            {"um_order": None, "rum_order": None},
            "um_order should be int",
        ),
    ],
)
def test_schema_mismatch_in_one_file_fails_job_before_writing(
    spark, tmp_path, name, columns, fault
):
    input_dir = alter_middle_file(tmp_path / "in", name, **columns)
    with pytest.raises(InputError, match=fault):
        surgery_volume_tables(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_accepts_extra_columns_either_unit_order_column_nulls_and_sentinels(
    spark, tmp_path
):
    days = pa.array([footers._SENTINELS["int"]] * 4, pa.int32())
    columns = dict(
        um_order=None, unit_days=days, site_id=pa.nulls(4, pa.string()), extra=days
    )
    input_dir = alter_middle_file(tmp_path, "unit_segments", **columns)
    assert HospitalData(spark, input_dir).unit_segments.count() == 12


@pytest.mark.parametrize("name", ["stays", "unit_segments", "beneficiaries"])
def test_valid_files_are_skipped_without_scanning_rows(spark, shuffled_dir, name):
    sentinel_df = footers.find_sentinel_rows(
        spark, f"{shuffled_dir}/{name}.parquet", SCHEMAS[name]
    )
    assert not sentinel_df.collect()
    scan = sentinel_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_digests_ignore_order_and_layout_but_detect_duplicates_and_null_positions(
    spark, tmp_path
):
    def compute_digests(input_dir: str) -> dict:
        years_by_table = dict.fromkeys(["stays", "stay_acts"], YEARS)
        result = digests.compute_content_digests(
            HospitalData(spark, input_dir), years_by_table
        )
        return {
            (name, year): d
            for name, years in result.items()
            for year, d in years.items()
        }

    flat_dir = delivery().write(tmp_path / "flat")
    bucketed_input_copy(spark, flat_dir, tmp_path / "bucketed")
    before = compute_digests(flat_dir)
    assert (
        compute_digests(write_shuffled_copy(flat_dir, tmp_path / "shuffled")) == before
    )
    assert compute_digests(f"{tmp_path}/bucketed") == before

    tables = delivery()
    tables.rows["stay_acts"] += tables.rows["stay_acts"][:1] * 2
    tables.rows["stays"][2] |= {"ghm": None, "principal_dx": "08C481"}
    after = compute_digests(tables.write(tmp_path / "altered"))
    assert {key for key in after if after[key] != before[key]} == {
        ("stay_acts", 2018),
        ("stays", 2020),
    }


def test_digest_is_exact_sum_of_hashes_without_decimal_types(spark, sample_dir):
    data = HospitalData(spark, sample_dir)
    stays = digests.yearly_rows(data, "stays", [2020])
    null_mask = " + ".join(
        f"if({c} IS NULL, {2**bit}L, 0L)" for bit, c in enumerate(stays.columns)
    )
    hashes = [
        value for (value,) in stays.selectExpr(f"xxhash64({null_mask}, *)").collect()
    ]
    expected = {"stays": {2020: f"{len(hashes)}:{sum(hashes)}"}}
    assert digests.compute_content_digests(data, {"stays": [2020]}) == expected
    assert "decimal" not in digests._sums(stays, "stays").schema.simpleString()


def test_correction_to_unpartitioned_table_recomputes_only_its_year(
    spark, tmp_path, monkeypatch
):
    tables, output = delivery(), tmp_path / "out"
    surgery_volume_tables(spark, tables.write(tmp_path / "in"), output, YEARS)
    before = files_by_year(output / "act_volumes")
    tables.rows["stay_acts"][1]["act_code"] = "Y"
    corrected = surgery_volume_tables(
        spark, tables.write(tmp_path / "in"), output, YEARS
    )
    assert rows(corrected.where("grain = 'act'"), "act_code", "file_year")[-1] == (
        "Y",
        2019,
    )
    assert find_rewritten_years(output / "act_volumes", before) == [2019]

    monkeypatch.setattr(
        digests, "yearly_rows", lambda *_: pytest.fail("Unchanged files were read")
    )
    surgery_volume_tables(spark, tmp_path / "in", output, YEARS)


def test_differences_count_duplicates_and_are_null_safe(spark):
    old = table(
        spark,
        [(None, None)] * 3 + [("a", 1), ("b", None), ("c", 1)],
        "row string, n int",
    )
    new = table(
        spark, [(None, None), ("a", None), ("b", None), ("d", 1)], "row string, n int"
    )
    assert rows(count_differences(old, new)) == [(6, 4, 4, 2)]
    assert rows(count_differences(old.limit(0), new.limit(0))) == [(0, 0, 0, 0)]
    old = old.toDF("key", "n").distinct()
    new = new.toDF("key", "n")
    assert rows(find_changed_keys(old, new, ["key"])) == [
        ("a", "updated", ("a", 1), ("a", None)),
        ("c", "deleted", ("c", 1), None),
        ("d", "inserted", None, ("d", 1)),
    ]


def run_restatement(spark, input_dir: str, output: Path) -> dict:
    """Restate the indicators and return the counts for each (job, year) with changed rows."""
    report = rows(restate_indicators(spark, input_dir, output, YEARS, YEARS, YEARS))
    assert len(report) == 3 * len(YEARS)
    return {
        (job.split("_")[0], year): tuple(n) for job, year, *n in report if any(n[:-1])
    }


def test_correction_restates_affected_years_atomically_and_idempotently(
    spark, tmp_path
):
    tables, output = delivery(), tmp_path / "out"
    initial_counts = run_restatement(spark, tables.write(tmp_path / "first"), output)
    assert initial_counts["surgery", 2018] == (
        5 + len(tables.rows["code_lists"]),
        3,
        0,
        0,
        3,
    )
    table_names = ["readmission_pairs", "bed_occupancy_daily", "surgery_volume_tables"]
    before = {name: files_by_year(output / name) for name in table_names}

    tables.rows["stays"][1]["exit_mode"] = "9"
    tables.rows["stay_acts"][3]["act_code"] = "Y"
    for year in (2018, 2021):
        tables.add(
            "unit_beds",
            file_year=year,
            facility_id=FACILITY,
            unit_type="01A",
            bed_count=4,
        )
    corrected = tables.write(tmp_path / "second")
    with fail_after_call(files, "move", call=12):
        run_restatement(spark, corrected, output)
    OutputFolder(spark, output)
    assert {name: files_by_year(output / name) for name in table_names} == before

    assert run_restatement(spark, corrected, output) == {
        ("bed", 2018): (1, 0, 2, 0, 2),
        ("bed", 2020): (1, 0, 0, 0, 2),
        ("bed", 2021): (1, 0, 2, 0, 2),
        ("readmission", 2018): (2, 0, 0, 0, 1),
        ("readmission", 2019): (2, 0, 0, 1, 0),
        ("surgery", 2019): (2, 0, 0, 0, 3),
        ("surgery", 2021): (2, 2, 0, 2, 3),
    }
    rewritten = [
        find_rewritten_years(output / name, before[name]) for name in table_names
    ]
    assert rewritten == [[2018], [2018, 2020, 2021], [2019, 2021]]
    change_log = spark.read.parquet(f"{output}/restated/bed_occupancy_daily")
    assert rows(change_log, "before.occupancy", "after.occupancy") == [(None, 0.25)] * 4

    files_before_rerun = list_data_files(output)
    assert (
        run_restatement(
            spark, write_shuffled_copy(corrected, tmp_path / "again"), output
        )
        == {}
    )
    assert list_data_files(output) == files_before_rerun


def test_initial_delivery_does_not_reread_snapshot_and_counts_results_once(
    spark, tmp_path
):
    tables, bed_rows, days = Tables(), 2000, 300
    tables.stay("p", "2019-01-01", "2019-10-27")
    tables.rows["unit_beds"] += [
        dict(file_year=2019, facility_id=FACILITY, unit_type="01A")
    ] * bed_rows
    data = HospitalData(spark, tables.write(tmp_path / "in"))
    output = OutputFolder(spark, tmp_path / "out")
    scanned_rows = count_scanned_rows(
        spark, lambda: apply_delivery(data, output, [OCCUPANCY])
    )
    # unit_beds is scanned three times: for the digest, the snapshot and the join.
    assert 3 * bed_rows + days <= scanned_rows < 3 * bed_rows + 2 * days


def test_correction_is_recomputed_without_scanning_unaffected_years(spark, tmp_path):
    tables = Tables()
    size = 1000
    output = OutputFolder(spark, tmp_path / "out")
    for year in [2018, *[2022] * size]:
        tables.stay("p", f"{year}-06-01", f"{year}-06-02")
    apply_delivery(
        HospitalData(spark, tables.write(tmp_path / "first")), output, [OCCUPANCY]
    )
    tables.add(
        "unit_beds", file_year=2018, facility_id=FACILITY, unit_type="01A", bed_count=4
    )
    data = HospitalData(spark, tables.write(tmp_path / "second"))
    data.verify(*OCCUPANCY.reads)
    # stay_links and unit_segments are each scanned once to compute their digests.
    assert (
        count_scanned_rows(spark, lambda: apply_delivery(data, output, [OCCUPANCY]))
        // size
        == 2
    )


@pytest.mark.parametrize("copy_lost", [False, True])
def test_restatement_matches_full_recompute_with_null_duplicate_and_deleted_rows(
    spark, tmp_path, copy_lost
):
    tables = Tables()
    output = OutputFolder(spark, tmp_path / "out")
    for year in [2018, 2019, 2020, 2021, *[2023] * 9]:
        tables.stay(
            None,
            f"{year - 1}-12-30",
            f"{year}-01-03",
            units=[("01AC", 1), (None, None)],
        )
    apply_delivery(
        HospitalData(spark, tables.write(tmp_path / "first")), output, [OCCUPANCY]
    )
    if copy_lost:
        output.withdraw_years("delivery/stay_links", "file_year", [2019])

    segments = [row for row in tables.rows["unit_segments"] if row["file_year"] != 2020]
    tables.rows["unit_segments"] = segments + [
        row for row in segments if row["file_year"] == 2019
    ]
    data = HospitalData(spark, tables.write(tmp_path / "second"))
    report = apply_delivery(data, output, [OCCUPANCY]).where("changed_rows > 0")
    assert rows(report, "result_year", "changed_rows") == [
        (2018, 2),
        (2019, 4),
        (2020, 2),
    ]
    expected = OCCUPANCY.compute(data, OCCUPANCY.years)
    assert rows(output.read(OCCUPANCY.name, expected.schema)) == rows(expected)


def test_new_years_count_null_and_duplicate_rows_and_may_be_empty(spark, tmp_path):
    tables = Tables()
    tables.stay(None, "2018-06-01", "2018-06-02", units=[(None, None)])
    tables.stay("p", "2021-06-01", "2021-06-03")
    tables.rows["unit_beds"] += [dict(file_year=2018, facility_id=FACILITY)] * 3
    data = HospitalData(spark, tables.write(tmp_path / "in"))
    output = OutputFolder(spark, tmp_path / "out")

    def apply_for_years(*years: int) -> list[tuple]:
        report = apply_delivery(data, output, [replace(OCCUPANCY, years=years)])
        return rows(report.drop("job"))

    assert apply_for_years(2018, 2019) == [(2018, 5, 2, 0, 0, 2), (2019, 0, 0, 0, 0, 0)]
    assert apply_for_years(2018, 2021) == [(2018, 0, 0, 0, 0, 2), (2021, 2, 3, 0, 0, 3)]


def test_code_list_change_invalidates_all_years_of_dependent_jobs(spark, tmp_path):
    tables = Tables()
    run_restatement(spark, tables.write(tmp_path / "first"), tmp_path / "out")
    tables.add(
        "code_lists", list_name="duplicate_facility", code=DUPLICATE_FACILITY[::-1]
    )
    assert run_restatement(
        spark, tables.write(tmp_path / "second"), tmp_path / "out"
    ) == {
        (job, year): (1, 0, 0, 0, 0)
        for job in ("readmission", "surgery")
        for year in YEARS
    }
