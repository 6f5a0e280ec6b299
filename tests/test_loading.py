"""Tests for loading text deliveries and validating stay tables. All file contents are synthetic."""

import pytest

from tests.builders import FACILITY, Tables
from tests.support import (
    list_data_files,
    files_by_year,
    find_rewritten_years,
    rows,
    fail_after_year,
)
from wardmetrics import HospitalData
from wardmetrics.jobs.loading import load_code_list, load_unit_files, stay_validation
from wardmetrics.sources.tables import InputError

DETAIL_COLUMNS = "unit_type;unit_days;site_id;principal_dx;related_dx"
OLD_HEADER = f"facility_id;stay_id;um_order;{DETAIL_COLUMNS}"
NEW_HEADER = f"STAY_ID;Facility_Id;note;RUM_ORDER;{DETAIL_COLUMNS}"


@pytest.fixture
def deliver(tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()

    def write(filename: str, *lines: str) -> str:
        (input_dir / filename).write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(input_dir)

    return write


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_code_list_has_typed_columns_and_code_lengths(spark, tmp_path, encoding):
    source = tmp_path / "codes.txt"
    source.write_text("1£I21\n1£I21\n13£ E11 2 \n£k73\n5£\n", encoding=encoding)
    assert rows(load_code_list(spark, str(source), encoding=encoding)) == [
        (None, "k73", 3),
        (1, "I21", 3),
        (1, "I21", 3),
        (5, None, None),
        (13, "E11 2", 4),
    ]


def test_old_and_new_schemas_load_into_one_table(spark, deliver):
    deliver("units_2019.csv", OLD_HEADER, *['010;007;1; 01AC ;-1;;"a;""b""\nç"; '] * 2)
    source = deliver("units_2020.csv", NEW_HEADER, '"";010;ignored;2;02BC;;s;i21;')
    assert rows(load_unit_files(spark, source, multiline=True)) == [
        (2019, "010", "007", 1, "01AC", -1, None, 'a;"b"\nç', None),
        (2019, "010", "007", 1, "01AC", -1, None, 'a;"b"\nç', None),
        (2020, "010", "", 2, "02BC", None, "s", "i21", None),
    ]


def test_reloads_only_redelivered_year(spark, deliver, tmp_path):
    output = tmp_path / "out"
    deliver("units_2018.csv", OLD_HEADER, "f;kept;1;;;;;")
    load_unit_files(
        spark, deliver("units_2019.csv", OLD_HEADER, "f;old;1;;;;;"), output
    )
    unaffected_files = list_data_files(output / "unit_segments" / "file_year=2018")
    source = deliver("units_2019.csv", OLD_HEADER, "f;corrected;1;;;;;")
    assert rows(load_unit_files(spark, source, output), "stay_id") == [
        ("corrected",),
        ("kept",),
    ]
    assert (
        list_data_files(output / "unit_segments" / "file_year=2018") == unaffected_files
    )


def test_failed_load_resumes_from_incomplete_year(spark, deliver, tmp_path):
    for year in (2016, 2017, 2018):
        source = deliver(f"units_{year}.csv", OLD_HEADER, "f;s;1;;;;;")
    with fail_after_year(2018):
        load_unit_files(spark, source, tmp_path)
    before = files_by_year(tmp_path / "unit_segments")
    resumed = load_unit_files(spark, source, tmp_path)
    assert rows(resumed, "file_year") == [(2016,), (2017,), (2018,)]
    assert find_rewritten_years(tmp_path / "unit_segments", before) == [2018]


def test_rejects_delivery_with_wrong_schema(spark, deliver):
    with pytest.raises(InputError, match="lacks the columns rum_order"):
        load_unit_files(spark, deliver("units_2020.csv", OLD_HEADER))


def test_type_mismatch_fails_load(spark, deliver):
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load_unit_files(spark, deliver("units_2019.csv", OLD_HEADER, "f;s;first;;;;;"))


def test_rejects_multiple_deliveries_for_same_year(spark, deliver):
    deliver("units_2019.csv", OLD_HEADER)
    with pytest.raises(InputError, match="more than one delivery for 2019"):
        load_unit_files(spark, deliver("units_2019_bis.csv", OLD_HEADER))


def test_rejects_delivery_without_year_in_filename(spark, deliver):
    with pytest.raises(InputError, match="no year in its name"):
        load_unit_files(spark, deliver("units_19.csv", OLD_HEADER))


def test_verify_reports_all_input_errors(spark, tmp_path):
    spark.sql("SELECT 'x' AS list_name, 1 AS code").write.parquet(
        f"{tmp_path}/code_lists.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        HospitalData(spark, tmp_path).verify("stays", "code_lists")
    for error in (
        "stays is missing",
        "category should be int but is missing",
        "string but is int",
    ):
        assert error in str(exc_info.value)


def test_accepts_narrower_types_and_timezone_aware_timestamps(spark, tmp_path):
    claim = spark.sql(
        "SELECT 'p' AS person_id, 'ATC' AS origin, 5S AS category, DATE '2016-01-01' AS care_date,"
        " 'GC' AS pack, TIMESTAMP '2016-02-01 10:00' AS received_at"
    )
    claim.write.parquet(f"{tmp_path}/care_findings.parquet")
    data = HospitalData(spark, tmp_path)
    data.verify("care_findings")
    assert rows(data.care_findings.selectExpr("category", "hour(received_at)")) == [
        (5, 10)
    ]


def test_validation_quarantines_invalid_stays_and_lists_failed_checks(spark, tmp_path):
    tables = Tables()
    dates = ("2020-03-01", "2020-03-04")
    tables.stay("p", *dates, stay_id="clean")
    null_fields = {"los_days": None, "admit_text": None, "units": [("01AC", None)]}
    tables.stay("p", *dates, stay_id="nulls", **null_fields)
    tables.stay(
        "p", *dates, stay_id="faulty", los_days=9, admit_text="1032020", units=[]
    )
    tables.add("diagnoses", file_year=2020, facility_id=FACILITY, stay_id="orphan")
    failures = stay_validation(spark, tables.write(tmp_path / "in"), tmp_path / "out")
    assert rows(failures, "stay_id", "check_name") == [
        ("faulty", "date_text"),
        ("faulty", "no_unit"),
        ("faulty", "stay_length"),
        ("orphan", "no_stay"),
    ]
    stored = spark.read.parquet(f"{tmp_path}/out/validated_stays")
    assert rows(stored, "stay_id", "verdict", "failed_checks") == [
        ("clean", "clean", ""),
        ("faulty", "quarantined", "no_unit,date_text,stay_length"),
        ("nulls", "clean", ""),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/validation_counts").count() == 4
