"""Tests for readmission reports, using one small study year with hand-computed expected results."""

import pytest
from pytest import approx

from tests.builders import DUPLICATE_FACILITY, FACILITY, Tables
from tests.support import list_data_files, rows
from wardmetrics.jobs.readmission import readmission_base
from wardmetrics.plans.readmission import reports
from wardmetrics.plans.readmission.study import readmission_pairs

OTHER_FACILITY = "290000002"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = Tables()

    def add_stay(patient, admitted, discharged, **values):
        tables.stay(
            patient,
            f"2017-{admitted}",
            f"2017-{discharged}",
            ghm_version="2017",
            **values,
        )

    def add_surgical_stay(patient, admitted="03-01", discharged="03-02", **values):
        add_stay(
            patient, admitted, discharged, **{"ghm": "08C481", "sex": "1"} | values
        )

    add_surgical_stay("day 30")
    add_stay(
        "day 30", "04-01", "04-03", facility_id=OTHER_FACILITY, principal_dx=" t814"
    )
    add_surgical_stay("day 31")
    add_stay("day 31", "04-02", "04-03")
    add_stay("day 31", "04-10", "04-11")
    add_surgical_stay("second try", "01-05", "01-06", sex=None)
    add_surgical_stay("second try", "06-01", "06-02", sex=None)
    add_stay("second try", "06-03", "06-04")
    add_surgical_stay("elsewhere", facility_id=OTHER_FACILITY)
    add_surgical_stay("no age", age=None)
    add_stay("no age", "03-10", "03-11", age=18, residence="99999")
    add_surgical_stay("copy", facility_id=DUPLICATE_FACILITY)
    add_surgical_stay("service", stay_type="B")
    add_surgical_stay(None)
    add_surgical_stay("session", ghm="28Z04Z")
    add_surgical_stay("undated", discharge_year=None)
    tables.stay("earlier", "2016-06-01", "2016-06-01", ghm_version="2016")

    for person in ("day 30", "day 31", "twin"):
        tables.person(person, patient_id="day 30" if person == "twin" else person)
    tables.add("long_term_conditions", person_id="twin", code="C50")
    return tables.write(tmp_path_factory.mktemp("readmissions"))


def test_rates_count_distinct_patients_and_pool_national_rate(spark, folder):
    assert rows(reports.readmission_rates(spark, folder)) == [
        ("medical", 2016, FACILITY, 1, 0, 0, 0),
        ("medical", 2017, FACILITY, 1, 1, 1, 1),
        ("surgical", 2017, OTHER_FACILITY, 1, 0, 0, 0.5),
        ("surgical", 2017, FACILITY, 3, 2, approx(2 / 3), 0.5),
    ]


def test_pairs_include_every_index_stay(spark, folder):
    columns = [
        "patient_id",
        "index_number",
        "pair_number",
        "next_facility_id",
        "gap_days",
    ]
    assert rows(readmission_pairs(spark, folder), *columns) == [
        ("day 30", 1, 1, OTHER_FACILITY, 30),
        ("day 31", 1, 0, None, None),
        ("elsewhere", 1, 0, None, None),
        ("second try", 1, 0, None, None),
        ("second try", 2, 1, FACILITY, 1),
    ]


def test_standardised_ratio_treats_null_sex_as_separate_stratum(spark, folder):
    assert rows(reports.readmission_standardised_ratio(spark, folder)) == [
        (2017, OTHER_FACILITY, 1, 0, approx(1 / 3), 0),
        (2017, FACILITY, 3, 2, approx(5 / 3), approx(6 / 5)),
    ]


def test_attrition_assigns_each_stay_to_first_matching_stage(spark, folder):
    single_stay_stages = [
        "case_group",
        "duplicate_facility",
        "other_year",
        "type_b",
        "unlinked",
    ]
    counts = dict.fromkeys(single_stay_stages, 1)
    counts |= dict(excluded_patient=2, not_selected=3, index=4, readmission=2)
    actual = rows(
        reports.readmission_attrition(spark, folder).where("study_year = 2017")
    )
    assert actual == [
        (2017, stage, n, approx(n / 16)) for stage, n in sorted(counts.items())
    ]


def test_exclusions_count_stays_by_reason(spark, folder):
    assert rows(reports.readmission_exclusions(spark, folder)) == [
        (2017, "no age", 2, 0, 1, 1, 1)
    ]


def test_timing_covers_days_1_to_30(spark, folder):
    assert rows(reports.readmission_timing(spark, folder)) == [
        ("medical", 7, 1, 0, 1.0),
        ("surgical", 1, 1, 0, 0.5),
        ("surgical", 30, 1, 1, 1.0),
    ]


def test_persons_sharing_patient_id_count_once_with_max_score(spark, folder):
    assert rows(reports.readmission_by_comorbidity(spark, folder)) == [
        ("0", 1, 0, 0),
        ("1-2", 1, 1, 1),
        ("unknown", 2, 1, 0.5),
    ]


def test_causes_are_normalised_and_ties_break_by_ascending_code(spark, folder):
    assert rows(reports.top_readmission_causes(spark, folder)) == [
        ("08", 1, "T81", 1, 0.5),
        ("08", 2, "unknown", 1, 0.5),
    ]


def test_base_table_is_partitioned_by_year_and_stores_exclusion_reasons(
    spark, folder, tmp_path
):
    table_path = tmp_path / "readmission_base"
    assert readmission_base(spark, folder, tmp_path).count() == 12
    files_before = {
        year: list_data_files(table_path / f"study_year={year}")
        for year in (2016, 2017)
    }
    assert readmission_base(spark, folder, tmp_path, years=[2017]).count() == 11
    assert list_data_files(table_path / "study_year=2016") == files_before[2016] != []
    assert list_data_files(table_path / "study_year=2017") != files_before[2017]

    excluded_df = spark.read.parquet(str(table_path / "study_year=2017")).where(
        "excluded"
    )
    reason_columns = [
        f"{r}_stays"
        for r in ("palliative", "under_age", "lives_outside", "imprecise_home")
    ]
    assert rows(
        excluded_df,
        "seq",
        "under_age",
        *reason_columns,
        "next_discharge_year",
        "care_type",
    ) == [
        (1, True, 0, 1, 1, 1, 2017, "CH"),
        (2, False, 0, 1, 1, 1, None, "XH"),
    ]
