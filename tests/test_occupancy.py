"""Tests for bed occupancy with hand-computed expected values. 1 January 2023 is a Sunday."""

from itertools import product

import pytest

from tests.builders import Tables, day
from tests.support import files_by_year, find_rewritten_years, rows
from wardmetrics import HospitalData
from wardmetrics.jobs.occupancy import occupancy_stays
from wardmetrics.plans.occupancy import beds
from wardmetrics.plans.occupancy.census import regional_census_calendar

WEEK = ("2023-01-01", "2023-01-07")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = Tables()
    tables.stay("a", *WEEK, facility_id="transfer", units=[("01AC", 2), ("02BC", 4)])
    tables.stay(
        "b", *WEEK, facility_id="returns", units=[("01AC", 2), ("02BC", 0), ("01AM", 4)]
    )
    tables.stay(
        "c",
        *WEEK,
        facility_id="unknown",
        units=[("01AC", 1), ("02BC", None), ("03AC", 2)]
    )
    tables.stay("d", *WEEK, facility_id="no unit", units=[])
    tables.stay("e", "2022-12-28", "2023-01-07", facility_id="new year")
    tables.stay("f", "2021-12-31", "2023-01-01", facility_id="long")
    for facility in ("whole week", "zero beds", "no beds"):
        tables.stay("g", *WEEK, facility_id=facility)
    bed_counts = {
        "whole week": [2, 2],
        "zero beds": [0],
        "transfer": [9],
        "new year": [1],
    }
    for year, facility in product((2022, 2023), bed_counts):
        unit = {"file_year": year, "facility_id": facility, "unit_type": "01A"}
        for count in bed_counts[facility]:
            tables.add("unit_beds", **unit, bed_count=count)
    return tables.write(tmp_path_factory.mktemp("beds"))


@pytest.fixture(scope="module")
def daily(spark, folder):
    return beds.daily_occupancy(HospitalData(spark, folder)).cache()


def days_by_unit(daily_df, facility_id):
    unit_days = {}
    facility_df = daily_df.where(daily_df.facility_id == facility_id)
    for unit, date, patients in rows(
        facility_df, "unit_type", "census_date", "patients"
    ):
        assert patients == 1
        unit_days.setdefault(unit, []).append(date.day)
    return unit_days


def test_transfer_day_counts_in_both_units(daily):
    assert days_by_unit(daily, "transfer") == {"01A": [1, 2, 3], "02B": [3, 4, 5, 6, 7]}


def test_same_day_return_to_unit_is_counted_once(daily):
    assert days_by_unit(daily, "returns") == {"01A": [1, 2, 3, 4, 5, 6, 7], "02B": [3]}


def test_null_duration_extends_to_discharge_and_excludes_later_units(daily):
    assert days_by_unit(daily, "unknown") == {"01A": [1, 2], "02B": [2, 3, 4, 5, 6, 7]}


def test_stay_without_unit_segments_has_null_unit_type(daily):
    assert days_by_unit(daily, "no unit") == {None: [1, 2, 3, 4, 5, 6, 7]}


def test_stay_is_clipped_to_file_year_and_previous_year(daily):
    dates = rows(daily.where("facility_id = 'long'"), "census_date")
    assert (dates[0], len(dates)) == ((day("2022-01-01"),), 366)


def test_weekly_occupancy_requires_seven_daily_rates(daily):
    assert rows(beds.weekly_occupancy(daily)) == [
        ("new year", "01A", day("2023-01-01"), 1.0),
        ("whole week", "01A", day("2023-01-01"), 0.25),
    ]


def test_saturation_spell_spans_year_boundary(spark, folder):
    assert rows(beds.bed_saturation_spells(spark, folder)) == [
        ("new year", "01A", day("2022-12-28"), day("2023-01-07"), 11, 1.0, 0)
    ]


def test_scope_includes_listed_facilities_and_departments(spark, folder):
    data = beds.FacilityScope(facilities=["long"], departments=["no"]).restrict(
        HospitalData(spark, folder)
    )
    assert rows(data.stay_links, "facility_id") == [
        ("long",),
        ("no beds",),
        ("no unit",),
    ]


def test_calendar_includes_empty_days_and_stays_admitted_before_period(spark, folder):
    calendar_df = regional_census_calendar(
        spark, folder, departments=["lo", "xx"], years=[2023]
    )
    result = rows(
        calendar_df, "department", "census_date", "present", "admissions", "discharges"
    )
    assert len(result) == 2 * 365
    assert [row for row in result if any(row[2:])] == [
        ("lo", day("2023-01-01"), 1, 0, 1)
    ]


def test_study_year_includes_own_file_and_next_file_stays_admitted_by_year_end(
    spark, tmp_path
):
    tables = Tables()
    tables.stay("p", "2019-12-30", "2020-01-03", stay_id="new year")
    tables.stay("p", "2020-01-01", "2020-01-01", stay_id="first day")
    tables.stay("p", "2019-06-01", "2021-01-01", stay_id="leap year")
    tables.stay("p", "2020-03-05", "2020-03-01", stay_id="reversed")
    tables.stay(
        "p", "2020-05-01", "2020-05-02", stay_id="no admission", admit_date=None
    )
    tables.stay(
        "p", "2019-05-01", "2020-05-02", stay_id="no discharge", discharge_date=None
    )
    tables.stay("p", "2021-01-01", "2021-01-02", stay_id="too late")
    result_df = occupancy_stays(spark, tables.write(tmp_path), years=[2019, 2020])
    assert rows(
        result_df, "study_year", "stay_id", "stay_nights", "nights_in_year"
    ) == [
        (2019, "new year", 4, 2),
        (2019, "no discharge", None, 0),
        (2020, "first day", 0, 0),
        (2020, "leap year", 580, 366),
        (2020, "new year", 4, 2),
        (2020, "no admission", None, 0),
        (2020, "no discharge", None, 0),
        (2020, "reversed", -4, 0),
    ]


def test_entry_and_exit_years_are_parsed_from_date_strings(spark, tmp_path):
    # Deliberately malformed date strings, mapped to their expected years.
    years = {
        "31121999": 1999,
        "99992020 late": 2020,
        "01010000": 0,
        "ab\ncd2020"[1:]: 2020,
    }
    years |= dict.fromkeys(
        ["0101202", "0101 202", "0101+202", "0101202\n", "0101٢٠٢٠", "", None]
    )
    tables = Tables()
    for text in years:
        tables.stay(
            "p", "2020-05-01", "2020-05-02", admit_text=text, discharge_text=text
        )
    result_df = occupancy_stays(spark, tables.write(tmp_path), years=[2020])
    parsed_years = [
        pair for _, *pair in rows(result_df, "stay_id", "entry_year", "exit_year")
    ]
    assert parsed_years == [[year, year] for year in years.values()]


def test_occupancy_stays_are_partitioned_by_study_year_and_can_be_scoped(
    spark, folder, tmp_path
):
    occupancy_stays(spark, folder, tmp_path)
    before = files_by_year(tmp_path / "occupancy_stays")
    scoped_df = occupancy_stays(
        spark, folder, tmp_path, [2022], beds.FacilityScope(facilities=["long"])
    )
    assert rows(scoped_df, "facility_id", "nights_in_year") == [("long", 365)]
    assert 2023 in before and find_rewritten_years(
        tmp_path / "occupancy_stays", before
    ) == [2022]
