"""Tests for facility and stay reports, with hand-computed expected results."""

from pytest import approx

from tests.builders import DUPLICATE_FACILITY, FACILITY, Tables, day
from tests.support import rows
from wardmetrics.jobs.occupancy import bed_occupancy_series
from wardmetrics.plans.activity import case_mix
from wardmetrics.plans.activity.scorecard import facility_scorecard
from wardmetrics.plans.coding.case_groups import case_group_fallback
from wardmetrics.plans.coding.diagnoses import palliative_stays, stay_diagnoses_wide
from wardmetrics.plans.coding.itemsets import diagnosis_itemsets
from wardmetrics.plans.comorbidity.stays import mortality_by_comorbidity
from wardmetrics.plans.occupancy.units import unit_transfer_flows
from wardmetrics.plans.surgery.reports import same_day_surgery_trend

OTHER, THIRD = "290000002", "560000003"
MARCH_WEEK = ("2020-03-01", "2020-03-07")


def add_unit_beds(tables: Tables, facility: str, unit: str, beds: int | None) -> None:
    tables.add(
        "unit_beds",
        file_year=2020,
        facility_id=facility,
        unit_type=unit,
        bed_count=beds,
    )


def build_occupancy_week() -> Tables:
    """Build one Sunday-to-Saturday stay in each of three facilities; the third ends a day early."""
    tables = Tables()
    for facility, beds, discharge_day in [
        (FACILITY, 1, 7),
        (OTHER, 4, 7),
        (THIRD, 1, 6),
    ]:
        tables.stay(
            facility, MARCH_WEEK[0], f"2020-03-0{discharge_day}", facility_id=facility
        )
        add_unit_beds(tables, facility, "01A", beds)
    return tables


def test_occupancy_series_is_unweighted_mean_of_complete_critical_care_weeks(
    spark, tmp_path
):
    tables = build_occupancy_week()
    for unit, beds in [("02B", None), ("53A", 1)]:
        tables.stay("p", *MARCH_WEEK, units=[(f"{unit}C", 6)])
        add_unit_beds(tables, FACILITY, unit, beds)
    result_df = bed_occupancy_series(spark, tables.write(tmp_path))
    assert rows(result_df) == [("01A", day("2020-03-01"), (1 + 1 / 4) / 2, 2)]


def test_scorecard_keeps_facilities_with_missing_indicators(spark, tmp_path):
    tables = build_occupancy_week()
    tables.stay(
        "p", "2020-06-01", "2020-06-01", ghm="08C481", ghm_version="2020", acts=["X"]
    )
    for year, facility in [(2017, OTHER), (2018, OTHER), (2018, DUPLICATE_FACILITY)]:
        tables.add(
            "facilities",
            file_year=year,
            facility_id=facility,
            facility_name="Hôtel-Dieu",
        )
    assert rows(facility_scorecard(spark, tables.write(tmp_path))) == [
        (2018, OTHER, "Hôtel-Dieu", 0, None, None, None),
        (2020, OTHER, None, 1, None, 0.25, None),
        (2020, FACILITY, None, 2, 0, 1, 50),
        (2020, THIRD, None, 1, None, None, None),
    ]


def test_unit_flows_include_entry_exit_same_and_unknown_units(spark, tmp_path):
    tables = Tables()
    tables.stay("p", *MARCH_WEEK, units=[("01AC", 2), ("01AP", -1), (None, None)])
    tables.stay("p", *MARCH_WEEK, units=[("01AC", 5), ("01AC", 1)])
    assert rows(unit_transfer_flows(spark, tables.write(tmp_path))) == [
        (2020, "01A", "01A", 2, 3.5),
        (2020, "01A", "exit", 1, 1),
        (2020, "01A", "unknown", 1, -1),
        (2020, "entry", "01A", 2, None),
        (2020, "unknown", "exit", 1, None),
    ]


def test_case_mix_and_mortality(spark, tmp_path):
    tables = Tables()
    tables.stay(
        "p", *MARCH_WEEK, ghm="08C481", los_days=0, diagnoses=["C50", " C781", "C50"]
    )
    tables.stay(
        "p",
        *MARCH_WEEK,
        ghm="08C481",
        los_days=1,
        diagnoses=["C78", "C509"],
        exit_mode="9",
    )
    tables.stay(
        "p",
        *MARCH_WEEK,
        ghm=None,
        los_days=None,
        diagnoses=["c50", None],
        exit_mode=None,
    )
    tables.stay("p", *MARCH_WEEK, facility_id=DUPLICATE_FACILITY)
    input_dir = tables.write(tmp_path)
    assert rows(case_mix.case_mix_report(spark, input_dir)) == [
        (2020, "08", "CH", 1, 1, 1),
        (2020, "08", "CJ", 1, 0, 0),
        (2020, "08", "all", 2, 1, 0.5),
        (2020, "all", "all", 3, 1, 0.5),
        (2020, "unknown", "all", 1, 0, None),
        (2020, "unknown", "other", 1, 0, None),
    ]
    assert rows(mortality_by_comorbidity(spark, input_dir)) == [
        (2020, 0, 1, 0, 0, None),
        (2020, 8, 2, 1, 0.5, 0.5),
    ]


def test_stay_length_quantiles_and_excess_nights(spark, tmp_path):
    tables = Tables()
    for nights in [*range(1, 10), None]:
        tables.stay("p", *MARCH_WEEK, los_days=nights)
    tables.stay("p", *MARCH_WEEK, los_days=30, ghm="04M054", facility_id=OTHER)
    tables.stay("p", *MARCH_WEEK, los_days=99, ghm=None)
    input_dir = tables.write(tmp_path)
    assert rows(case_mix.stay_length_quantiles(spark, input_dir)) == [
        ("04M05", 10, 5, 9, 30, 30)
    ]
    assert rows(case_mix.long_stay_excess(spark, input_dir)) == [
        (2020, OTHER, 1, 1, 30, 21),
        (2020, FACILITY, 9, 0, 45, 0),
    ]


def test_case_group_uses_latest_non_null_regrouping(spark, tmp_path):
    tables = Tables()
    for stay_id, original_ghm, ghm_by_version in [
        ("root", "04M051", {"11G": "04M052", "2015": "90Z00Z"}),
        ("severity", "04M051", {"11G": "04M052", "2015": None}),
        ("unfiled", None, {"11G": "04M052"}),
        ("ungrouped", "04M051", {}),
    ]:
        key = dict(file_year=2015, facility_id=FACILITY, stay_id=stay_id)
        tables.add("stays", **key, ghm=original_ghm)
        for version, ghm in ghm_by_version.items():
            tables.add("regroupings", **key, ghm_version=version, ghm=ghm)
    assert [
        row[2:] for row in rows(case_group_fallback(spark, tables.write(tmp_path)))
    ] == [
        ("root", "90Z00Z", "2015", True),
        ("severity", "04M052", "11G", False),
        ("unfiled", "04M052", "11G", False),
        ("ungrouped", "04M051", None, False),
    ]


def test_wide_diagnoses_have_twenty_code_columns_and_full_code_array(spark, tmp_path):
    tables = Tables()
    codes = [f"K{number:02d}" for number in range(21)]
    tables.stay("p", *MARCH_WEEK, diagnoses=codes[::-1])
    tables.stay("p", *MARCH_WEEK, diagnoses=["a1", " XXXX", "XXXX ", "", None])
    tables.stay("p", *MARCH_WEEK, diagnoses=[" ", None])
    assert [
        row[3:] for row in rows(stay_diagnoses_wide(spark, tables.write(tmp_path)))
    ] == [
        (21, codes, *codes[:20]),
        (2, ["XXXX", "a1"], "XXXX", "a1", *[None] * 18),
    ]


def test_palliative_diagnosis_counts_without_matching_stay_record(spark, tmp_path):
    tables = Tables()
    tables.stay("p", *MARCH_WEEK, principal_dx="Z515", diagnoses=["Z51", None])
    for facility in (FACILITY, DUPLICATE_FACILITY):
        tables.add(
            "diagnoses",
            file_year=2020,
            facility_id=facility,
            stay_id="lone",
            code=" z5150",
        )
    assert rows(palliative_stays(spark, tables.write(tmp_path))) == [
        (2020, FACILITY, "lone")
    ]


def test_large_itemset_result_is_not_collected_to_driver(spark, tmp_path):
    tables = Tables()
    for _ in range(10):
        tables.stay(
            "p", *MARCH_WEEK, diagnoses=[f"K{number:02d}" for number in range(20)]
        )
    itemsets_df = diagnosis_itemsets(spark, tables.write(tmp_path))
    assert (
        itemsets_df.where("stay_count = 10 AND support = 1").distinct().count()
        == 2**20 - 21
    )
    assert (
        "LocalTableScan"
        not in itemsets_df._jdf.queryExecution().executedPlan().toString()
    )


def test_same_day_surgery_trend_compares_with_previous_year_and_sector(spark, tmp_path):
    tables = Tables()
    for facility, year, discharge_day in [
        (FACILITY, 2018, 1),
        (FACILITY, 2019, 1),
        (FACILITY, 2019, 2),
    ]:
        tables.stay(
            "p",
            f"{year}-06-01",
            f"{year}-06-0{discharge_day}",
            ghm="08C481",
            facility_id=facility,
        )
    for year in (2017, 2019):
        tables.stay(
            "p", f"{year}-06-01", f"{year}-06-02", ghm="08C481", facility_id=OTHER
        )
    assert rows(same_day_surgery_trend(spark, tables.write(tmp_path))) == [
        (2017, OTHER, None, 1, 0, None, 0),
        (2018, FACILITY, None, 1, 1, None, 1),
        (2019, OTHER, None, 1, 0, None, approx(1 / 3)),
        (2019, FACILITY, None, 2, 0.5, 1, approx(1 / 3)),
    ]
