"""Tests for which recorded codes count as diagnoses, with hand-computed expected results."""

from tests.builders import DUPLICATE_FACILITY, Tables
from tests.support import rows
from wardmetrics import HospitalData
from wardmetrics.plans.coding.diagnoses import (
    get_all_diagnoses,
    code_list_coverage,
    palliative_stays,
)

STAY_DATES = ("2020-03-01", "2020-03-04")


def add_stay_with_unit_codes(tables: Tables, *codes: str | None, **values) -> None:
    tables.stay("p", *STAY_DATES, units=[("01AC", 1)] * len(codes), **values)
    for segment, code in zip(
        tables.rows["unit_segments"][-len(codes) :], codes, strict=True
    ):
        segment["principal_dx"] = code


def test_placeholders_are_filtered_by_diagnosis_type_and_main_unit_is_excluded(
    spark, tmp_path
):
    tables = Tables()
    stay_diagnoses = {"principal_dx": "RSSABS", "related_dx": "RSSABS"}
    associated_codes = ["xxxx", "XXXX", " ", None, " i21 ", " i21 "]
    add_stay_with_unit_codes(
        tables,
        "xxxx",
        "MAIN",
        main_unit="2 ",
        diagnoses=associated_codes,
        **stay_diagnoses
    )
    tables.stay(
        "p",
        *STAY_DATES,
        facility_id=DUPLICATE_FACILITY,
        principal_dx="C50",
        diagnoses=["C50"]
    )
    diagnoses_df = get_all_diagnoses(HospitalData(spark, tables.write(tmp_path)))
    assert rows(diagnoses_df, "dx_type", "code") == [
        (2, "RSSABS"),
        (3, "xxxx"),
        (5, "i21"),
        (5, "i21"),
    ]


def test_palliative_code_only_in_main_unit_is_ignored(spark, tmp_path):
    tables = Tables()
    add_stay_with_unit_codes(tables, "Z515", None, stay_id="main unit only")
    add_stay_with_unit_codes(tables, "Z515", " z5151", stay_id="later unit too")
    add_stay_with_unit_codes(
        tables, "Z515", "Z515", stay_id="earlier unit too", main_unit="02"
    )
    add_stay_with_unit_codes(
        tables, "Z515", stay_id="main unit unknown", main_unit="NA"
    )
    assert rows(palliative_stays(spark, tables.write(tmp_path)), "stay_id") == [
        ("earlier unit too",),
        ("later unit too",),
        ("main unit unknown",),
    ]


def test_coverage_deduplicates_code_list_entries(spark, tmp_path):
    tables = Tables()
    tables.add("code_lists", list_name="stay_comorbidity", category=1, code="I21")
    tables.stay("p", *STAY_DATES, diagnoses=["I21", "I210", "i21"])
    coverage_df = code_list_coverage(spark, tables.write(tmp_path))
    assert rows(
        coverage_df.where("list_name = 'stay_comorbidity' AND stay_count > 0")
    ) == [("stay_comorbidity", 1, "I21", 1, 2, 1)]
