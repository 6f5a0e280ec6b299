"""Tests for patient- and person-level reports with hand-computed expected values."""

from datetime import timedelta

import pytest
from pytest import approx

from tests.builders import DUPLICATE_FACILITY, FACILITY, Tables, day
from tests.support import rows
from wardmetrics.cli import main
from wardmetrics.jobs.comorbidity import person_comorbidity_score, person_conditions
from wardmetrics.jobs.exports import patient_history_export
from wardmetrics.plans.comorbidity.evidence import lookback_evidence
from wardmetrics.plans.comorbidity.persons import (
    comorbidity_prevalence,
    condition_counts_by_year,
)
from wardmetrics.plans.pathways.geography import patient_flows_by_department
from wardmetrics.plans.pathways.survival import readmission_free_curve
from wardmetrics.plans.pathways.transfers import facility_transfer_flows
from wardmetrics.plans.quality import linkage
from wardmetrics.plans.registry.timeline import person_timeline
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.versioned import VersionedTable

OTHER, UNKNOWN = "290000002", "xxxxxxxxxxxxxxxxx"


@pytest.fixture(scope="module")
def registry(tmp_path_factory):
    tables = Tables()
    tables.person("ill", department="035", sex="1")
    tables.person("ill", department="035", sex="1", patient_id="second id")
    tables.person("well", department="035", sex="1", death_date=day("2017-01-01"))
    tables.person("dead", death_date=day("2016-12-31"))
    tables.person("unplaced")
    tables.stay("second id", "2017-01-01", "2017-01-03", diagnoses=["C50", " I219"])
    tables.stay("well", "2017-01-02", "2017-01-03", diagnoses=["I21"])
    for person, code, start, end in [
        ("ill", "C78", day("2016-12-31"), day("1600-01-01")),
        ("dead", "F00", None, day("2016-01-01")),
        ("unplaced", "F00", day("2015-01-01"), day("2015-12-31")),
        ("stranger", "F00", None, None),
    ]:
        period = {"start_date": start, "end_date": end}
        tables.add("long_term_conditions", person_id=person, code=code, **period)
    return tables.write(tmp_path_factory.mktemp("registry"))


def test_lookback_evidence_at_period_boundaries(spark, registry):
    stay_dates = (day("2017-01-01"), day("2017-01-03"))
    assert rows(lookback_evidence(spark, registry)) == [
        ("dead", 5, "ALD", "F00", None, day("2016-01-01")),
        ("ill", 1, "PMSI", "I219", *stay_dates),
        ("ill", 14, "PMSI", "C50", *stay_dates),
        ("ill", 16, "ALD", "C78", day("2016-12-31"), None),
    ]


def test_scores_apply_hierarchy_without_double_counting_patient_ids(spark, registry):
    result = rows(person_comorbidity_score(spark, registry))
    assert result == [("dead", 1, 1), ("ill", 2, 7), ("unplaced", 0, 0), ("well", 0, 0)]


def test_prevalence_counts_living_persons_in_every_category(spark, registry):
    null_rows = [(None, None, category, 1, 0, 0) for category in range(1, 18)]
    cases = {category: int(category in (1, 16)) for category in range(1, 18)}
    department_rows = [
        ("035", "1", category, 2, n, n / 2) for category, n in cases.items()
    ]
    assert rows(comorbidity_prevalence(spark, registry)) == null_rows + department_rows


def test_condition_is_new_if_absent_in_previous_year(spark, registry):
    assert rows(
        condition_counts_by_year(spark, registry).where("study_year <= 2018")
    ) == [
        (2013, 5, 1, None),
        (2014, 5, 1, 0),
        (2015, 5, 1, 0),
        (2016, 5, 2, 1),
        (2017, 1, 1, 1),
        (2017, 5, 1, 0),
        (2017, 16, 1, 1),
        (2018, 1, 2, 1),
        (2018, 16, 1, 0),
    ]


def test_custom_placeholder_id_is_excluded_by_every_job_in_run(
    spark, registry, tmp_path
):
    session = spark.newSession()
    options = ["--placeholders", "second id"]
    main(
        ["indicator_run", "--input", registry, "--output", str(tmp_path), *options],
        session,
    )
    df = VersionedTable(OutputFolder(spark, tmp_path), "person_conditions").read()
    assert (
        rows(df)
        == rows(person_conditions(session, registry))
        == [("dead", 5), ("ill", 16)]
    )
    assert ("ill", 1, 6) in rows(person_comorbidity_score(session, registry))


def test_survival_curve_counts_one_year_readmissions_and_censored_stays_at_risk(
    spark, tmp_path
):
    tables = Tables()
    for patient, days in {
        "soon": 10,
        "last day": 365,
        "too late": 366,
        "same day": 0,
    }.items():
        readmit_date = str(day("2020-01-02") + timedelta(days))
        tables.stay(patient, "2020-01-01", "2020-01-02")
        tables.stay(patient, readmit_date, readmit_date, ghm=None)
    tables.stay("censored", "2024-12-20", "2024-12-21")
    assert rows(readmission_free_curve(spark, tables.write(tmp_path))) == [
        ("04", 10, 5, 1, approx(4 / 5)),
        ("04", 365, 3, 1, approx(4 / 5 * 2 / 3)),
    ]


def test_home_department_is_resolved_as_of_admission_date(spark, tmp_path):
    tables = Tables()
    for update_date, department in [
        (None, "001"),
        ("2020-03-02", "056"),
        ("2020-03-02", "022"),
    ]:
        tables.person("p", update_date, department=department)
    tables.person("p", "2020-03-03")
    for date, facility in [("03-01", FACILITY), ("03-02", FACILITY), ("03-04", OTHER)]:
        tables.stay("p", f"2020-{date}", "2020-03-09", facility_id=facility)
    assert rows(patient_flows_by_department(spark, tables.write(tmp_path))) == [
        (2020, "022", "29", 1, 0.5),
        (2020, "022", "35", 1, 0.5),
        (2020, "unknown", "35", 1, 1),
    ]


def test_transfer_requires_admission_on_or_before_discharge_date(spark, tmp_path):
    tables = Tables()
    for patient, month, mode, admit_day in [
        ("p", 1, "7", 5),
        ("p", 2, None, 4),
        ("q", 1, "7", 6),
    ]:
        tables.stay(patient, f"2020-0{month}-01", f"2020-0{month}-05", exit_mode=mode)
        tables.stay(
            patient,
            f"2020-0{month}-0{admit_day}",
            f"2020-0{month}-09",
            facility_id=OTHER,
        )
    flows_df = facility_transfer_flows(spark, tables.write(tmp_path))
    assert rows(flows_df) == [(FACILITY, OTHER, 2, 1, 1)]


def test_linkage_quality_and_duplicate_submissions(spark, tmp_path):
    tables = Tables()
    dates = ("2016-03-01", "2016-03-02")
    tables.person("p")
    tables.person("p")
    tables.person("nobody", patient_id=UNKNOWN)
    tables.stay("p", *dates, stay_id="b", nir_ret=None)
    tables.stay("p", *dates, stay_id="a", coh_sex_ret="1")
    for patient in ("P", UNKNOWN, None):
        tables.stay(patient, *dates)
    tables.stay("p", *dates, facility_id=DUPLICATE_FACILITY, stay_id="copy")
    tables.stay(
        "p", *dates, facility_id=DUPLICATE_FACILITY, stay_id="undated", admit_date=None
    )
    tables.stay(UNKNOWN, *dates, facility_id=DUPLICATE_FACILITY, stay_id="unknown")
    input_dir = tables.write(tmp_path)
    assert rows(linkage.linkage_quality(spark, input_dir)) == [
        (2016, FACILITY, 5, 4, 4, 2, 2, 2, 0.8),
        (2016, DUPLICATE_FACILITY, 3, 3, 3, 1, 2, 1, 1),
    ]
    assert [
        row[2:] for row in rows(linkage.duplicate_submissions(spark, input_dir))
    ] == [
        ("copy", 2, FACILITY, "a"),
        ("undated", 0, None, None),
        ("unknown", 0, None, None),
    ]


def test_patient_id_is_frequent_at_exactly_one_in_a_thousand_stays(spark, tmp_path):
    tables = Tables()
    for patient in (
        ["edge"] * 3 + [None] * 50 + [f"p{number}" for number in range(2997)]
    ):
        tables.add("stay_links", patient_id=patient)
    assert rows(linkage.frequent_patient_ids(spark, tables.write(tmp_path))) == [
        ("edge", 3, 3000)
    ]


def test_same_day_events_are_ordered_by_kind_then_detail(spark, tmp_path):
    tables, event_date = Tables(), day("2016-03-01")
    tables.person("p")
    tables.person("p")
    tables.stay("p", "2016-03-01", "2016-03-02")
    for code, start in [("I21", event_date), (None, event_date), ("C50", None)]:
        tables.add("long_term_conditions", person_id="p", code=code, start_date=start)
    for date in (event_date, day("2016-02-28")):
        tables.add("care_findings", person_id="p", origin="ATC", care_date=date)
    result_df = person_timeline(spark, tables.write(tmp_path))
    assert rows(result_df, "seq", "kind", "detail", "days_since") == [
        (1, "finding", "ATC", None),
        (2, "stay", FACILITY, 2),
        (3, "registration", None, 0),
        (4, "registration", "I21", 0),
        (5, "finding", "ATC", 0),
    ]


def test_export_flags_first_and_last_row_per_patient_and_final_row(spark, tmp_path):
    tables = Tables()
    dates = ("2020-01-01", "2020-01-02")
    for patient, mode in zip(
        [*"bbbB", None, UNKNOWN], ["8", None, *"7888"], strict=True
    ):
        tables.stay(patient, *dates, exit_mode=mode, stay_id=f"{patient} {mode}")
    result_df = patient_history_export(spark, tables.write(tmp_path))
    assert rows(
        result_df, "row_no", "stay_id", "seq", "is_first", "is_last", "is_final"
    ) == [
        (1, "B 8", 1, True, True, False),
        (2, "b None", 1, True, False, False),
        (3, "b 7", 2, False, False, False),
        (4, "b 8", 3, False, True, True),
    ]
