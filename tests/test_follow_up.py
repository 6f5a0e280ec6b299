"""Check person-time and follow-up against brute-force daily counts and hand-computed cases."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tests.builders import DUPLICATE_FACILITY, Tables, day
from tests.support import rows, table
from wardmetrics.jobs.cohorts import surgery_cohort_followup
from wardmetrics.jobs.comorbidity import stay_comorbidity_score
from wardmetrics.jobs.population import standardised_admission_rates
from wardmetrics.operators.intervals import (
    summarise_period_activity,
    min_over_covering_intervals,
)
from wardmetrics.plans.pathways.survival import cumulative_incidence
from wardmetrics.plans.registry.ratios import admission_ratios
from wardmetrics.plans.surgery.followup import reoperation_incidence

# The calendar spans the Unix epoch so that some day numbers are negative.
CALENDAR = [day("1969-10-01") + timedelta(days) for days in range(300)]

STRATA_SCHEMA = "study_year int, department string, sex string, age_band long, days long, admissions long"


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    rng, records = random.Random(4), []
    for i in range(450):
        key = "crowded" if i % 3 == 0 else f"k{rng.randrange(60)}"
        start = rng.randrange(250)
        end = start + rng.choice([0, 0, 1, 2, 3, 7, 8, 31, 32, 45])
        records.append((key, CALENDAR[start], CALENDAR[end], rng.randrange(1000)))
    return records


def build_interval_inputs(spark, spans):
    lookups = [
        (key, date)
        for key in ("crowded", "absent", "k1", "k2", "k3")
        for date in CALENDAR
    ]
    intervals = table(
        spark, spans, "key string, start_date date, end_date date, value int"
    )
    return sorted(lookups), table(spark, lookups, "key string, day date"), intervals


@pytest.mark.parametrize("most_compared", [0, 32, 1000])
def test_min_over_covering_intervals_matches_brute_force(spark, spans, most_compared):
    lookups, days, intervals = build_interval_inputs(spark, spans)
    covering = {
        (key, date): [
            value for k, start, end, value in spans if k == key and start <= date <= end
        ]
        for key, date in lookups
    }
    result = min_over_covering_intervals(
        days, intervals, ["key"], "day", "value", most_compared
    )
    assert rows(result) == [
        (*lookup, min(values)) for lookup, values in covering.items() if values
    ]


@pytest.mark.parametrize("length", [1, 20])
def test_period_activity_matches_brute_force(spark, spans, length):
    lookups, periods, intervals = build_interval_inputs(spark, spans)

    def count_activity(key, period_start):
        key_spans = [(start, end) for k, start, end, _ in spans if k == key]
        period = [period_start + timedelta(days) for days in range(length)]
        covered = [
            any(start <= date <= end for start, end in key_spans) for date in period
        ]
        return (
            key,
            period_start,
            sum(start in period for start, _ in key_spans),
            sum(covered),
        )

    sparse = periods.where("dayofmonth(day) IN (1, 2, 19)")
    result = summarise_period_activity(
        sparse.union(sparse), intervals, ["key"], "day", length
    )
    assert rows(result) == [
        count_activity(k, date) for k, date in lookups if date.day in (1, 2, 19)
    ]


def test_follow_up_starts_after_index_surgery_and_cohort_can_be_scored(spark, tmp_path):
    tables, hip = Tables(), {"ghm": "08C481"}
    tables.stay("p", "2023-01-01", "2023-01-02", nai_ret="1", **hip)
    tables.stay(
        "p", "2023-01-10", "2023-01-20", diagnoses=["I21", "C78"], birth_rank="2", **hip
    )
    tables.stay("p", "2023-01-10", "2023-01-21", **hip)
    tables.stay("p", "2023-01-20", "2023-01-23", **hip)
    tables.stay("p", "2023-02-01", "2023-02-10")
    tables.stay("p", "2023-02-03", "2023-02-04", ghm="08C483")
    tables.stay("p", "2023-06-01", "2023-06-09", facility_id=DUPLICATE_FACILITY)
    tables.stay("p", "2024-01-20", "2024-01-25", ghm="06Cé/1")
    tables.stay("p", "2024-01-21", "2024-01-21")
    tables.stay("q", "2024-01-01", "2024-01-01", **hip)
    tables.stay("never operated", "2023-03-01", "2023-03-02", diagnoses=["I21"])
    input_dir = tables.write(tmp_path / "in")

    result = surgery_cohort_followup(spark, input_dir, tmp_path)
    follow_up_columns = [
        "score",
        "complete",
        "later_stays",
        "hospital_days",
        "reoperation_day",
    ]
    assert rows(result, "root", "patient_id", "birth_rank", *follow_up_columns) == [
        ("06Cé/", "p", None, 0, False, 0, 0, None),
        ("08C48", "p", "2", 7, True, 3, 3 + 10 + 1, 14),
        ("08C48", "q", None, 0, True, 0, 0, None),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/surgery_followup")) == rows(result)
    cohort = spark.read.parquet(f"{tmp_path}/surgery_cohorts/cohort=08C48")
    scores = stay_comorbidity_score(spark, input_dir, cohort=cohort)
    assert rows(scores, "patient_id", "score") == [("p", 7)]


def test_person_time_splits_at_moves_death_and_year_end_and_admissions_count_once(
    spark, tmp_path
):
    tables = Tables()
    demographics = {"sex": "1", "birth_year": 1930}
    tables.person("a", "2010-01-01", department="029", **demographics)
    tables.person("a", "2020-02-01", department="056", **demographics)
    tables.person("a", "2020-02-01", department="035", **demographics)
    tables.person("a", "2020-02-05", death_date=day("2020-02-10"), **demographics)
    tables.person(
        "b",
        "2019-12-31",
        patient_id="a",
        department="035",
        death_date=day("1600-01-01"),
    )
    tables.person("fictitious", "2010-01-01", department="035", id_status="01")
    tables.person("undated", None, department="035")
    stays = [
        ("01-31", "02-01"),
        ("02-01", "02-03"),
        ("02-10", "02-10"),
        ("02-11", "02-12"),
    ]
    for admitted, discharged in stays:
        tables.stay("a", f"2020-{admitted}", f"2020-{discharged}")
    for patient in ("fictitious", "undated", "unregistered"):
        tables.stay(patient, "2020-05-01", "2020-05-02")

    result = standardised_admission_rates(
        spark, tables.write(tmp_path / "in"), tmp_path, [2019, 2020]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/admission_strata")) == [
        (2019, "029", "1", 8, 365, 0),
        (2019, "035", None, None, 1, 0),
        (2020, "029", "1", 9, 31, 1),
        (2020, "035", None, None, 366, 1),
        (2020, "035", "1", 9, 10, 1),
    ]
    standardised = 365_250 * (367 / 366 + 41 / 10) / (367 + 41)
    assert rows(result)[1::2] == [
        (2019, "035", approx(1 / 365.25), 0, 0, 0),
        (
            2020,
            "035",
            approx(376 / 365.25),
            2,
            approx(2 * 365_250 / 376),
            approx(standardised),
        ),
    ]


def test_admission_ratios_adjust_for_age_and_match_poisson_confidence_limits(spark):
    strata = [
        (2020, "old", None, 8, 3000, 300),
        (2020, "old", None, 2, 1000, 10),
        (2020, "young", None, 8, 1000, 100),
        (2020, "young", None, 2, 3000, 30),
        (2021, "busy", "1", 2, 100, 30),
        (2021, "even", "1", 2, 100, 10),
        (2021, "idle", "1", 2, 200, 0),
        (2021, "no peers", "2", 2, 100, 0),
        (2022, "no admissions", "1", 2, 100, 0),
    ]
    result = admission_ratios(table(spark, strata, STRATA_SCHEMA))
    assert rows(result, "department", "expected", "ratio", "level") == [
        ("busy", approx(10), approx(3), "high"),
        ("even", approx(10), approx(1), "usual"),
        ("idle", approx(20), 0, "low"),
        ("no admissions", 0, None, "usual"),
        ("no peers", 0, None, "usual"),
        ("old", approx(310), approx(1), "usual"),
        ("young", approx(130), approx(1), "usual"),
    ]
    # Exact 95% confidence limits for Poisson counts of 0, 10 and 30.
    exact_limits = [(0, 3.689), (4.795, 18.39), (20.24, 42.83)]
    small_counts = result.where("expected BETWEEN 1 AND 99")
    limits = small_counts.selectExpr("low * expected", "high * expected")
    assert rows(limits) == [approx(pair, rel=0.01) for pair in exact_limits]


def test_shrinkage_reduces_error_and_confidence_intervals_cover_true_ratios(spark):
    rng = np.random.default_rng(0)
    true_ratio = rng.gamma(25, 1 / 25, 1000)
    days = rng.integers(200, 3000, 1000)
    admissions = rng.poisson(true_ratio * days / 100)
    areas = enumerate(zip(days.tolist(), admissions.tolist(), strict=True))
    strata = table(
        spark,
        [(2020, f"{n:03d}", "1", 4, *counts) for n, counts in areas],
        STRATA_SCHEMA,
    )
    df = admission_ratios(strata).orderBy("department").toPandas()
    assert (
        np.mean((df.shrunk_ratio - true_ratio) ** 2)
        < np.mean((df.ratio - true_ratio) ** 2) / 2
    )
    assert 0.94 < np.mean((df.low <= true_ratio) & (true_ratio <= df.high)) < 0.99


def test_reoperation_treats_death_as_competing_risk_and_end_of_data_as_censoring(
    spark, tmp_path
):
    tables, hip = Tables(), {"ghm": "08C481"}
    deaths = {
        "dies": day("2023-01-15"),
        "both": day("2023-01-30"),
        "inside": day("2023-01-10"),
    }
    for patient in (*deaths, "again", "well", "twin", "unregistered"):
        tables.stay(patient, "2023-01-05", "2023-01-10", **hip)
    for patient in (*deaths, "again", "well", "twin", "recent"):
        tables.person(patient, death_date=deaths.get(patient))
    tables.person("other twin", patient_id="twin")
    tables.stay("recent", "2024-12-20", "2024-12-24", **hip)
    for patient, date in [
        ("both", "2023-01-30"),
        ("again", "2023-01-20"),
        ("twin", "2023-01-12"),
    ]:
        tables.stay(patient, date, date, **hip)
    assert rows(reoperation_incidence(spark, tables.write(tmp_path))) == [
        ("08C48", 5, 5, 0, 1, 0, approx(1 / 5)),
        ("08C48", 10, 3, 1, 0, approx(4 / 15), approx(1 / 5)),
        ("08C48", 20, 2, 1, 0, approx(8 / 15), approx(1 / 5)),
    ]


def test_cumulative_incidence_equals_first_event_proportions_with_full_follow_up(spark):
    rng = random.Random(5)
    records = [
        (rng.choice("abbb"), rng.randint(1, 40), rng.randint(1, 60)) for _ in range(400)
    ]
    subjects = table(spark, records, "kind string, fall int, cure int")
    events = {name: col(name) for name in ("fall", "cure")}
    curves = rows(cumulative_incidence(subjects, "kind", events, lit(30)))
    assert {row[:2] for row in curves} == {
        (k, min(days)) for k, *days in records if min(days) <= 30
    }
    for kind, t, *_, fall_risk, cure_risk in curves:
        event_days = [(fall, cure) for k, fall, cure in records if k == kind]
        assert fall_risk == approx(
            np.mean([fall <= min(cure, t) for fall, cure in event_days])
        )
        assert cure_risk == approx(
            np.mean([cure <= min(fall - 1, t) for fall, cure in event_days])
        )
