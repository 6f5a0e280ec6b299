"""Tests for surgical volumes and the same-day index against hand-calculated values."""

import pytest
from pytest import approx

from tests.builders import DUPLICATE_FACILITY, FACILITY, Tables, day
from tests.support import rows, table
from wardmetrics import HospitalData
from wardmetrics.plans.surgery import index, volumes
from wardmetrics.plans.surgery.reports import post_discharge_mortality

SAME_DAY = ("2020-05-04", "2020-05-04")
OVERNIGHT = ("2020-05-04", "2020-05-05")


@pytest.fixture(scope="module")
def two_facilities(spark, tmp_path_factory):
    """Ten stays per facility (5 same-day at A, 1 at B), each with 1 procedure and 2 passages."""
    tables = Tables()
    for facility, same_day_count in (("A", 5), ("B", 1)):
        for i in range(10):
            dates = SAME_DAY if i < same_day_count else OVERNIGHT
            units = [("53AC", 0), ("53AC", 0)]
            tables.stay(
                "p", *dates, facility_id=facility, ghm="08C481", acts=["X"], units=units
            )
    return HospitalData(spark, tables.write(tmp_path_factory.mktemp("surgery")))


def test_performance_index_for_two_facilities(two_facilities):
    assert rows(index.performance_index(volumes.count_volumes(two_facilities))) == [
        (2020, "A", 10, 5, approx(5 / 6), 0, 66, 66, 50, approx(62.8)),
        (2020, "B", 10, 1, approx(1 / 30), 0, 33, 33, 50, approx(36.4)),
    ]


def test_legacy_mode_counts_stay_once_per_passage(two_facilities):
    counts = volumes.count_volumes(two_facilities, per_passage=True)
    assert rows(counts.facility) == [(2020, "A", 20, 10), (2020, "B", 20, 2)]
    assert rows(counts.act) == [(2020, "X", 40, 12)]


def test_innovation_thresholds_are_strict(spark):
    acts = [
        ("at the rate", 15, 3),
        ("at the count", 10, 1),
        ("inside", 11, 2),
        ("never", 50, 0),
    ]
    acts = table(spark, acts, "act_code string, total long, same_day long")
    assert rows(index.national_rates(acts), "act_code", "innovative") == [
        ("at the count", False),
        ("at the rate", False),
        ("inside", True),
    ]
    rates_df = index.national_rates(acts, index.IndexRules(numerous_count="same_day"))
    assert rates_df.where("innovative").isEmpty()


def test_surgical_stays_are_filtered_and_assigned_reporting_id(spark, tmp_path):
    tables = Tables()
    cases = {
        "plain": {},
        "listed root": {"ghm": "05K141"},
        "medical": {"ghm": "04M051"},
        "ungrouped": {"ghm": None},
        "at a duplicate site": {"site_id": DUPLICATE_FACILITY},
        "under a duplicate id": {"facility_id": DUPLICATE_FACILITY, "site_id": "site"},
    }
    for case, overrides in cases.items():
        tables.stay("p", *SAME_DAY, stay_id=case, **{"ghm": "08C481"} | overrides)
    result_df = volumes.surgical_stays(spark, tables.write(tmp_path))
    assert rows(result_df, "stay_id", "reporting_id") == [
        ("listed root", FACILITY),
        ("plain", FACILITY),
        ("under a duplicate id", "site"),
    ]


def test_post_discharge_mortality(spark, tmp_path):
    tables = Tables()
    deaths = {"day 30": "2020-06-04", "day 31": "2020-06-05", "before": "2020-05-04"}
    for person, death_date in (
        deaths | {"alive": "1600-01-01", "twin": "2020-05-06"}
    ).items():
        tables.person(person, death_date=day(death_date))
        tables.stay(person, *OVERNIGHT, ghm="08C481")
    tables.person("other twin", patient_id="twin", twin_rank=2)
    result_df = post_discharge_mortality(spark, tables.write(tmp_path))
    assert rows(result_df, "discharges", "deaths") == [(3, 1)]
