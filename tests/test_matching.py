"""Tests for case-control matching, using an augmenting-path algorithm as the reference."""

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import Tables, day
from tests.support import rows, query_rows, table
from wardmetrics.definitions import get_sql_definition
from wardmetrics.jobs.cohorts import matched_controls, matched_outcomes
from wardmetrics.operators.matching import match_within_caliper

UNITS_SCHEMA = "id string, group string, value int, is_case boolean"


def maximum_matching_size(cases: list[int], controls: list[int], caliper: int) -> int:
    case_by_control = {}

    def augment(case: int, visited: set) -> bool:
        candidates = [
            c for c, value in enumerate(controls) if abs(value - cases[case]) <= caliper
        ]
        for control in sorted(candidates, key=case_by_control.__contains__):
            if control not in visited:
                visited.add(control)
                if control not in case_by_control or augment(
                    case_by_control[control], visited
                ):
                    case_by_control[control] = case
                    return True
        return False

    return sum(augment(case, set()) for case in range(len(cases)))


def assert_maximum_matching(
    units: list[tuple], pairs: list[tuple], caliper: int
) -> None:
    """Assert that the pairs form a valid maximum matching in every group.

    Each unit is (id, group, value, is_case).
    Each pair is (case_id, control_id, group_controls, group_pairs).
    """
    units_by_id = {unit[0]: unit[1:] for unit in units}
    groups = defaultdict(lambda: ([], []))
    for _, group, value, is_case in units:
        groups[group][not is_case].append(value)
    max_pairs = {
        group: maximum_matching_size(*values, caliper)
        for group, values in groups.items()
    }
    assert [pair[0] for pair in pairs] == sorted(unit[0] for unit in units if unit[3])
    pair_counts = Counter()
    for case, control, group_controls, group_pairs in pairs:
        group, value, _ = units_by_id[case]
        assert (group_controls, group_pairs) == (
            len(groups[group][1]),
            max_pairs[group],
        )
        if control is not None:
            control_group, control_value, is_case = units_by_id.pop(control)
            assert (
                control_group == group
                and abs(control_value - value) <= caliper
                and not is_case
            )
            pair_counts[group] += 1
    assert pair_counts == Counter(max_pairs)


def run_matching(spark, units: list[tuple], caliper: int = 2):
    units_df = table(spark, units, UNITS_SCHEMA)
    return match_within_caliper(units_df, "id", "is_case", ["group"], "value", caliper)


@pytest.mark.parametrize("caliper", [0, 2])
def test_matching_maximises_pairs_per_group_on_skewed_data(
    spark, splitting_spark, caliper
):
    rng = random.Random(caliper)
    units = [(f"crowd {number}", None, 1950, number % 3 == 0) for number in range(900)]
    for group in [None, *map(str, range(80))]:
        case_rate, span = rng.random(), rng.randint(1, 25)
        for number in range(rng.randint(1, 40)):
            units.append(
                (
                    f"{group} {number}",
                    group,
                    1945 + rng.randrange(span),
                    rng.random() < case_rate,
                )
            )
    columns = ["id", "control.id", "group_controls", "group_pairs"]
    pairs = rows(run_matching(spark, units, caliper), *columns)
    assert_maximum_matching(units, pairs, caliper)
    assert rows(run_matching(splitting_spark, units[::-1], caliper), *columns) == pairs


def test_prefers_exact_matches_unless_they_reduce_pair_count(spark):
    units = [(f"control {n}", "plenty", n % 5, False) for n in range(20)]
    units += [(f"case {n}", "plenty", n % 5, True) for n in range(8)]
    units += [("a", "scarce", 0, True), ("b", "scarce", 2, True)]
    units += [("c", "scarce", 2, False), ("d", "scarce", 4, False)]
    units += [("e", "extreme", -(2**31), True), ("f", "extreme", 2**31 - 1, False)]
    gaps_df = (
        run_matching(spark, units)
        .selectExpr("group", "control.value - value")
        .distinct()
    )
    assert rows(gaps_df) == [("extreme", None), ("plenty", 0), ("scarce", 2)]


def test_case_and_control_eligibility(spark, tmp_path):
    tables = Tables()
    defaults = {"sex": "2", "department": "035", "birth_year": 1950}
    for patient in ("case", "lonely", "ill", "xxxxxxxxxxxxxxxxx"):
        tables.stay(patient, "2017-12-31", "2018-01-02", ghm="08C481")
    tables.stay("operated earlier", "2016-12-31", "2017-01-02", ghm="08C481")
    tables.stay("ill", "2016-05-01", "2016-05-02", diagnoses=["I21"])
    overrides_by_person = {
        "case": {},
        "twin": {"patient_id": "case", "twin_rank": 2},
        "operated earlier": {"birth_year": 1952, "death_date": day("2017-01-01")},
        "unlinked": {
            "patient_id": "xxxxxxxxxxxxxxxxx",
            "death_date": day("1600-01-01"),
        },
        "ill": {},
        "lonely": {"birth_year": 1980},
        "too young": {"birth_year": 1983},
        "dead": {"birth_year": 1980, "death_date": day("2016-12-31")},
        "fictitious": {"birth_year": 1980, "id_status": "01"},
        "moved": {"birth_year": 1980},
        "unborn": {"birth_year": 2017},
    }
    for person, overrides in overrides_by_person.items():
        tables.person(person, **defaults | overrides)
    tables.person(
        "moved", "2020-01-01", **defaults | {"birth_year": 1980, "department": "029"}
    )

    result_df = matched_controls(spark, tables.write(tmp_path / "in"), tmp_path)
    assert rows(
        result_df.where("control_id IS NULL"), "person_id", "score", "group_controls"
    ) == [
        ("ill", 1, 0),
        ("lonely", 0, 3),
    ]
    cohort_df = spark.read.parquet(f"{tmp_path}/matched_cohort").dropna()
    assert rows(cohort_df, "person_id") == [("case",), ("twin",)]
    assert rows(cohort_df, "control_id", "group_pairs") == [
        ("operated earlier", 2),
        ("unlinked", 2),
    ]
    total_df = spark.read.parquet(f"{tmp_path}/matching_balance").where("score IS NULL")
    assert rows(total_df, "cases", "pairs", "same_year_pairs", "mean_birth_gap") == [
        (4, 2, 1, 1.0)
    ]


def test_matched_outcomes_are_measured_in_following_year(spark, tmp_path):
    tables = Tables()
    for person, birth_year in {
        "a": 1950,
        "a control": 1950,
        "b": 1970,
        "b control": 1970,
        "c": 1990,
    }.items():
        death_date = {"a": day("2018-12-31"), "b control": day("2019-01-01")}.get(
            person
        )
        tables.person(
            person,
            sex="1",
            department="035",
            birth_year=birth_year,
            death_date=death_date,
        )
    tables.person("a", None, patient_id="older id")
    for patient in "abc":
        tables.stay(patient, "2017-12-30", "2018-01-02", ghm="08C481")
    tables.stay("a", "2018-05-01", "2018-05-04")
    tables.stay("a", "2018-05-04", "2018-05-05")
    tables.stay("older id", "2018-12-31", "2019-01-05")
    tables.stay("b control", "2018-07-01", "2018-07-04")
    assert rows(matched_outcomes(spark, tables.write(tmp_path))) == [
        ("admissions", 2, 1.0, 0.5, 0.5, pytest.approx(1.5)),
        ("dead", 2, 0.5, 0.0, 0.5, pytest.approx(0.5)),
        ("hospital_days", 2, 5.0, 2.0, 3.0, pytest.approx(5.0)),
    ]


def test_cohort_is_maximum_matching_regardless_of_row_order(
    spark, sample_dir, shuffled_dir, awkward_dir
):
    columns = ["person_id", "control_id", "group_controls", "group_pairs"]
    for input_dir in (awkward_dir, sample_dir):
        persons = query_rows(input_dir, get_sql_definition("cases_and_controls"))
        pairs = rows(matched_controls(spark, input_dir), *columns)
        assert_maximum_matching(
            [(row[0], row[1:4], *row[4:]) for row in persons], pairs, 2
        )
    assert rows(matched_controls(spark, shuffled_dir), *columns) == pairs
