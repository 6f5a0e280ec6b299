"""Tests for readmission rules, using patient histories with hand-computed expected results."""

import pytest

from tests.builders import DUPLICATE_FACILITY, Tables
from tests.support import rows
from wardmetrics import HospitalData
from wardmetrics.plans.readmission.rules import MEDICAL, SURGICAL
from wardmetrics.plans.readmission.selection import get_classification_version
from wardmetrics.plans.readmission.study import (
    ReadmissionStudy,
    legacy_readmission_cohorts,
)

NOT_IN_COHORT = []
NO_READMISSION = [(0, 0, None)]


def surgery(admitted="2012-03-01", discharged="2012-03-05", **values):
    return {"admitted": admitted, "discharged": discharged, "ghm": "08C481", **values}


def medical(admitted="2012-03-01", discharged="2012-03-05", **values):
    return {"admitted": admitted, "discharged": discharged, **values}


def pair(index_position: int, readmission_position: int, gap_days: int):
    return [(1, index_position, None), (2, readmission_position, gap_days)]


DECEMBER_STAY = {"admitted": "2012-12-15", "discharged": "2012-12-20"}
JANUARY_STAY = {"admitted": "2013-01-10", "discharged": "2013-01-12"}
EARLY_READMISSION = {"admitted": "2012-03-20", "discharged": "2012-03-22"}

# Per patient: input stays and expected cohort rows as (couple, position in the input, gap_days).
SURGICAL_CASES = {
    "back after 30 days": (
        [surgery(), medical("2012-04-04", "2012-04-06")],
        pair(0, 1, 30),
    ),
    "back after 31 days": (
        [surgery(), medical("2012-04-05", "2012-04-06")],
        NO_READMISSION,
    ),
    "back the next day": (
        [surgery(), medical("2012-03-06", "2012-03-06")],
        pair(0, 1, 1),
    ),
    "admitted on the day of discharge": (
        [surgery(), medical("2012-03-05", "2012-03-09")],
        NOT_IN_COHORT,
    ),
    "overlapped by the next stay": (
        [surgery(), medical("2012-03-04", "2012-03-09")],
        NOT_IN_COHORT,
    ),
    "left for a day elsewhere": ([surgery(exit_mode="0")], NOT_IN_COHORT),
    "transferred": ([surgery(exit_mode="7")], NOT_IN_COHORT),
    "died": ([surgery(exit_mode="9")], NOT_IN_COHORT),
    "unknown exit": ([surgery(exit_mode=None)], NO_READMISSION),
    "unknown entry": ([surgery(entry_mode=None)], NOT_IN_COHORT),
    "transfer in between is passed over": (
        [
            surgery(),
            medical("2012-03-10", "2012-03-12", entry_mode="7"),
            medical(**EARLY_READMISSION),
        ],
        pair(0, 2, 15),
    ),
    "back in January": (
        [surgery(**DECEMBER_STAY), medical(**JANUARY_STAY)],
        pair(0, 1, 21),
    ),
    "back until March": (
        [surgery(**DECEMBER_STAY), medical("2013-01-10", "2013-03-01")],
        NO_READMISSION,
    ),
    "palliative in January": (
        [surgery(**DECEMBER_STAY), medical(**JANUARY_STAY, ghm="23Z02Z")],
        NO_READMISSION,
    ),
    "a later pair beats an earlier lone stay": (
        [
            surgery(),
            surgery("2012-06-01", "2012-06-03"),
            medical("2012-06-10", "2012-06-11"),
        ],
        pair(1, 2, 7),
    ),
    "surgery soon after another stay": (
        [medical(), surgery(**EARLY_READMISSION)],
        NOT_IN_COHORT,
    ),
    "unknown age": ([surgery(age=None)], NOT_IN_COHORT),
    "aged 17": ([surgery(age=17)], NOT_IN_COHORT),
    "aged 18": ([surgery(age=18)], NO_READMISSION),
    "lives overseas": ([surgery(residence="9E001")], NOT_IN_COHORT),
    "imprecise home": ([surgery(residence="35999")], NOT_IN_COHORT),
    "unknown home": ([surgery(residence=None)], NO_READMISSION),
    "palliative later in the year": (
        [surgery(), medical("2012-10-01", "2012-10-02", diagnoses=[" z5150"])],
        NOT_IN_COHORT,
    ),
    "palliative code as principal diagnosis": (
        [surgery(principal_dx="Z515")],
        NO_READMISSION,
    ),
    "a session is no readmission": (
        [surgery(), medical(**EARLY_READMISSION, ghm="28Z04Z")],
        NO_READMISSION,
    ),
    "a service is no readmission": (
        [surgery(), medical(**EARLY_READMISSION, stay_type="B")],
        NO_READMISSION,
    ),
    "a badly chained stay is unseen": (
        [surgery(), medical(**EARLY_READMISSION, nir_ret=None)],
        NO_READMISSION,
    ),
    "an ungrouped stay is a readmission": (
        [surgery(), medical(**EARLY_READMISSION, ghm="28Z04Z", ghm_version="11D")],
        pair(0, 1, 15),
    ),
    "a duplicate filing is no transfer": (
        [surgery(), surgery(facility_id=DUPLICATE_FACILITY)],
        NO_READMISSION,
    ),
    "surgical root": ([surgery(ghm="03K021")], NO_READMISSION),
    "cataract": ([surgery(ghm="02C051")], NOT_IN_COHORT),
}
MEDICAL_CASES = {
    "back after 15 days": ([medical(), surgery(**EARLY_READMISSION)], pair(0, 1, 15)),
    "surgery": ([surgery()], NOT_IN_COHORT),
    "surgical root": ([surgery(ghm="03K021")], NOT_IN_COHORT),
    "ungrouped": ([medical(ghm=None)], NO_READMISSION),
    "January is not followed": (
        [medical(**DECEMBER_STAY), medical(**JANUARY_STAY)],
        NO_READMISSION,
    ),
    "a barred stay is dropped alone": (
        [medical(), medical(**EARLY_READMISSION, residence="99100")],
        NO_READMISSION,
    ),
    "a barred stay hides no index stay": (
        [medical(age=None), medical(**EARLY_READMISSION)],
        [(0, 1, None)],
    ),
    "touched by the next stay": (
        [medical(), surgery("2012-03-05", "2012-03-09")],
        NOT_IN_COHORT,
    ),
}
CASES = {"surgical": SURGICAL_CASES, "medical": MEDICAL_CASES}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = Tables()
    for cohort, cases in CASES.items():
        for case, (stays, _) in cases.items():
            for position, stay in enumerate(stays):
                tables.stay(
                    f"{cohort}: {case}", stay_id=f"{position} {cohort} {case}", **stay
                )
    return tables.write(tmp_path_factory.mktemp("histories"))


def group_by_case(cohort_df):
    rows_by_case = {}
    columns = ("cohort", "patient_id", "couple", "stay_id", "gap_days")
    for cohort, patient, couple, stay_id, gap_days in rows(cohort_df, *columns):
        if patient.startswith(cohort):
            rows_by_case.setdefault(patient, []).append(
                (couple, int(stay_id[0]), gap_days)
            )
    return rows_by_case


@pytest.fixture(scope="module")
def cohorts(spark, folder):
    study = ReadmissionStudy(HospitalData(spark, folder), [2012], (SURGICAL, MEDICAL))
    return group_by_case(study.cohort())


@pytest.mark.parametrize(
    "cohort, case", [(c, case) for c in CASES for case in CASES[c]]
)
def test_cohort_rules(cohorts, cohort, case):
    assert cohorts.get(f"{cohort}: {case}", NOT_IN_COHORT) == CASES[cohort][case][1]


def test_legacy_rules_differ_only_for_ghm_roots_and_contiguous_medical_stays(
    spark, folder, cohorts
):
    legacy_only_cases = ["medical: surgical root", "medical: touched by the next stay"]
    expected = cohorts | dict.fromkeys(legacy_only_cases, NO_READMISSION)
    del expected["surgical: surgical root"]
    assert group_by_case(legacy_readmission_cohorts(spark, folder)) == expected


def test_readmission_window_is_configurable(spark, folder):
    actual = group_by_case(
        ReadmissionStudy(HospitalData(spark, folder), [2012], days=31).cohort()
    )
    assert actual["surgical: back after 31 days"] == pair(0, 1, 31)


def test_study_rejects_duplicate_cohort_names(spark, folder):
    with pytest.raises(ValueError, match="different names"):
        ReadmissionStudy(HospitalData(spark, folder), cohorts=(SURGICAL, SURGICAL))


@pytest.mark.parametrize(
    "year, own_file, next_file",
    [
        (2012, "11E", "11E"),
        (2014, "11G", "2015"),
        (2015, "11G", "2016"),
        (2016, "2016", "2017"),
    ],
)
def test_classification_versions(year, own_file, next_file):
    assert get_classification_version(year, year) == own_file
    assert get_classification_version(year, year + 1) == next_file
