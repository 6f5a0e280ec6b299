"""Tests for Charlson scores and the study population, with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import Tables, day
from tests.support import rows, table
from wardmetrics import HospitalData
from wardmetrics.functions import charlson
from wardmetrics.jobs.comorbidity import stay_comorbidity_score
from wardmetrics.jobs.population import population_checks
from wardmetrics.plans.comorbidity import persons
from wardmetrics.plans.comorbidity.evidence import get_drug_evidence
from wardmetrics.plans.comorbidity.stays import (
    legacy_stay_comorbidity,
    stay_lookback_comorbidity,
)
from wardmetrics.plans.registry.identity import person_identity_clusters
from wardmetrics.plans.registry.population import crosswalk, population

MAY_STAY_DATES = ("2023-05-01", "2023-05-03")


def test_corrections_and_scores_match_reference_for_every_bitmask(spark):
    def compute_expected(mask):
        categories = {
            category for category in range(1, 18) if mask >> (category - 1) & 1
        }
        if 10 in categories and categories & {1, 4, 12}:
            categories.add(13)
        categories -= {
            mild
            for mild, severe in [(10, 13), (14, 16), (9, 15)]
            if severe in categories
        }
        weights = {11: 2, 12: 2, 13: 2, 14: 2, 15: 3, 16: 6, 17: 4}
        return sum(1 << (c - 1) for c in categories), sum(
            weights.get(c, 1) for c in categories
        )

    corrected_mask = charlson.corrected(col("id").cast("int"))
    scores_df = spark.range(2**17).select(
        "id", corrected_mask, charlson.score(corrected_mask)
    )
    assert rows(scores_df) == [(mask, *compute_expected(mask)) for mask in range(2**17)]


def test_age_points(spark):
    expected = [
        (None, 0),
        (49, 0),
        (50, 1),
        (60, 1),
        (61, 2),
        (71, 3),
        (81, 4),
        (90, 4),
        (91, 5),
    ]
    ages_df = table(spark, expected, "age int, points int")
    assert rows(ages_df.select("age", charlson.age_points(col("age")))) == expected


@pytest.fixture(scope="module")
def scored_stays(tmp_path_factory):
    tables = Tables()
    cases = {
        "three conditions": {"age": 65, "diagnoses": ["I21", "I21", " E112 ", "C78"]},
        "healthy": {"diagnoses": ["R51"]},
        "longer code": {"age": 55, "diagnoses": ["I500", "i21"]},
        "both cancers": {"age": 55, "diagnoses": ["C50", "C78"]},
        "21st code": {
            "age": 55,
            "diagnoses": ["I21", *(f"A{n:02d}" for n in range(20))],
        },
        "no diagnosis": {"principal_dx": "I21"},
        "badly linked": {"diagnoses": ["I21"], "coh_sex_ret": "1"},
    }
    for case, values in cases.items():
        tables.person(case)
        tables.stay(case, *MAY_STAY_DATES, stay_id=case, **values)
    tables.stay("unregistered", *MAY_STAY_DATES, diagnoses=["R51"])
    return tables.write(tmp_path_factory.mktemp("scores"))


def test_reports_legacy_and_current_stay_scores(spark, scored_stays):
    scores_df = legacy_stay_comorbidity(spark, scored_stays)
    assert rows(
        scores_df, "stay_id", "written_score", "written_with_age", "score_with_age"
    ) == [
        ("21st code", 0, 1, 2),
        ("both cancers", 8, 9, 9),
        ("healthy", 0, 2, 0),
        ("longer code", 0, 1, 2),
        ("three conditions", 9, 11, 11),
    ]


def test_stay_score_accepts_custom_cohort_codes_and_weights(spark, scored_stays):
    cohort_df = table(
        spark, [("unregistered",), ("unregistered",)], "patient_id string"
    )
    codes_df = table(spark, [(17, "R5")], "category int, code string")
    scores_df = stay_comorbidity_score(
        spark, scored_stays, cohort=cohort_df, codes=codes_df, weights={17: 6}
    )
    assert rows(scores_df, "patient_id", "cat_17", "score") == [("unregistered", 1, 6)]


def test_lookback_covers_days_1_to_365(spark, tmp_path):
    tables = Tables()
    tables.stay("p", "2021-01-01", "2021-01-10", diagnoses=["C78"])
    for admitted in ("2021-01-10", "2022-01-10", "2022-01-11"):
        tables.stay("p", admitted, "2022-02-01")
    lookback_df = stay_lookback_comorbidity(spark, tables.write(tmp_path))
    scores = [
        row[1:] for row in rows(lookback_df, "stay_id", "prior_stays", "prior_score")
    ]
    assert scores == [(0, 0), (0, 0), (1, 6), (0, 0)]


def test_person_conditions_from_each_source(spark, tmp_path):
    tables = Tables()

    def add_stay(person, admitted, discharged, *codes):
        tables.person(person)
        tables.stay(person, admitted, discharged, diagnoses=codes)

    def add_long_term_condition(person, start, end=None, updated="2015-01-01"):
        tables.person(person, updated)
        dates = {"start_date": day(start), "end_date": end and day(end)}
        tables.add("long_term_conditions", person_id=person, code="F00", **dates)

    def add_drug_claims(person, *packs_by_day):
        for day_of_month, pack in packs_by_day:
            claim = {"care_date": day(f"2016-03-0{day_of_month}"), "pack": pack}
            tables.add(
                "care_findings", person_id=person, origin="ATC", category=10, **claim
            )

    add_stay("diabetes with infarction", "2016-05-01", "2016-05-02", "I21", "E119")
    add_stay("both cancers", "2016-05-01", "2016-05-02", "C50", "C78")
    add_stay("admitted on 1 January", "2017-01-01", "2017-01-05", "I50")
    add_stay("admitted on 2 January", "2017-01-02", "2017-01-05", "I50")
    add_stay("xxxxxxxxxxxxxxxxx", "2016-05-01", "2016-05-02", "I50")
    add_long_term_condition("registered on 31 December", "2016-12-31")
    add_long_term_condition("registered on 1 January", "2017-01-01")
    add_long_term_condition("still registered", "2001-01-01", "1600-01-01")
    add_long_term_condition("no longer registered", "2001-01-01", "2015-12-31")
    add_long_term_condition("outside the population", "2001-01-01", updated=None)
    add_drug_claims("two large packs", (1, "GC"), (2, "GC"))
    add_drug_claims("three other packs", (1, "PC"), (2, None), (3, "PC"))
    add_drug_claims("mixed packs", (1, "GC"), (2, "PC"), (3, "PC"))
    add_drug_claims("one claim sent twice", (1, "GC"), (1, "GC"))

    masks_df = persons.build_condition_masks(
        HospitalData(spark, tables.write(tmp_path))
    )
    assert rows(persons.masks_to_pairs(masks_df)) == [
        ("admitted on 1 January", 2),
        ("both cancers", 16),
        ("diabetes with infarction", 1),
        ("diabetes with infarction", 13),
        ("registered on 31 December", 5),
        ("still registered", 5),
        ("three other packs", 10),
        ("two large packs", 10),
    ]


def test_population_assigns_latest_demographics_to_every_identifier(spark, tmp_path):
    tables = Tables()
    tables.person("moved", None, patient_id="old id", department="029")
    tables.person("moved", "2020-01-01", department="035", death_date=day("1600-01-01"))
    for department in ("022", "056", "056"):
        tables.person("tied", department=department, id_status=None)
    tables.person("undated", None)
    beneficiaries_df = HospitalData(spark, tables.write(tmp_path)).beneficiaries
    assert rows(
        population(beneficiaries_df),
        "patient_id",
        "department",
        "death_date",
        "fictitious",
    ) == [
        ("moved", "035", None, False),
        ("old id", "035", None, False),
        ("tied", "022", None, True),
        ("tied", "056", None, True),
    ]
    assert rows(crosswalk(beneficiaries_df)) == [
        ("moved", "moved"),
        ("moved", "old id"),
        ("tied", "tied"),
    ]


def test_drug_evidence_keeps_all_rows_for_treatments_with_enough_distinct_dates(
    spark, tmp_path
):
    tables = Tables()

    def add_claims(person, category, *months, pack=None, origin="ATC"):
        for month in months:
            claim = {"care_date": month and day(f"2016-0{month}-01"), "pack": pack}
            tables.add(
                "care_findings",
                person_id=person,
                origin=origin,
                category=category,
                **claim,
            )

    add_claims("three dates", 5, 1, 2, 2, 3, None)
    add_claims("three dates", 6, 1, 2)
    add_claims("sent again", 6, 1, 1, 2, 2, None)
    add_claims("large packs", 10, 1, 2, pack="GC")
    add_claims("large packs", 10, 3, 4, pack="PC")
    add_claims("other packs", 10, 1, pack="GC")
    add_claims("other packs", 10, 2, pack="gc")
    add_claims("other packs", 10, 3, 4)
    add_claims("large lung packs", 6, 1, 2, pack="GC")
    add_claims("no drug", 5, 1, 2, 3, origin="CCAM")
    add_claims("no treatment", 7, 1, 2, 3)
    evidence_df = get_drug_evidence(spark, tables.write(tmp_path)).withColumn(
        "month", F.month("care_date")
    )
    assert rows(evidence_df, "person_id", "treatment", "date_count", "month") == [
        *[("large packs", "diabetes_large", 2, month) for month in (1, 2)],
        *[("other packs", "diabetes_other", 3, month) for month in (2, 3, 4)],
        *[("three dates", "dementia", 3, month) for month in (None, 1, 2, 2, 3)],
    ]


def test_population_checks_count_identifiers_by_latest_value_including_null(
    spark, tmp_path
):
    tables = Tables()
    tables.person(
        "two ids", "2014-01-01", patient_id="older", id_status="01", department="029"
    )
    tables.person("two ids", sex="2", department="035")
    tables.person("unconfirmed", id_status="03", sex="2")
    tables.person("no status", id_status=None, department="035")
    tables.person("undated", None, sex="1")
    assert rows(population_checks(spark, tables.write(tmp_path))) == [
        ("department", None, None, 1),
        ("department", "035", None, 3),
        ("id_status", None, True, 1),
        ("id_status", "00", False, 2),
        ("id_status", "03", True, 1),
        ("sex", None, None, 1),
        ("sex", "2", None, 3),
    ]


def test_identity_clusters_link_shared_ids_transitively_except_twins_and_placeholders(
    spark, tmp_path
):
    tables = Tables()
    placeholder_id = "xxxxxxxxxxxxxxxxx"
    id_links = [
        ("a", "one", 1),
        ("b", "one", 1),
        ("b", "two", 1),
        ("c", "two", 1),
        ("twin", "one", 2),
    ]
    id_links += [
        ("d", placeholder_id, 1),
        ("e", placeholder_id, 1),
        ("f", "three", None),
        ("g", "three", None),
    ]
    for person, patient, rank in id_links:
        tables.person(person, patient_id=patient, twin_rank=rank)
    singletons = [(person, person, 1) for person in ("d", "e", "f", "g", "twin")]
    actual = rows(person_identity_clusters(spark, tables.write(tmp_path)))
    assert actual == [*[(person, "a", 3) for person in "abc"], *singletons]
