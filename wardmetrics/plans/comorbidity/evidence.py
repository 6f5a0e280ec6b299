"""Evidence that a person has a condition at the start of a study year.

There are three sources: hospital diagnoses and chronic-illness registrations from the previous
year, and repeated dispensings of a drug for the condition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    trim,
    when,
)

from wardmetrics.functions import charlson
from wardmetrics.functions.charlson import Category
from wardmetrics.functions.dates import first_day_of_year, nullify_sentinel_date
from wardmetrics.functions.logic import holds, lookup
from wardmetrics.operators.skew import HotKeys, many_to_many_join, salted_join
from wardmetrics.plans.coding.diagnoses import get_all_diagnoses
from wardmetrics.plans.registry import population
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

STUDY_YEAR = 2017

DRUG_CLAIM = "ATC"
LARGE_PACK = "GC"


class TreatmentRule(NamedTuple):
    """Rule that assigns a ``category`` given a minimum number of distinct dispensing ``dates``."""

    name: str
    category: int
    dates: int
    large_pack: bool | None = None

    def covers(self) -> Column:
        matches_category = col("category") == self.category
        if self.large_pack is None:
            return matches_category
        return matches_category & (
            col("pack").eqNullSafe(LARGE_PACK) == self.large_pack
        )


TREATMENT_RULES = (
    TreatmentRule("dementia", Category.DEMENTIA.value, dates=3),
    TreatmentRule("lung", Category.LUNG.value, dates=3),
    TreatmentRule("diabetes_large", Category.DIABETES.value, dates=2, large_pack=True),
    TreatmentRule("diabetes_other", Category.DIABETES.value, dates=3, large_pack=False),
)


def stay_counts_for(year: Column) -> Column:
    """Check if a stay overlaps the one-year lookback to 1 January of ``year`` (bounds inclusive)."""
    start = first_day_of_year(year - 1)
    end = first_day_of_year(year)
    admit_date = col("admit_date")
    discharge_date = col("discharge_date")
    spans_window = (admit_date.isNull() | (admit_date < start)) & (discharge_date > end)
    overlaps = (
        admit_date.between(start, end)
        | discharge_date.between(start, end)
        | spans_window
    )
    return col("file_year").between(year - 1, year) & overlaps


def registration_counts_for(year: Column) -> Column:
    """Check if a registration was active at any point in the year before ``year``."""
    starts_after = holds(col("start_date") >= first_day_of_year(year))
    ends_before = holds(col("end_date") < first_day_of_year(year - 1))
    return ~starts_after & ~ends_before


def get_hospital_records(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Return comorbidity diagnoses with their category mask, patient ID and stay dates.

    Reads the files for each of ``years`` and its preceding year.
    """
    data = data.of_files({*years, *(year - 1 for year in years)})
    diagnoses = get_all_diagnoses(
        data, sift=data.code_list("person_comorbidity").keep_listed
    )
    links = data.usable(data.stay_links)
    links = links.select(*STAY_KEY, "patient_id", "admit_date", "discharge_date")
    stay_keys = data.diagnoses.select(*STAY_KEY).union(
        data.unit_segments.select(*STAY_KEY)
    )
    return salted_join(
        diagnoses, links, STAY_KEY, hot=HotKeys.find(stay_keys, *STAY_KEY)
    )


def get_registration_records(data: HospitalData) -> DataFrame:
    """Return comorbidity registrations with their category mask. A null ``end_date`` means ongoing."""
    registrations = data.long_term_conditions.withColumns(
        {"code": trim("code"), "end_date": nullify_sentinel_date("end_date")}
    )
    return data.code_list("person_comorbidity").keep_listed(registrations)


def get_treatment_dispensings(findings: DataFrame) -> DataFrame:
    """Return drug claims that match ``TREATMENT_RULES``, with the rule name in ``treatment``."""
    treatment = coalesce(*[when(rule.covers(), rule.name) for rule in TREATMENT_RULES])
    categories = sorted({rule.category for rule in TREATMENT_RULES})
    drug_claims = findings.where(
        (col("origin") == DRUG_CLAIM) & col("category").isin(categories)
    )
    return drug_claims.select(
        "person_id", "category", treatment.alias("treatment"), "care_date", "pack"
    )


def get_qualifying_treatments(dispensings: DataFrame) -> DataFrame:
    """Return one row per person and treatment that meets the minimum number of distinct dates."""
    min_dates = lookup(
        col("treatment"), {rule.name: rule.dates for rule in TREATMENT_RULES}
    )
    return (
        dispensings.groupBy("person_id", "category", "treatment")
        .agg(count_distinct("care_date").alias("date_count"))
        .where(col("date_count") >= min_dates)
    )


def get_drug_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispensings of persons treated often enough to qualify as having the condition.

    Dementia and lung disease require three distinct dates. Diabetes requires two dates with a
    large pack or three with any other pack, counted separately.
    """
    dispensings = get_treatment_dispensings(HospitalData(spark, data_dir).care_findings)
    return salted_join(
        dispensings,
        get_qualifying_treatments(dispensings),
        ["person_id", "category", "treatment"],
    )


def lookback_evidence(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """List the diagnoses (origin PMSI) and registrations (ALD) that show a condition for ``year``.

    Returns one row per record, person in the study population and category, so that every
    condition can be traced to its source.
    """
    return get_lookback_records(HospitalData(spark, data_dir), year)


def get_lookback_diagnoses(data: HospitalData, year: int = STUDY_YEAR) -> DataFrame:
    """Filter ``get_hospital_records`` to the lookback window of ``year`` and drop stay identifiers."""
    records = get_hospital_records(data, [year]).where(stay_counts_for(lit(year)))
    return records.select(
        "file_year", "patient_id", "mask", "code", "admit_date", "discharge_date"
    )


def get_lookback_records(
    data: HospitalData,
    year: int = STUDY_YEAR,
    diagnoses: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the records returned by ``lookback_evidence``.

    Pass ``diagnoses`` to reuse a stored result of ``get_lookback_diagnoses``. ``keep`` lists extra
    columns to pass through from ``diagnoses``; these are null for registrations.
    """
    columns = ["person_id", "mask", "code", "start_date", "end_date"]

    registrations = get_registration_records(data).where(
        registration_counts_for(lit(year))
    )
    hot_person_ids = HotKeys.find(data.long_term_conditions, "person_id")
    study_population = population.persons(data.beneficiaries)
    registration_records = salted_join(
        registrations, study_population, ["person_id"], hot=hot_person_ids
    )

    diagnoses = (
        materialize(get_lookback_diagnoses(data, year))
        if diagnoses is None
        else diagnoses
    )
    diagnoses = diagnoses.select(
        "patient_id",
        "mask",
        "code",
        col("admit_date").alias("start_date"),
        col("discharge_date").alias("end_date"),
        *keep,
    )
    crosswalk = data.usable(population.crosswalk(data.beneficiaries))
    hot_patient_ids = HotKeys.find(data.usable(data.beneficiaries), "patient_id")
    diagnosis_records = many_to_many_join(diagnoses, crosswalk, hot_patient_ids)

    records = registration_records.select(
        *columns, lit("ALD").alias("origin")
    ).unionByName(
        diagnosis_records.select(*columns, lit("PMSI").alias("origin"), *keep),
        allowMissingColumns=True,
    )
    return explode_category_mask(records).select(
        "person_id", "category", "origin", "code", "start_date", "end_date", *keep
    )


def explode_category_mask(df: DataFrame) -> DataFrame:
    """Explode the ``mask`` bitmask into one row per ``category``, then drop ``mask``."""
    mask = col("mask")
    exploded = df.where(mask != 0).withColumn(
        "category", explode(charlson.all_categories())
    )
    return exploded.where(charlson.has(mask, col("category"))).drop("mask")
