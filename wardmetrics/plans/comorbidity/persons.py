"""Person-level Charlson conditions at the start of a year, combined from all evidence sources."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    when,
)

from wardmetrics.functions import charlson
from wardmetrics.functions.charlson import Category
from wardmetrics.functions.dates import first_day_of_year, year_range
from wardmetrics.functions.logic import holds
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import salted_join
from wardmetrics.plans.comorbidity import evidence
from wardmetrics.plans.comorbidity.evidence import STUDY_YEAR
from wardmetrics.plans.registry import population
from wardmetrics.sources.tables import HospitalData

TREND_YEARS = year_range(2013, 2024)

# Claim origins that are sufficient evidence of a condition: procedures and case groups.
CONCLUSIVE_CLAIM_TYPES = ("CCAM", "GHM")


def build_diagnosis_masks(
    data: HospitalData,
    years: Sequence[int],
    crosswalk: DataFrame | None = None,
    diagnoses: DataFrame | None = None,
    masks: Sequence[str] = ("mask",),
) -> DataFrame:
    """Build bitmask rows from diagnoses and registrations, to be aggregated by ``person_id``.

    There is one ``mask_<year>`` column per study year. Population membership is unioned in as
    ``in_population`` rows to avoid a join. ``crosswalk`` defaults to the registry. Diagnoses are
    pre-aggregated by patient id to avoid join fan-out when an id has many stays and maps to
    many persons.

    ``diagnoses`` is the precomputed output of ``get_hospital_records``, if available. To compare
    several classifications in one pass, add a mask column for each and list them in ``masks``.
    """
    diagnoses = (
        evidence.get_hospital_records(data, years) if diagnoses is None else diagnoses
    )
    id_mapping = data.beneficiaries if crosswalk is None else crosswalk
    members = id_mapping.dropna(subset="updated_on") if crosswalk is None else crosswalk

    def mask_by_year(applies_to_year: Callable[[Column], Column]) -> dict[str, Column]:
        return {
            f"{mask}_{year}": when(applies_to_year(lit(year)), col(mask))
            for mask in masks
            for year in years
        }

    patient_masks = diagnoses.groupBy("patient_id").agg(
        *[
            bit_or(m).alias(name)
            for name, m in mask_by_year(evidence.stay_counts_for).items()
        ]
    )
    id_mapping = data.usable(id_mapping).select("person_id", "patient_id")
    diagnosed = salted_join(id_mapping, patient_masks, ["patient_id"]).drop(
        "patient_id"
    )
    registered = evidence.get_registration_records(data).withColumns(
        {m: col("mask") for m in masks}
    )
    registered = registered.withColumns(mask_by_year(evidence.registration_counts_for))
    return diagnosed.unionByName(registered.select(*diagnosed.columns)).unionByName(
        members.select("person_id", lit(True).alias("in_population")),
        allowMissingColumns=True,
    )


def build_evidence_masks(
    data: HospitalData,
    year: int = STUDY_YEAR,
    crosswalk: DataFrame | None = None,
    diagnoses: DataFrame | None = None,
    masks: Sequence[str] = ("mask",),
) -> DataFrame:
    """Return each person's uncorrected ``mask`` (possibly zero) and ``in_population`` flag.

    Claims come from a study-specific extract, so they are not filtered by date or population.
    See ``build_diagnosis_masks`` for ``diagnoses`` and ``masks``.
    """
    treatments = evidence.get_qualifying_treatments(
        evidence.get_treatment_dispensings(data.care_findings)
    )
    conclusive_claims = data.care_findings.where(
        col("origin").isin(*CONCLUSIVE_CLAIM_TYPES)
    )
    claims = _pairs_to_masks(treatments).unionByName(_pairs_to_masks(conclusive_claims))
    claims_mask = coalesce(bit_or("mask"), lit(0))
    return (
        build_diagnosis_masks(data, [year], crosswalk, diagnoses, masks)
        .unionByName(claims, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            *[
                _aggregate_year_mask(year, mask).bitwiseOR(claims_mask).alias(mask)
                for mask in masks
            ],
            holds(bool_or("in_population")).alias("in_population"),
        )
    )


def build_condition_masks(
    data: HospitalData,
    year: int = STUDY_YEAR,
    crosswalk: DataFrame | None = None,
    diagnoses: DataFrame | None = None,
    masks: Sequence[str] = ("mask",),
) -> DataFrame:
    """Apply the diabetes upgrade and severity hierarchy to ``build_evidence_masks`` output."""
    evidence_masks = build_evidence_masks(data, year, crosswalk, diagnoses, masks)
    return evidence_masks.withColumns(
        {mask: charlson.corrected(col(mask)) for mask in masks}
    )


def masks_to_pairs(person_masks: DataFrame) -> DataFrame:
    """Explode masks into one row per person and ``category``."""
    return evidence.explode_category_mask(person_masks.select("person_id", "mask"))


def _pairs_to_masks(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "person_id", charlson.category_mask(col("category")).alias("mask")
    )


def _aggregate_year_mask(year: int, mask_col: str = "mask") -> Column:
    """An aggregate of ``diagnosed_masks``: a person's mask, empty outside the population."""
    return coalesce(
        when(bool_or("in_population"), bit_or(f"{mask_col}_{year}")), lit(0)
    )


def person_scores(
    person_masks: DataFrame, weights: Mapping[int, int] = charlson.WEIGHTS
) -> DataFrame:
    """Compute each population member's condition count and weighted score, without age points."""
    mask = col("mask")
    return person_masks.where("in_population").select(
        "person_id",
        bit_count(mask).alias("condition_count"),
        charlson.score(mask, weights).alias("score"),
    )


def scored_population(data: HospitalData, year: int = STUDY_YEAR) -> DataFrame:
    """Return the current record and ``score`` of confirmed persons alive when ``year`` began."""
    is_alive = (col("birth_year") < year) & ~holds(
        col("death_date") < first_day_of_year(year)
    )
    persons = population.get_confirmed_persons(data.beneficiaries).where(is_alive)
    return persons.join(person_scores(build_condition_masks(data, year)), "person_id")


def compute_corrections(conditions: DataFrame) -> DataFrame:
    """Return the inserts and deletes needed to correct a person-category table, with reasons."""
    original_mask = col("before")
    changes = (
        _pairs_to_masks(conditions)
        .groupBy("person_id")
        .agg(bit_or("mask").alias("before"))
        .withColumn("mask", original_mask.bitwiseXOR(charlson.corrected(original_mask)))
    )
    category = col("category")
    is_diabetes = category.isin(
        Category.DIABETES.value, Category.COMPLICATED_DIABETES.value
    )
    is_upgrade = is_diabetes & charlson.diabetes_is_complicated(original_mask)
    return evidence.explode_category_mask(changes).select(
        "person_id",
        "category",
        when(charlson.has(original_mask, category), "delete")
        .otherwise("insert")
        .alias("action"),
        when(is_upgrade, "complication").otherwise("hierarchy").alias("reason"),
    )


def _count_by_category(mask: Column) -> Column:
    """Aggregate masks into an array of row counts, one per category."""
    return array(*[F.sum(flag) for flag in charlson.category_flags(mask).values()])


def comorbidity_prevalence(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Report the prevalence of each condition by department and sex.

    The denominator is the number of non-fictitious persons alive at the start of the year.
    """
    data = HospitalData(spark, data_dir)
    is_deceased = holds(col("death_date") < first_day_of_year(year))
    records = population.get_latest_demographics(data.beneficiaries).where(
        ~col("fictitious")
    )
    living_persons = get_top_rows(
        records.where(~is_deceased), ["person_id"], ["department", "sex"]
    )
    return (
        living_persons.join(build_condition_masks(data, year), "person_id")
        .groupBy("department", "sex")
        .agg(
            count("*").alias("persons"), _count_by_category(col("mask")).alias("cases")
        )
        .withColumn("category", explode(charlson.all_categories()))
        .withColumn("cases", element_at("cases", col("category")))
        .withColumn("prevalence", col("cases") / col("persons"))
        .select("department", "sex", "category", "persons", "cases", "prevalence")
    )


def condition_counts_by_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Count the prevalent and new cases of each condition per year.

    Only diagnoses and registrations are used, because claims cover a single year. ``new_persons``
    is null when the previous year is not in ``years``.
    """
    mask_cols = {year: f"mask_{year}" for year in years}
    person_masks = (
        build_diagnosis_masks(HospitalData(spark, data_dir), years)
        .groupBy("person_id")
        .agg(
            *[
                _aggregate_year_mask(year).alias(name)
                for year, name in mask_cols.items()
            ]
        )
        .withColumns(
            {name: charlson.corrected(col(name)) for name in mask_cols.values()}
        )
    )

    def build_year_row(year: int) -> dict[str, object]:
        prev_mask = (
            col(mask_cols[year - 1]) if year - 1 in mask_cols else lit(None).cast("int")
        )
        mask = col(mask_cols[year])
        return dict(
            study_year=year, mask=mask, new=mask.bitwiseAND(bitwise_not(prev_mask))
        )

    mask_counts = (
        person_masks.select(explode_rows(*map(build_year_row, years)))
        .where(col("mask") != 0)
        .groupBy("study_year", "mask", "new")
        .count()
    )
    is_new = charlson.has(col("new"), col("category")).cast("int")
    return (
        evidence.explode_category_mask(mask_counts)
        .groupBy("study_year", "category")
        .agg(
            F.sum("count").alias("persons"),
            F.sum(col("count") * is_new).alias("new_persons"),
        )
    )
