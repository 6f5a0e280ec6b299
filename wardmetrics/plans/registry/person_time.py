"""Person-time at risk and admission rates by department of residence.

Person-time is stored as intervals, bounded by residence changes, death and year ends. It is never
exploded to one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, least, lit, struct, year

from wardmetrics.functions.dates import first_day_of_year, last_day_of_year, year_range
from wardmetrics.operators import intervals
from wardmetrics.operators.as_of import join_as_of
from wardmetrics.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    lookup_join,
    salted_join,
)
from wardmetrics.plans.pathways.episodes import build_episodes
from wardmetrics.plans.registry.population import get_confirmed_persons
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

RATE_YEARS = year_range(2013, 2024)

AREA_KEY = ["study_year", "department"]
STRATUM_KEY = ["sex", "age_band"]

DAYS_PER_YEAR = 365.25
AGE_BAND_YEARS = 10
# Rates are per this many person-years.
RATE_BASE = 1000


def build_residence_spells(beneficiaries: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build each confirmed person's ``department`` intervals, clipped to ``years`` and to death.

    A record is valid from its date until the next record with a non-null department. Same-day ties
    resolve to the minimum department. ``sex`` and ``birth_year`` come from the latest record.
    """
    records = beneficiaries.dropna(subset=["department", "updated_on"])
    records = records.select(
        "person_id", col("updated_on").alias("start_date"), "department"
    )
    versions = repartition_unless_skewed(
        records, HotKeys.find(beneficiaries, "person_id")
    )
    versions = versions.groupBy("person_id", "start_date").agg(
        F.min("department").alias("department")
    )
    period_end = last_day_of_year(max(years))
    spells = intervals.versions_to_intervals(
        versions, ["person_id"], "department", period_end
    )
    persons = get_confirmed_persons(beneficiaries).select(
        "person_id", "sex", "birth_year", "death_date"
    )
    observation_end = least("death_date", period_end)
    clipped_spells = intervals.clip(
        spells.join(persons, "person_id"),
        first_day_of_year(min(years)),
        observation_end,
    )
    return clipped_spells.drop("death_date")


def get_resident_admissions(data: HospitalData, spells: DataFrame) -> DataFrame:
    """Match care episodes, via patient id, to the residence spell covering their start date.

    Each matched episode counts once, for the minimum matching person id. A person's spells are
    contiguous, so the person is resolved from one overall interval before the spell is looked up.
    This avoids join fan-out between many ids and many residence changes.
    """
    observation_periods = spells.groupBy("person_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    id_mapping = (
        data.usable(data.beneficiaries).select("person_id", "patient_id").distinct()
    )
    hot_keys = HotKeys.find(data.beneficiaries, "person_id")
    id_periods = materialize(
        salted_join(id_mapping, observation_periods, ["person_id"], hot=hot_keys)
    )
    admissions = build_episodes(data).select(
        "patient_id", col("start_date").alias("admitted")
    )
    person_admissions = intervals.min_over_covering_intervals(
        admissions, id_periods, ["patient_id"], "admitted", "person_id"
    )
    person_admissions = materialize(person_admissions.drop("patient_id"))

    spell = struct("department", "sex", "birth_year").alias("spell")
    spell_starts = spells.select(
        "person_id", col("start_date").alias("admitted"), spell
    )
    resident_admissions = join_as_of(
        person_admissions, spell_starts, ["person_id"], "admitted", "spell"
    )
    return resident_admissions.select("admitted", "spell.*")


def admission_strata(
    data: HospitalData, years: Sequence[int] = RATE_YEARS
) -> DataFrame:
    """Aggregate ``days`` at risk and ``admissions`` by year, department, sex and ``age_band``."""
    spells = materialize(build_residence_spells(data.beneficiaries, years))
    age_band = floor(
        (col("study_year").cast("long") - col("birth_year")) / AGE_BAND_YEARS
    )
    group_cols = [*AREA_KEY, "sex", age_band.alias("age_band")]
    days = (datediff("end_date", "start_date") + 1).alias("days")
    person_time = intervals.split_by_year(spells, "study_year")
    person_time = person_time.select(*group_cols, days, lit(0).alias("admissions"))
    admissions = get_resident_admissions(data, spells).withColumn(
        "study_year", year("admitted")
    )
    return (
        person_time.union(admissions.select(*group_cols, lit(0), lit(1)))
        .where(col("study_year").isin(list(years)))
        .groupBy(*AREA_KEY, *STRATUM_KEY)
        .agg(F.sum("days").alias("days"), F.sum("admissions").alias("admissions"))
    )


def compute_standardised_rates(strata: DataFrame) -> DataFrame:
    """Compute crude and directly standardised rates per year and department from stored strata.

    The standard population is pooled from all input rows. A stratum missing from an area is
    excluded from its weighted mean, rather than treated as having zero admissions.
    """

    def compute_rate(admissions: Column, days: Column) -> Column:
        return RATE_BASE * DAYS_PER_YEAR * admissions / days

    strata = strata.withColumn("stratum", struct(*STRATUM_KEY))
    standard_weights = strata.groupBy("stratum").agg(F.sum("days").alias("weight"))
    weighted_sum = F.sum(col("weight") * compute_rate(col("admissions"), col("days")))
    return (
        lookup_join(strata, standard_weights, ["stratum"], "inner")
        .groupBy(*AREA_KEY)
        .agg(
            (F.sum("days") / DAYS_PER_YEAR).alias("person_years"),
            F.sum("admissions").alias("admissions"),
            compute_rate(F.sum("admissions"), F.sum("days")).alias("crude_rate"),
            (weighted_sum / F.sum("weight")).alias("standardised_rate"),
        )
    )
