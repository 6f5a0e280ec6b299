"""Match persons who had surgery in a given year to similar controls who did not."""

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev,
    stddev_pop,
    try_divide,
)

from wardmetrics.functions.dates import first_day_of_year, last_day_of_year
from wardmetrics.functions.logic import holds, sum_where
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.operators.intervals import summarise_period_activity
from wardmetrics.operators.matching import match_within_caliper
from wardmetrics.operators.skew import salted_join
from wardmetrics.plans.comorbidity.persons import scored_population
from wardmetrics.plans.pathways.episodes import build_episodes
from wardmetrics.plans.registry.population import get_confirmed_persons
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS, find_surgical_stays
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

# Columns on which a case and control must match exactly, and their maximum birth year difference.
MATCH_COLUMNS = ["sex", "department", "score"]
CALIPER_YEARS = 2


def candidates(
    data: HospitalData, year: int, file_years: Sequence[int] = SURGERY_YEARS
) -> DataFrame:
    """Return the scored population of known sex and department, with an ``operated`` flag.

    Every person linked to a surgical patient id is flagged, so a case's twin cannot be a control.
    """
    admitted_in_year = col("admit_date").between(
        first_day_of_year(year), last_day_of_year(year)
    )
    stays = data.usable(
        find_surgical_stays(data.of_files(file_years)).where(admitted_in_year)
    )
    person_links = data.usable(data.beneficiaries).select("person_id", "patient_id")
    person_links = salted_join(
        person_links, stays.select("patient_id").distinct(), ["patient_id"]
    )
    cases = person_links.select("person_id", lit(True).alias("operated")).distinct()
    persons = scored_population(data, year).dropna(subset=MATCH_COLUMNS)
    persons = persons.select("person_id", *MATCH_COLUMNS, "birth_year")
    return persons.join(cases, "person_id", "left").fillna(False, ["operated"])


def match_controls(persons: DataFrame, caliper: int = CALIPER_YEARS) -> DataFrame:
    """Return each case in the materialized ``candidates`` with its matched control, if any."""
    pairs = match_within_caliper(
        persons, "person_id", "operated", MATCH_COLUMNS, "birth_year", caliper
    )
    return pairs.select(
        "person_id",
        *MATCH_COLUMNS,
        "birth_year",
        col("control.person_id").alias("control_id"),
        "group_controls",
        "group_pairs",
        col("control.birth_year").alias("control_birth_year"),
    )


def compute_match_balance(pairs: DataFrame) -> DataFrame:
    """Compute match counts and birth year balance per ``score`` and overall (null ``score``)."""
    birth_year_diff = col("control_birth_year") - col("birth_year")
    return pairs.rollup("score").agg(
        count("*").alias("cases"),
        count("control_id").alias("pairs"),
        count_if(birth_year_diff == 0).alias("same_year_pairs"),
        avg(birth_year_diff).alias("mean_birth_gap"),
        try_divide(avg(birth_year_diff), stddev_pop("birth_year")).alias(
            "standardised_birth_gap"
        ),
    )


def compare_follow_up_outcomes(
    data: HospitalData, pairs: DataFrame, year: int
) -> DataFrame:
    """Compare the outcomes of cases and their controls in a later calendar ``year``.

    ``pairs`` is the materialized output of ``match_controls``. Stays are counted across all of a
    person's patient ids. Returns the mean within-pair ``difference`` and its standard ``error`` for
    each ``outcome``.
    """
    member_rows = explode_rows(
        dict(pair=col("person_id"), member=col("person_id"), is_case=True),
        dict(pair=col("person_id"), member=col("control_id"), is_case=False),
    )
    members = pairs.dropna(subset="control_id").select(
        member_rows, first_day_of_year(year).alias("opens")
    )
    members = members.withColumnRenamed("member", "person_id")
    person_links = (
        data.usable(data.beneficiaries).select("person_id", "patient_id").distinct()
    )
    person_links = materialize(
        salted_join(person_links, members, ["person_id"], "left_semi")
    )

    # A patient id has at most one episode per day, which bounds the join fan-out per linked person.
    in_year = (col("end_date") >= first_day_of_year(year)) & (
        col("start_date") <= last_day_of_year(year)
    )
    episodes = salted_join(
        person_links, build_episodes(data).where(in_year), ["patient_id"]
    )
    activity = summarise_period_activity(
        members, episodes, ["person_id"], "opens", 365 + calendar.isleap(year)
    )
    deaths = get_confirmed_persons(data.beneficiaries).select("person_id", "death_date")
    outcomes = {
        "admissions": col("begun"),
        "hospital_days": col("covered_days"),
        "dead": holds(col("death_date") <= last_day_of_year(year)),
    }
    outcome_rows = explode_rows(
        *[dict(outcome=name, value=v.cast("long")) for name, v in outcomes.items()]
    )
    pair_diff = col("case") - col("control")
    return (
        members.join(activity, ["person_id", "opens"])
        .join(deaths, "person_id")
        .select("pair", "is_case", outcome_rows)
        .groupBy("pair", "outcome")
        .agg(
            sum_where(col("is_case"), col("value")).alias("case"),
            sum_where(~col("is_case"), col("value")).alias("control"),
        )
        .groupBy("outcome")
        .agg(
            count("*").alias("pairs"),
            avg("case").alias("case_mean"),
            avg("control").alias("control_mean"),
            avg(pair_diff).alias("difference"),
            (stddev(pair_diff) / sqrt(count("*"))).alias("error"),
        )
    )
