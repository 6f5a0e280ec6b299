"""The same-day surgery performance index.

The index is a weighted sum of a facility's percentiles in three measures: volume (same-day stays),
organisation (observed same-day counts relative to those expected from national rates) and
innovation (same-day volume of procedures with a low national same-day rate). All steps run on
aggregated volumes, which have at most one row per year, facility and procedure code regardless of
the number of stays.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardmetrics.functions.logic import sum_where
from wardmetrics.operators.ranking import rank_bucket
from wardmetrics.plans.surgery import volumes
from wardmetrics.plans.surgery.volumes import (
    ACT_KEY,
    REPORTING_FACILITY_KEY,
    SURGERY_YEARS,
    Volumes,
)
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

# The weight of each percentile in the index.
INDEX_WEIGHTS = {
    "volume_bucket": 0.5,
    "organisation_bucket": 0.3,
    "innovation_bucket": 0.2,
}

# Floating-point sums depend on summation order, so round before ranking to keep ties deterministic.
_RANKING_DECIMALS = 9


@dataclass(frozen=True)
class IndexRules:
    """Configuration for the index calculation.

    Attributes:
        low_rate: An innovative procedure must have a national same-day rate below this threshold.
        numerous_above: An innovative procedure must also have a count above this threshold.
        numerous_count: The column compared with ``numerous_above``: ``total`` or ``same_day``.
        innovation_descending: Whether to rank innovative volume in descending order.
        legacy_counting: Count a stay once per unit segment, and a facility's stays once per
            procedure code it performed same-day, to match previously published figures.
    """

    low_rate: float = 0.2
    numerous_above: int = 10
    numerous_count: str = "total"
    innovation_descending: bool = True
    legacy_counting: bool = False


STANDARD_RULES = IndexRules()
LEGACY_RULES = IndexRules(legacy_counting=True)


def national_rates(acts: DataFrame, rules: IndexRules = STANDARD_RULES) -> DataFrame:
    """Add ``rate`` and innovation flags to ``act_volumes``, keeping procedures done same-day."""
    rate = col("same_day") / col("total")
    is_low_rate = rate < rules.low_rate
    is_frequent = col(rules.numerous_count) > rules.numerous_above
    flags = {
        "low_rate": is_low_rate,
        "numerous": is_frequent,
        "innovative": is_low_rate & is_frequent,
    }
    return acts.where(col("same_day") > 0).withColumns({"rate": rate, **flags})


def act_indices(facility_acts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the observed-to-expected same-day ratio of each procedure a facility did same-day."""
    rate_lookup = rates.select(
        *ACT_KEY, col("rate").alias("national_rate"), "innovative"
    )
    expected = col("total") * col("national_rate")
    return (
        facility_acts.where(col("same_day") > 0)
        .join(rate_lookup, ACT_KEY)
        .select(
            *REPORTING_FACILITY_KEY,
            "act_code",
            "total",
            "same_day",
            "national_rate",
            "innovative",
        )
        .withColumn("act_index", col("same_day") / expected)
    )


def facility_indices(
    acts: DataFrame, facilities: DataFrame, rules: IndexRules = STANDARD_RULES
) -> DataFrame:
    """Compute each facility's three measures from ``act_indices`` and ``facility_volumes``."""
    measures = acts.groupBy(*REPORTING_FACILITY_KEY).agg(
        F.sum(col("act_index") * col("same_day")).alias("weighted_index"),
        sum_where(col("innovative"), col("same_day")).alias("innovative_volume"),
        count("*").alias("act_codes"),
    )
    multiplier = col("act_codes") if rules.legacy_counting else lit(1)
    return measures.join(facilities, REPORTING_FACILITY_KEY).select(
        *REPORTING_FACILITY_KEY,
        (col("total") * multiplier).alias("surgical_stays"),
        (col("same_day") * multiplier).alias("same_day_stays"),
        (col("weighted_index") / col("total")).alias("organisation_index"),
        "innovative_volume",
    )


def with_percentile_ranks(
    measures: DataFrame, rules: IndexRules = STANDARD_RULES
) -> DataFrame:
    """Add the within-year percentiles of the ``facility_indices`` and their weighted sum."""
    partition_by = ["file_year"]
    buckets = {
        "volume_bucket": rank_bucket(col("same_day_stays"), partition_by),
        "organisation_bucket": rank_bucket(
            F.round("organisation_index", _RANKING_DECIMALS), partition_by
        ),
        "innovation_bucket": rank_bucket(
            col("innovative_volume"),
            partition_by,
            descending=rules.innovation_descending,
        ),
    }
    index = reduce(
        operator.add, [weight * col(name) for name, weight in INDEX_WEIGHTS.items()]
    )
    return measures.withColumns(buckets).withColumn("performance_index", index)


def performance_index(counts: Volumes, rules: IndexRules = STANDARD_RULES) -> DataFrame:
    """Compute the index from volumes. Facilities with no same-day procedures are excluded."""
    acts = act_indices(counts.facility_act, national_rates(counts.act, rules))
    return with_percentile_ranks(facility_indices(acts, counts.facility, rules), rules)


def _load_facility_act_volumes(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    data = HospitalData(spark, data_dir).of_files(years)
    return volumes.facility_act_volumes(
        volumes.get_weighted_stays(data), data.stay_acts
    )


def national_same_day_rates(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURGERY_YEARS
) -> DataFrame:
    """Compute each procedure's yearly national same-day rate and flag innovative procedures."""
    return national_rates(
        volumes.act_volumes(_load_facility_act_volumes(spark, data_dir, years))
    )


def act_organisation_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURGERY_YEARS
) -> DataFrame:
    """Compare same-day counts per facility and procedure with those expected at national rates."""
    facility_acts = materialize(_load_facility_act_volumes(spark, data_dir, years))
    rates = national_rates(volumes.act_volumes(facility_acts))
    return act_indices(facility_acts, rates).drop("innovative")


def legacy_surgery_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURGERY_YEARS
) -> DataFrame:
    """Compute the index with legacy double counting, to reconcile previously published figures."""
    data = HospitalData(spark, data_dir).of_files(years)
    return performance_index(
        volumes.count_volumes(data, per_passage=True), LEGACY_RULES
    )
