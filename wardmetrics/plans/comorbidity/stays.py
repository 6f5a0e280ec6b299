"""Stay-level Charlson scores, computed from associated diagnoses.

At stay level, mild and severe forms of a disease both contribute to the score. Principal
diagnoses are excluded because they are the reason for the stay, not a comorbidity.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    trim,
    unix_date,
)

from wardmetrics.functions import charlson
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.functions.stays import died, has_valid_linkage
from wardmetrics.operators.code_list import CodeList
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import HotKeys, repartition_unless_skewed, salted_join
from wardmetrics.plans.coding.diagnoses import get_associated_codes
from wardmetrics.plans.pathways.episodes import get_dated_stays
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData

SCORED_YEAR = 2023

# Columns returned by ``get_cohort_stays`` in addition to the stay key, patient id and mask.
STAY_DETAIL_COLUMNS = ("admit_date", "discharge_date", "age", "ghm", "birth_rank")

# Rules used for previously published figures: maximum codes per stay, and points for age under 50.
LEGACY_MAX_CODES = 20
LEGACY_YOUNG_POINTS = 2


def build_stay_masks(
    diagnoses: DataFrame, codes: CodeList, exact: bool = False
) -> DataFrame:
    """Build the category bitmask (``mask``) of each stay in ``diagnoses``."""
    classified = codes.classify(diagnoses, trim("code"), exact)
    return classified.groupBy(*STAY_KEY).agg(bit_or("mask").alias("mask"))


def with_comorbidity_mask(stays: DataFrame, data: HospitalData) -> DataFrame:
    """Add each stay's category ``mask``. Only diagnoses that match the code list are shuffled."""
    matched_diagnoses = data.code_list("stay_comorbidity").keep_listed(data.diagnoses)
    masks = matched_diagnoses.groupBy(*STAY_KEY).agg(bit_or("mask").alias("mask"))
    return stays.join(masks, STAY_KEY, "left").fillna(0, ["mask"])


def get_cohort_stays(
    data: HospitalData, cohort: DataFrame | None = None, codes: CodeList | None = None
) -> DataFrame:
    """Return a cohort's validly linked stays that have associated diagnoses, with their ``mask``.

    ``cohort`` must have a ``patient_id`` column and defaults to the whole registry.
    """
    cohort = data.beneficiaries if cohort is None else cohort
    patients = data.usable(cohort).select("patient_id").distinct()
    links = data.usable(data.stay_links.where(has_valid_linkage()))
    links = links.select(
        *STAY_KEY, "patient_id", "admit_date", "discharge_date", "birth_rank"
    )
    return (
        salted_join(links, patients, ["patient_id"], "left_semi")
        .join(data.stays.select(*STAY_KEY, "age", "ghm"), STAY_KEY)
        .join(
            build_stay_masks(
                data.diagnoses, codes or data.code_list("stay_comorbidity")
            ),
            STAY_KEY,
        )
    )


def stay_scores(
    stays: DataFrame,
    weights: Mapping[int, int] = charlson.WEIGHTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive 17 category flags and the raw and age-adjusted scores from ``get_cohort_stays``."""
    score = charlson.score(col("mask"), weights)
    age_points = charlson.age_points(col("age"))
    return stays.select(
        *STAY_KEY,
        "patient_id",
        *[
            flag.alias(name)
            for name, flag in charlson.category_flags(col("mask")).items()
        ],
        score.alias("score"),
        age_points.alias("age_points"),
        (score + age_points).alias("score_with_age"),
        *keep,
    )


def legacy_stay_comorbidity(
    spark: SparkSession, data_dir: str, year: int = SCORED_YEAR
) -> DataFrame:
    """Compute both legacy and corrected stay scores to reconcile previously published figures.

    The legacy rules read only a stay's first 20 codes, use exact instead of prefix matching, and
    give two points to a patient under 50 or of unknown age.
    """
    data = HospitalData(spark, data_dir).of_files([year])
    distinct_codes = get_associated_codes(data.diagnoses).distinct()
    first_codes = get_top_rows(distinct_codes, STAY_KEY, ["code"], LEGACY_MAX_CODES)
    legacy = build_stay_masks(
        first_codes, data.code_list("stay_comorbidity"), exact=True
    )
    stays = get_cohort_stays(data).join(
        legacy.withColumnRenamed("mask", "legacy"), STAY_KEY, "left"
    )

    age = col("age")
    legacy_score = charlson.score(col("legacy"))
    return stays.select(
        *STAY_KEY,
        legacy_score.alias("written_score"),
        (legacy_score + charlson.age_points(age, LEGACY_YOUNG_POINTS)).alias(
            "written_with_age"
        ),
        (charlson.score(col("mask")) + charlson.age_points(age)).alias(
            "score_with_age"
        ),
    )


def mortality_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-hospital mortality and mean length of stay by year and Charlson score."""
    data = HospitalData(spark, data_dir)
    stays = with_comorbidity_mask(data.without_duplicates(data.stays), data)
    return stays.groupBy("file_year", charlson.score(col("mask")).alias("score")).agg(
        count("*").alias("stay_count"),
        count_if(died()).alias("deaths"),
        (count_if(died()) / count("*")).alias("death_rate"),
        avg("los_days").alias("mean_los"),
    )


def stay_lookback_comorbidity(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Score each admission from the patient's stays that ended 1 to ``days`` days before it.

    Stays are pre-aggregated by patient and day, so the sliding window processes at most one row
    per calendar day and no self-join of stays is needed.
    """
    data = HospitalData(spark, data_dir)
    stays = get_dated_stays(data)
    events = explode_rows(
        dict(day=col("admit_date"), discharges=0, mask=0),
        dict(day=col("discharge_date"), discharges=1, mask=col("mask")),
    )
    lookback = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-days, -1)
    )
    hot_keys = HotKeys.find(stays, "patient_id")
    admission_history = (
        repartition_unless_skewed(with_comorbidity_mask(stays, data), hot_keys)
        .select("patient_id", events)
        .groupBy("patient_id", "day")
        .agg(
            F.sum("discharges").alias("discharges"),
            bit_or("mask").alias("mask"),
            bool_or(col("discharges") == 0).alias("admitted"),
        )
        .select(
            "patient_id",
            col("day").alias("admit_date"),
            "admitted",
            coalesce(F.sum("discharges").over(lookback), lit(0)).alias("prior_stays"),
            bit_or("mask").over(lookback).alias("mask"),
        )
        .where("admitted")
    )
    return salted_join(
        stays, admission_history, ["patient_id", "admit_date"], hot=hot_keys
    ).select(
        *STAY_KEY,
        "patient_id",
        "prior_stays",
        charlson.score(col("mask")).alias("prior_score"),
    )
