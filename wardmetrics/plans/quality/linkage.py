"""Quality checks for stay-to-patient record linkage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
    year,
)

from wardmetrics.functions.logic import concat_matching_labels, sum_where
from wardmetrics.functions.stays import (
    FEMALE,
    MALE,
    has_valid_linkage,
    has_valid_chaining,
)
from wardmetrics.operators.skew import salted_join
from wardmetrics.sources.schemas import FACILITY_KEY, STAY_KEY
from wardmetrics.sources.tables import HospitalData

# Tolerance on a person's inferred birth years, since ages are whole years and can be off by one.
MAX_BIRTH_SPREAD = 2


def suspect_patients(
    data: HospitalData, max_birth_spread: int = MAX_BIRTH_SPREAD
) -> DataFrame:
    """Return usable patient ids with conflicting demographics, and the ``reason``: sex or birth."""
    links = data.usable(data.stay_links).select(*STAY_KEY, "patient_id", "admit_date")
    birth_year = year("admit_date") - col("age").cast("long")
    sex = col("sex")
    reason = concat_matching_labels(
        sex=bool_or(sex == MALE) & bool_or(sex == FEMALE),
        birth=F.max(birth_year) - F.min(birth_year) > max_birth_spread,
    )
    patients = (
        data.stays.join(links, STAY_KEY)
        .groupBy("patient_id")
        .agg(reason.alias("reason"))
    )
    return patients.where(col("reason") != "")


def linkage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays that pass each set of checks and match the registry, per facility and year.

    Stays are pre-aggregated by patient, so each pseudonym enters the registry join with at most
    one row per facility and year.
    """
    data = HospitalData(spark, data_dir)
    links = data.placeholders.flag_usable(data.stay_links)
    counts_by_patient = links.groupBy(
        *FACILITY_KEY, when(col("usable"), col("patient_id")).alias("patient_id")
    ).agg(
        count("*").alias("stay_count"),
        count_if(has_valid_chaining()).alias("chained"),
        count_if(has_valid_linkage()).alias("valid"),
    )
    registry = (
        data.beneficiaries.select("patient_id")
        .distinct()
        .withColumn("known", lit(True))
    )
    stay_count = col("stay_count")
    return (
        counts_by_patient.join(registry, "patient_id", "left")
        .groupBy(*FACILITY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("stay_count", "chained", "valid")],
            sum_where(isnull("patient_id"), stay_count).alias("unusable"),
            sum_where(col("known"), stay_count).alias("registered"),
            count("patient_id").alias("patients"),
        )
        .withColumn("chained_share", col("chained") / stay_count)
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stay submitted under a duplicate facility id to its original, if any.

    The other jobs drop these stays, which is lossless only when ``originals`` is positive. An
    original is a stay at a non-duplicate facility with the same file year, patient and dates.
    """
    data = HospitalData(spark, data_dir)
    links = data.duplicate_facilities.flag(data.stay_links, "facility_id", "duplicate")
    join_keys = ["file_year", "patient_id", "admit_date", "discharge_date"]
    duplicates = links.where("duplicate").select(*join_keys, "facility_id", "stay_id")
    originals = (
        data.usable(links.where(~col("duplicate")))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("found"),
            F.min(struct("facility_id", "stay_id")).alias("least"),
        )
    )
    return salted_join(duplicates, originals, join_keys, "left").select(
        *STAY_KEY,
        coalesce("found", lit(0)).alias("originals"),
        col("least.facility_id").alias("original_facility_id"),
        col("least.stay_id").alias("original_stay_id"),
    )


def frequent_patient_ids(
    spark: SparkSession, data_dir: str, one_in_n: int = 1000
) -> DataFrame:
    """Detect placeholder pseudonyms: ids that appear on at least ``1 / one_in_n`` of stays.

    ``freqItems`` returns at most ``one_in_n + 1`` candidates with no false negatives, and a second
    scan counts only those candidates. The counts are exact and no stay rows are shuffled.
    """
    ids = HospitalData(spark, data_dir).stay_links.select("patient_id").dropna()
    frequent_items = ids.freqItems(["patient_id"], support=1 / (one_in_n + 1))
    candidates = frequent_items.select(explode(frequent_items[0]).alias("patient_id"))
    return (
        ids.join(broadcast(candidates), "patient_id", "left_semi")
        .groupBy("patient_id")
        .agg(count("*").alias("stay_count"))
        .withColumn("all_stays", ids.agg(count("*")).scalar())
        .where(col("stay_count") * one_in_n >= col("all_stays"))
    )
