"""The study population: every identifier a person has had, with their latest demographics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, substring

from wardmetrics.functions.dates import nullify_sentinel_date
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.operators.ranking import get_latest_rows, get_top_rows
from wardmetrics.operators.skew import HotKeys, repartition_unless_skewed, salted_join
from wardmetrics.sources.schemas import DATE, FLAG, INT, SCHEMAS, TEXT, schema

IDENTIFIERS = ["person_id", "patient_id", "twin_rank"]
POPULATION_SCHEMA = schema(
    person_id=TEXT,
    patient_id=TEXT,
    twin_rank=INT,
    id_status=TEXT,
    birth_year=INT,
    birth_month=INT,
    sex=TEXT,
    death_date=DATE,
    department=TEXT,
    commune=TEXT,
    scheme=TEXT,
    fictitious=FLAG,
)
FREQUENCY_COLUMNS = ("id_status", "department", "sex")

# The id_status of an identity that the registry has confirmed.
CONFIRMED_ID_STATUS = "00"

# Order records by update date, using all remaining columns as tie-breakers.
DEDUPLICATION_ORDER = ["updated_on"] + [
    name
    for name in SCHEMAS["beneficiaries"].names
    if name not in ("person_id", "updated_on")
]


def get_latest_records(beneficiaries: DataFrame) -> DataFrame:
    """Return the single latest record for each person."""
    return get_top_rows(
        beneficiaries, ["person_id"], [desc(name) for name in DEDUPLICATION_ORDER]
    )


def get_confirmed_persons(beneficiaries: DataFrame) -> DataFrame:
    """Filter the latest records to confirmed identities. ``death_date`` is null if alive."""
    records = get_latest_records(beneficiaries).where(
        col("id_status") == CONFIRMED_ID_STATUS
    )
    return records.withColumn("death_date", nullify_sentinel_date("death_date"))


def get_latest_demographics(
    beneficiaries: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the distinct demographics from each person's latest records.

    All distinct records tied on the latest date are kept. Persons with no dated record are dropped.
    """
    records = beneficiaries.select(
        "person_id",
        "updated_on",
        "id_status",
        "birth_year",
        "birth_month",
        "sex",
        nullify_sentinel_date("death_date").alias("death_date"),
        "department",
        "commune",
        substring("insurer", 1, 3).alias("scheme"),
        (~col("id_status").eqNullSafe(CONFIRMED_ID_STATUS)).alias("fictitious"),
    )
    return (
        get_latest_rows(records, ["person_id"], "updated_on", hot_keys)
        .drop("updated_on")
        .distinct()
    )


def population(beneficiaries: DataFrame) -> DataFrame:
    """Join each person's distinct identifiers to their latest demographics."""
    hot_keys = HotKeys.find(beneficiaries, "person_id")
    identifiers = repartition_unless_skewed(
        beneficiaries.select(*IDENTIFIERS), hot_keys
    ).distinct()
    return salted_join(
        identifiers,
        get_latest_demographics(beneficiaries, hot_keys),
        ["person_id"],
        hot=hot_keys,
    )


def persons(beneficiaries: DataFrame) -> DataFrame:
    """Return the distinct person ids in ``population`` without building it."""
    return beneficiaries.dropna(subset="updated_on").select("person_id").distinct()


def crosswalk(beneficiaries: DataFrame) -> DataFrame:
    """Return the distinct person and patient id pairs in ``population`` without building it.

    Any person with a dated record is in the population, so only the few undated records are joined.
    """
    id_cols = ["person_id", "patient_id"]
    is_undated = isnull("updated_on")
    undated_pairs = beneficiaries.where(is_undated).select(*id_cols)
    matched_pairs = salted_join(undated_pairs, persons(beneficiaries), ["person_id"])
    return (
        beneficiaries.where(~is_undated)
        .select(*id_cols)
        .unionByName(matched_pairs)
        .distinct()
    )


def prune_registry(beneficiaries: DataFrame, stays: DataFrame) -> DataFrame:
    """Prune the registry, preserving ``persons`` and the mappings for patient ids in ``stays``."""
    records = beneficiaries.select("person_id", "patient_id", "updated_on")
    patient_ids = stays.select("patient_id").distinct()
    matched_records = salted_join(
        records.dropna(subset="patient_id"), patient_ids, ["patient_id"], "left_semi"
    )
    latest_updates = records.groupBy("person_id").agg(
        F.max("updated_on").alias("updated_on")
    )
    return matched_records.unionByName(latest_updates, allowMissingColumns=True)


def count_frequencies(population_df: DataFrame) -> DataFrame:
    """Count population rows by each of ``FREQUENCY_COLUMNS`` in one pass, including null values.

    The ``id_status`` counts are also grouped by the ``fictitious`` flag derived from that column.
    """
    flags = {"id_status": col("fictitious")}
    labels = [
        dict(check_name=c, label=col(c), fictitious=flags.get(c))
        for c in FREQUENCY_COLUMNS
    ]
    unpivoted_df = population_df.select(explode_rows(*labels))
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("frequency")
    )
