"""Jobs that write the study population, its admission rates and the current registry records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from wardmetrics.functions.dates import first_day_of_year, last_day_of_year
from wardmetrics.functions.logic import holds
from wardmetrics.plans.registry import person_time, population, ratios
from wardmetrics.sources.schemas import SCHEMAS, TEXT
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker
from wardmetrics.storage.scratch import materialize, scratch_scope
from wardmetrics.storage.versioned import VersionedTable, hash_partition_expr

CURRENT_SCHEMA = StructType([*SCHEMAS["beneficiaries"], StructField("outcome", TEXT)])

_CROSSWALK_KEY = ["person_id", "patient_id"]


def write_population(
    data: HospitalData, output: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the ``population`` and ``crosswalk`` tables."""
    members = output.replace("population", population.population(data.beneficiaries))
    # Duplicate pairs are rare, so a single range shuffle handles both sorting and deduplication.
    id_pairs = (
        members.select(*_CROSSWALK_KEY).repartitionByRange(*_CROSSWALK_KEY).distinct()
    )
    return members, output.replace(
        "crosswalk", id_pairs.sortWithinPartitions(*_CROSSWALK_KEY)
    )


def study_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each person's current and past IDs to the demographics in their latest registry record.

    Unconfirmed identities are kept and flagged as ``fictitious``. The crosswalk and frequency
    checks are written alongside the population.
    """
    output = OutputFolder(spark, output_dir)
    members, _ = write_population(HospitalData(spark, data_dir), output)
    _write_checks(output, members)
    return members


def population_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the study population's rows by identity status, by department and by sex."""
    members = population.population(HospitalData(spark, data_dir).beneficiaries)
    return _write_checks(OutputFolder(spark, output_dir), members)


def id_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the study population's mapping of registry person IDs to hospital pseudonyms."""
    id_pairs = population.crosswalk(HospitalData(spark, data_dir).beneficiaries)
    return OutputFolder(spark, output_dir).replace(
        "crosswalk", materialize(id_pairs), order=_CROSSWALK_KEY
    )


def standardised_admission_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = person_time.RATE_YEARS,
) -> DataFrame:
    """Compute each department's yearly admissions per 1,000 resident person-years.

    An admission is the start of a care episode, so transfers are not double-counted.
    ``standardised_rate`` is directly standardised to the overall age and sex distribution.
    Overwrites ``admission_rates`` and ``admission_strata``; the latter holds days at risk and
    admissions by sex and age band.
    """
    output = OutputFolder(spark, output_dir)
    strata = _write_strata(HospitalData(spark, data_dir), output, years)
    return output.replace(
        "admission_rates", person_time.compute_standardised_rates(strata)
    )


def standardised_admission_ratios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = person_time.RATE_YEARS,
    confidence: float = ratios.CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute each department's observed-to-expected admission ratio, adjusted for age and sex.

    ``expected`` applies each year's national rates to the department's person-time. The confidence
    interval for ``ratio`` assumes independent admissions, so it is too narrow where a few patients
    have many admissions. ``shrunk_ratio`` shrinks the ratio towards 1 to account for sampling
    noise and is the value to use on maps. Overwrites ``admission_ratios`` and ``admission_strata``.
    """
    output = OutputFolder(spark, output_dir)
    strata = _write_strata(HospitalData(spark, data_dir), output, years)
    with scratch_scope():
        return output.replace(
            "admission_ratios", ratios.admission_ratios(strata, confidence)
        )


def upsert_records(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert registry records into the current table. Older records never overwrite newer ones."""
    existing_df = table.read(matching=batch_df.select("person_id"))
    in_initial_load = holds(bool_or(col("outcome") != "inserted"))
    merged_df = (
        existing_df.unionByName(batch_df, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            F.max(struct(*population.DEDUPLICATION_ORDER)).alias("newest"),
            when(in_initial_load, "updated").otherwise("inserted").alias("outcome"),
        )
    )
    table.update(merged_df.select("person_id", "newest.*", "outcome"))


def beneficiaries_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2018
) -> DataFrame:
    """Maintain one current record per person by upserting yearly batches from ``year`` onwards.

    Earlier and undated records form the initial load. ``outcome`` is ``inserted`` for people added
    after that load, ``updated`` for those in it with later records, and ``unchanged`` otherwise.
    Upserts are idempotent, and batches can be applied in any order.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    key_cols = ["person_id"]
    partition_expr = hash_partition_expr(spark, "person_id")
    table = VersionedTable(
        output, "current_beneficiaries", CURRENT_SCHEMA, key_cols, partition_expr
    )
    progress = ProgressTracker(
        output, "current_beneficiaries", year, data.fingerprint("beneficiaries")
    )
    records = data.beneficiaries
    updated_on = col("updated_on")

    if not progress.is_finished("first_load"):
        with progress.running("first_load"):
            initial_records = records.where(
                updated_on.isNull() | (updated_on < first_day_of_year(year))
            )
            latest_records = population.get_latest_records(initial_records)
            table.replace(latest_records.withColumn("outcome", lit("unchanged")))

    batch_years = (
        records.where(updated_on >= first_day_of_year(year))
        .select(F.year(updated_on))
        .distinct()
    )
    for batch_year in progress.unfinished(
        sorted(batch_year for (batch_year,) in batch_years.collect())
    ):
        with progress.running(batch_year):
            in_batch = updated_on.between(
                first_day_of_year(batch_year), last_day_of_year(batch_year)
            )
            upsert_records(table, records.where(in_batch))
    return table.read()


def _write_strata(
    data: HospitalData, output: OutputFolder, years: Sequence[int]
) -> DataFrame:
    data.verify("beneficiaries", "stay_links", "code_lists")
    with scratch_scope():
        return output.replace(
            "admission_strata", person_time.admission_strata(data, years)
        )


def _write_checks(output: OutputFolder, members: DataFrame) -> DataFrame:
    counts = materialize(population.count_frequencies(members))
    for check in population.FREQUENCY_COLUMNS:
        output.replace(
            f"population_by_{check}", counts.where(col("check_name") == check)
        )
    return counts
