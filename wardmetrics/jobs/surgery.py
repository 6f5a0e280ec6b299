"""Jobs that write surgical volumes and the same-day surgery index."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from wardmetrics.plans.surgery import index, volumes
from wardmetrics.plans.surgery.index import STANDARD_RULES, IndexRules
from wardmetrics.plans.surgery.volumes import REPORTING_FACILITY_KEY, SURGERY_YEARS
from wardmetrics.sources.digests import fingerprint_yearly_inputs
from wardmetrics.sources.schemas import COUNT, INT, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker
from wardmetrics.storage.scratch import materialize, scratch_scope

STAY_INPUTS = ("stays", "stay_links", "unit_segments", "facilities", "code_lists")
INPUTS = (*STAY_INPUTS, "stay_acts")

REFRESHED_SCHEMA = schema(
    file_year=INT, reporting_id=TEXT, total=COUNT, same_day=COUNT, added=COUNT
)
DELIVERY_OPENS = date(2020, 1, 1)


def surgery_volume_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURGERY_YEARS,
    years_per_pass: int = 3,
) -> DataFrame:
    """Write total and same-day surgical volumes at three grains and return their union.

    ``facility_volumes`` counts stays; ``facility_act_volumes`` and ``act_volumes`` count
    procedures. Each table is partitioned by year and replaces the previous run's output. Only
    years that are incomplete, or whose input rows have changed, are recomputed.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    data.verify(*INPUTS)
    table_names = [f"{grain}_volumes" for grain in volumes.Volumes._fields]
    fingerprints = fingerprint_yearly_inputs(data, output, INPUTS, years)
    progress = ProgressTracker(output, "surgery_volumes", per_step=fingerprints)
    progress.finish(years, partial(_write_volumes, data, output), years_per_pass)
    for name in table_names:
        obsolete_years = output.stored_years(name, "file_year").difference(years)
        progress.forget(obsolete_years)
        output.withdraw_years(name, "file_year", obsolete_years)
    stored_dfs = [
        output.read_years(name, volumes.STACKED_SCHEMA, "file_year", years)
        for name in table_names
    ]
    return volumes.Volumes(*stored_dfs).stacked()


def same_day_surgery_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURGERY_YEARS,
    rules: IndexRules = STANDARD_RULES,
) -> DataFrame:
    """Score each facility's same-day surgery per year, from 0 to 99, and write intermediate tables.

    The tables ``national_rates``, ``act_indices`` and ``facility_indices`` let a facility trace
    its score in ``surgery_index`` back to individual procedures.
    """
    data = HospitalData(spark, data_dir).of_files(years)
    output = OutputFolder(spark, output_dir)
    counts = volumes.count_volumes(data, per_passage=rules.legacy_counting)
    rates = output.replace("national_rates", index.national_rates(counts.act, rules))
    act_indices = output.replace(
        "act_indices", index.act_indices(counts.facility_act, rates)
    )
    facility_indices = index.facility_indices(act_indices, counts.facility, rules)
    facility_indices = output.replace("facility_indices", facility_indices)
    return output.replace(
        "surgery_index", index.with_percentile_ranks(facility_indices, rules)
    )


def refresh_volumes(
    data: HospitalData, output: OutputFolder, delivery_filter: Column
) -> list[int]:
    """Recompute the years with a linkage record matching ``delivery_filter`` and return them.

    Each year is rebuilt from its source files rather than incremented, so reapplying a delivery or
    retrying an interrupted refresh is idempotent. Other year partitions are left unchanged.
    """
    affected_years_df = (
        data.stay_links.where(delivery_filter).select("file_year").distinct()
    )
    years = sorted(year for (year,) in affected_years_df.collect())
    if years:
        counts = _count_volumes_with_added(data.of_files(years), delivery_filter)
        output.replace_years("current_volumes", counts, "file_year", years)
    return years


def surgery_volumes_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURGERY_YEARS,
    since: date = DELIVERY_OPENS,
) -> DataFrame:
    """Incrementally refresh ``current_volumes`` with the stays received on or after ``since``.

    If the table does not exist yet, it is first backfilled from the stays received earlier.
    ``added`` counts a row's stays that arrived in the latest delivery affecting its year.
    """
    data = HospitalData(spark, data_dir).of_files(years)
    output = OutputFolder(spark, output_dir)
    delivery_filter = col("received_at") >= lit(since).cast("timestamp_ntz")
    progress = ProgressTracker(output, "current_volumes", list(years))
    if not progress.is_finished("first_load"):
        with progress.running("first_load"):
            historical_data = data.with_tables(
                stay_links=data.stay_links.where(~delivery_filter)
            )
            counts = _count_volumes_with_added(historical_data, delivery_filter)
            output.replace_partitioned("current_volumes", counts, "file_year")
    refresh_volumes(data, output, delivery_filter)
    return output.read("current_volumes", REFRESHED_SCHEMA)


def _write_volumes(
    data: HospitalData, output: OutputFolder, years: Sequence[int]
) -> None:
    """Overwrite ``years`` in all three tables. National counts roll up stored facility counts."""

    def write_and_reload(name: str, counts: DataFrame) -> DataFrame:
        output.replace_years(name, counts, "file_year", years)
        return output.read_years(name, counts.schema, "file_year", years)

    data = data.of_files(years)
    with scratch_scope():
        stays = materialize(volumes.get_weighted_stays(data))
        write_and_reload("facility_volumes", volumes.facility_volumes(stays))
        facility_act_counts = write_and_reload(
            "facility_act_volumes", volumes.facility_act_volumes(stays, data.stay_acts)
        )
    write_and_reload("act_volumes", volumes.act_volumes(facility_act_counts))


def _count_volumes_with_added(data: HospitalData, delivery_filter: Column) -> DataFrame:
    return (
        volumes.find_surgical_stays(data)
        .groupBy(*REPORTING_FACILITY_KEY)
        .agg(
            count("*").alias("total"),
            count_if("same_day").alias("same_day"),
            count_if(delivery_filter).alias("added"),
        )
    )
