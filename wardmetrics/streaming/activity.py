"""Streaming aggregations of discharges, bed occupancy and surgery volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnull,
    struct,
)

from wardmetrics.functions.dates import week_start
from wardmetrics.functions.stays import same_day, has_valid_dates
from wardmetrics.operators.skew import can_broadcast
from wardmetrics.plans.occupancy import beds
from wardmetrics.plans.occupancy.beds import OCCUPANCY_YEARS
from wardmetrics.plans.surgery import volumes
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS
from wardmetrics.sources.schemas import COUNT, INT, STAY_KEY, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize
from wardmetrics.storage.versioned import VersionedTable
from wardmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_batch_file_years,
    update_table_from_stream,
)

VOLUME_SCHEMA = schema(file_year=INT, reporting_id=TEXT, total=COUNT, same_day=COUNT)


def stream_weekly_discharges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain discharge and night counts per facility and week in ``weekly_discharges``.

    The streaming state has one row per facility and week, and only changed weeks are written.
    """
    weekly_counts = (
        HospitalData(spark, data_dir)
        .stream("stay_links", trigger.files_per_batch)
        .where(has_valid_dates())
        .groupBy("facility_id", week_start("discharge_date").alias("week_start"))
        .agg(
            count("*").alias("discharges"),
            count_if(same_day()).alias("same_day"),
            F.sum(datediff("discharge_date", "admit_date")).alias("nights"),
        )
    )
    output = OutputFolder(spark, output_dir)
    key_cols = ["facility_id", "week_start"]
    table = VersionedTable(
        output, "weekly_discharges", weekly_counts.schema, key_cols, "year(week_start)"
    )
    return update_table_from_stream(
        table,
        weekly_counts,
        lambda batch, version: table.update(batch, version=version),
        trigger,
    )


def stream_bed_occupancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    years: Sequence[int] = OCCUPANCY_YEARS,
) -> DataFrame:
    """Maintain daily bed occupancy in ``live_occupancy`` from a stream of completed stays.

    Each stay arrives once, so a micro-batch's daily census can be added to the stored counts. Unit
    segments and beds are static tables.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    key_cols = [*beds.UNIT, "census_date"]
    table = VersionedTable(
        output, "live_occupancy", beds.DAILY_SCHEMA, key_cols, "year(census_date)"
    )

    def process_batch(stays: DataFrame, version: int) -> None:
        current_data = HospitalData(spark, data_dir)
        batch_data = current_data.with_tables(stay_links=stays).of_files(
            get_batch_file_years(stays)
        )
        if can_broadcast(stays):
            # Filter to this batch's stays before the segments are sorted and their dates derived.
            segments = batch_data.unit_segments.join(
                broadcast(stays), STAY_KEY, "left_semi"
            )
            batch_data = batch_data.with_tables(unit_segments=segments)
        census = _add_existing_counts(
            table, beds.compute_daily_census(batch_data, years)
        )
        table.update(
            beds.with_bed_occupancy(census, current_data.unit_beds), version=version
        )

    links = data.stream("stay_links", trigger.files_per_batch)
    return update_table_from_stream(
        table,
        links.select(*STAY_KEY, "admit_date", "discharge_date"),
        process_batch,
        trigger,
    )


def stream_surgery_volumes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    years: Sequence[int] = SURGERY_YEARS,
) -> DataFrame:
    """Maintain surgery volumes in ``live_volumes`` from separate streams of summaries and links.

    A stay is counted once both its summary and its link have arrived, regardless of the delay
    between them. A stream-stream join would keep every row in state indefinitely, so only
    unmatched records are stored instead, in ``waiting_halves``.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)

    def read_stream_as_struct(
        table_name: str, struct_name: str, *columns: str
    ) -> DataFrame:
        df = data.stream(table_name, trigger.files_per_batch).where(
            col("file_year").isin(list(years))
        )
        return df.select(*STAY_KEY, struct(*columns).alias(struct_name))

    stay_records = read_stream_as_struct("stays", "summary", "ghm").unionByName(
        read_stream_as_struct("stay_links", "link", "admit_date", "discharge_date"),
        allowMissingColumns=True,
    )
    pending_table = VersionedTable(
        output, "waiting_halves", stay_records.schema, STAY_KEY, "file_year"
    )
    table = VersionedTable(
        output,
        "live_volumes",
        VOLUME_SCHEMA,
        volumes.REPORTING_FACILITY_KEY,
        "file_year",
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        pending = pending_table.read(matching=batch.select(*STAY_KEY), before=version)
        combined = pending.unionByName(batch)
        summaries = combined.dropna(subset="summary").select(*STAY_KEY, "summary")
        links = combined.dropna(subset="link").select(*STAY_KEY, "link")

        # A stay has only one summary and one link, so a pending stay seen again is complete.
        joined = summaries.join(links, STAY_KEY, "full")
        unmatched = joined.where(isnull("summary") | isnull("link"))
        pending_table.update(unmatched, deletes=pending, version=version)

        batch_data = HospitalData(spark, data_dir).with_tables(
            stays=summaries.select(*STAY_KEY, "summary.*"),
            stay_links=links.select(*STAY_KEY, "link.*"),
        )
        surgical_stays = volumes.get_weighted_stays(
            batch_data.of_files(get_batch_file_years(batch))
        )
        table.update(
            _add_existing_counts(table, volumes.facility_volumes(surgical_stays)),
            version=version,
        )

    return update_table_from_stream(table, stay_records, process_batch, trigger)


def _add_existing_counts(table: VersionedTable, counts: DataFrame) -> DataFrame:
    """Return ``counts`` summed with the counts already stored in ``table`` for the same keys."""
    if table.version < 0:
        return counts
    counts = materialize(counts)
    existing = table.read(matching=counts.select(*table.key)).select(*counts.columns)
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name not in table.key
    ]
    return existing.unionByName(counts).groupBy(*table.key).agg(*sum_exprs)
