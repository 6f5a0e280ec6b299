"""Streaming readmission alerts, revised when late-arriving stays change a patient's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from wardmetrics.functions.stays import HOME_MODE, has_valid_chaining
from wardmetrics.plans.pathways.episodes import DATE_ORDER, get_dated_stays
from wardmetrics.plans.readmission.rules import READMISSION_DAYS
from wardmetrics.sources.schemas import DATE, INT, STAY_KEY, TEXT, stay_schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize
from wardmetrics.storage.versioned import VersionedTable, hash_partition_expr
from wardmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_batch_file_years,
    update_table_from_stream,
)
from wardmetrics.streaming.succession import (
    get_new_first_rows_per_day,
    track_span_endpoints,
)

PATIENT_KEY = ["patient_id"]
# Only a day's first stay can start after the previous discharge, so there is at most one alert
# per patient and day.
ALERT_KEY = [*PATIENT_KEY, "admit_date"]
ALERT_SCHEMA = stay_schema(
    patient_id=TEXT,
    admit_date=DATE,
    gap_days=INT,
    previous_file_year=INT,
    previous_facility_id=TEXT,
    previous_stay_id=TEXT,
)


def stream_readmission_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Maintain ``readmission_alerts`` from stays that may arrive out of order.

    An alert is an admission from home 1 to ``days`` days after the patient's previous discharge.
    The stored table also includes its ``admit_date``. A late-arriving stay can insert, update or
    delete another stay's alert. Streaming state identifies the stays with a new predecessor, so a
    micro-batch needs no lookup of patient histories or stored alerts, and reads ``stays`` only for
    the years with candidate alerts.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    partition_expr = hash_partition_expr(spark, *PATIENT_KEY)
    table = VersionedTable(
        output, "readmission_alerts", ALERT_SCHEMA, ALERT_KEY, partition_expr
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        changed_stays = materialize(
            _with_gaps(get_new_first_rows_per_day(batch, PATIENT_KEY))
        )
        candidates = changed_stays.where(col("gap_days").between(1, days))
        summaries = (
            HospitalData(spark, data_dir)
            .of_files(get_batch_file_years(candidates))
            .stays
        )
        admitted_from_home = summaries.where(col("entry_mode") == HOME_MODE).select(
            *STAY_KEY
        )
        alerts = materialize(candidates.join(admitted_from_home, STAY_KEY))
        table.update(
            alerts, changed_stays.join(alerts, ALERT_KEY, "left_anti"), version
        )

    links = data.stream("stay_links", trigger.files_per_batch).where(
        has_valid_chaining()
    )
    stays = get_dated_stays(data.with_tables(stay_links=links))
    return update_table_from_stream(
        table,
        track_span_endpoints(stays, PATIENT_KEY, DATE_ORDER),
        process_batch,
        trigger,
    ).drop("admit_date")


def _with_gaps(first_stays: DataFrame) -> DataFrame:
    gap_days = datediff("row.admit_date", "previous.discharge_date").alias("gap_days")
    previous_key_cols = [
        col("previous")[name].alias(f"previous_{name}") for name in STAY_KEY
    ]
    return first_stays.select(*PATIENT_KEY, "row.*", gap_days, *previous_key_cols)
