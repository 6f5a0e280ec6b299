"""Incremental updates to the study population from a stream of registry records."""

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.plans.registry.population import POPULATION_SCHEMA, population
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize
from wardmetrics.storage.versioned import VersionedTable, hash_partition_expr
from wardmetrics.streaming.recall import Recalled, with_key_history
from wardmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    update_table_from_stream,
)


def stream_study_population(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_population``, handling duplicate, tied and out-of-order record versions.

    Each micro-batch applies the batch job's rules to the affected persons, with and without the new
    records, and writes the differences. Earlier records come from streaming state. They are also
    stored in ``registry_records``, which is read only for persons who exceed the state limit.
    """
    output = OutputFolder(spark, output_dir)
    stream = HospitalData(spark, data_dir).stream(
        "beneficiaries", trigger.files_per_batch
    )
    key_cols = POPULATION_SCHEMA.names
    partition_expr = hash_partition_expr(spark, "person_id")
    history_table = VersionedTable(
        output, "registry_records", stream.schema, stream.columns, partition_expr
    )
    table = VersionedTable(
        output, "live_population", POPULATION_SCHEMA, key_cols, partition_expr
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        new_records, history, overflow_keys = Recalled.of(batch, "person_id")
        history_table.update(new_records.distinct(), version=version)
        if table.version < 0:
            table.replace(population(new_records), version)
            return
        history = history.unionByName(
            history_table.read(matching=overflow_keys, before=version)
        )
        before = materialize(population(history))
        after = materialize(population(history.unionByName(new_records)))
        table.update(after.subtract(before), before.subtract(after), version)

    return update_table_from_stream(
        table, with_key_history(stream, "person_id"), process_batch, trigger
    )
