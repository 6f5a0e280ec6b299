"""Drug treatment tracking over a stream with duplicate and late-arriving claims.

Both jobs keep the set of dispensing dates per person and treatment in streaming state. Using a set
deduplicates resent claims and bounds the state by the number of distinct dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from wardmetrics.functions.logic import holds
from wardmetrics.plans.comorbidity.evidence import (
    DRUG_CLAIM,
    TREATMENT_RULES,
    get_treatment_dispensings,
)
from wardmetrics.sources.schemas import COUNT, DATE, INT, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.versioned import VersionedTable, hash_partition_expr
from wardmetrics.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    update_table_from_stream,
)

CONDITION_KEY = ["person_id", "category"]
QUALIFIED_SCHEMA = schema(person_id=TEXT, category=INT, qualified_on=DATE)
SPELL_SCHEMA = schema(
    person_id=TEXT, category=INT, first_date=DATE, last_date=DATE, date_count=COUNT
)


def stream_drug_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the qualification date per person and condition in ``drug_qualifications``.

    This is the earliest date on which a treatment rule's dispensing threshold is met. It is based
    on event time, so a late-arriving claim can move it earlier.
    """
    claims = HospitalData(spark, data_dir).stream(
        "care_findings", trigger.files_per_batch
    )
    threshold_dates = []
    for rule in TREATMENT_RULES:
        dates = collect_set(when(col("treatment") == rule.name, col("care_date")))
        threshold_dates.append(get(sort_array(dates), rule.dates - 1))
    qualified_on = least(*threshold_dates).alias("qualified_on")
    conditions = (
        get_treatment_dispensings(claims).groupBy(*CONDITION_KEY).agg(qualified_on)
    )

    output = OutputFolder(spark, output_dir)
    partition_expr = hash_partition_expr(spark, "person_id")
    table = VersionedTable(
        output, "drug_qualifications", QUALIFIED_SCHEMA, CONDITION_KEY, partition_expr
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        table.update(batch.dropna(subset="qualified_on"), version=version)

    return update_table_from_stream(table, conditions, process_batch, trigger)


def split_into_spells(conditions: DataFrame, days: int) -> DataFrame:
    """Split each condition's sorted, distinct ``dates`` into spells at gaps longer than ``days``."""
    indices = sequence(lit(0), size("dates") - 1)
    start_indices = F.filter(indices, lambda index: ~_continues_spell(index, days))
    start = col("start")
    end = coalesce(get("starts", col("spell") + 1), size("dates"))
    return (
        conditions.withColumn("starts", start_indices)
        .select("*", posexplode("starts").alias("spell", "start"))
        .select(
            *CONDITION_KEY,
            get("dates", start).alias("first_date"),
            get("dates", end - 1).alias("last_date"),
            (end - start).cast("long").alias("date_count"),
        )
    )


def _continues_spell(index: Column, days: int) -> Column:
    """Return whether ``dates[index]`` is at most ``days`` days after the previous sorted date."""
    return holds(datediff(get("dates", index), get("dates", index - 1)) <= days)


def stream_treatment_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    days: int = 90,
) -> DataFrame:
    """Maintain ``treatment_spells``, the sequences of dispensings at most ``days`` days apart.

    A late-arriving claim can extend a spell or merge two, so each micro-batch replaces all spells
    for the affected persons and conditions. Streaming state identifies those keys and the dates
    that can no longer start a spell, which avoids a lookup in the stored table.
    """
    dispensing_dates = (
        HospitalData(spark, data_dir)
        .stream("care_findings", trigger.files_per_batch)
        .where(col("origin") == DRUG_CLAIM)
        .dropna(subset=["category", "care_date"])
        .groupBy(*CONDITION_KEY)
        .agg(sort_array(collect_set("care_date")).alias("dates"))
    )
    output = OutputFolder(spark, output_dir)
    key_cols = [*CONDITION_KEY, "first_date"]
    partition_expr = hash_partition_expr(spark, "person_id")
    table = VersionedTable(
        output, "treatment_spells", SPELL_SCHEMA, key_cols, partition_expr
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        continuation_dates = F.filter(
            "dates", lambda _, index: _continues_spell(index, days)
        )
        stale_keys = batch.select(
            *CONDITION_KEY, explode(continuation_dates).alias("first_date")
        )
        table.update(
            table.arranged(split_into_spells(batch, days)),
            table.arranged(stale_keys),
            version,
        )

    return update_table_from_stream(table, dispensing_dates, process_batch, trigger)
