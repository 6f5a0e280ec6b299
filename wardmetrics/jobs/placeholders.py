"""Detect new placeholder IDs after pseudonymisation and measure their impact on results."""

import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardmetrics.jobs.comorbidity import CONDITION_INPUTS
from wardmetrics.operators.differences import count_differences
from wardmetrics.operators.skew import HotKeys, repartition_unless_skewed
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.operators.tasks import map_concurrently
from wardmetrics.plans.comorbidity import evidence, persons, stays
from wardmetrics.plans.pathways.episodes import get_dated_stays, build_episodes
from wardmetrics.plans.quality.linkage import MAX_BIRTH_SPREAD, suspect_patients
from wardmetrics.plans.registry.population import prune_registry
from wardmetrics.sources.placeholders import Placeholders
from wardmetrics.sources.schemas import TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize, scratch_scope

# Reason recorded for IDs that are already known placeholders.
DECLARED_REASON = "declared"

_RUN_LABELS = ("first", "rerun")

# Maps each job name to its DataFrames for the first run and the rerun.
type Results = dict[str, list[DataFrame]]


def placeholder_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conditions_year: int = evidence.STUDY_YEAR,
    stay_score_year: int = stays.SCORED_YEAR,
    birth_spread: int = MAX_BIRTH_SPREAD,
) -> DataFrame:
    """Detect IDs shared by multiple people, rerun patient-level jobs without them, and compare.

    The ``placeholders`` table lists declared and suspected IDs with a reason for each, and can be
    used as the placeholder table for later runs. Five results are written twice: under ``first``
    using the declared placeholders, and under ``rerun`` using all IDs in that table.

    Returns one row per ``job``, also written to ``rerun_report``. ``removed_rows`` counts rows in
    the first run that are missing from the rerun, and ``added_rows`` counts the reverse.
    """
    data = HospitalData(spark, data_dir)
    data.verify(*CONDITION_INPUTS)
    output = OutputFolder(spark, output_dir)
    study_data = data.of_files([conditions_year - 1, conditions_year, stay_score_year])
    dated_stays = get_dated_stays(data)
    hot_keys = HotKeys.find(dated_stays, "patient_id")

    # Commit all tables together so the rerun outputs always match the stored placeholders.
    with (
        scratch_scope(),
        _cached(repartition_unless_skewed(build_episodes(data), hot_keys)) as episodes,
        output.changing() as txn,
    ):

        def stage_table(rows: DataFrame, *path_parts: str) -> DataFrame:
            rows.write.parquet(txn.replace(*path_parts))
            return spark.read.schema(rows.schema).parquet(txn.staged(*path_parts))

        placeholder_ids = stage_table(
            find_extended_placeholders(data, birth_spread), "placeholders"
        )
        # The rerun uses a subset of the first run's IDs, so both can share the pruned registry.
        registry = prune_registry(
            data.beneficiaries, data.usable(study_data.stay_links)
        )
        shared_data = data.with_tables(beneficiaries=materialize(registry))
        extended_placeholders = shared_data.with_placeholder_table(
            txn.staged("placeholders")
        ).placeholders
        steps = _build_patient_level_steps(
            shared_data,
            extended_placeholders,
            conditions_year,
            stay_score_year,
            episodes,
        )
        job_outputs = reduce(
            operator.or_, map_concurrently(spark, operator.call, steps)
        )

        def stage_outputs(job: str) -> list[DataFrame]:
            runs = zip(_RUN_LABELS, job_outputs[job], strict=True)
            staged_dfs = [stage_table(df, label, job) for label, df in runs]
            # Unlike their on-disk copies, repartitioned episodes can be compared without a shuffle.
            return (
                job_outputs[job]
                if job == "care_episodes" and not hot_keys
                else staged_dfs
            )

        results = dict(
            zip(
                job_outputs,
                map_concurrently(spark, stage_outputs, job_outputs),
                strict=True,
            )
        )
        suspect_count = lit(
            placeholder_ids.where(col("reason") != DECLARED_REASON).count()
        ).cast("long")
        comparisons = [
            count_differences(first_df, rerun_df).select(
                lit(job).alias("job"), suspect_count.alias("suspect_ids"), "*"
            )
            for job, (first_df, rerun_df) in results.items()
        ]
        report = stage_table(reduce(DataFrame.union, comparisons), "rerun_report")
    return output.read("rerun_report", report.schema)


def find_extended_placeholders(
    data: HospitalData, birth_spread: int = MAX_BIRTH_SPREAD
) -> DataFrame:
    """Return each declared or suspected placeholder ``patient_id`` with its ``reason``."""
    placeholders = data.placeholders
    declared_ids = from_rows(
        data.spark, zip(placeholders.listed), schema(patient_id=TEXT)
    )
    if placeholders.table:
        declared_ids = (
            declared_ids.union(placeholders.stored(data.spark)).dropna().distinct()
        )
    suspect_ids = suspect_patients(data, birth_spread)
    return declared_ids.withColumn("reason", lit(DECLARED_REASON)).union(suspect_ids)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit.

    Unlike a scratch table, a cache preserves partitioning, so both runs share one shuffle.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _build_patient_level_steps(
    data: HospitalData,
    extended_placeholders: Placeholders,
    year: int,
    score_year: int,
    episodes: DataFrame,
) -> list[Callable[[], Results]]:
    """Build steps that each compute results for both runs from a single read of their input.

    ``extended_placeholders`` is a superset of the placeholders in ``data``, so it can only remove
    rows: an ID's diagnoses, scored stays and episodes. Population membership is unaffected.
    """
    diagnoses = extended_placeholders.flag_usable(
        materialize(evidence.get_lookback_diagnoses(data, year))
    )
    is_usable, mask = col("usable"), col("mask")

    def build_conditions() -> Results:
        diagnosis_masks = diagnoses.withColumns(
            {"first": mask, "rerun": when(is_usable, mask)}
        )
        condition_masks = materialize(
            persons.build_condition_masks(
                data, year, diagnoses=diagnosis_masks, masks=_RUN_LABELS
            )
        )
        masks_per_run = [
            condition_masks.withColumnRenamed(label, "mask") for label in _RUN_LABELS
        ]
        return {
            "person_conditions": [
                persons.masks_to_pairs(masks) for masks in masks_per_run
            ],
            "person_comorbidity_score": [
                persons.person_scores(masks) for masks in masks_per_run
            ],
        }

    def build_lookback() -> Results:
        records = materialize(
            evidence.get_lookback_records(data, year, diagnoses, keep=["usable"])
        )
        # Registrations are keyed by person rather than patient ID, so their usable flag is null.
        rerun_records = records.where(is_usable.isNull() | is_usable)
        return {
            "lookback_evidence": [records.drop("usable"), rerun_records.drop("usable")]
        }

    def build_stay_scores() -> Results:
        scores = materialize(
            stays.stay_scores(stays.get_cohort_stays(data.of_files([score_year])))
        )
        return {
            "stay_comorbidity_score": [scores, extended_placeholders.exclude(scores)]
        }

    def build_care_episodes() -> Results:
        return {"care_episodes": [episodes, extended_placeholders.exclude(episodes)]}

    return [build_conditions, build_lookback, build_stay_scores, build_care_episodes]
