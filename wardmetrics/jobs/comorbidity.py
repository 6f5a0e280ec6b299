"""Jobs that write stay-level and person-level Charlson scores and conditions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmetrics.functions.charlson import WEIGHTS
from wardmetrics.jobs.population import write_population
from wardmetrics.operators.code_list import CodeList
from wardmetrics.plans.comorbidity import persons, stays
from wardmetrics.plans.comorbidity.evidence import STUDY_YEAR
from wardmetrics.sources.schemas import INT, TEXT, schema
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker
from wardmetrics.storage.versioned import VersionedTable, hash_partition_expr

CONDITION_INPUTS = (
    "beneficiaries",
    "long_term_conditions",
    "care_findings",
    "stays",
    "stay_links",
    "unit_segments",
    "diagnoses",
    "code_lists",
)
CONDITION_SCHEMA = schema(person_id=TEXT, category=INT)
CHANGE_SCHEMA = schema(person_id=TEXT, category=INT, action=TEXT, reason=TEXT)


def stay_comorbidity_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = stays.SCORED_YEAR,
    cohort: DataFrame | None = None,
    codes: DataFrame | None = None,
    weights: Mapping[int, int] = WEIGHTS,
) -> DataFrame:
    """Compute 17 condition flags and the Charlson score for each validly linked stay in a cohort.

    Scores are computed with and without age adjustment. ``cohort`` has a ``patient_id`` column and
    defaults to the whole registry. ``codes`` has ``category`` and ``code`` columns and defaults to
    the ``stay_comorbidity`` list. Stays with no associated diagnosis are not scored. Overwrites the
    year's partition of ``stay_scores``, which also includes each stay's dates, age, case group and
    birth rank.
    """
    data = HospitalData(spark, data_dir).of_files([year])
    output = OutputFolder(spark, output_dir)
    cohort_stays = stays.get_cohort_stays(
        data, cohort, None if codes is None else CodeList(codes)
    )
    scores = stays.stay_scores(cohort_stays, weights, keep=stays.STAY_DETAIL_COLUMNS)
    return output.replace_year("stay_scores", scores, "file_year", year).drop(
        *stays.STAY_DETAIL_COLUMNS
    )


def person_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
    placeholders: Sequence[str] | None = None,
) -> DataFrame:
    """Derive each person's conditions at the start of a year from all evidence, with corrections.

    Diabetes with an infarction, stroke or renal disease is reclassified as complicated diabetes,
    and severe forms supersede mild ones. Writes the population, crosswalk and applied code list
    first, then overwrites the year's partition of ``conditions``.
    """
    data = HospitalData(spark, data_dir, placeholders)
    output = OutputFolder(spark, output_dir)
    data.verify(*CONDITION_INPUTS)
    _, crosswalk = write_population(data, output)
    output.replace("condition_codes", data.code_list("person_comorbidity").entries)
    conditions = persons.masks_to_pairs(
        persons.build_condition_masks(data, year, crosswalk)
    )
    return output.replace_year("conditions", conditions, "study_year", year)


def person_comorbidity_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
    weights: Mapping[int, int] = WEIGHTS,
) -> DataFrame:
    """Score everyone in the study population and overwrite the year in ``person_scores``."""
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    scores = persons.person_scores(persons.build_condition_masks(data, year), weights)
    return output.replace_year("person_scores", scores, "study_year", year)


def apply_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Apply a change log's inserts and deletes in a single idempotent update."""
    is_insert = col("action") == "insert"
    table.update(changes.where(is_insert), deletes=changes.where(~is_insert))


def condition_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Write the uncorrected conditions, merge in the corrections and return the change log.

    The log is written to ``condition_changes`` before it is applied to ``merged_conditions``, so
    a failure between the two steps loses neither the changes nor their reasons.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    data.verify(*CONDITION_INPUTS)
    key_cols = CONDITION_SCHEMA.names
    partition_expr = hash_partition_expr(spark, "person_id")
    table = VersionedTable(
        output, "merged_conditions", CONDITION_SCHEMA, key_cols, partition_expr
    )
    progress = ProgressTracker(
        output, "merged_conditions", year, data.fingerprint(*CONDITION_INPUTS)
    )
    if not progress.is_finished("log"):
        with progress.running("log"):
            table.replace(
                persons.masks_to_pairs(persons.build_evidence_masks(data, year))
            )
            output.replace(
                "condition_changes", persons.compute_corrections(table.read())
            )
    changes = output.read("condition_changes", CHANGE_SCHEMA)
    apply_changes(table, changes)
    return changes
