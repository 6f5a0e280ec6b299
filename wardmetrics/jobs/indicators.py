"""Job that builds all indicator tables in a single run."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardmetrics.plans.comorbidity import evidence, persons, stays
from wardmetrics.plans.occupancy import beds
from wardmetrics.plans.readmission.rules import MEDICAL, SURGICAL, CohortRules
from wardmetrics.plans.readmission.selection import STUDY_YEARS
from wardmetrics.plans.readmission.study import COHORT_COLUMNS, ReadmissionStudy
from wardmetrics.plans.registry.population import population
from wardmetrics.plans.surgery import index, volumes
from wardmetrics.sources.schemas import SCHEMAS
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker
from wardmetrics.storage.versioned import VersionedTable

Chain = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class Periods:
    """The years that each indicator covers."""

    readmission_year: int = STUDY_YEARS[0]
    occupancy_years: Sequence[int] = beds.OCCUPANCY_YEARS
    surgery_years: Sequence[int] = volumes.SURGERY_YEARS
    stay_score_year: int = stays.SCORED_YEAR
    conditions_year: int = evidence.STUDY_YEAR


DEFAULT_PERIODS = Periods()


def indicator_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Build all indicator tables and return the row count of each.

    Inputs are validated before anything is written. Independent tables are built concurrently.
    Each table is written atomically, and a restart skips completed tables.
    """
    data = HospitalData(spark, data_dir)
    data.verify(*SCHEMAS)
    output = OutputFolder(spark, output_dir)
    progress = ProgressTracker(
        output, "indicators", periods, data.fingerprint(*SCHEMAS)
    )

    def run_chain(chain: Chain) -> None:
        for name in progress.unfinished(chain):
            with progress.running(name):
                VersionedTable(output, name).replace(chain[name]())

    chains = _chains(data, output, periods)
    with ThreadPoolExecutor(len(chains)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_chain), chain)
            for chain in chains
        ]
    for future in futures:
        future.result()

    row_counts = [
        VersionedTable(output, name).read().select(lit(name), count("*"))
        for chain in chains
        for name in chain
    ]
    return reduce(DataFrame.union, row_counts).toDF("job", "row_count")


def _chains(data: HospitalData, output: OutputFolder, periods: Periods) -> list[Chain]:
    """Group the table builders into dependency chains, where later steps read earlier outputs."""

    def read_table(name: str) -> DataFrame:
        return VersionedTable(output, name).read()

    def build_cohort(rules: CohortRules) -> DataFrame:
        study = ReadmissionStudy(data, [periods.readmission_year], [rules])
        return study.cohort().select(*COHORT_COLUMNS)

    def build_occupancy() -> DataFrame:
        return beds.weekly_occupancy(
            beds.daily_occupancy(data, periods.occupancy_years)
        )

    def build_surgery_volumes() -> DataFrame:
        return volumes.count_volumes(data.of_files(periods.surgery_years)).stacked()

    def build_surgery_index() -> DataFrame:
        return index.performance_index(
            volumes.Volumes.unstack(read_table("surgery_volume_tables"))
        )

    def build_stay_scores() -> DataFrame:
        return stays.stay_scores(
            stays.get_cohort_stays(data.of_files([periods.stay_score_year]))
        )

    def build_population() -> DataFrame:
        return population(data.beneficiaries)

    def build_conditions() -> DataFrame:
        crosswalk = read_table("study_population").select("person_id", "patient_id")
        masks = persons.build_condition_masks(
            data, periods.conditions_year, crosswalk=crosswalk
        )
        return persons.masks_to_pairs(masks)

    return [
        {"readmission_surgical_cohort": lambda: build_cohort(SURGICAL)},
        {"readmission_medical_cohort": lambda: build_cohort(MEDICAL)},
        {"bed_occupancy_weekly": build_occupancy},
        {
            "surgery_volume_tables": build_surgery_volumes,
            "same_day_surgery_index": build_surgery_index,
        },
        {"stay_comorbidity_score": build_stay_scores},
        {"study_population": build_population, "person_conditions": build_conditions},
    ]
