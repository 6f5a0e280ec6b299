"""Incrementally restate stored indicators from a corrected delivery of the yearly files.

Deliveries come without a change log, so the output folder keeps a snapshot of the last applied one
under ``delivery``, partitioned by year, with a digest per table and year. Digests identify the
changed years in a single scan. Only those years are diffed row by row, and only the indicator years
that depend on them are recomputed, reading just the input years they need.
"""

import json
import operator
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardmetrics.jobs import occupancy, surgery
from wardmetrics.operators.differences import find_changed_keys, count_differences
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.operators.tasks import map_concurrently
from wardmetrics.plans.occupancy import beds
from wardmetrics.plans.readmission.selection import STUDY_YEARS
from wardmetrics.plans.readmission.study import get_index_readmission_pairs
from wardmetrics.plans.surgery import volumes
from wardmetrics.sources.digests import (
    Digests,
    compute_content_digests,
    get_digest_row_count,
    yearly_rows,
    get_digest_years,
)
from wardmetrics.sources.schemas import (
    COUNT,
    INT,
    SCHEMAS,
    STAY_KEY,
    STAY_TABLES,
    TEXT,
    schema,
)
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage import files
from wardmetrics.storage.changes import FileTransaction
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import scratch_scope

CHANGE_TYPES = ("inserted", "updated", "deleted")
REPORT_SCHEMA = schema(
    job=TEXT,
    result_year=INT,
    changed_rows=COUNT,
    **dict.fromkeys(CHANGE_TYPES, COUNT),
    row_count=COUNT,
)

_YEAR_COLUMN = "result_year"
_LEDGER = "_ledger"
# Sentinel in the change counts for a result year in which every row is an insert.
_ALL_NEW = "all_new"


@dataclass(frozen=True)
class Indicator:
    """A result table partitioned by year.

    Attributes:
        reads: The input tables that it depends on.
        files_ahead: The number of subsequent file years that each result year also depends on.
        compute: Returns the rows for the given years, including a ``result_year`` column.
    """

    name: str
    years: Sequence[int]
    reads: Sequence[str]
    files_ahead: int
    key: Sequence[str]
    compute: Callable[[HospitalData, Sequence[int]], DataFrame]

    def feeds(self, year: int) -> list[tuple[str, int]]:
        """Return the (table, file year) pairs that a result year depends on."""
        file_years = range(year, year + self.files_ahead + 1)
        return [
            (name, file_year)
            for name in self.reads
            for file_year in get_digest_years(name, file_years)
        ]


def _compute_readmissions(data: HospitalData, years: Sequence[int]) -> DataFrame:
    return get_index_readmission_pairs(data, years).withColumn(
        _YEAR_COLUMN, col("study_year")
    )


def _compute_occupancy(data: HospitalData, years: Sequence[int]) -> DataFrame:
    return beds.daily_occupancy(data, years).withColumn(
        _YEAR_COLUMN, F.year("census_date")
    )


def _volumes(data: HospitalData, years: Sequence[int]) -> DataFrame:
    stacked_df = volumes.count_volumes(data.of_files(years)).stacked()
    return stacked_df.withColumn(_YEAR_COLUMN, col("file_year"))


READMISSIONS = Indicator(
    "readmission_pairs",
    STUDY_YEARS,
    reads=(
        "stays",
        "stay_links",
        "unit_segments",
        "diagnoses",
        "regroupings",
        "code_lists",
    ),
    files_ahead=1,
    key=["study_year", *STAY_KEY],
    compute=_compute_readmissions,
)
OCCUPANCY = Indicator(
    "bed_occupancy_daily",
    beds.OCCUPANCY_YEARS,
    reads=occupancy.INPUTS,
    files_ahead=1,
    key=[*beds.UNIT, "census_date"],
    compute=_compute_occupancy,
)
VOLUMES = Indicator(
    "surgery_volume_tables",
    volumes.SURGERY_YEARS,
    reads=surgery.INPUTS,
    files_ahead=0,
    key=["file_year", "grain", "reporting_id", "act_code"],
    compute=_volumes,
)


@dataclass(frozen=True)
class _Ledger:
    """Digests of the ``delivery`` snapshot and of the inputs used for each stored result year."""

    delivery: Digests
    results: dict[str, dict[int, list[str]]]

    @classmethod
    def read(cls, output: OutputFolder) -> "_Ledger":
        def parse_year_keys(entries: dict) -> dict:
            return {
                int(key) if key.isdigit() else key: value
                for key, value in entries.items()
            }

        text = files.read_text(output.spark, output.path(_LEDGER))
        return (
            cls(**json.loads(text, object_hook=parse_year_keys))
            if text
            else cls({}, {})
        )


def apply_delivery(
    data: HospitalData,
    output: OutputFolder,
    indicators: Sequence[Indicator] = (READMISSIONS, OCCUPANCY, VOLUMES),
) -> DataFrame:
    """Update the stored ``indicators`` to reflect ``data``; see ``restate_indicators``."""
    required_years: dict[str, set[int]] = {}
    for indicator in indicators:
        for name, file_year in (
            dep for year in indicator.years for dep in indicator.feeds(year)
        ):
            required_years.setdefault(name, set()).add(file_year)
    data.verify(*required_years)
    digests = compute_content_digests(data, required_years)
    ledger = _Ledger.read(output)
    input_digests = {
        indicator.name: {
            year: [
                digests[name][file_year] for name, file_year in indicator.feeds(year)
            ]
            for year in indicator.years
        }
        for indicator in indicators
    }
    changed_inputs = _sync_entries(ledger.delivery, digests)
    stale_results = _sync_entries(ledger.results, input_digests)

    counts = Counter()
    if changed_inputs or stale_results:
        with scratch_scope(), output.changing() as transaction:
            restatement = _Restatement(
                data, digests, changed_inputs, output, transaction
            )
            stale_indicators = [
                indicator for indicator in indicators if indicator.name in stale_results
            ]
            snapshot_tasks = [
                partial(restatement.accept, name, years)
                for name, years in changed_inputs.items()
            ]
            recompute_tasks = [
                partial(restatement.recompute, ind, stale_results[ind.name])
                for ind in stale_indicators
            ]
            for tasks in (snapshot_tasks, recompute_tasks):
                counts = sum(map_concurrently(data.spark, operator.call, tasks), counts)
            files.write_text(
                data.spark, transaction.replace(_LEDGER), json.dumps(vars(ledger))
            )

    report_rows = []
    for indicator in indicators:
        stored_df = output.read(indicator.name, schema(result_year=INT))
        row_counts = dict(stored_df.groupBy(_YEAR_COLUMN).count().collect())
        for year in indicator.years:
            changed_rows = sum(counts[dep] for dep in indicator.feeds(year))
            row_count = row_counts.get(year, 0)
            key_counts = {
                change_type: counts[indicator.name, year, change_type]
                for change_type in CHANGE_TYPES
            }
            if counts[indicator.name, year, _ALL_NEW]:
                key_counts["inserted"] = row_count
            report_rows.append(
                (indicator.name, year, changed_rows, *key_counts.values(), row_count)
            )
    return from_rows(data.spark, report_rows, REPORT_SCHEMA)


def restate_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    readmission_years: Sequence[int] = READMISSIONS.years,
    occupancy_years: Sequence[int] = OCCUPANCY.years,
    surgery_years: Sequence[int] = VOLUMES.years,
) -> DataFrame:
    """Validate a full delivery, detect its changes and overwrite the affected indicator years.

    Returns one row per ``job`` and ``result_year``. ``changed_rows`` counts the input rows for that
    result found in only one of the old and new deliveries, so an edited row counts twice.
    ``inserted``, ``updated`` and ``deleted`` count result keys; their before and after values
    overwrite that year's partition of ``restated/<job>``. The first delivery inserts every row,
    and reapplying the same delivery writes nothing.

    The update is atomic: after an interruption, the tables are all unchanged or all up to date.
    """
    indicators = [
        replace(READMISSIONS, years=readmission_years),
        replace(OCCUPANCY, years=occupancy_years),
        replace(VOLUMES, years=surgery_years),
    ]
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return apply_delivery(data, output, indicators)


def _sync_entries(
    stored: dict[str, dict], current: dict[str, dict]
) -> dict[str, list[int]]:
    """Upsert ``current`` into ``stored`` in place and return the new or changed years per name."""
    changed_years = {}
    for name, entries in current.items():
        stored_entries = stored.setdefault(name, {})
        if years := sorted(
            year for year, entry in entries.items() if stored_entries.get(year) != entry
        ):
            changed_years[name] = years
        stored_entries.update(entries)
    return changed_years


@dataclass(frozen=True)
class _Restatement:
    """Stages a delivery's changes. All ``accept`` calls must finish before any ``recompute``.

    Staged output is read back for comparison only if a previous version exists.
    """

    data: HospitalData
    digests: Digests
    changed: dict[str, list[int]]
    output: OutputFolder
    change: FileTransaction

    def accept(self, name: str, years: Sequence[int]) -> Counter:
        """Snapshot the given years of an input table and count changed rows by table and year."""
        snapshot_table = f"delivery/{name}"
        df = yearly_rows(self.data, name, years)
        previous_df = self._stored(snapshot_table, df.schema, "file_year", years)
        staged_df = self.output.stage_years(
            self.change, snapshot_table, df, "file_year", years
        )
        if previous_df is None:
            digests = self.digests[name]
            return Counter(
                {(name, year): get_digest_row_count(digests[year]) for year in years}
            )
        diff_counts = count_differences(previous_df, staged_df, by=["file_year"])
        diff_counts = diff_counts.selectExpr("file_year", "removed_rows + added_rows")
        return Counter({(name, year): count for year, count in diff_counts.collect()})

    def recompute(self, indicator: Indicator, years: Sequence[int]) -> Counter:
        """Recompute the given indicator years and count keys by name, year and change type."""
        name = indicator.name
        df = indicator.compute(self._feeding(indicator, years), years)
        previous_df = self._stored(name, df.schema, _YEAR_COLUMN, years)
        staged_df = self.output.stage_years(self.change, name, df, _YEAR_COLUMN, years)
        if previous_df is None:
            return Counter((name, year, _ALL_NEW) for year in years)
        changed_keys = find_changed_keys(
            previous_df, staged_df, [_YEAR_COLUMN, *indicator.key]
        )
        changed_keys = self.output.stage_years(
            self.change, f"restated/{name}", changed_keys, _YEAR_COLUMN, years
        )
        counts = changed_keys.groupBy(_YEAR_COLUMN, "change").count().collect()
        return Counter(
            {(name, year, change_type): count for year, change_type, count in counts}
        )

    def _feeding(self, indicator: Indicator, years: Sequence[int]) -> HospitalData:
        """Return the inputs for the given indicator years, using the snapshot where it is cheaper.

        A source table that is not partitioned by year would have to be filtered on every scan.
        If most of its rows are needed anyway, reading the snapshot's many files has no benefit.
        """
        deps = {dep for year in years for dep in indicator.feeds(year)}
        tables = {}
        for name in set(indicator.reads).intersection(STAY_TABLES):
            row_counts = {
                year: get_digest_row_count(digest)
                for year, digest in self.digests[name].items()
            }
            required_counts = {
                year: count
                for year, count in row_counts.items()
                if count and (name, year) in deps
            }
            entries = files.list_names(self.data.spark, self.data.path(name))
            is_partitioned = any(entry.startswith("file_year=") for entry in entries)
            if (
                required_counts
                and not is_partitioned
                and 2 * sum(required_counts.values()) <= sum(row_counts.values())
            ):
                tables[name] = self._kept(name, required_counts)
        return self.data.with_tables(**tables)

    def _kept(self, name: str, years: Collection[int]) -> DataFrame:
        """Read snapshot partitions, preferring staged ones; use the source if any is missing."""
        spark = self.data.spark
        changed_years = self.changed.get(name, ())
        paths = []
        for year in sorted(years):
            resolve_path = (
                self.change.staged if year in changed_years else self.output.path
            )
            paths.append(resolve_path("delivery", name, f"file_year={year}"))
        if not all(files.exists(spark, path) for path in paths):
            return self.data.table(name)
        # Staged and committed partitions have different parents, which Spark rejects by default.
        reader = spark.read.options(
            basePath=self.output.root, ignoreInvalidPartitionPaths=True
        )
        return reader.schema(SCHEMAS[name]).parquet(*paths).select(*SCHEMAS[name].names)

    def _stored(
        self,
        name: str,
        table_schema: StructType,
        partition_column: str,
        years: Collection[int],
    ) -> DataFrame | None:
        if self.output.stored_years(name, partition_column).isdisjoint(years):
            return None
        return self.output.read_years(name, table_schema, partition_column, years)
