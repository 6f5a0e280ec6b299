"""Access to the input tables: hospital discharge files and the insurance registry."""

import copy
from collections.abc import Iterable
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmetrics.operators.code_list import CodeList
from wardmetrics.operators.sizes import get_or_compute
from wardmetrics.sources.buckets import read_bucketed
from wardmetrics.sources.footers import layout_faults
from wardmetrics.sources.placeholders import Placeholders
from wardmetrics.sources.schemas import SCHEMAS, STAY_TABLES
from wardmetrics.storage import files


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


class _TableDescriptor:
    """Descriptor for a ``HospitalData`` attribute that reads the table of the same name."""

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, instance: "HospitalData", owner: type) -> DataFrame:
        return self if instance is None else instance.table(self.name)


class HospitalData:
    """The tables of one input folder, read with their declared schemas.

    Table ``t`` is stored at ``<folder>/t.parquet``, as a single file or a folder that may be
    partitioned by ``file_year`` and bucketed by stay. Reading a table raises ``InputError`` if any
    file has a schema mismatch. ``placeholders`` defaults to the ids in the session config.
    """

    stays = _TableDescriptor()
    stay_links = _TableDescriptor()
    unit_segments = _TableDescriptor()
    diagnoses = _TableDescriptor()
    stay_acts = _TableDescriptor()
    regroupings = _TableDescriptor()
    beneficiaries = _TableDescriptor()
    long_term_conditions = _TableDescriptor()
    care_findings = _TableDescriptor()
    facilities = _TableDescriptor()
    unit_beds = _TableDescriptor()
    code_lists = _TableDescriptor()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        placeholders: Iterable[str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.placeholders = Placeholders.of_session(spark, placeholders)
        self._fingerprint_of = cache(partial(files.fingerprint, spark))
        self._tables: dict[str, DataFrame] = {}
        self._lists: dict[tuple[str, ...], CodeList] = {}
        self._years: set[int] | None = None

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        df = self._tables[name]
        if self._years is None or "file_year" not in SCHEMAS[name].names:
            return df
        return df.where(col("file_year").isin(sorted(self._years)))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        self.verify(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A streaming source needs a folder or a glob, so match a single file with a glob.
        is_single_file = files.is_file(self.spark, self.path(name))
        return reader.parquet(self.path(f"{{{name}}}" if is_single_file else name))

    def code_list(self, *names: str) -> CodeList:
        """Return the combined entries of the named lists in ``code_lists``."""
        if names not in self._lists:
            self._lists[names] = CodeList(
                self.code_lists.where(col("list_name").isin(*names))
            )
        return self._lists[names]

    @property
    def duplicate_facilities(self) -> CodeList:
        """Facility ids under which some hospital groups submitted duplicates of their stays."""
        return self.code_list("duplicate_facility")

    def usable(self, df: DataFrame) -> DataFrame:
        """Drop rows whose ``patient_id`` is null or a placeholder."""
        return self.placeholders.exclude(df)

    def without_duplicates(self, df: DataFrame) -> DataFrame:
        """Drop rows submitted under a duplicate facility id."""
        return self.duplicate_facilities.exclude(df, "facility_id")

    def of_files(self, years: Iterable[int]) -> "HospitalData":
        """Return a view in which tables with a ``file_year`` column are filtered to ``years``."""
        view = copy.copy(self)
        view._years = (
            set(years) if self._years is None else self._years.intersection(years)
        )
        return view

    def with_tables(self, **tables: DataFrame) -> "HospitalData":
        """Return a view with the named tables overridden by the given DataFrames."""
        if unknown_names := tables.keys() - SCHEMAS.keys():
            raise InputError(f"Unknown tables: {', '.join(sorted(unknown_names))}")
        view = copy.copy(self)
        view._tables = self._tables | tables
        view._lists = {} if "code_lists" in tables else self._lists
        return view

    def with_placeholder_table(self, path: str) -> "HospitalData":
        """Return a view using the placeholder table at ``path`` instead of the configured one."""
        view = copy.copy(self)
        view.placeholders = replace(self.placeholders, table=path)
        return view

    def fingerprint(self, *names: str) -> list[str]:
        """Fingerprint the placeholders and the files of the named tables, for change detection.

        For a table partitioned by year, only partitions selected by ``of_files`` are included.
        """
        paths = []
        for path in map(self.path, names):
            is_partitioned = any(
                n.startswith("file_year=") for n in files.list_names(self.spark, path)
            )
            if is_partitioned and self._years is not None:
                paths += [
                    files.join(path, f"file_year={year}")
                    for year in sorted(self._years)
                ]
            else:
                paths.append(path)
        return [
            *self.placeholders.fingerprint(self.spark),
            *map(self._fingerprint_of, paths),
        ]

    def verify(self, *names: str) -> None:
        """Validate the named tables, raising a single ``InputError`` that lists every failure."""
        errors = []
        for name in names:
            try:
                self.table(name)
            except InputError as error:
                errors.append(str(error))
        if errors:
            raise InputError("; ".join(errors))

    def _read(self, name: str) -> DataFrame:
        path, schema = self.path(name), SCHEMAS[name]
        if not files.exists(self.spark, path):
            raise InputError(f"{name} is missing from {self.folder}")
        cache_key = ("layout", name, files.fingerprint(self.spark, path))
        validate_schema = partial(layout_faults, self.spark, path, schema)
        if errors := get_or_compute(self.spark, cache_key, validate_schema):
            raise InputError("; ".join(f"{name}.{error}" for error in errors))
        bucketed_df = (
            read_bucketed(self.spark, path, schema) if name in STAY_TABLES else None
        )
        return (
            self.spark.read.schema(schema).parquet(path)
            if bucketed_df is None
            else bucketed_df
        )
