"""Input preparation jobs: ingest delimited text files, then bucket and validate the tables."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from wardmetrics.operators.skew import HotKeys
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.plans.quality import validation
from wardmetrics.sources import deliveries
from wardmetrics.sources.buckets import write_bucketed
from wardmetrics.sources.schemas import SCHEMAS, STAY_KEY, STAY_TABLES
from wardmetrics.sources.tables import HospitalData, InputError
from wardmetrics.storage import files
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker

ROWS_PER_BUCKET = 20_000_000


def load_code_list(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    separator: str = deliveries.CODE_LIST_SEPARATOR,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load a comorbidity code list from delimited text and overwrite the ``code_list`` table."""
    entries = deliveries.read_code_list(spark, source, separator, encoding)
    return OutputFolder(spark, output_dir).replace("code_list", entries)


def load_unit_files(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    separator: str = deliveries.UNIT_FILE_SEPARATOR,
    multiline: bool = False,
) -> DataFrame:
    """Load a directory of yearly unit files into ``unit_segments``, partitioned by year.

    Loading is incremental: only new, incomplete or redelivered years are loaded, and each
    overwrites only its own partition.
    """
    output = OutputFolder(spark, output_dir)
    paths_by_year = deliveries.find_deliveries(spark, source)
    fingerprints = {
        year: files.fingerprint(spark, path) for year, path in paths_by_year.items()
    }
    progress = ProgressTracker(
        output, "unit_segments", separator, multiline, per_step=fingerprints
    )
    # Validate all headers before writing any year.
    pending_by_year = {
        year: deliveries.read_unit_files(
            spark, {year: paths_by_year[year]}, separator, multiline
        )
        for year in progress.unfinished(paths_by_year)
    }

    def write_years(years: Sequence[int]) -> None:
        for year in years:
            output.replace_years(
                "unit_segments", pending_by_year[year], "file_year", [year]
            )

    progress.finish(pending_by_year, write_years)
    if not files.exists(spark, output.path("unit_segments")):
        return from_rows(spark, [], deliveries.UNIT_TABLE_SCHEMA)
    return output.read("unit_segments", deliveries.UNIT_TABLE_SCHEMA)


def bucketed_input_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy the input with its stay tables bucketed by stay key, and return yearly row counts.

    Nearly every job starts by joining these tables. On the copy those joins need no shuffle, so
    the cost is paid once per delivery. The tables are partitioned by year. By default, ``buckets``
    is sized for ``ROWS_PER_BUCKET`` rows of the largest table, with at least one bucket per core.

    Each bucket is read by a single task, so tables with a hot stay key are copied unbucketed and
    left to the jobs' usual skew handling. The result's ``buckets`` column is null for those tables.
    """
    data = HospitalData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    if files.qualify_path(spark, output.root) == files.qualify_path(spark, data_dir):
        raise ValueError("The copy needs a folder of its own")
    data.verify(*SCHEMAS)
    if buckets is None:
        max_rows = max(data.table(name).count() for name in STAY_TABLES)
        buckets = max(
            math.ceil(max_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
        )

    copied_data = HospitalData(spark, output.root)
    reports = []
    for name in SCHEMAS:
        df = data.table(name)
        table_dir = f"{name}.parquet"
        if name not in STAY_TABLES:
            output.replace(table_dir, df)
            continue
        num_buckets = None if HotKeys.find(df, *STAY_KEY) else buckets
        if num_buckets:
            with output.replacing(table_dir) as staging_path:
                write_bucketed(df, staging_path, num_buckets)
        else:
            output.replace_partitioned(table_dir, df, "file_year")
        by_year = copied_data.table(name).groupBy(
            lit(name).alias("table_name"), "file_year"
        )
        buckets_col = lit(num_buckets).cast("int").alias("buckets")
        reports.append(by_year.agg(count("*").alias("row_count"), buckets_col))
    return reduce(DataFrame.union, reports)


def stay_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate consistency across stay tables, returning one row per stay key and failed check.

    Every stay is written to ``validated_stays``, in the ``verdict=clean`` partition or, with its
    failure reasons, in ``verdict=quarantined``. Keys found only in the detail tables are written
    to ``orphan_keys``, and counts by year and check to ``validation_counts``.
    """
    data = HospitalData(spark, data_dir)
    data.verify("stays", "facilities", *validation.DETAIL_TABLES)
    output = OutputFolder(spark, output_dir)

    verdict = when(col("failed_checks") == "", "clean").otherwise("quarantined")
    validated_df = validation.validate_stays(data).withColumn("verdict", verdict)
    written_df = output.replace_partitioned("validated_stays", validated_df, "verdict")
    if written_df.count() != data.stays.count():
        raise InputError(
            "Clean and quarantined stays do not add up: a joined table repeats a key"
        )
    quarantined_df = written_df.where(col("verdict") == "quarantined")
    orphan_keys = output.replace("orphan_keys", validation.orphan_keys(data))

    failures = validation.explode_failed_checks(quarantined_df).unionByName(
        validation.explode_failed_checks(orphan_keys)
    )
    counts = failures.groupBy("file_year", "check_name").agg(
        count("*").alias("stay_count")
    )
    output.replace("validation_counts", counts)
    return failures
