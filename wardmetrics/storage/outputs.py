"""A job's output folder: plain Parquet tables, overwritten in full or by year partition.

New files are staged next to the table and moved into place once complete. If a job is interrupted,
the folder holds either the old table or the new one when it is next opened; see ``changes``.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from wardmetrics.storage import changes, files
from wardmetrics.storage.scratch import create_scratch_folder


class OutputFolder:
    """Named tables under one folder. Without a path, they are deleted on application exit.

    Writes are idempotent: repeating one overwrites its earlier output. Write methods return a
    DataFrame backed by the written files, so downstream steps do not recompute the result.

    Opening a folder rolls back any interrupted transaction. If another application is committing
    at that moment, its write fails and the old table is preserved.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = str(path) if path else create_scratch_folder(spark)
        self.temporary = not path
        changes.recover(spark, self.root)

    def path(self, *names: str) -> str:
        return files.join(self.root, *names)

    def read(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def read_years(
        self, name: str, schema: StructType, year_col: str, years: Iterable[int]
    ) -> DataFrame:
        """Read ``years`` from a table partitioned by ``year_col``, which ``schema`` may omit."""
        fields = {year_col: StructField(year_col, IntegerType())} | {
            f.name: f for f in schema
        }
        df = self.read(name, StructType(list(fields.values())))
        return df.where(col(year_col).isin(list(years))).select(*schema.names)

    def stored_years(self, name: str, year_col: str) -> set[int]:
        """Return the years for which the table has a ``year_col`` partition."""
        partitions = [
            entry.partition("=")
            for entry in files.list_names(self.spark, self.path(name))
        ]
        return {
            int(value)
            for key, _, value in partitions
            if key == year_col and value.isdigit()
        }

    def replace(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Overwrite an entire table, sorting its rows by ``order`` if given."""
        with self.replacing(name) as staging_path:
            (df.orderBy(*order) if order else df).write.parquet(staging_path)
        return self.read(name, df.schema)

    def replace_partitioned(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite an entire table, partitioning it by ``partition_col``."""
        with self.replacing(name) as staging_path:
            df.write.parquet(staging_path, partitionBy=partition_col)
        return self.read(name, df.schema)

    def replace_year(
        self, name: str, df: DataFrame, year_col: str, year: int
    ) -> DataFrame:
        """Write ``df`` as the partition for ``year``, overwriting it if it exists."""
        with self.replacing(name, f"{year_col}={year}") as staging_path:
            df.drop(year_col).write.parquet(staging_path)
        return self.read_years(name, df.schema, year_col, [year])

    def replace_years(
        self,
        name: str,
        df: DataFrame,
        year_col: str,
        years: Iterable[int],
        schema: StructType | None = None,
    ) -> None:
        """Overwrite or add several year partitions in one pass, leaving the others untouched.

        If ``schema`` is given, columns other than ``year_col`` are cast to it or dropped. Calls for
        different years may run concurrently.
        """
        df = df.to(StructType([*schema, df.schema[year_col]])) if schema else df
        with self.changing() as transaction:
            self.stage_years(transaction, name, df, year_col, years)

    def stage_years(
        self,
        transaction: changes.FileTransaction,
        name: str,
        df: DataFrame,
        year_col: str,
        years: Iterable[int],
    ) -> DataFrame:
        """Stage year partitions in ``transaction``. The result is readable only until it ends."""
        years = list(years)
        staging_path = transaction.staged(name)
        df.where(col(year_col).isin(years)).write.parquet(
            staging_path, partitionBy=year_col
        )
        files.create_folder(self.spark, self.path(name))
        for year in years:
            transaction.replace(name, f"{year_col}={year}")
        return (
            self.spark.read.schema(df.schema).parquet(staging_path).select(*df.columns)
        )

    def withdraw_years(self, name: str, year_col: str, years: Iterable[int]) -> None:
        """Drop the given year partitions from a table."""
        if years := list(years):
            with self.changing() as transaction:
                for year in years:
                    transaction.replace(name, f"{year_col}={year}")

    @contextmanager
    def replacing(self, *names: str) -> Iterator[str]:
        """Yield a staging path whose content replaces the named folder if the block succeeds."""
        with self.changing() as transaction:
            yield transaction.replace(*names)

    def changing(self) -> AbstractContextManager[changes.FileTransaction]:
        """Open a transaction across tables and partitions that commits if the block succeeds."""
        return changes.changing(self.spark, self.root)

    def expired_copies(self) -> list[str]:
        """List expired backups left by earlier applications, which are safe to delete."""
        return changes.expired_copies(self.spark, self.root)
