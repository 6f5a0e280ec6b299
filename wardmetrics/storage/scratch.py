"""Scratch tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.operators.sizes import source_rows
from wardmetrics.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SINGLE_FILE_MAX_ROWS = 200_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardmetrics-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the ``scratch_scope`` or application exits."""
    return _create_managed_folder(spark).path


def _create_managed_folder(spark: SparkSession) -> files.ManagedFolder:
    folder = files.create_temporary_folder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Streams need this per micro-batch."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, so downstream plans start from Parquet files of known size.
    """
    return _write_scratch_table(df, _create_managed_folder(df.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = _create_managed_folder(spark)
    with scratch_scope():
        return _write_scratch_table(compute(), folder)


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Call only once they are no longer needed.

    Any other DataFrame is ignored.
    """
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def _write_scratch_table(df: DataFrame, folder: files.ManagedFolder) -> DataFrame:
    path = files.join(folder.path, "rows")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[materialized_df] = folder
    return materialized_df


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize a frequently read result that is no larger than its sources.

    If the sources are small, write a single file regardless of how many tasks computed it.
    """
    return materialize(
        df.repartition(1) if source_rows(df) <= _SINGLE_FILE_MAX_ROWS else df
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return its row count, read from Parquet footers without a scan.

    An ``Observation`` would avoid the count job, but in Spark 4.1 using one leaves the session
    unable to score with a freshly fitted MLlib model.
    """
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitions and their row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()
