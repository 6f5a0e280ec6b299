"""Test helpers for building small DataFrames, comparing results and injecting job failures."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmetrics.operators.small_tables import from_rows
from wardmetrics.sources.schemas import SCHEMAS
from wardmetrics.storage.outputs import OutputFolder


def table(spark: SparkSession, data: Iterable[tuple], schema: str) -> DataFrame:
    return from_rows(spark, data, StructType.fromDDL(schema))


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=nulls_first)


def list_data_files(folder: str | Path) -> list[Path]:
    """List the Parquet files under a folder. Spark generates new file names on every write."""
    return sorted(Path(folder).rglob("part-*.parquet"))


def files_by_year(folder: Path) -> dict[int, list[Path]]:
    return {
        int(year_dir.name.partition("=")[2]): list_data_files(year_dir)
        for year_dir in folder.glob("*=*")
    }


def find_rewritten_years(folder: Path, snapshot: dict[int, list[Path]]) -> list[int]:
    """Return the year partitions whose files differ from an earlier ``files_by_year`` snapshot."""
    return sorted(
        year
        for year, files in files_by_year(folder).items()
        if files != snapshot.get(year)
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the Spark jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the records read from files by the Spark jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def fail_after_call(owner: object, name: str, call: int) -> AbstractContextManager:
    """Inject a failure after the nth call to a function completes; expect the block to raise."""
    call_counter = count(1)
    return _inject_failure(owner, name, lambda *_: next(call_counter) == call)


def fail_after_year(year: int) -> AbstractContextManager:
    """Inject a failure between writing a year and marking it done; expect the block to raise."""
    return _inject_failure(OutputFolder, "replace_years", lambda *args: year in args[4])


@contextmanager
def _inject_failure(
    owner: object, name: str, is_last: Callable[..., bool]
) -> Iterator[None]:
    original = getattr(owner, name)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if is_last(*args):
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, failing_wrapper)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def query_rows(folder: str | Path, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return sorted(connection.sql(sql).fetchall(), key=nulls_first)


def query_pandas(folder: str | Path, sql: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a SQL query, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(df.toArrow(), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = [
        f.name
        for f in table.schema
        if not (f.type.num_fields or f.type == pa.float64())
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    # Compare dates as integers: cumulative durations can exceed Python's maximum date.
    columns = [
        c.cast(pa.int32()) if c.type == pa.date32() else c for c in sorted_table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
