"""Tests for output tables, progress tracking, versioned tables and scratch storage."""

import os
from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import list_data_files, rows, table
from wardmetrics.sources.schemas import COUNT, INT, TEXT, schema
from wardmetrics.storage import changes, files, scratch, versioned
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.progress import ProgressTracker
from wardmetrics.storage.versioned import VersionedTable

YEARLY_SCHEMA = "year int, value int"
KEYED_SCHEMA = "key string, value int"


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path)


@pytest.fixture
def keyed(output):
    return VersionedTable(output, "keyed", schema(key=TEXT, value=INT), ["key"])


def test_replace_years_overwrites_only_requested_partitions_and_clears_those_without_rows(
    spark, output
):
    output.replace_years(
        "t", table(spark, [(1, 1), (2, 1), (3, 1)], YEARLY_SCHEMA), "year", [1, 2, 3]
    )
    files_before = list_data_files(output.path("t", "year=1"))
    replacement_df = table(spark, [(1, 2), (2, 2), (4, 2)], YEARLY_SCHEMA)
    output.replace_years("t", replacement_df, "year", [2, 3, 4])
    assert rows(output.read_years("t", replacement_df.schema, "year", [2, 3, 4])) == [
        (2, 2),
        (4, 2),
    ]
    assert rows(output.read("t", replacement_df.schema)) == [(1, 1), (2, 2), (4, 2)]
    assert list_data_files(output.path("t", "year=1")) == files_before


def test_replace_years_conforms_to_declared_schema(spark, output):
    input_df = table(spark, [("x", 7, 2020)], f"{KEYED_SCHEMA}, year int")
    for _ in range(2):
        output.replace_years("t", input_df, "year", [2020], schema(value=COUNT))
    stored_df = spark.read.parquet(output.path("t"))
    assert (stored_df.dtypes, rows(stored_df)) == (
        [("value", "bigint"), ("year", "int")],
        [(7, 2020)],
    )


@pytest.mark.parametrize(
    "method, arguments",
    [
        ("replace", []),
        ("replace_partitioned", ["year"]),
        ("replace_year", ["year", 1]),
        ("replace_years", ["year", [1]]),
    ],
)
def test_failed_overwrite_leaves_existing_table_readable(
    spark, output, method, arguments
):
    initial_df = table(spark, [(1, 5)], YEARLY_SCHEMA)
    write = getattr(output, method)
    write("t", initial_df, *arguments)
    with pytest.raises(Exception, match="disk full"):
        error_expr = raise_error("disk full").cast("int")
        write(
            "t", initial_df.repartition(2).withColumn("value", error_expr), *arguments
        )
    assert rows(output.read("t", initial_df.schema)) == [(1, 5)]
    assert not list_data_files(output.path("_staging"))


def test_replace_can_read_from_target_table_and_keeps_backup(spark, output):
    stored_df = output.replace("t", table(spark, [(1, 5)], YEARLY_SCHEMA))
    assert rows(output.replace("t", stored_df.withColumn("value", lit(6)))) == [(1, 6)]
    (backup_path,) = Path(output.path("_replaced")).glob("*/t")
    assert rows(spark.read.parquet(str(backup_path))) == [(1, 5)]


def inject_rename_failure(patch: pytest.MonkeyPatch, fail_at: int) -> None:
    """Simulate a process crash by failing every rename from call `fail_at` (1-based) onwards."""
    call_counter, original_move = count(1), files.move

    def failing_move(*args):
        if next(call_counter) >= fail_at:
            raise InterruptedError
        original_move(*args)

    patch.setattr(files, "move", failing_move)


def test_reopening_restores_table_after_crash_between_renames(spark, output):
    initial_df = output.replace("t", table(spark, [(1, 5)], YEARLY_SCHEMA))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failure(patch, 2)
        output.replace("t", table(spark, [(1, 6)], YEARLY_SCHEMA))
    assert not Path(output.path("t")).exists()
    assert rows(OutputFolder(spark, output.root).read("t", initial_df.schema)) == [
        (1, 5)
    ]


@pytest.mark.parametrize("second_stop", [1, 2, 3])
@pytest.mark.parametrize("stop", range(1, 8))
def test_commit_and_rollback_tolerate_crash_at_any_rename(
    spark, output, stop, second_stop
):
    def commit_files(**contents: str | None) -> None:
        with output.changing() as change:
            for name, text in contents.items():
                path = change.replace("t", name)
                if text:
                    files.write_text(spark, path, text)

    def reopen_and_read() -> dict[str, str]:
        folder = Path(OutputFolder(spark, output.root).path("t"))
        return {path.name: path.read_text() for path in folder.glob("[a-z]")}

    old = dict(a="old", b="old", c="old")
    new = dict(a="new", b="new", d="new")
    commit_files(**old)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failure(patch, stop)
        commit_files(**new, c=None)
    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        inject_rename_failure(patch, second_stop)
        reopen_and_read()
    assert reopen_and_read() == old
    commit_files(**new, c=None)
    assert reopen_and_read() == new


def test_application_retains_only_its_latest_backup_per_year(spark, output):
    for value, years in enumerate([[1, 2], [1, 2], [1, 2], [2], [2], [2]]):
        output.replace_years(
            "t", table(spark, [(1, value), (2, value)], YEARLY_SCHEMA), "year", years
        )
    backup_paths = sorted(Path(output.path("_replaced")).glob("*/t"))
    backup_rows = [
        rows(spark.read.parquet(str(path)), "year", "value") for path in backup_paths
    ]
    assert backup_rows == [[(1, 1), (2, 1)], [(2, 4)]]
    assert not output.expired_copies() and not any(
        Path(output.path("_staging")).iterdir()
    )


def test_expired_backups_from_other_applications_are_listed_but_not_deleted(
    spark, output, monkeypatch
):
    for value in range(4):
        monkeypatch.setattr(changes, "_stored_here", {})
        monkeypatch.setattr(changes, "_own_copies", {})
        output.replace("t", table(spark, [(1, value)], YEARLY_SCHEMA))
    expired_rows = [
        rows(spark.read.parquet(f"{folder}/t")) for folder in output.expired_copies()
    ]
    assert expired_rows == [[(1, 0)], [(1, 1)]]


@pytest.mark.parametrize("most_walked", [500, 1])
def test_fingerprint_detects_file_changes_with_either_listing_strategy(
    spark, tmp_path, monkeypatch, most_walked
):
    monkeypatch.setattr(files, "_MAX_WALKED_FILES", most_walked)
    for name in ("a", "year=1/b", "year=1/c"):
        files.write_text(spark, f"{tmp_path}/{name}", "same")
    initial_fingerprint = files.fingerprint(spark, tmp_path)
    assert files.fingerprint(spark, tmp_path) == initial_fingerprint
    os.utime(tmp_path / "year=1" / "b", (0, 0))
    assert files.fingerprint(spark, tmp_path) != initial_fingerprint


def test_step_is_complete_only_after_success_with_same_inputs(output):
    tracker = ProgressTracker(output, "job", "input")
    other_tracker = ProgressTracker(output, "job", "other input")
    with tracker.running(1, 2):
        assert tracker.unfinished([1, 2]) == [1, 2]
    assert tracker.unfinished([1, 2, 3]) == [3]
    assert other_tracker.unfinished([1, 2]) == [1, 2]
    with pytest.raises(InterruptedError), other_tracker.running(2):
        raise InterruptedError
    assert tracker.unfinished([1, 2]) == [2]


def test_versioned_table_supports_upserts_deletes_and_time_travel(spark, keyed):
    assert rows(keyed.read()) == []
    keyed.update(table(spark, [("a", 1), ("b", 1), (None, 1)], KEYED_SCHEMA))
    upserts_df = table(spark, [(None, 2), ("c", 2)], KEYED_SCHEMA)
    keyed.update(upserts_df, deletes=table(spark, [("a", 0)], KEYED_SCHEMA))
    assert rows(keyed.read()) == [(None, 2), ("b", 1), ("c", 2)]
    assert rows(keyed.read(before=1)) == [(None, 1), ("a", 1), ("b", 1)]
    assert rows(keyed.read(table(spark, [(None,), ("a",)], "key string"))) == [
        (None, 2)
    ]


def test_update_skips_already_committed_version(spark, keyed):
    for value, version in [(1, 0), (2, 0), (3, 1), (4, 1)]:
        keyed.update(table(spark, [("a", value)], KEYED_SCHEMA), version=version)
    assert rows(keyed.read()) == [("a", 3)]


def test_failed_write_leaves_versioned_table_unchanged(spark, keyed):
    initial_df = table(spark, [("a", 1)], KEYED_SCHEMA)
    keyed.replace(initial_df)
    with pytest.raises(Exception, match="disk full"):
        keyed.replace(keyed.read().withColumn("value", raise_error("disk full")))
    keyed.update(table(spark, [("b", 2)], KEYED_SCHEMA))
    (success_marker,) = Path(keyed.path).glob("*-changes/_SUCCESS")
    success_marker.unlink()
    assert (keyed.version, rows(keyed.read())) == (0, [("a", 1)])


def test_compaction_rewrites_only_affected_partitions(spark, output, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 1)
    keyed = VersionedTable(
        output, "keyed", schema(key=TEXT, value=INT), ["key"], "length(key)"
    )
    keyed.update(
        table(spark, [(key, 1) for key in ("a", "b", "c", "xx", "yyy")], KEYED_SCHEMA)
    )
    keyed.update(table(spark, [("a", 2), ("xx", 2), ("yyy", 2)], KEYED_SCHEMA))
    deletes_df = table(spark, [("b", 0), ("yyy", 0)], KEYED_SCHEMA)
    keyed.update(table(spark, [("d", 3), (None, 3)], KEYED_SCHEMA), deletes=deletes_df)

    latest_df = spark.read.parquet(str(max(Path(keyed.path).glob("[0-9]*")))).where(
        "NOT _deleted"
    )
    compacted_rows = [("a", 2), ("c", 1), ("d", 3)]
    assert rows(latest_df.where("_whole = 'true'"), "key", "value") == compacted_rows
    assert rows(VersionedTable(output, "keyed").read()) == [
        (None, 3),
        *compacted_rows,
        ("xx", 2),
    ]


def test_scratch_tables_are_written_to_session_shared_folder(spark):
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    before_scope_dir = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_dir = scratch.create_scratch_folder(spark)
        assert Path(scoped_dir.removeprefix("file:")).is_dir()
    after_scope_dir = scratch.create_scratch_folder(spark)
    exists = [
        Path(folder.removeprefix("file:")).is_dir()
        for folder in (before_scope_dir, scoped_dir, after_scope_dir)
    ]
    assert exists == [True, False, True]


def test_result_survives_intermediate_cleanup_and_release_deletes_only_scratch_tables(
    spark, output
):
    def input_files_exist(df) -> bool:
        return all(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    result_df = scratch.materialize_and_clean_up(spark, compute)
    output_df = output.replace("t", spark.range(1))
    assert rows(result_df) == [(1,), (2,)] and not input_files_exist(
        intermediate_dfs[0]
    )
    scratch.release(result_df, output_df)
    assert input_files_exist(output_df) and not input_files_exist(result_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
