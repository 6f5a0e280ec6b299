"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import os
import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import FACILITY, Tables, day
from tests.support import assert_matches_sql, list_data_files, rows, fail_after_call
from wardmetrics.catalog import discover_commands
from wardmetrics.definitions import get_sql_definition
from wardmetrics.sources.schemas import SCHEMAS
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.versioned import VersionedTable, hash_partition_expr
from wardmetrics.streaming.activity import stream_surgery_volumes
from wardmetrics.streaming.population import stream_study_population
from wardmetrics.streaming.readmission import stream_readmission_alerts
from wardmetrics.streaming.recall import MAX_ENTRIES_PER_KEY
from wardmetrics.streaming.runner import TriggerConfig
from wardmetrics.streaming.succession import (
    get_new_first_rows_per_day,
    track_span_endpoints,
)
from wardmetrics.streaming.treatments import stream_treatment_spells

STREAMED_TABLES = {
    "stream_stay_ingest": ["stay_links"],
    "stream_weekly_discharges": ["stay_links"],
    "stream_bed_occupancy": ["stay_links"],
    "stream_surgery_volumes": ["stays", "stay_links"],
    "stream_readmission_alerts": ["stay_links"],
    "stream_drug_evidence": ["care_findings"],
    "stream_treatment_spells": ["care_findings"],
    "stream_study_population": ["beneficiaries"],
}


def feed_in_three_deliveries(spark, name: str, source: str, folder: Path) -> None:
    job = discover_commands()[name]
    landing = folder / "landing"
    output = folder / "out"
    splits_by_dir = {}
    for table in SCHEMAS:
        data = pq.read_table(Path(source, f"{table}.parquet"))
        target_dir = landing / f"{table}.parquet"
        target_dir.mkdir(parents=True)
        if table in STREAMED_TABLES[name]:
            indices = random.Random(table).sample(range(len(data)), len(data))
            splits_by_dir[target_dir] = [
                data.take(indices[start::3]) for start in range(3)
            ]
        else:
            pq.write_table(data, target_dir / "standing.parquet")

    def write_delivery(index: int, weeks_old: int = 0) -> None:
        for target_dir, splits in splits_by_dir.items():
            path = target_dir / f"{index}.parquet"
            pq.write_table(splits[index], path)
            mtime = path.stat().st_mtime - weeks_old * 7 * 86400
            os.utime(path, (mtime, mtime))

    write_delivery(0)
    job(spark, landing, output)
    # Delete the commit log so that Spark treats the batch as incomplete and replays it.
    for commit_file in list(output.rglob("commits/*")):
        commit_file.unlink()
    write_delivery(1)
    write_delivery(2, weeks_old=10)
    result_df = job(spark, landing, output, TriggerConfig(files_per_batch=1))
    assert_matches_sql(result_df, source, get_sql_definition(name))


@pytest.fixture(scope="module")
def runs(spark, sample_dir, tmp_path_factory):
    """Run all streams concurrently to completion and return their futures by name."""
    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}
    with ThreadPoolExecutor(len(folders)) as pool:
        return {
            name: pool.submit(feed_in_three_deliveries, spark, name, sample_dir, folder)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_data_and_replay(runs, name):
    runs[name].result()


def split_late_rows(tables: Tables, name: str, count: int = 1) -> Tables:
    """Remove the last ``count`` rows of a table and return them as a separate delivery."""
    late_tables = Tables()
    late_tables.rows.clear()
    for _ in range(count):
        late_tables.add(name, **tables.rows[name].pop())
    return late_tables


def test_late_stay_retracts_alert(spark, tmp_path):
    tables = Tables()
    tables.stay("p", "2020-01-01", "2020-01-05")
    tables.stay("p", "2020-01-20", "2020-01-22")
    tables.stay("p", "2020-01-05", "2020-01-20")
    late_tables = split_late_rows(tables, "stay_links")
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    alerts_df = stream_readmission_alerts(spark, tables.write(landing), output)
    assert rows(alerts_df, "gap_days") == [(15,)]
    assert stream_readmission_alerts(
        spark, late_tables.write(landing, "late"), output
    ).isEmpty()


@contextmanager
def unreadable_tables(output: Path) -> Iterator[None]:
    """Temporarily corrupt the stored data files so that any attempt to read them fails."""
    backups = {file: file.read_bytes() for file in list_data_files(output)}
    assert backups
    for file in backups:
        file.write_bytes(b"unreadable")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def test_alerts_skip_table_reads_and_write_only_affected_partitions(spark, tmp_path):
    tables = Tables()
    patients = list(map(str, range(40)))
    for dates in [("2020-01-01", "2020-01-05"), ("2020-01-20", "2020-01-22")]:
        for patient in patients:
            tables.stay(patient, *dates)
    single = split_late_rows(tables, "stay_links")
    bulk = split_late_rows(tables, "stay_links", 39)
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    tables.stay("early", "2019-01-01", "2019-01-02")
    tables.stay("early", "2019-01-03", "2019-01-04")
    assert stream_readmission_alerts(spark, tables.write(landing), output).count() == 1

    for name, delivery in {"many": bulk, "one": single}.items():
        with unreadable_tables(output):
            stream_readmission_alerts(spark, delivery.write(landing, name), output)
    assert (
        VersionedTable(OutputFolder(spark, output), "readmission_alerts").read().count()
        == 41
    )
    (partition,) = spark.sql(f"SELECT {hash_partition_expr(spark, "'39'")}").first()
    assert [path.name for path in output.glob("*/*2-changes/*/_part=*")] == [
        f"_part={partition}"
    ]


def test_late_nested_stay_retracts_alert_dated_years_later(spark, tmp_path):
    tables = Tables()
    for patient in ("p", "q"):
        tables.stay(patient, "1600-01-01", "2020-01-05")
        tables.stay(patient, "2020-01-20", "2020-01-22")
    tables.stay("p", "2014-03-01", "2014-03-02")
    alerts_df = run_in_two_batches(spark, "stream_readmission_alerts", tables, tmp_path)
    assert rows(alerts_df, "patient_id", "gap_days") == [("q", 15)]


def test_predecessor_of_first_row_per_day_matches_sort_order(spark):
    rng, epoch = random.Random(0), day("1970-01-01")
    history = sorted(
        (max_offset, epoch + timedelta(rng.randint(-max_offset, max_offset)), row_id)
        for max_offset in (0, 3, 40, 700, 130_000)
        for row_id in range(120)
    )
    expected = [
        (key, row_id, prev_row_id)
        for (prev_key, prev_date, prev_row_id), (key, date, row_id) in pairwise(history)
        if prev_key == key and prev_date < date
    ]
    df = spark.createDataFrame(history * 2, "key int, date date, number int")
    result_df = get_new_first_rows_per_day(
        track_span_endpoints(df, ["key"], ["date", "number"]), ["key"]
    )
    assert rows(result_df, "key", "row.number", "previous.number") == sorted(expected)


def test_late_claim_merges_spells_without_reading_table(spark, tmp_path):
    tables = Tables()
    dates = [day("2016-01-01"), day("2016-06-29"), day("2016-03-31")]
    for date in dates:
        tables.add(
            "care_findings", person_id="p", origin="ATC", category=5, care_date=date
        )
    late_tables = split_late_rows(tables, "care_findings")
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    assert stream_treatment_spells(spark, tables.write(landing), output).count() == 2

    with unreadable_tables(output):
        stream_treatment_spells(spark, late_tables.write(landing, "late"), output)
    merged_df = VersionedTable(OutputFolder(spark, output), "treatment_spells").read()
    assert rows(merged_df) == [("p", 5, dates[0], dates[1], 3)]


def test_spells_are_stored_in_one_file_per_partition(spark, tmp_path):
    tables = Tables()
    for person in map(str, range(400)):
        claim = dict(origin="ATC", category=5, care_date=day("2016-01-01"))
        tables.add("care_findings", person_id=person, **claim)
    spells_df = stream_treatment_spells(
        spark, tables.write(tmp_path / "landing"), tmp_path / "out"
    )
    partitions = [file.parent for file in list_data_files(tmp_path / "out")]
    assert spells_df.count() == 400 and 1 < len(partitions) == len(set(partitions))


def test_spells_handle_nulls_duplicates_and_max_gap_boundary(spark, tmp_path):
    tables = Tables()
    dates = [day("2016-01-01") + timedelta(n) for n in (0, 90, 181, 182, 400)]
    claims = [("p", 5, date) for date in [*reversed(dates), *dates, None]]
    claims += [("p", None, dates[0]), ("p", 6, dates[1]), ("q", 5, None)]
    claims += [(None, 5, dates[1]), (None, 5, dates[0])]
    for person, category, date in claims:
        tables.add(
            "care_findings",
            person_id=person,
            origin="ATC",
            category=category,
            care_date=date,
        )
    assert rows(
        run_in_two_batches(spark, "stream_treatment_spells", tables, tmp_path)
    ) == [
        (None, 5, dates[0], dates[1], 2),
        ("p", 5, dates[0], dates[1], 2),
        ("p", 5, dates[2], dates[3], 2),
        ("p", 5, dates[4], dates[4], 1),
        ("p", 6, dates[1], dates[1], 1),
    ]
    assert stream_treatment_spells(spark, Tables().write(tmp_path / "empty")).isEmpty()


def test_failure_between_table_updates_preserves_pending_join_rows(spark, tmp_path):
    tables = Tables()
    tables.stay("p", "2020-01-01", "2020-01-01", ghm="08C481")
    late_tables = split_late_rows(tables, "stay_links")
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    assert stream_surgery_volumes(spark, tables.write(landing), output).isEmpty()
    late_tables.write(landing, "late")
    with fail_after_call(VersionedTable, "update", call=1):
        stream_surgery_volumes(spark, landing, output)
    assert rows(
        stream_surgery_volumes(spark, landing, output), "total", "same_day"
    ) == [(1, 1)]


def run_in_two_batches(spark, name: str, tables: Tables, folder: Path):
    """Run a stream with its last input row delayed to a second batch and return the result."""
    late_tables = split_late_rows(tables, STREAMED_TABLES[name][0])
    job = discover_commands()[name]
    job(spark, tables.write(folder / "landing"), folder / "out")
    return job(spark, late_tables.write(folder / "landing", "late"), folder / "out")


def test_ingest_uses_first_rejection_reason_and_flags_late_after_sixty_days(
    spark, tmp_path
):
    tables = Tables()
    dates = ("2020-01-01", "2020-01-02")
    tables.stay(None, *dates, admit_date=None)
    tables.stay(None, *dates[::-1])
    tables.stay("xxxxxxxxxxxxxxxxx", *dates)
    tables.stay("p", *dates, nir_ret="1")
    tables.stay("p", *dates, art_51_ret="1", received_at=datetime(2020, 3, 2, 23))
    tables.stay("p", *dates, received_at=datetime(2020, 3, 3))
    assert rows(run_in_two_batches(spark, "stream_stay_ingest", tables, tmp_path)) == [
        (2020, "accepted", 2, 1, day("2020-03-03")),
        (2020, "reversed", 1, 0, day("2020-01-21")),
        (2020, "undated", 1, 0, day("2020-01-22")),
        (2020, "unlinked", 2, 0, day("2020-01-22")),
    ]


def test_late_discharge_updates_week_starting_sunday(spark, tmp_path):
    tables = Tables()
    for admitted, discharged in [
        ("01", "07"),
        ("05", "08"),
        ("09", "08"),
        ("01", "01"),
    ]:
        tables.stay("p", f"2020-03-{admitted}", f"2020-03-{discharged}")
    assert rows(
        run_in_two_batches(spark, "stream_weekly_discharges", tables, tmp_path)
    ) == [
        (FACILITY, day("2020-03-01"), 2, 1, 6),
        (FACILITY, day("2020-03-08"), 1, 0, 3),
    ]


def test_late_stay_updates_daily_occupancy_using_yearly_bed_counts(spark, tmp_path):
    tables = Tables()
    tables.add(
        "unit_beds", file_year=2019, facility_id=FACILITY, unit_type="01A", bed_count=4
    )
    tables.stay("p", "2019-12-30", "2019-12-31")
    tables.stay("q", "2019-12-31", "2020-01-01")
    occupancy_df = run_in_two_batches(spark, "stream_bed_occupancy", tables, tmp_path)
    assert rows(occupancy_df, "census_date", "patients", "occupancy") == [
        (day("2019-12-30"), 1, 0.25),
        (day("2019-12-31"), 2, 0.5),
        (day("2020-01-01"), 1, None),
    ]


def test_newer_record_replaces_tied_demographics_for_all_patient_ids(spark, tmp_path):
    tables = Tables()
    tables.person("undated", None)
    for person in ("tied", "moved"):
        for department in ("029", "035"):
            tables.person(person, "2015-01-01", department=department)
    tables.person("moved", None, patient_id="older id", department="022")
    tables.person("moved", "2016-01-01", department="056")
    population_df = run_in_two_batches(
        spark, "stream_study_population", tables, tmp_path
    )
    assert rows(population_df, "person_id", "patient_id", "department") == [
        ("moved", "moved", "056"),
        ("moved", "older id", "056"),
        ("tied", "tied", "029"),
        ("tied", "tied", "035"),
    ]


def test_population_reads_stored_records_only_for_keys_over_state_limit(
    spark, tmp_path
):
    initial = Tables()
    updates = Tables()
    overflow = Tables()
    for person in ['é";\n😀', *map(str, range(40))]:
        initial.person(person, department="029", death_date=day("1600-01-01"))
        updates.person(person, "2016-01-01", patient_id=None, department="035")
    for i in range(5 * MAX_ENTRIES_PER_KEY):
        overflow.person("7", "2017-01-01", patient_id=f"id {i}", department="056")
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    stream_study_population(spark, initial.write(landing), output)
    with unreadable_tables(output):
        stream_study_population(spark, updates.write(landing, "moves"), output)

    (partition,) = spark.sql(f"SELECT {hash_partition_expr(spark, "'7'")}").first()
    backups = {
        file: file.read_bytes()
        for file in output.glob(f"registry_*/*/*/_part={partition}/part-*")
    }
    with unreadable_tables(output):
        for file, content in backups.items():
            file.write_bytes(content)
        stream_study_population(spark, overflow.write(landing, "flood"), output)
    population_df = VersionedTable(
        OutputFolder(spark, output), "live_population"
    ).read()
    assert_matches_sql(
        population_df, landing, get_sql_definition("stream_study_population")
    )


def test_late_claim_moves_qualifying_date_earlier(spark, tmp_path):
    tables = Tables()
    claims = [("repeats", 5, None, month) for month in (1, 1, 2)]
    claims += [
        ("mixed packs", 10, pack, month)
        for month, pack in enumerate(["GC", "PC", None], 1)
    ]
    claims += [("large packs", 10, "GC", month) for month in (3, 6, 9)]
    claims += [("late", 6, None, month) for month in (2, 5, 8, 1)]
    for person, category, pack, month in claims:
        fields = {"pack": pack, "care_date": day(f"2016-0{month}-01")}
        tables.add(
            "care_findings", person_id=person, origin="ATC", category=category, **fields
        )
    assert rows(
        run_in_two_batches(spark, "stream_drug_evidence", tables, tmp_path)
    ) == [
        ("large packs", 10, day("2016-06-01")),
        ("late", 6, day("2016-05-01")),
    ]
