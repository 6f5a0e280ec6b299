"""Tests that a bucketed copy of the input gives the same results with no shuffle on the stay key."""

import re

import pytest

from tests.support import assert_matches_sql, rows
from wardmetrics import HospitalData
from wardmetrics.catalog import discover_commands
from wardmetrics.definitions import get_sql_definition
from wardmetrics.jobs.loading import bucketed_input_copy


@pytest.fixture(scope="module")
def copy(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("bucketed") / "a team's copy"
    bucketed_input_copy(spark, sample_dir, output_dir, buckets=4)
    return output_dir


@pytest.mark.parametrize(
    "name", ["readmission_pairs", "unit_intervals", "surgical_stays"]
)
def test_stay_tables_join_without_a_shuffle(spark, sample_dir, copy, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Simulate a new application, where the bucketed tables are not registered in the catalog.
    for table in session.catalog.listTables(pattern="wardmetrics_*"):
        session.sql(f"DROP TABLE {table.name}")

    result_df = discover_commands()[name](session, copy)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*stay_id", plan)
    assert_matches_sql(result_df, sample_dir, get_sql_definition(name))


def test_year_filter_prunes_partitions(spark, copy):
    stays_df = HospitalData(spark, copy).of_files([2019, 2020]).stays
    plan = stays_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*IN \(2019,2020\)", plan)


def test_report_counts_all_rows_and_identifies_unbucketed_tables(
    splitting_spark, awkward_dir, tmp_path
):
    report_df = bucketed_input_copy(splitting_spark, awkward_dir, tmp_path)
    assert_matches_sql(
        report_df.drop("buckets"), awkward_dir, get_sql_definition("stay_table_sizes")
    )
    bucketed_tables = sorted(path.parent.stem for path in tmp_path.glob("*/_buckets"))
    assert bucketed_tables == ["regroupings", "stay_links", "stays"]
    assert (
        sorted({name for name, *_, buckets in rows(report_df) if buckets})
        == bucketed_tables
    )


def test_input_is_never_overwritten(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        bucketed_input_copy(spark, tmp_path, f"file://{tmp_path}/")
