"""Tests for physical query plans with automatic broadcast joins disabled."""

import re

import pytest

from wardmetrics import HospitalData
from wardmetrics.catalog import discover_commands

# Maximum number of shuffles allowed per plan, including those for small aggregations.
SHUFFLE_COUNTS = {
    "readmission_stays": 5,
    "readmission_pairs": 6,
    "readmission_rates": 8,
    "unit_intervals": 2,
    "bed_saturation_spells": 6,
    "surgical_stays": 3,
    "care_episodes": 1,
    "index_stays_with_washout": 2,
    "mortality_by_comorbidity": 3,
    "condition_counts_by_year": 9,
}


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name: str, folder: str = sample_dir, **options) -> str:
        result_df = discover_commands()[name](session, folder, **options)
        return result_df._jdf.queryExecution().executedPlan().toString()

    return explain


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_avoids_expensive_operators_and_extra_shuffles(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_COUNTS[name]


def test_scans_prune_unused_columns(plan_of):
    assert "FileScan parquet [facility_id,ghm,los_days]" in re.sub(
        r"#\d+", "", plan_of("stay_length_quantiles")
    )


def test_scans_prune_year_partitions(spark, plan_of, sample_dir, tmp_path):
    source = HospitalData(spark, sample_dir)
    source.code_lists.write.parquet(f"{tmp_path}/code_lists.parquet")
    for name in ("stays", "stay_links", "unit_segments", "facilities"):
        source.table(name).write.parquet(
            f"{tmp_path}/{name}.parquet", partitionBy="file_year"
        )
    plan = plan_of("surgical_stays", tmp_path, years=[2019, 2020])
    partition_filters = re.findall(r"PartitionFilters: \[[^]]*IN \(2019,2020\)", plan)
    assert len(partition_filters) == plan.count("FileScan") >= 4
