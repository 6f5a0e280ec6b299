"""Tests for care episodes, washout windows and the transfer network."""

import pytest
from pytest import approx

from tests.builders import Tables, day
from tests.graphs import assert_valid_communities, exact_page_rank
from tests.support import rows, query_rows
from wardmetrics.definitions import get_sql_definition
from wardmetrics.plans.pathways.episodes import care_episodes, index_stays_with_washout
from wardmetrics.plans.pathways.transfers import (
    transfer_communities,
    transfer_network_rank,
)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    tables = Tables()
    tables.stay("p", "2021-01-01", "2021-01-20")
    tables.stay("p", "2021-01-01", "2021-01-02", facility_id="nested")
    tables.stay("p", "2021-01-20", "2021-01-31")
    tables.stay("p", "2021-02-01", "2021-02-01")
    tables.stay("p", "2021-02-02", "2021-02-03")
    tables.stay("p", "2021-02-09", "2021-02-05")
    return tables.write(tmp_path_factory.mktemp("history"))


def test_episodes_merge_overlapping_stays_but_not_next_day_admissions(spark, history):
    assert rows(care_episodes(spark, history)) == [
        ("p", day("2021-01-01"), day("2021-01-31"), 3, 2, None),
        ("p", day("2021-02-01"), day("2021-02-01"), 1, 1, 1),
        ("p", day("2021-02-02"), day("2021-02-03"), 1, 1, 1),
    ]


def test_readmissions_do_not_extend_the_washout_window(spark, history):
    result = index_stays_with_washout(spark, history)
    result = rows(result, "stay_id", "is_index", "index_number", "days_after_index")
    assert [row[1:] for row in result] == [
        (False, 1, -1),
        (True, 1, None),
        (False, 1, 18),
        (False, 1, 30),
        (True, 2, None),
    ]


@pytest.fixture(scope="module")
def flows(sample_dir):
    return [
        row[:3]
        for row in query_rows(sample_dir, get_sql_definition("facility_transfer_flows"))
    ]


def test_facility_rank_matches_exact_page_rank(spark, sample_dir, flows):
    assert rows(transfer_network_rank(spark, sample_dir)) == [
        (
            facility,
            approx(score, rel=1e-9),
            sum(count for _, target, count in flows if target == facility),
            sum(count for source, _, count in flows if source == facility),
        )
        for facility, score in exact_page_rank(flows).items()
    ]


def test_transfer_communities_improve_on_department_grouping(spark, sample_dir, flows):
    result = rows(transfer_communities(spark, sample_dir))
    communities = {facility: community for facility, _, community in result}
    assert_valid_communities(
        flows, communities, start={name: name[:2] for name in communities}
    )
    for facility, strength, _ in result:
        assert strength == sum(
            count for *endpoints, count in flows if facility in endpoints
        )
