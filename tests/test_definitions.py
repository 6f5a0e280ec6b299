"""Check that every query with a SQL definition exactly matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wardmetrics.catalog import discover_commands
from wardmetrics.definitions import has_sql_definition, get_sql_definition

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, splitting_spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    inputs = {"sample": (spark, sample_dir), "awkward": (splitting_spark, awkward_dir)}

    def compare(name: str, data: str) -> None:
        session, input_dir = inputs[data]
        assert_matches_sql(
            QUERIES[name](session, input_dir), input_dir, get_sql_definition(name)
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
