"""Tests that named queries match their reference SQL and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logloom.plans.catalog import QUERIES, get_reference_sql
from tests.support import assert_same_rows, query_duckdb

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Running them concurrently also tests session sharing."""

    def run_query(name: str, tables_dir: str):
        return QUERIES[name](spark, tables_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir"])
def test_query_matches_reference_sql(results, request, name, tables):
    expected = query_duckdb(request.getfixturevalue(tables), get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(results, name, tables):
    fixed_row_counts = {"dense_level_timeline": 28_800, "level_hit_audit": 4}
    assert results[name, tables].result().num_rows == fixed_row_counts.get(name, 0)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
