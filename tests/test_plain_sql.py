"""Tests that every query with a SQL equivalent returns the same schema and rows on Spark and DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from levybook.plans import get_named_queries
from levybook.plans.sql import get_query_sql, list_sql_queries
from tests.expected import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future for each selected query. Small Spark jobs mostly wait, so several run concurrently."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return get_named_queries()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in sorted(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, get_query_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
