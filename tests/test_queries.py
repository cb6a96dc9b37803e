"""Tests that catalog queries match their reference SQL in DuckDB, where one is defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from wearmart.queries.catalog import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected queries concurrently, since a small query leaves most cores idle.

    Yields futures keyed by query name and dataset. Each query has its own SparkSession, and
    queries on the edge-case ("odd") dataset are planned as if the tables were large.
    """

    def run_query(name, tables):
        session = spark.newSession()
        if tables == "odd":
            for setting in LARGE_DATA_CONF.items():
                session.conf.set(*setting)
        return QUERIES[name](session, folders[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(runs, folders, name, tables):
    assert_matches_sql(runs[name, tables].result(), STATEMENTS[name], folders[tables])


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(runs, name, tables):
    assert runs[name, tables].result().collect() == []
