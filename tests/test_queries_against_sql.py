"""Run queries on sample, edge-case and empty data, comparing with DuckDB SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from shopledger.cli import QUERIES
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, data_dir


def get_sql_statement(name):
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


EXACT_QUERIES = [name for name in QUERIES if get_sql_statement(name)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


def checked_row_count(spark, name, folder):
    result = QUERIES[name](spark, folder)
    if name in EXACT_QUERIES:
        return assert_matches_sql(result, get_sql_statement(name), folder)
    return len(result.collect())


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir, empty_dir):
    """Yield futures for the selected cases, run concurrently as each leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    scenarios = {
        "sample": (spark, data_dir("sf0.001")),
        "awkward": (cluster_like_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            session, folder = scenarios[tables]
            futures[name, tables] = pool.submit(
                checked_row_count, session, name, folder
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_exact_queries_match_reference_sql(runs, name, tables):
    row_count = runs[name, tables].result()
    if tables == "awkward":
        assert (
            row_count > 0
        ), "the awkward tables should give every query something to get wrong"


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_handle_edge_case_and_empty_input(runs, name, tables):
    row_count = runs[name, tables].result()
    if name == "call_volume_forecast":
        assert row_count == 28 * 24
    else:
        assert (row_count > 0) == (tables == "awkward")
