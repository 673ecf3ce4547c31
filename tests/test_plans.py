"""Tests comparing the registered queries with their reference SQL on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.support import LARGE_TABLE_CONF, assert_same_table, run_sql
from watchmill.plans.index import QUERIES
from watchmill.session import session_settings

CONF_BY_DATASET = {
    "small_tables": {},
    "odd_tables": LARGE_TABLE_CONF,
    "empty_tables": {},
}


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def _run(spark, name, data_dir, settings):
    session = spark.newSession()
    with session_settings(session, settings):
        return QUERIES[name](session, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because small queries spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for name, tables in ((case["name"], case["tables"]) for case in cases):
        # If a dataset is missing, only the tests that request it should be skipped.
        with suppress(pytest.skip.Exception):
            futures[name, tables] = pool.submit(
                _run,
                spark,
                name,
                request.getfixturevalue(tables),
                CONF_BY_DATASET[tables],
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(tables))
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_and_model_queries_return_no_rows_on_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
