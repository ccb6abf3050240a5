"""Tests that each query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clipmill.definitions import discover_queries, get_sql_definition
from tests.support.compare import assert_matches_definition
from tests.support.inputs import LARGE_SCALE_SETTINGS

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}
SETTINGS_BY_INPUT = {"sample_dir": {}, "odd_dir": LARGE_SCALE_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""

    def run_comparison(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_definition(session, QUERIES[name], data_dir)

    def submit_comparison(tables, name):
        data_dir = request.getfixturevalue(tables)
        return (tables, name), pool.submit(
            run_comparison, name, data_dir, SETTINGS_BY_INPUT[tables]
        )

    pool = ThreadPoolExecutor(6)
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    yield dict(submit_comparison(**test.callspec.params) for test in selected_tests)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SETTINGS_BY_INPUT)
def test_query_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()
