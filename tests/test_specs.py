"""Tests that every exact query matches its SQL spec on realistic, edge-case and empty feeds."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_spec
from tillhouse import specs
from tillhouse.catalog import discover_queries

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently and yield their futures. Each thread has its own session and views."""
    thread_local = threading.local()

    def init_session() -> None:
        thread_local.spark = spark.newSession()

    def compare_to_spec(name: str, source: str) -> None:
        assert_matches_spec(QUERIES[name](thread_local.spark, source), name, source)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5, initializer=init_session)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            compare_to_spec, case["name"], request.getfixturevalue(case["feeds"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in specs.names()])
def test_query_matches_sql_spec(comparisons, name, feeds):
    comparisons[name, feeds].result()
