"""Compare every query expressible in SQL with its reference statement on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crashline.registry import get_all_queries
from crashline.sinks.database import SETTINGS_PREFIX
from crashline.sinks.files import generate_unique_id
from crashline.statements import has_statement
from tests.comparing import assert_matches_statement, physical_plan
from tests.samples import LARGE_DATA_CONF

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_statement(name)
}

# Maps each data directory fixture to the Spark session config used to read it.
INPUTS = {
    "sample_dir": {"spark.sql.ansi.enabled": "false"},
    "awkward_dir": LARGE_DATA_CONF,
    "empty_dir": {},
}


def compare(spark, name: str, data_dir: str, settings: dict) -> None:
    session = spark.newSession()
    for key, value in {
        **settings,
        f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:db{generate_unique_id()}",
    }.items():
        session.conf.set(key, value)
    result = QUERIES[name](session, data_dir)
    assert_matches_statement(result, name, data_dir)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in physical_plan(result)
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because each is mostly single-threaded."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare,
            spark,
            case["name"],
            request.getfixturevalue(case["folder"]),
            INPUTS[case["folder"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", INPUTS)
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[name, folder].result()
