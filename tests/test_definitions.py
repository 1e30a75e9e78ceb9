"""Tests for the catalogue queries, against their independent SQL definitions and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundtally.plans.catalogue import QUERIES
from fundtally.plans.definitions import SQL_FOLDER, build_sql_definition
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]
CASES = [
    (name, store)
    for store in ("small_store", "awkward_store")
    for name in QUERIES_WITH_SQL
]
CASES += [(name, "empty_store") for name in QUERIES]


def check(spark, name: str, store: str, location: str) -> None:
    result = QUERIES[name](spark.newSession(), location)
    plan = get_physical_plan(result)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
    if store == "empty_store":
        assert result.collect() == []
    else:
        assert_matches_sql(result, build_sql_definition(name), location)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since each query uses only one core on tables this small."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["store"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check, spark, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "store"), CASES)
def test_query_returns_expected_rows(checks, name, store):
    checks[name, store].result()
