"""Tests that every query with a SQL spec matches it on ordinary, edge-case ("awkward") and empty tables.

Auto-broadcast is disabled for the edge-case tables so that they use the same plans as a full-sized archive.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from pulseweave.catalog import discover_queries
from pulseweave.sql_specs import SQL_FILES, load_sql
from tests.compare import assert_same_table, get_physical_plan, run_sql

QUERIES = discover_queries()
CASES = [
    (name, tables)
    for name in QUERIES
    for tables in (
        ("ordinary", "awkward", "empty") if name in SQL_FILES else ("empty",)
    )
]

# Physical operators that compare every pair of rows or evaluate a Python UDF row by row.
EXPENSIVE_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def folders(medium_data, awkward_data, empty_data):
    return {"ordinary": medium_data, "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a (DataFrame, Arrow table) future per selected case. Cases run concurrently as they mostly wait on small jobs."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, tables):
        result_df = QUERIES[name](
            no_broadcast_session if tables == "awkward" else spark, folders[tables]
        )
        return result_df, result_df.toArrow()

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


@pytest.mark.parametrize("name, tables", CASES)
def test_query(runs, folders, name, tables):
    result_df, arrow_table = runs[name, tables].result()
    if name in SQL_FILES:
        assert_same_table(arrow_table, run_sql(load_sql(name), folders[tables]))
        assert arrow_table.num_rows > 0 or tables == "empty"
    else:
        assert arrow_table.num_rows == 0
    plan = get_physical_plan(result_df)
    assert not re.findall(EXPENSIVE_OPERATORS_PATTERN, plan)
    assert "BroadcastExchange" not in plan or tables != "awkward"
