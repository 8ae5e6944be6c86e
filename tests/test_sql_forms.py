"""Test each registered query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricetide.registry import discover_queries
from pricetide.sql_forms import has_sql_form
from tests.support import assert_matches_sql, capture_executed_plans

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_form(name)]
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in (*QUERIES_WITH_SQL, "dashboard_page")
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module", autouse=True)
def no_plan_is_unscalable(spark):
    """Check every executed plan for unscalable operators, including checkpoint and publish steps."""
    with capture_executed_plans(spark) as plans:
        yield
    assert plans
    assert not [
        plan for plan in plans if any(node in plan for node in UNSCALABLE_OPERATORS)
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since serial execution leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                assert_query_matches_sql,
                spark,
                case["name"],
                request.getfixturevalue(f"{case['tables']}_data"),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, name, empty_data
):
    assert QUERIES[name](spark, empty_data).collect() == []
