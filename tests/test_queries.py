"""Compare each query's rows, column names and types against its reference SQL, where one exists."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import smelthouse
from smelthouse.plain_sql import statement_names
from smelthouse.schemas import GOLD_SCHEMAS
from tests.support import assert_matches_sql, plans_for_huge_tables

MODULES = [
    importlib.import_module(f"smelthouse.{path.parent.name}.queries")
    for path in sorted(Path(smelthouse.__file__).parent.glob("*/queries.py"))
    if path.parent.name != "llm"
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(statement_names()))


def run_queries_concurrently(
    request, check_query: Callable[[str], object]
) -> dict[str, Future]:
    """Check the queries of all selected tests that use the requesting fixture.

    The queries run concurrently because on tiny tables they spend most of their time waiting.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in names}


def make_sql_comparator(spark, data_dir: str) -> Callable[[str], int]:
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, name
    )


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    return run_queries_concurrently(request, make_sql_comparator(spark, awkward_dir))


@pytest.fixture(scope="module")
def on_delivered_tables(request, spark, medium_dir):
    return run_queries_concurrently(request, make_sql_comparator(spark, medium_dir))


@pytest.fixture(scope="module")
def with_huge_plans(request, spark, awkward_dir):
    with plans_for_huge_tables(spark):
        return run_queries_concurrently(
            request, make_sql_comparator(spark, awkward_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    def check_query(name: str) -> None:
        result = QUERIES[name](spark, empty_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result, empty_dir, name)
        else:
            count_columns = [
                column
                for column in result.columns
                if column.startswith(("n_", "rows_", "drifted"))
            ]
            assert all(
                row[column] == 0 for row in result.collect() for column in count_columns
            )

    return run_queries_concurrently(request, check_query)


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in GOLD_SCHEMAS
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in QUERIES_WITH_SQL
    ],
)
def test_query_matches_sql_with_large_table_plans(with_huge_plans, name):
    assert with_huge_plans[name].result() > 0


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize(
    ("name", "n_keys"), [("check_sales_measures", 3), ("check_gender_sources", 2)]
)
def test_findings_for_manual_review_are_sorted_nulls_first(
    spark, awkward_dir, name, n_keys
):
    rows = QUERIES[name](spark, awkward_dir).collect()
    sort_keys = [[(value is not None, value) for value in row[:n_keys]] for row in rows]
    assert len(sort_keys) > 5 and sort_keys == sorted(sort_keys)
