"""Compare every predefined query that has an exact result with its DuckDB SQL equivalent."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_duckdb_query

PLAN_MODULES = [
    "loading",
    "grid",
    "outliers",
    "neighbors",
    "clustering",
    "items",
    "maintenance",
    "streams",
]


def _discover_queries_with_sql():
    for module_name in PLAN_MODULES:
        statements = vars(import_module(f"outskirts.plans.{module_name}_sql"))
        for name, query in vars(
            import_module(f"outskirts.plans.{module_name}")
        ).items():
            if (
                callable(query)
                and not name.startswith("_")
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


QUERIES_WITH_SQL = list(_discover_queries_with_sql())


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request, run):
    path = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    run.ahead(
        [case["query"] for case in selected_cases if case["data_dir"] == request.param],
        path,
    )
    return path


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(run, data_dir, query, sql):
    assert_same_rows(run(query, data_dir), run_duckdb_query(data_dir, sql))
