"""Run all named queries on sample, edge-case, all-null and empty tables; check any reference SQL."""

import inspect

import pytest

from beatwatch.plans.catalog import cross_check_sql, named_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if cross_check_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module", autouse=True)
def head_start(request, runner):
    """Submit the queries for all selected tests up front so that they run concurrently."""
    for item in request.session.items:
        if item.path == request.path and "table_set" in item.fixturenames:
            params = item.callspec.params
            runner.start(params["name"], request.getfixturevalue(params["table_set"]))


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize(
    "table_set", ["sample_tables", "awkward_tables", "empty_tables"]
)
def test_query_matches_reference_sql(request, runner, table_set, name):
    tables_dir = request.getfixturevalue(table_set)
    expected = run_sql(cross_check_sql(QUERIES[name]), tables_dir)
    assert_same_rows(runner.table(name, tables_dir), expected)
    assert expected.num_rows or table_set == "empty_tables"


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize(
    "table_set", ["sample_tables", "awkward_tables", "empty_tables"]
)
def test_query_without_sql_returns_rows_only_for_nonempty_input(
    request, runner, table_set, name
):
    rows = runner.rows(name, request.getfixturevalue(table_set))
    if table_set != "empty_tables":
        assert rows
    elif name == "running_header_stream":
        assert rows == [
            {"total_incidents": 0, "critical_alerts": 0, "unique_sources": 0}
        ]
    else:
        assert rows == []


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("table_set", ["blank_tables"])
def test_query_handles_all_null_input(request, runner, table_set, name):
    tables_dir = request.getfixturevalue(table_set)
    result = runner.table(name, tables_dir)
    if name in WITH_SQL:
        assert_same_rows(result, run_sql(cross_check_sql(QUERIES[name]), tables_dir))


def test_every_query_documents_its_grain():
    assert [
        name
        for name, query in QUERIES.items()
        if "One row" not in inspect.getdoc(query)
    ] == []
