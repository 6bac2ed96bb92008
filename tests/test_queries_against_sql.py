"""Test that each named query with a SQL equivalent matches the result from DuckDB."""

import re

import pytest

from tallyloom.plans.catalog import QUERIES
from tallyloom.plans.statements import sql_statements
from tests.support import assert_matches_sql, get_physical_plan

SQL_QUERY_NAMES = set(sql_statements(stop_words=[]))
QUERIES_WITH_SQL = [query for query in QUERIES if query.__name__ in SQL_QUERY_NAMES]


def test_every_sql_statement_has_matching_query():
    assert {query.__name__ for query in QUERIES_WITH_SQL} == SQL_QUERY_NAMES


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_tables(spark, tables, statements, query):
    result_df = query(spark, tables)
    assert_matches_sql(result_df, tables, statements[query.__name__])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(
    spark, awkward_tables, statements, query
):
    assert_matches_sql(
        query(spark, awkward_tables), awkward_tables, statements[query.__name__]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, statements, query):
    result_df = query(spark, empty_tables)
    if query in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, empty_tables, statements[query.__name__])
    else:
        assert result_df.collect() == []
