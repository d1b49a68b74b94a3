"""Check that every query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import pytest

from pagewright.queries.catalog import named_queries, get_duckdb_sql
from tests.support.tables import assert_same_rows

WITH_SQL = [query for query in named_queries().values() if get_duckdb_sql(query)]


@pytest.mark.parametrize("query", WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(spark, tables, query):
    assert_same_rows(query(spark, tables.path), tables.sql(get_duckdb_sql(query)))
