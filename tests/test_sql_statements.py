"""Tests that every query with an exact result matches its reference SQL on the sample tables plus edge-case rows."""

import pytest

from tests.comparison import assert_matches_sql
from tests.sql_cases import SQL_BY_QUERY


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)
