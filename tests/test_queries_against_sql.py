"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import sys

import pytest

from filefeed.queries.catalog import find_queries
from tests.helpers import assert_matches_sql

QUERIES = find_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)
