"""Test that every query with a SQL definition returns the same rows as that definition."""

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.sql_definitions import has_sql_definition
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(spark, data, name):
    expected = run_reference_query(name, data)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data), expected)
