"""Test that each query expressible in SQL returns the same rows as its DuckDB equivalent."""

import pytest

from flowlake.queries.cross_checks import load_statements
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(start_queries, sample):
    return start_queries(STATEMENTS, sample)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_reference(results, sample, name):
    expected = run_sql(sample, STATEMENTS[name])
    assert expected
    assert_same_rows(results[name].result(), expected)
