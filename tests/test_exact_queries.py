"""Check every query that has a reference SQL statement against DuckDB's result."""

import pytest

from chartlab import catalog
from tests.support import assert_same_rows, query_rows, sql_rows


@pytest.mark.parametrize(
    "name", [name for name in catalog.queries() if catalog.get_sql_statement(name)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(query_rows(spark, data_dir, name), sql_rows(data_dir, name))
