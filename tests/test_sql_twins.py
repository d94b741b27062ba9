"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from cartwright import jobs
from cartwright.sql import duckdb_queries
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

TWINS = duckdb_queries()


@pytest.mark.parametrize("name", sorted(TWINS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(spark_rows(result), duckdb_rows(data_dir, TWINS[name]))
