"""Each query with a plain-SQL statement of its result agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from barsmith.plans import sql_checks, table_queries
from tests.conftest import duckdb_rows, same_rows, spark_rows, tables_dir


@pytest.mark.parametrize("name", sorted(sql_checks.ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, scale):
    folder = tables_dir(scale)
    got = spark_rows(getattr(table_queries, name)(spark, folder))
    want = duckdb_rows(sql_checks.ORACLE_SQL[name], folder)
    same_rows(got, want)
