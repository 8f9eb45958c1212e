"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def tables_dir(scale: str = "sf0.01") -> str:
    """Folder of test tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barsmith-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("barsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    """A comparable, hashable form of a cell (UTC-naive times, floats for numbers)."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.10e}" if isinstance(v, float) else repr(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    """Assert two row multisets are equal (floats within a relative tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-15), (x, y)
            else:
                assert u == v, (x, y)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["quote_records", "tick_lines", "archive_lines", "archive_tick_lines", "bar_history", "query_requests",
                 "api_responses"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
