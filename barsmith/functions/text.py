"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
