"""Explicit schemas and the fixed vocabularies of the quote pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight daily bar metrics, in the order the bar table stores them.
BAR_METRICS = [
    "open_bid", "open_ask", "max_bid", "max_ask",
    "min_bid", "min_ask", "close_bid", "close_ask",
]

# Form value meaning "no second instrument".
NO_SECOND_INSTRUMENT = "no_thanks"

# Query modes of the form: a date range of daily bars, or the last 24 hours of minutes.
MODES = ["historical", "daily"]

# Zone used to show per-minute series to users.
DISPLAY_ZONE = "America/Los_Angeles"

RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("minute_ts", T.TimestampType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("date", T.DateType()),
])
