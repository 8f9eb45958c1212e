"""Views over bars and per-minute series: the shapes the query form asks for.

Historical questions read daily bars: one or two instruments, an inclusive
date range and a chosen list of metrics, either side by side by date or as
long labelled series (``EUR_open_bid``).  Last-24-hours questions read the
per-minute means of ticks in a trailing window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import strip_ws
from barsmith.functions.times import to_local_time, utc_instant
from barsmith.schemas import BAR_METRICS, NO_SECOND_INSTRUMENT


def instrument_list(first: str, second: str | None = None) -> list[str]:
    """Chosen tickers, upper case; ``no_thanks`` (any case) or None means no second."""
    chosen = [first.strip().upper()]
    if second is not None and second.strip().lower() != NO_SECOND_INSTRUMENT:
        chosen.append(second.strip().upper())
    return chosen


def select_instruments(bars: DataFrame, first: str, second: str | None = None) -> DataFrame:
    """Rows of one or two tickers; matching trims and ignores case."""
    return bars.where(F.upper(strip_ws(F.col("ticker"))).isin(instrument_list(first, second)))


def check_metrics(metrics: Sequence[str]) -> list[str]:
    """The metric list, validated against the eight bar columns (exact lower case)."""
    metrics = list(metrics)
    if not metrics:
        raise ValueError("choose at least one metric")
    unknown = [m for m in metrics if m not in BAR_METRICS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose among {BAR_METRICS}")
    return metrics


def select_metrics(bars: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``date`` and the chosen metrics, in the order asked."""
    return bars.select("date", *check_metrics(metrics))


def within_dates(date_col: Column, start: Column, end: Column) -> Column:
    """``start <= date <= end`` where a null bound is unbounded."""
    return (start.isNull() | (date_col >= start)) & (end.isNull() | (date_col <= end))


def filter_date_range(bars: DataFrame, start: Column | None, end: Column | None) -> DataFrame:
    """Rows with ``start <= date <= end`` (inclusive); a null bound is unbounded."""
    start = start if start is not None else F.lit(None).cast("date")
    end = end if end is not None else F.lit(None).cast("date")
    return bars.where(within_dates(F.col("date"), start, end))


def label_series(bars: DataFrame, metrics: Sequence[str], x: str = "date") -> DataFrame:
    """Long rows ``series, <x>, value`` with ``series`` like ``EUR_open_bid``."""
    metrics = check_metrics(metrics)
    long = bars.select("ticker", x, *metrics).unpivot(["ticker", x], metrics, "metric", "value")
    return long.select(F.concat_ws("_", F.col("ticker"), F.col("metric")).alias("series"), x, "value")


def compare_history(bars: DataFrame, first: str, second: str | None, metrics: Sequence[str]) -> DataFrame:
    """The first instrument's metrics with the second's of the same date beside them.

    One row per row of the first instrument; the second's columns are null on
    dates it lacks, and several rows on one date each pair up.  Bars of one
    instrument are bounded by the calendar, so the join stays small.
    """
    metrics = check_metrics(metrics)
    chosen = instrument_list(first, second)
    one = bars.where(F.col("ticker") == chosen[0]).select(
        "date", *[F.col(m).alias(f"first_{m}") for m in metrics])
    if len(chosen) == 1:
        return one.select("date", *[f"first_{m}" for m in metrics],
                          *[F.lit(None).cast(bars.schema[m].dataType).alias(f"second_{m}") for m in metrics])
    two = bars.where(F.col("ticker") == chosen[1]).select(
        "date", *[F.col(m).alias(f"second_{m}") for m in metrics])
    return one.join(two, "date", "left")


def order_series(df: DataFrame, x: str = "date", series: str = "ticker") -> DataFrame:
    """Each series in ascending time (a global sort by series, then time)."""
    return df.orderBy(series, x)


def trailing_window(df: DataFrame, now: datetime | str, hours: int = 24, x: str = "minute_ts") -> DataFrame:
    """Rows with ``now - hours < x <= now``."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    start = now - timedelta(hours=hours)
    return df.where((F.col(x) > utc_instant(start)) & (F.col(x) <= utc_instant(now)))


def with_local_time(df: DataFrame, x: str = "minute_ts") -> DataFrame:
    """Add ``local_ts``, the US/Pacific wall-clock time of ``x``."""
    return df.withColumn("local_ts", to_local_time(F.col(x)))


def union_days(yesterday: DataFrame, today: DataFrame) -> DataFrame:
    """Today's rows appended after yesterday's, nothing merged or dropped."""
    return yesterday.unionByName(today)


def overlay_instruments(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two instruments' series stacked, each on its own time axis (no alignment)."""
    return first.unionByName(second)
