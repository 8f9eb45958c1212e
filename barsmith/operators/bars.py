"""Daily bars and per-minute means.

Bars are computed for bid and ask separately, so a day's highest bid and
highest ask may come from different ticks.  Every bar query is one
``groupBy(ticker, date)`` whose aggregates all have fixed-width buffers, so
Spark plans a HashAggregate with a map-side partial step: a hot ticker costs
one partial row per task, not one task holding all its ticks.

"First" and "last" need a total order.  Struct orderings would force a
SortAggregate, so each ordering is packed into one exact DECIMAL(38,0) key:

* record ticks: (minute, seq)                 -> minute * 10^20 + (seq + 2^63)
* tick-store ticks: (minute, price)           -> minute * 10^19 + bits(price)
* extremes with their earliest minute         -> bits(price) * 10^12 + minute'

where ``bits`` is the IEEE-754 bit pattern, which grows strictly with a
positive price (see :func:`barsmith.functions.double_order_bits`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numbers import double_order_bits
from barsmith.functions.times import minute_number, utc_date
from barsmith.schemas import BAR_METRICS

SIDES = ("bid", "ask")

_KEY = "decimal(38,0)"
_SEQ_SHIFT = Decimal(2 ** 63)          # makes any BIGINT seq non-negative
_MINUTE_SHIFT = Decimal(5 * 10 ** 11)  # makes any minute number non-negative


def _pack(high: Column, low: Column, scale: int) -> Column:
    """Exact lexicographic key ``(high, low)`` for ``0 <= low < 10**scale``."""
    return high.cast(_KEY) * F.lit(Decimal(10) ** scale).cast(_KEY) + low.cast(_KEY)


def seq_order(minute_ts: Column, seq: Column) -> Column:
    """Order of record ticks: by minute, then by stream sequence number."""
    return _pack(minute_number(minute_ts), seq.cast(_KEY) + F.lit(_SEQ_SHIFT).cast(_KEY), 20)


def price_order(minute_ts: Column, price: Column) -> Column:
    """Order of tick-store ticks, which carry no sequence: by minute, then by price."""
    return _pack(minute_number(minute_ts), double_order_bits(price), 19)


def _extreme_key(price: Column, minute_ts: Column, earliest_last: bool) -> Column:
    """Order by price, then by minute; for maxima the earliest minute must rank last."""
    minute = minute_number(minute_ts).cast(_KEY) + F.lit(_MINUTE_SHIFT).cast(_KEY)
    if earliest_last:
        minute = F.lit(Decimal(10 ** 12 - 1)).cast(_KEY) - minute
    return _pack(double_order_bits(price), minute, 12)


def _order(ticks: DataFrame, side: str, tie_break: str) -> Column:
    if tie_break == "seq":
        return seq_order(F.col("minute_ts"), F.col("seq"))
    if tie_break == "price":
        return price_order(F.col("minute_ts"), F.col(side))
    raise ValueError(f"tie_break must be 'seq' or 'price', not {tie_break!r}")


def daily_bars(ticks: DataFrame, tie_break: str = "seq", counted: bool = False) -> DataFrame:
    """One bar per (ticker, date): ``open, max, min, close`` of bid and of ask.

    ``tie_break="seq"`` (record ticks): open and close are the first and last
    tick by (minute_ts, seq).  ``tie_break="price"`` (tick-store lines, which
    have no seq): open is the lowest price at the earliest minute and close
    the highest price at the latest minute.  Max and min compare numbers.
    A day without ticks has no row.  Repeated identical ticks do not change
    any of these values, so record ticks need not be de-duplicated first.
    ``counted`` adds the number of ``ticks``, where repeated ones do count.
    """
    aggs = [F.count(F.lit(1)).alias("ticks")] if counted else []
    for side in SIDES:
        order = _order(ticks, side, tie_break)
        aggs += [
            F.min_by(side, order).alias(f"open_{side}"),
            F.max(side).alias(f"max_{side}"),
            F.min(side).alias(f"min_{side}"),
            F.max_by(side, order).alias(f"close_{side}"),
        ]
    bars = ticks.groupBy("ticker", "date").agg(*aggs)
    return bars.select("ticker", "date", *(["ticks"] if counted else []), *BAR_METRICS)


def _long(wide: DataFrame, price: str, minute: str) -> DataFrame:
    """Wide per-side columns to rows ``ticker, date, side, price, minute_ts``."""
    stacked = F.expr(
        f"stack(2, 'bid', {price.format(s='bid')}, {minute.format(s='bid')}, "
        f"'ask', {price.format(s='ask')}, {minute.format(s='ask')}) AS (side, price, minute_ts)"
    )
    return wide.select("ticker", "date", stacked)


def opening_values(ticks: DataFrame) -> DataFrame:
    """Each day's first bid and ask per ticker (by minute_ts, then seq) and its minute."""
    order = seq_order(F.col("minute_ts"), F.col("seq"))
    wide = ticks.groupBy("ticker", "date").agg(
        F.min_by("bid", order).alias("p_bid"), F.min_by("ask", order).alias("p_ask"),
        F.min("minute_ts").alias("m_bid"),
    ).withColumn("m_ask", F.col("m_bid"))
    return _long(wide, "p_{s}", "m_{s}")


def closing_values(ticks: DataFrame) -> DataFrame:
    """Each day's last bid and ask per ticker (by minute_ts, then seq) and its minute."""
    order = seq_order(F.col("minute_ts"), F.col("seq"))
    wide = ticks.groupBy("ticker", "date").agg(
        F.max_by("bid", order).alias("p_bid"), F.max_by("ask", order).alias("p_ask"),
        F.max("minute_ts").alias("m_bid"),
    ).withColumn("m_ask", F.col("m_bid"))
    return _long(wide, "p_{s}", "m_{s}")


def max_values(ticks: DataFrame) -> DataFrame:
    """Each day's highest bid and ask per ticker and the earliest minute it occurred."""
    aggs = []
    for side in SIDES:
        aggs += [
            F.max(side).alias(f"p_{side}"),
            F.max_by("minute_ts", _extreme_key(F.col(side), F.col("minute_ts"), True)).alias(f"m_{side}"),
        ]
    return _long(ticks.groupBy("ticker", "date").agg(*aggs), "p_{s}", "m_{s}")


def min_values(ticks: DataFrame) -> DataFrame:
    """Each day's lowest bid and ask per ticker and the earliest minute it occurred."""
    aggs = []
    for side in SIDES:
        aggs += [
            F.min(side).alias(f"p_{side}"),
            F.min_by("minute_ts", _extreme_key(F.col(side), F.col("minute_ts"), False)).alias(f"m_{side}"),
        ]
    return _long(ticks.groupBy("ticker", "date").agg(*aggs), "p_{s}", "m_{s}")


def split_sides(ticks: DataFrame) -> DataFrame:
    """Each tick as two rows, ``side`` 'bid' or 'ask' with its ``price``."""
    ids = [c for c in ticks.columns if c not in SIDES]
    return ticks.unpivot(ids, list(SIDES), "side", "price")


def minute_mean(ticks: DataFrame, dedupe_seq: bool = False) -> DataFrame:
    """Mean bid and ask per (ticker, minute_ts); minutes without ticks have no row.

    Tick-store lines each count (``dedupe_seq=False``).  Record ticks count
    once per ``seq`` (``dedupe_seq=True``): copies are collapsed by grouping
    on (ticker, minute_ts, seq), which spreads even a hot minute over tasks,
    and the mean is then finished with a partial/final aggregation.
    """
    if dedupe_seq:
        ticks = ticks.groupBy("ticker", "minute_ts", "seq").agg(
            F.any_value("bid").alias("bid"), F.any_value("ask").alias("ask"))
    return ticks.groupBy("ticker", "minute_ts").agg(F.avg("bid").alias("bid"), F.avg("ask").alias("ask"))


def late_arrival_report(ticks: DataFrame) -> DataFrame:
    """Per (ticker, date): ticks, ticks that arrived on a later UTC day, last arrival.

    Input: record ticks with ``arrived_at`` (copies allowed; each ``seq`` counts once).
    Days with late ticks are the ones whose bars need rolling up again.
    """
    once = ticks.groupBy("ticker", "date", "seq").agg(F.max("arrived_at").alias("arrived_at"))
    arrival_day = utc_date(F.col("arrived_at"))
    return once.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(arrival_day > F.col("date")).cast("bigint").alias("late_ticks"),
        F.max("arrived_at").alias("last_arrival"),
    )


def distinct_minutes(ticks: DataFrame) -> DataFrame:
    """Each distinct ``minute_ts`` once."""
    return ticks.select("minute_ts").distinct()
