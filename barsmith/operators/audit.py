"""Checks on stored ticks: minutes without any, and records lost between the archive and the tick store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.functions.times import minute_number
from barsmith.schemas import BAR_METRICS

MINUTES_PER_DAY = 24 * 60


def tick_gaps(ticks: DataFrame) -> DataFrame:
    """Per ticker and day, the minutes without a tick between the first and the last one.

    Returns ``ticker, date, first_minute, last_minute, empty_minutes,
    longest_gap, longest_gap_start``; the last is the first empty minute of the
    longest stretch (the earliest on ties), null if no minute is empty.  Ticks
    are first reduced to their minutes, of which a day has no more than 1,440.
    """
    minutes = ticks.select("ticker", "date", "minute_ts").distinct()
    minute = minute_number(F.col("minute_ts"))
    following = F.lead(minute).over(Window.partitionBy("ticker", "date").orderBy("minute_ts"))
    empty = F.col("empty")
    longest_first = empty * MINUTES_PER_DAY - F.pmod(minute, F.lit(MINUTES_PER_DAY))
    return minutes.withColumn("empty", F.coalesce(following - minute - 1, F.lit(0))).groupBy("ticker", "date").agg(
        F.min("minute_ts").alias("first_minute"),
        F.max("minute_ts").alias("last_minute"),
        F.sum(empty).alias("empty_minutes"),
        F.max(empty).alias("longest_gap"),
        F.when(F.max(empty) > 0, F.max_by("minute_ts", longest_first) + F.expr("INTERVAL 1 MINUTE")).alias("longest_gap_start"),
    )


def without_match(ticks: DataFrame, others: DataFrame, tolerance: float = 1e-9, keep: str = "left_anti") -> DataFrame:
    """The rows of ``ticks`` that no tick of ``others`` equals in ticker, minute and, nearly, both prices.

    With ``keep="left_semi"``, those that one does equal.

    Prices are equal if they differ by less than ``tolerance`` of the price.
    They are looked up by ranges of bids twice as wide, so that a minute with
    very many ticks isn't compared pair by pair.
    """
    def bid_range(bid: Column) -> Column:
        return F.floor(F.log(bid) / (2 * tolerance))

    def near(a: Column, b: Column) -> Column:
        return F.abs(a - b) < tolerance * F.least(a, b)

    known = others.select(
        F.col("ticker").alias("_ticker"), F.col("minute_ts").alias("_minute"), F.col("bid").alias("_bid"), F.col("ask").alias("_ask")
    ).distinct()
    own = bid_range(F.col("_bid"))
    known = known.select("*", F.explode(F.array(own - 1, own, own + 1)).alias("_range"))
    same = (
        (F.col("ticker") == F.col("_ticker")) & (F.col("minute_ts") == F.col("_minute")) & (bid_range(F.col("bid")) == F.col("_range"))
        & near(F.col("bid"), F.col("_bid")) & near(F.col("ask"), F.col("_ask"))
    )
    return ticks.join(known, same, keep)


def wrong_bar_prices(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Stored bar prices that differ from the right ones, and those that are missing: ``ticker, date, metric, stored, expected``.

    ``right`` has one bar of DOUBLE prices for each ticker and day; ``stored`` may
    have several, each of which is checked, or none.  A price is wrong if it is
    off by more than a billionth and by more than the last digit that a bar keeps.
    Stored bars without a right one are not judged.
    """
    prices = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"s.{m}").alias("stored"), F.col(f"r.{m}").alias("expected"))
                                 for m in BAR_METRICS]))
    both = right.alias("r").join(stored.alias("s"), ["ticker", "date"], "left").select("ticker", "date", prices.alias("price"))
    off = F.abs(F.col("stored").cast("double") - F.col("expected"))
    wrong = F.col("stored").isNull() | ((off > 1e-9 * F.col("expected")) & (off > 1e-12))
    return both.select("ticker", "date", "price.*").where(wrong)


def reconcile_ticks(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Archived records missing from the tick store, and stored ticks without an archived record.

    ``archived`` has ``sequence_number`` and ``stored`` has ``path, line_no``
    besides the tick columns.  Returns ``finding`` (``not_stored`` or
    ``not_archived``), ``source`` (the sequence number or ``path:line_no``),
    ``ticker, minute_ts, bid, ask``.
    """
    tick = ["ticker", "minute_ts", "bid", "ask"]
    not_stored = without_match(archived, stored).select(
        F.lit("not_stored").alias("finding"), F.col("sequence_number").alias("source"), *tick)
    not_archived = without_match(stored, archived).select(
        F.lit("not_archived").alias("finding"), F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("source"), *tick)
    return not_stored.unionByName(not_archived)
