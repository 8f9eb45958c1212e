"""Quotes of pairs without USD, priced in dollars through their second currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.functions.times import epoch_to_minute, utc_date
from barsmith.operators.records import extract_quote, usd_columns

# Two currency codes; pairs with USD are converted by the ingest itself.
PAIR = r"^([A-Z]{3})_([A-Z]{3})\z"

MICROS_PER_HOUR = 3_600_000_000


def latest_before(events: DataFrame, rates: DataFrame, key: str, time: str, order: str, bucket: int) -> DataFrame:
    """Each event with ``rate``, the latest rate of its ``key`` that is not later than its ``time``, or null.

    ``rates`` has ``key, time, order`` and any other columns, which ``rate``
    holds; of rates at one time the highest ``order`` applies.  Both are cut into
    buckets of time, so that a key with very many rows is spread over tasks.  The
    last rate of each bucket is carried on to the later ones.
    """
    place = F.floor(F.col(time) / bucket).alias("bucket")
    found = F.struct(*[F.col(c) for c in (time, order, *(c for c in rates.columns if c not in (key, time, order)))])
    rows = rates.select(key, place, time, F.lit(0).alias("kind"), F.col(order).alias("_order"), found.alias("rate")).unionByName(
        events.select(key, place, time, F.lit(1).alias("kind"), F.lit(0).cast("long").alias("_order"), F.struct("*").alias("event")),
        allowMissingColumns=True)
    within = Window.partitionBy(key, "bucket").orderBy(time, "kind", "_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("own", F.last("rate", ignorenulls=True).over(within)).where("kind = 1")
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "bucket").agg(F.max("rate").alias("rate")).select(
        key, "bucket", F.last("rate", ignorenulls=True).over(earlier).alias("carried"))
    return placed.drop("rate").join(carried, [key, "bucket"]).select("event.*", F.coalesce("own", "carried").alias("rate"))


def convert_cross_quotes(records: DataFrame) -> DataFrame:
    """USD ticks of good quotes whose pair lacks USD: ``seq, ticker, minute_ts, bid, ask, date, rate_seq``.

    ``AAA_BBB`` becomes ticker ``AAA``: its bid times BBB's dollar bid, its ask
    times BBB's dollar ask.  BBB's quote is the latest one by quote time, however
    old; ``rate_seq`` names it.  Without one, prices are null.
    """
    quotes = extract_quote(records)
    ticker, bid, ask = usd_columns(F.col("instrument"), F.col("bid"), F.col("ask"), swap_sides=True)
    rates = quotes.select(ticker.alias("currency"), "time_us", "seq", bid.alias("rate_bid"), ask.alias("rate_ask")).where("currency IS NOT NULL")
    crosses = quotes.where(F.col("instrument").rlike(PAIR) & ticker.isNull()).select(
        "seq", F.regexp_extract("instrument", PAIR, 1).alias("ticker"), F.regexp_extract("instrument", PAIR, 2).alias("currency"),
        "time_us", "bid", "ask")
    minute = epoch_to_minute(F.col("time_us"))
    return latest_before(crosses, rates, "currency", "time_us", "seq", MICROS_PER_HOUR).select(
        "seq", "ticker", minute.alias("minute_ts"), (F.col("bid") * F.col("rate.rate_bid")).alias("bid"),
        (F.col("ask") * F.col("rate.rate_ask")).alias("ask"), utc_date(minute).alias("date"), F.col("rate.seq").alias("rate_seq"))
