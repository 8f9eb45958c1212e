"""Stream records to quotes and USD ticks.

A record is ``seq, partition_key, data, arrived_at``; ``data`` is the price
API's JSON response.  Delivery is at least once, so a record can appear more
than once with the same ``seq`` (the copies are identical).  Operators that
count or list records collapse copies; operators whose result cannot change
with copies (minimum, maximum, first, last) skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.payload import parsed_payloads, quote_columns
from barsmith.functions.times import epoch_to_minute, utc_date

RECORD_COLUMNS = ["seq", "partition_key", "data", "arrived_at"]

# USD-based pairs (USD_xxx) are inverted; xxx_USD pairs are already in USD.
INVERTED_PAIR = r"^USD_([A-Z]{3})\z"
DIRECT_PAIR = r"^([A-Z]{3})_USD\z"


def inspect_records(records: DataFrame) -> DataFrame:
    """Add ``has_first_price``, ``reason`` and the first quote's fields to each record.

    The payload is parsed once per row; every later column reads the parsed struct.
    """
    parsed = parsed_payloads(records)
    return parsed.select(*records.columns, *quote_columns(F.col("_payload")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``seq`` (stream copies are identical rows)."""
    return records.dropDuplicates(["seq"])


def valid_records(records: DataFrame) -> DataFrame:
    """Records whose payload is a JSON object with a first ``prices`` element, copies kept."""
    return inspect_records(records).where("has_first_price").select(*RECORD_COLUMNS)


def extract_quote(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """``seq, instrument, time_us, bid, ask`` of each record whose first quote is good.

    Pairs are not checked here; see :func:`normalize_to_usd`.
    """
    quotes = inspect_records(records).where(F.col("reason").isNull())
    quotes = quotes.select("seq", "instrument", "time_us", "bid", "ask")
    return distinct_records(quotes) if dedupe else quotes


def usd_columns(instrument, bid, ask, swap_sides: bool = False):
    """(ticker, bid, ask) in US dollars, or null ticker for a pair without USD.

    ``USD_xxx`` becomes ticker ``xxx`` with each price replaced by its
    reciprocal.  By default the sides are not swapped, so the inverted bid
    exceeds the inverted ask; ``swap_sides=True`` gives ``bid = 1/ask`` and
    ``ask = 1/bid`` so the bid stays below the ask.
    """
    inverted = instrument.rlike(INVERTED_PAIR)
    direct = instrument.rlike(DIRECT_PAIR)
    ticker = (
        F.when(inverted, F.regexp_extract(instrument, INVERTED_PAIR, 1))
        .when(direct, F.regexp_extract(instrument, DIRECT_PAIR, 1))
    )
    inv_bid, inv_ask = F.try_divide(F.lit(1.0), bid), F.try_divide(F.lit(1.0), ask)
    if swap_sides:
        inv_bid, inv_ask = inv_ask, inv_bid
    return (
        ticker,
        F.when(inverted, inv_bid).when(direct, bid),
        F.when(inverted, inv_ask).when(direct, ask),
    )


def normalize_to_usd(quotes: DataFrame, swap_sides: bool = False) -> DataFrame:
    """Quotes in US dollars under a three-letter ticker; pairs without USD are dropped.

    Input has ``instrument, bid, ask`` (and any other columns, kept as they are).
    """
    ticker, bid, ask = usd_columns(F.col("instrument"), F.col("bid"), F.col("ask"), swap_sides)
    others = [c for c in quotes.columns if c not in ("instrument", "bid", "ask")]
    out = quotes.select(*others, ticker.alias("ticker"), bid.alias("bid"), ask.alias("ask"))
    out = out.where(F.col("ticker").isNotNull())
    return out.select(*[c for c in ["seq", "ticker", "time_us", "bid", "ask"] if c in out.columns],
                      *[c for c in others if c not in ("seq", "time_us")])


def classify_records(records: DataFrame, swap_sides: bool = False) -> DataFrame:
    """Every record with its verdict, before copies are collapsed.

    Columns: the record's own columns, ``has_first_price``, ``reason`` (null for
    an accepted tick, else the first rule broken, ``not_usd_pair`` included)
    and the tick columns ``ticker, minute_ts, bid, ask, date`` (null when rejected).
    """
    inspected = inspect_records(records)
    ticker, bid, ask = usd_columns(F.col("instrument"), F.col("bid"), F.col("ask"), swap_sides)
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(ticker.isNull(), F.lit("not_usd_pair"))
    carried = [c for c in records.columns if c not in ("reason", "has_first_price")]
    # The verdict comes out of a generator, so that later filters read it and don't work it out again (see parsed_payloads).
    # Repeated, its rules make generated code that is too long for the JVM to compile.
    verdicts = F.array(F.struct("time_us", reason.alias("reason"), ticker.alias("ticker"), bid.alias("bid"), ask.alias("ask")))
    staged = inspected.select(*carried, "has_first_price", F.explode(verdicts).alias("_verdict"))
    verdict = F.col("_verdict")
    minute = epoch_to_minute(verdict["time_us"])
    accepted = verdict["reason"].isNull()
    return staged.select(
        *carried, "has_first_price", verdict["reason"].alias("reason"),
        F.when(accepted, verdict["ticker"]).alias("ticker"),
        F.when(accepted, minute).alias("minute_ts"),
        F.when(accepted, verdict["bid"]).alias("bid"),
        F.when(accepted, verdict["ask"]).alias("ask"),
        F.when(accepted, utc_date(minute)).alias("date"),
    )


def ticks_from_records(records: DataFrame, swap_sides: bool = False, dedupe: bool = True,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted USD ticks: ``seq, ticker, minute_ts, bid, ask, date`` (+ ``keep`` columns).

    ``minute_ts`` is the quote time truncated to its UTC minute and ``date``
    its UTC day, so a late quote is filed under its own day.  With
    ``dedupe=False`` stream copies stay in; use that only when the consumer
    is insensitive to repeated identical rows (extremes, first and last).
    """
    ticks = classify_records(records, swap_sides).where(F.col("reason").isNull())
    ticks = ticks.select("seq", "ticker", "minute_ts", "bid", "ask", "date", *keep)
    return distinct_records(ticks) if dedupe else ticks


def unconverted_quotes(records: DataFrame) -> DataFrame:
    """Good quotes of pairs without USD as ticks with their own prices, under the pair's first currency.

    Tick stores of older releases hold them like this; ``records`` need only ``data``.
    """
    quotes = inspect_records(records).where(F.col("reason").isNull())
    ticker, _, _ = usd_columns(F.col("instrument"), F.col("bid"), F.col("ask"))
    minute = epoch_to_minute(F.col("time_us"))
    return quotes.where(ticker.isNull()).select(
        F.substring("instrument", 1, 3).alias("ticker"), minute.alias("minute_ts"), "bid", "ask", utc_date(minute).alias("date"))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Rejected records, one per ``seq``: ``seq, partition_key, arrived_at, data, reason``."""
    rejected = classify_records(records).where(F.col("reason").isNotNull())
    return distinct_records(rejected.select("seq", "partition_key", "arrived_at", "data", "reason"))


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected records per UTC arrival day and reason (each seq once), for feed monitoring.

    Copies are collapsed by grouping on (day, reason, seq), which spreads a
    hot day over tasks; the count is then finished with a partial/final
    aggregation.
    """
    rejected = classify_records(records).where(F.col("reason").isNotNull())
    once = rejected.select(utc_date(F.col("arrived_at")).alias("arrival_date"), "reason", "seq").distinct()
    return once.groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("records"))


def record_outcomes(records: DataFrame) -> DataFrame:
    """Per distinct ``seq``: archived (has a first price), ticked, and the reject reason."""
    verdicts = classify_records(records).select(
        "seq",
        F.col("has_first_price").alias("archived"),
        F.col("reason").isNull().alias("ticked"),
        "reason",
    )
    return distinct_records(verdicts)
