"""Streams take bounded steps, appends read only what they can touch, and lost ticks leave no bars."""

from __future__ import annotations

import random
import tempfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from barsmith.plans import jobs
from barsmith.schemas import BAR_METRICS, RECORDS
from barsmith.session import use_utc


def made_records(spark, first, last, day=date(2024, 1, 5)):
    """Made-up records, one a second."""
    start = datetime(day.year, day.month, day.day)
    rows = [(i, "EUR_USD", f'{{"prices": [{{"instrument": "EUR_USD", "time": "{1704412800000000 + i}", "bid": 1.1, "ask": 1.2}}]}}',
             start + timedelta(seconds=i)) for i in range(first, last)]
    return spark.createDataFrame(rows, RECORDS)


def batches_of(stream, work):
    """Seqs of every micro-batch."""
    seen = []
    stream.writeStream.foreachBatch(lambda batch, _: seen.append(sorted(r.seq for r in batch.select("seq").collect()))).option(
        "checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return seen


def ticks_of(spark, *days, first=0):
    """Made-up ticks, one for each ``(ticker, date)``."""
    rows = [(first + i, ticker, datetime(day.year, day.month, day.day, 9), 1.0 + i, 2.0 + i, day) for i, (ticker, day) in enumerate(days)]
    return spark.createDataFrame(rows, "seq long, ticker string, minute_ts timestamp, bid double, ask double, date date")


def damage(folder):
    """Make a partition's files unreadable on purpose, so that reading them fails."""
    for path in Path(folder).glob("*.parquet"):
        path.with_name(f".{path.name}.crc").write_bytes(b"")
        path.write_bytes(b"made-up damage")


def test_replay_of_an_empty_archive(spark):
    lines = spark.createDataFrame([], "path string, line_no int, line string")
    ticks, unreadable = jobs.replay_archive_to_ticks(lines, f"{tempfile.mkdtemp(prefix='replay-')}/ticks")
    assert (ticks.count(), unreadable) == (0, 0)


def test_answers_come_in_order_without_a_sort_of_them(spark):
    use_utc(spark)
    form = "request_id long, requested_at timestamp, instrument_one string, instrument_two string, data_range string, start_date string, end_date string, values_to_show array<string>"
    now = datetime(2024, 1, 6, 12)
    requests = spark.createDataFrame([
        (1, now, "eur", "jpy", "historical", "", "", ["max_ask", "open_bid"]), (2, now, "eur", None, "daily", "", "", []),
        (3, now, "eur", None, "historical", "2030-01-01", "", ["max_ask"]), (4, now, "chf", None, "daily", "", "", []), (5, now, "eur", None, "weekly", "", "", [])], form)
    prices = [F.lit(float(i)).alias(name) for i, name in enumerate(BAR_METRICS)]
    days = [date(2023, 1, 1) + timedelta(days=i * 37 % 101) for i in range(101)]
    bars = spark.createDataFrame([(ticker, day) for day in days for ticker in ("EUR", "JPY")], "ticker string, date date").select("*", *prices).repartition(7)
    minutes = [datetime(2024, 1, 5, 11) + timedelta(minutes=i * 37 % 1511) for i in range(1511)]
    ticks = spark.createDataFrame([("EUR", m, 1.0, 2.0, m.date()) for m in minutes], "ticker string, minute_ts timestamp, bid double, ask double, date date").repartition(7)
    answers = jobs.answer_requests_by_mode(requests, bars, ticks)
    assert "rangepartitioning" not in answers._jdf.queryExecution().executedPlan().toString()
    series = {}
    for r in answers.collect():
        series.setdefault((r.request_id, r.status, r.series), []).append(r.date or r.minute_ts)
    within = [m for m in sorted(minutes) if now - timedelta(days=1) < m <= now]
    assert series == {
        **{(1, "ok", f"{ticker}_{name}"): sorted(days) for ticker in ("EUR", "JPY") for name in ("max_ask", "open_bid")},
        (2, "ok", "EUR_bid"): within, (2, "ok", "EUR_ask"): within, (3, "ok", None): [None], (4, "ok", None): [None], (5, "bad_mode", None): [None]}
