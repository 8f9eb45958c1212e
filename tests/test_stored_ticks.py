"""Jobs that keep bars and tick stores complete.  All quotes here are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from barsmith.operators import audit
from barsmith.operators.bars import daily_bars
from barsmith.operators.records import quarantine_records, ticks_from_records
from barsmith.plans import jobs as J
from barsmith.schemas import RECORDS
from barsmith.session import use_utc
from barsmith.sources.tick_store import read_ticks_csv
from tests.conftest import same_rows, spark_rows
from tests.test_records import micros

LINES = [
    ("f/EUR/2024/01/01/A.csv", 1, "EUR,2024-01-01 10:00,1.1,1.2"),
    ("f/EUR/2024/01/01/A.csv", 2, "EUR,2024-01-01 10:07,1.4,1.5"),
    ("f/EUR/2024/01/01/A.csv", 3, "EUR,2024-01-01 10:01,1.3,1.4"),
    ("g/EUR/2024/01/01/A.csv", 1, "EUR,2024-01-01 10:01,1.30,1.4e0"),
    ("g/EUR/2024/01/01/A.csv", 2, "EUR,2024-01-01 10:05,1.0,1.1"),
    ("g/EUR/2024/01/01/A.csv", 3, "EUR,2024-01-01 10:06,1.0"),
    ("f/XAU/2024/01/01/A.csv", 1, "XAU,2024-01-01 10:00,2000,2001"),
    ("f/XAU/2024/01/02/A.csv", 1, "XAU,2024-01-02 23:59,2002,2003"),
    ("f/XAU/2024/01/03/A.csv", 1, "XAU,2024-01-03 00:00,2004,2005"),
]


def tick_lines(spark):
    use_utc(spark)
    return spark.createDataFrame(LINES, "path string, line_no int, line string")


def quote(seq, time, bid, arrived=None, pair="EUR_USD"):
    data = f'{{"prices": [{{"instrument": "{pair}", "time": "{micros(time)}", "bid": {bid}, "ask": {bid + 0.5}}}]}}'
    return (seq, pair, data, datetime.fromisoformat(arrived or time))


def test_gaps_between_first_and_last_tick(spark):
    rows = {(r.ticker, r.date.day): r for r in audit.tick_gaps(read_ticks_csv(tick_lines(spark))).collect()}
    eur = rows["EUR", 1]
    assert (eur.empty_minutes, eur.longest_gap, eur.longest_gap_start) == (4, 3, datetime(2024, 1, 1, 10, 2))
    assert (eur.first_minute, eur.last_minute) == (datetime(2024, 1, 1, 10, 0), datetime(2024, 1, 1, 10, 7))
    assert (rows["XAU", 2].empty_minutes, rows["XAU", 2].longest_gap, rows["XAU", 2].longest_gap_start) == (0, 0, None)


def test_compact_store_holds_every_tick_once_in_order(spark):
    lines = tick_lines(spark)
    work = tempfile.mkdtemp(prefix="compact-")
    ticks = J.compact_tick_store(lines, f"{work}/ticks", f"{work}/bad")
    assert ticks.count() == 7 and ticks.agg(F.sum("copies")).first()[0] == 8
    assert ticks.where("copies = 2").select("minute_ts", "bid").collect() == [(datetime(2024, 1, 1, 10, 1), 1.3)]
    assert [tuple(r) for r in spark.read.parquet(f"{work}/bad").select("path", "line_no", "line").collect()] == [LINES[5]]
    minutes = [r.minute_ts for r in spark.read.parquet(f"{work}/ticks/ticker=EUR").coalesce(1).collect()]
    assert minutes == sorted(minutes) and len(minutes) == 4
    same_rows(spark_rows(daily_bars(ticks, "price")), spark_rows(daily_bars(read_ticks_csv(lines), "price")))


def test_batch_ingest_matches_its_operators(spark):
    use_utc(spark)
    rows = [quote(1, "2024-01-01 09:00:00", 1.5), quote(1, "2024-01-01 09:00:00", 1.5), (2, "x", "{}", datetime(2024, 1, 2)),
            (2, "x", "{}", datetime(2024, 1, 2)), quote(3, "2024-01-01 09:00:00", 1.5, pair="EUR_GBP")]
    records = spark.createDataFrame(rows, RECORDS)
    work = tempfile.mkdtemp(prefix="batch-")
    for _ in range(2):
        stored = J.ingest_records_batch(records, f"{work}/ticks", f"{work}/rejects")
        assert sorted(stored.collect()) == sorted(ticks_from_records(records).select(*stored.columns).collect())
        rejects = quarantine_records(records)
        assert sorted(spark.read.parquet(f"{work}/rejects").select(*rejects.columns).collect()) == sorted(rejects.collect())


def test_archive_replay_and_reconciliation(spark):
    use_utc(spark)
    import json

    def envelope(seq, time, bid):
        _, pair, data, arrived = quote(seq, time, bid)
        return json.dumps({"Data": data, "PartitionKey": pair, "ApproximateArrivalTimestamp": arrived.timestamp(), "SequenceNumber": str(seq)})

    texts = [envelope(1, "2024-01-01 10:00:00", 1.1), envelope(1, "2024-01-01 10:00:00", 1.1),
             envelope(2, "2024-01-01 10:01:30", 1.3), envelope(3, "2024-01-01 10:02:00", 1.3)[:50]]
    archive = spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)], "path string, line_no int, line string")
    ticks, unreadable = J.replay_archive_to_ticks(archive, f"{tempfile.mkdtemp(prefix='replay-')}/ticks")
    assert unreadable == 1
    assert sorted((r.sequence_number, r.bid) for r in ticks.collect()) == [("1", 1.1), ("2", 1.3)]
    stored = spark.createDataFrame([
        ("t", 1, "EUR,2024-01-01 10:00,1.10000000000001,1.6"), ("t", 2, "EUR,2024-01-01 10:00,1.1,1.6"),
        ("t", 3, "EUR,2024-01-01 10:01,1.3001,1.8"), ("t", 4, "EUR,2024-01-01 10:01,1.3001,1.8"),
    ], "path string, line_no int, line string")
    found = J.reconcile_archive(archive, stored)
    assert sorted((r.finding, r.source) for r in found.collect()) == [("not_archived", "t:3"), ("not_archived", "t:4"), ("not_stored", "2")]
