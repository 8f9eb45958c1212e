"""Date bounds, local time, trailing windows, historical views and requests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barsmith.functions.times import parse_date_bound, to_local_time
from barsmith.operators import series as S
from barsmith.plans import jobs as J
from barsmith.session import use_utc
from barsmith.sources.tables import read_table
from tests.conftest import tables_dir


def test_date_bounds(spark):
    cases = {
        "2024/01/05": date(2024, 1, 5), "2024-01-05": date(2024, 1, 5), "2024 01 05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5), "2024  01  05": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29),
        "": None, "2023-02-29": None, "2024-02-30": None, "2024/01-05": None, "01/05/2024": None,
        "20240105": None, "2024-01-05 10:00": None, "24-01-05": None, " 2024-01-05": None, "2024-01-05 ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date_bound(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_local_time_keeps_repeated_autumn_hour(spark):
    use_utc(spark)
    cases = {
        datetime(2024, 1, 2, 0, 0): datetime(2024, 1, 1, 16, 0),
        datetime(2024, 3, 10, 9, 59): datetime(2024, 3, 10, 1, 59),
        datetime(2024, 3, 10, 10, 0): datetime(2024, 3, 10, 3, 0),
        datetime(2024, 11, 3, 8, 30): datetime(2024, 11, 3, 1, 30),
        datetime(2024, 11, 3, 9, 30): datetime(2024, 11, 3, 1, 30),
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts timestamp")
    got = {r.ts: r.l for r in df.select("ts", to_local_time(F.col("ts")).alias("l")).collect()}
    assert got == cases


def test_trailing_window_bounds(spark):
    use_utc(spark)
    df = spark.createDataFrame([(datetime(2024, 2, 19, 0, 0),), (datetime(2024, 2, 19, 0, 1),),
                                (datetime(2024, 2, 20, 0, 0),), (datetime(2024, 2, 20, 0, 1),)], "minute_ts timestamp")
    kept = [r.minute_ts for r in S.trailing_window(df, "2024-02-20 00:00:00").collect()]
    assert sorted(kept) == [datetime(2024, 2, 19, 0, 1), datetime(2024, 2, 20, 0, 0)]


def test_last_24_hours_of_hand_made_lines(spark):
    use_utc(spark)
    # Invented lines around one UTC midnight; 00:59 on the first day is the excluded cutoff.
    rows = [
        ("f/EUR/2024/01/01/TODAYS-DATA.csv", 1, "EUR,2024-01-01 00:59,1.104,1.1042"),
        ("f/EUR/2024/01/01/TODAYS-DATA.csv", 2, "EUR,2024-01-01 12:30,1.095,1.0952"),
        ("f/EUR/2024/01/01/TODAYS-DATA.csv", 3, "EUR,2024-01-01 12:30,1.097,1.0972"),
        ("f/EUR/2024/01/01/TODAYS-DATA.csv", 4, "EUR,2024-01-01 23:58,1.101,1.1012"),
        ("f/EUR/2024/01/02/TODAYS-DATA.csv", 1, "EUR,2024-01-02 00:00,1.101,1.1012"),
        ("f/XAU/2024/01/02/TODAYS-DATA.csv", 1, "XAU,2024-01-02 00:00,2000,2001"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    got = J.last_24_hours(lines, "eur", "no_thanks", datetime(2024, 1, 2, 0, 59)).orderBy("minute_ts").collect()
    assert [(r.minute_ts, r.local_ts) for r in got] == [
        (datetime(2024, 1, 1, 12, 30), datetime(2024, 1, 1, 4, 30)),
        (datetime(2024, 1, 1, 23, 58), datetime(2024, 1, 1, 15, 58)),
        (datetime(2024, 1, 2, 0, 0), datetime(2024, 1, 1, 16, 0)),
    ]
    assert got[0].bid == pytest.approx(1.096)


def test_metric_lists_are_checked(spark):
    bars = read_table(spark, tables_dir("sf0.001"), "bar_history")
    with pytest.raises(ValueError):
        S.select_metrics(bars, [])
    with pytest.raises(ValueError):
        S.select_metrics(bars, ["Open_Bid"])
    assert S.select_metrics(bars, ["close_ask", "open_bid"]).columns == ["date", "close_ask", "open_bid"]


def test_start_after_end_gives_no_rows(spark):
    bars = read_table(spark, tables_dir("sf0.01"), "bar_history")
    assert J.historical(bars, "eur", "jpy", "2024-03-01", "2024-02-01", ["close_bid"]).count() == 0
    assert J.historical(bars, "eur", None, "", "", ["close_bid"]).count() > 0


def test_compare_history_pairs_missing_dates_with_nulls(spark):
    use_utc(spark)
    cols = "ticker string, date date, " + ", ".join(f"{m} double" for m in
                                                    ["open_bid", "open_ask", "max_bid", "max_ask", "min_bid",
                                                     "min_ask", "close_bid", "close_ask"])
    rows = [("XAU", date(2024, 1, d), *[float(d)] * 8) for d in (1, 2, 3)]
    rows += [("EUR", date(2024, 1, 2), *[9.0] * 8), ("EUR", date(2024, 1, 2), *[8.0] * 8)]
    bars = spark.createDataFrame(rows, cols)
    got = sorted(S.compare_history(bars, "xau", "eur", ["open_bid"]).collect())
    assert [(r.date.day, r.first_open_bid, r.second_open_bid) for r in got] == [
        (1, 1.0, None), (2, 2.0, 8.0), (2, 2.0, 9.0), (3, 3.0, None)]


# Invented form requests covering each status and the cleaning rules.
REQUESTS = [
    (1, datetime(2024, 2, 20, 12), " eur", "NO_THANKS", "historical", "2024-1-5", "", ["open_bid", "open_bid", "max_ask"]),
    (2, datetime(2024, 2, 20, 12), "jpy", None, "Historical", "", "", ["open_bid"]),
    (3, datetime(2024, 2, 20, 12), "jpy", "eur", "historical", "", "", []),
    (4, datetime(2024, 2, 20, 12), "jpy", "eur", "historical", "", "", ["open_bid", "volume"]),
    (5, datetime(2024, 2, 20, 12), "xau", "eur ", "daily", "yesterday", "", []),
]
