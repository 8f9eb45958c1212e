"""Tick-store parsing, pruned scans, rollups and the bar table."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.session import use_utc
from barsmith.sources import tick_store as T
from barsmith.sources.tables import read_table
from tests.conftest import tables_dir

# Invented tick lines: good ones, repeats, and every kind of bad line.
LINES = [
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 1, "EUR,2024-01-01 00:01,1.1,1.2"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 2, "EUR,2024-01-01 00:01,1.1,1.2"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 3, " eur ,2024-01-01 00:01,1.0,1.3"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 4, "EUR,2024-01-01 23:59,1.05,1.25"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 5, "EUR,2024-01-01 23:59,1.07,1.15"),
    ("feed-001/JPY/2024/01/01/TODAYS-DATA.csv", 1, "JPY,2024-01-01 09:00,6.49e-05,0.0078125"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 6, "EUR,2024-01-01 04:5"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 7, ""),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 8, "EUR,2024-01-01 05:00,nan,nan"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 9, "EUR,2024-01-01 05:00,1.1,1.2,9"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 10, "EUR,2024-02-30 05:00,1.1,1.2"),
    ("feed-000/EUR/2024/01/01/TODAYS-DATA.csv", 11, "EUR,2024-01-01 05:00,0,1.2"),
]


def lines_df(spark):
    use_utc(spark)
    return spark.createDataFrame(LINES, "path string, line_no int, line string")


def test_good_and_bad_lines(spark):
    lines = lines_df(spark)
    good = T.read_ticks_csv(lines, keep_location=True).collect()
    assert len(good) == 6
    jpy = [r for r in good if r.ticker == "JPY"][0]
    assert jpy.bid == 0.0000649 and jpy.minute_ts == datetime(2024, 1, 1, 9, 0) and jpy.date == date(2024, 1, 1)
    assert {r.line_no for r in T.bad_tick_lines(lines).collect()} == {6, 7, 8, 9, 10, 11}


def test_rollup_breaks_minute_ties_by_price(spark):
    bars = B.daily_bars(T.read_ticks_csv(lines_df(spark)), tie_break="price")
    eur = bars.where("ticker = 'EUR'").first()
    assert (eur.open_bid, eur.open_ask) == (1.0, 1.2)
    assert (eur.close_bid, eur.close_ask) == (1.07, 1.25)
    assert (eur.max_bid, eur.min_bid, eur.max_ask, eur.min_ask) == (1.1, 1.0, 1.3, 1.15)


def test_minute_mean_weighs_repeated_lines(spark):
    means = B.minute_mean(T.read_ticks_csv(lines_df(spark))).where("ticker = 'EUR'").collect()
    first = [r for r in means if r.minute_ts == datetime(2024, 1, 1, 0, 1)][0]
    assert abs(first.bid - (1.1 + 1.1 + 1.0) / 3) < 1e-15


def test_scan_day_reads_only_that_days_files(spark):
    lines = read_table(spark, tables_dir("sf0.01"), "tick_lines")
    plan = T.scan_day(lines, "2024-02-14")._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(path,/2024/02/14/)" in plan
    ticks = T.scan_day(lines, "2024-02-14")
    assert ticks.where(F.col("date") != date(2024, 2, 14)).count() == 0
    assert ticks.count() > 0


def test_instrument_days_prune_on_ticker_and_day(spark):
    lines = read_table(spark, tables_dir("sf0.01"), "tick_lines")
    df = T.scan_instrument_days(lines, ["eur", "JPY"], ["2024-02-13", "2024-02-14"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(path,/EUR/2024/02/13/)" in plan
    assert {r.ticker for r in df.select("ticker").distinct().collect()} <= {"EUR", "JPY"}
    assert T.scan_instrument_days(lines, ["EUR"], ["2030-01-01"]).count() == 0


def test_tick_files_read_like_the_table(spark, tmp_path):
    folder = tmp_path / "feed-000" / "EUR" / "2024" / "01" / "01"
    folder.mkdir(parents=True)
    (folder / "TODAYS-DATA.csv").write_text("EUR,2024-01-01 00:01,1.1,1.2\nEUR,2024-01-01 00:02,1.3,1.4\n")
    globs = T.existing_globs(spark, T.file_globs(str(tmp_path), ["eur", "jpy"], ["2024-01-01"]))
    lines = T.read_tick_files(spark, globs)
    ticks = T.read_ticks_csv(lines, keep_location=True).orderBy("line_no").collect()
    assert [(r.line_no, r.bid) for r in ticks] == [(1, 1.1), (2, 1.3)]
