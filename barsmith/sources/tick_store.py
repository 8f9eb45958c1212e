"""The tick store: headerless CSV lines ``TICKER,yyyy-MM-dd HH:mm,bid,ask``.

Files live at ``<feed>/<TICKER>/yyyy/MM/dd/TODAYS-DATA.csv``; the folder day
is the quote's UTC day.  Several feeds may hold files for the same ticker
and day, and lines may repeat (each stored line is one tick).  The store is
read either from the files themselves or from a table of lines
``path, line_no, line``; both give the same typed ticks.

A line is good when it has exactly four comma fields, the minute is a real
``yyyy-MM-dd HH:mm`` minute (read as UTC) and both prices (decimal or
scientific notation) are finite and above zero.  Bad lines are kept aside
with their path, line number and text.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numbers import positive_finite
from barsmith.functions.text import strip_ws
from barsmith.functions.times import parse_tick_minute, utc_date
from barsmith.sinks.files import existing_globs, overwrite_partitions, read_store


def _day_folder(day: date | str) -> str:
    d = date.fromisoformat(str(day))
    return f"{d.year:04d}/{d.month:02d}/{d.day:02d}"


def lay_out_lines(lines: DataFrame, root: str) -> None:
    """Store a table of lines by the day of their files, sorted by the files' tickers, so that scans read little else.

    Adds ``file_ticker`` and the partition column ``file_day``.  A day written
    again is replaced.  Lines whose path names no day are kept without one.
    """
    place = r"([^/]+)/(\d{4})/(\d{2})/(\d{2})/[^/]*\z"
    ticker, *day = (F.regexp_extract("path", place, i) for i in range(1, 5))
    placed = lines.select("path", "line_no", "line", ticker.alias("file_ticker"), F.try_to_date(F.concat_ws("-", *day), "yyyy-MM-dd").alias("file_day"))
    overwrite_partitions(placed.hint("rebalance", "file_day").sortWithinPartitions("file_day", "file_ticker"), root, ["file_day"])


def read_line_store(spark: SparkSession, root: str) -> DataFrame:
    """Lines as :func:`lay_out_lines` stored them; every scan below takes them in place of a table of lines."""
    return read_store(spark, root, "path string, line_no int, line string, file_ticker string, file_day date")


def in_files_of(lines: DataFrame, tickers: list[str] | None, days: list[date] | None) -> DataFrame:
    """The lines in files of the given tickers and days (``None``: all).

    A line store skips whole partitions by day, and row groups by ticker.  In a
    plain table of lines the path is tested.
    """
    if "file_day" in lines.columns:
        if days is not None:
            lines = lines.where(F.col("file_day").isin(days))
        return lines.where(F.col("file_ticker").isin(tickers)) if tickers is not None else lines
    if tickers is None and days is None:
        return lines
    folders = [[name] if name else [] for name in ([""] if tickers is None else tickers)]
    if days is not None:
        folders = [[*names, _day_folder(day)] for names in folders for day in days]
    parts = [F.col("path").contains(f"/{'/'.join(names)}/") for names in folders]
    return lines.where(reduce(or_, parts, F.lit(False)))


def file_globs(root: str, tickers: Iterable[str] | None = None, days: Iterable[date | str] | None = None) -> list[str]:
    """Glob patterns of the store's files for the given tickers and days (any feed)."""
    root = root.rstrip("/")
    ts = [t.strip().upper() for t in tickers] if tickers is not None else ["*"]
    ds = [_day_folder(d) for d in days] if days is not None else ["*/*/*"]
    return [f"{root}/*/{t}/{d}/*.csv" for t in ts for d in ds]


def read_tick_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines ``path, line_no, line`` of tick CSV files; missing paths give no rows.

    Each file is one ticker-day (at most a few thousand lines), so a file is
    read whole and split into numbered lines inside its task.
    """
    files = spark.read.option("ignoreMissingFiles", "true").text(paths, wholetext=True) if paths else None
    if files is None:
        return spark.createDataFrame([], "path string, line_no int, line string")
    lines = files.select(
        F.col("_metadata.file_path").alias("path"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"),
    )
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """Add ``good`` and the typed tick columns to a table of lines.

    The comma split is produced by a generator, so it is a computed column:
    a filter on ``good`` stays after any spreading of the scan instead of
    being folded into the scan task with the whole parse.
    """
    split = lines.select("*", F.explode(F.array(F.split(F.col("line"), ",", -1))).alias("_fields"))
    fields = F.col("_fields")

    def field(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    minute = parse_tick_minute(field(2))
    bid = field(3).try_cast("double")
    ask = field(4).try_cast("double")
    good = (
        (F.size(fields) == 4) & minute.isNotNull()
        & F.coalesce(positive_finite(bid), F.lit(False)) & F.coalesce(positive_finite(ask), F.lit(False))
    )
    return split.select(
        *lines.columns,
        F.coalesce(good, F.lit(False)).alias("good"),
        F.upper(strip_ws(field(1))).alias("ticker"),
        minute.alias("minute_ts"),
        bid.alias("bid"),
        ask.alias("ask"),
    ).withColumn("date", utc_date(F.col("minute_ts")))


def read_ticks_csv(lines: DataFrame, keep_location: bool = False) -> DataFrame:
    """Good lines as ticks ``ticker, minute_ts, bid, ask, date`` (repeats kept)."""
    parsed = parse_tick_lines(lines).where("good")
    location = ["path", "line_no"] if keep_location else []
    return parsed.select(*location, "ticker", "minute_ts", "bid", "ask", "date")


def bad_tick_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not good ticks: ``path, line_no, line``."""
    return parse_tick_lines(lines).where(~F.col("good")).select("path", "line_no", "line")


def scan_ticks(lines: DataFrame, tickers: Iterable[str] | None = None,
               days: Iterable[date | str] | None = None) -> DataFrame:
    """Ticks of chosen tickers (any case) and UTC days; ``None`` means all.

    Only lines of the chosen files are parsed (see :func:`in_files_of`), and each
    line must itself carry a chosen ticker and day.
    """
    tickers = [t.strip().upper() for t in tickers] if tickers is not None else None
    days = [date.fromisoformat(str(d)) for d in days] if days is not None else None
    ticks = read_ticks_csv(in_files_of(lines, tickers, days))
    if tickers is not None:
        ticks = ticks.where(F.col("ticker").isin(tickers))
    if days is not None:
        ticks = ticks.where(F.col("date").isin(days))
    return ticks


def scan_day(lines: DataFrame, day: date | str) -> DataFrame:
    """All instruments' ticks of one UTC day, from that day's files only."""
    return scan_ticks(lines, None, [day])


def scan_instrument_days(lines: DataFrame, tickers: Iterable[str], days: Iterable[date | str]) -> DataFrame:
    """Ticks whose ticker and day are both chosen; a missing file gives no rows."""
    return scan_ticks(lines, list(tickers), list(days))
