"""End-to-end jobs: ingest, roll up, replay, publish and answer questions.

Each job takes DataFrames and explicit paths and parameters; nothing here
knows where the data lives.  Writers are rerun-safe (see ``barsmith.sinks``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import strip_ws
from barsmith.functions.times import parse_date_bound, utc_date
from barsmith.operators import audit
from barsmith.operators import bars as B
from barsmith.operators import records as R
from barsmith.operators import requests as Q
from barsmith.operators import series as S
from barsmith.session import shared_root
from barsmith.sinks.archive import write_raw_archive
from barsmith.sinks.bars import add_bars, bars_as_doubles, read_stored_bars, write_daily_bars
from barsmith.sinks.files import overwrite_partitions, read_store
from barsmith.sinks.records import publish_records, published_records, unpublishable_responses
from barsmith.sinks.ticks import overwrite_ticks, read_tick_store, rebalance_by_day
from barsmith.sources.archive import parse_envelopes
from barsmith.sources.bar_store import distinct_bars
from barsmith.sources.tick_store import parse_tick_lines, read_ticks_csv, scan_ticks
from barsmith.streaming.ingest import store_verdicts


def yesterday_utc() -> date:
    """The UTC day before today."""
    return (datetime.now(timezone.utc) - timedelta(days=1)).date()


def ingest_records_batch(records: DataFrame, tick_root: str, reject_root: str | None = None) -> DataFrame:
    """Backfill the tick store from stored records with the stream's rules.

    Writes ticks partitioned by ticker and quote day, replacing the
    partitions it covers (a rerun gives the same store), and, when
    ``reject_root`` is given, the rejected records with their reason.
    Returns the tick store read back.
    """
    rejected = F.col("reason").isNotNull()
    # Payloads are parsed once; of accepted records, only the tick is kept for the two writes.
    kept = [F.when(rejected, F.col(name)).alias(name) for name in ("partition_key", "data")]
    verdicts = R.classify_records(records).select(
        "seq", "arrived_at", *kept, "reason", "ticker", "minute_ts", "bid", "ask", "date").persist(StorageLevel.DISK_ONLY)
    try:
        overwrite_ticks(verdicts.where(~rejected), tick_root)
        if reject_root is not None:
            rejects = R.distinct_records(verdicts.where(rejected)).select(
                "seq", "partition_key", "arrived_at", "data", "reason", utc_date(F.col("arrived_at")).alias("ingest_date"))
            overwrite_partitions(rejects, reject_root, ["ingest_date"])
    finally:
        verdicts.unpersist()
    return read_tick_store(records.sparkSession, tick_root)


def rollup_days(lines: DataFrame, bars_root: str, days: Sequence[date | str] | None = None) -> DataFrame:
    """Roll the tick store into bars and store them, replacing the days written.

    ``days=None`` rolls every day present (a backfill that also takes in
    late ticks).  Returns the stored rows of those days, prices as DOUBLE.
    """
    ticks = scan_ticks(lines, None, days) if days is not None else read_ticks_csv(lines)
    return _store_bars(B.daily_bars(ticks, tie_break="price"), bars_root, days or ())


def rollup_tick_store(spark: SparkSession, tick_root: str, bars_root: str,
                      days: Sequence[date | str] | None = None) -> DataFrame:
    """Roll the typed tick store, as the ingest writes it, into stored bars; same rules as :func:`rollup_days`.

    Only the partitions of the wanted days are read.
    """
    ticks = read_tick_store(spark, tick_root)
    if days is not None:
        ticks = ticks.where(F.col("date").isin([date.fromisoformat(str(d)) for d in days]))
    return _store_bars(B.daily_bars(ticks), bars_root, days or ())


def _store_bars(bars: DataFrame, bars_root: str, wanted: Sequence[date | str] = ()) -> DataFrame:
    """Write bars, replacing their days and the ``wanted`` ones, and return the stored rows of the days that have bars."""
    bars = bars.persist(StorageLevel.DISK_ONLY)
    try:
        days = [row.date for row in bars.select("date").distinct().collect()]
        write_daily_bars(bars, bars_root, wanted)
    finally:
        bars.unpersist()
    return read_stored_bars(bars.sparkSession, bars_root).where(F.col("date").isin(days) if days else F.lit(False))


def daily_rollup(lines: DataFrame, bars_root: str, day: date | str | None = None) -> DataFrame:
    """Build and store one UTC day's bars (default: yesterday); a rerun replaces the day, also if its ticks are gone."""
    stored = rollup_days(lines, bars_root, [day if day is not None else yesterday_utc()])
    return stored.select("ticker", "date", *[F.col(m).cast("double").alias(m) for m in B.BAR_METRICS])


def fill_missing_bars(lines: DataFrame, bars_root: str, today: date | str | None = None) -> DataFrame:
    """Build and store the bar of every ticker and day before ``today`` that has ticks but no stored bar.

    ``today`` defaults to the current UTC day.  Stored bars stay as they are,
    so a second run adds nothing.  Returns the bars added.
    """
    spark = lines.sparkSession
    today = date.fromisoformat(str(today)) if today is not None else datetime.now(timezone.utc).date()
    stored = read_stored_bars(spark, bars_root).select(F.upper(strip_ws(F.col("ticker"))).alias("ticker"), "date")
    bars = B.daily_bars(read_ticks_csv(lines).where(F.col("date") < today), tie_break="price")
    shared_root(spark)
    # Fixed before the table changes, or the bars just added would no longer count as missing.
    missing = bars.join(stored, ["ticker", "date"], "left_anti").checkpoint()
    add_bars(missing, bars_root)
    return missing


def compact_tick_store(lines: DataFrame, target: str, bad_root: str) -> DataFrame:
    """Rewrite the tick store with every tick once; bad lines go to ``bad_root`` with their path and number.

    Lines equal in ticker, minute and both prices are one tick, whichever file
    holds them; ``copies`` counts them.  Files hold the ticks of a ticker and
    day in minute order.  Returns the new store read back.
    """
    good = F.col("good")
    bad_only = [F.when(~good, F.col(name)).alias(name) for name in ("path", "line_no", "line")]
    parsed = parse_tick_lines(lines).select("good", *bad_only, "ticker", "minute_ts", "bid", "ask", "date").persist(StorageLevel.DISK_ONLY)
    try:
        parsed.where(~good).select("path", "line_no", "line").write.mode("overwrite").parquet(bad_root)
        ticks = parsed.where(good).groupBy("ticker", "minute_ts", "bid", "ask", "date").agg(F.count(F.lit(1)).alias("copies"))
        overwrite_partitions(rebalance_by_day(ticks).sortWithinPartitions("ticker", "date", "minute_ts"), target, ["ticker", "date"])
    finally:
        parsed.unpersist()
    schema = "minute_ts timestamp, bid double, ask double, copies bigint, ticker string, date date"
    return lines.sparkSession.read.schema(schema).parquet(target).select("ticker", "minute_ts", "bid", "ask", "date", "copies")


def archived_ticks(lines: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Accepted ticks of raw archive lines, one per ``sequence_number``.

    Payloads pass the same checks as the live ingest and are parsed before
    copies are collapsed, so that only ticks are shuffled.  ``seen`` receives
    the number of ``unreadable`` lines once the ticks are computed.
    """
    envelopes = parse_envelopes(lines)
    if seen is not None:
        envelopes = envelopes.observe(seen, F.count_if(~F.col("readable")).alias("unreadable"))
    verdicts = R.classify_records(envelopes.where("readable").select("sequence_number", "data")).where(F.col("reason").isNull())
    return verdicts.select("sequence_number", "ticker", "minute_ts", "bid", "ask", "date").dropDuplicates(["sequence_number"])


def replay_archive_to_ticks(lines: DataFrame, tick_root: str) -> tuple[DataFrame, int]:
    """Rebuild ticks from raw archive lines; returns (ticks keyed by sequence number, unreadable lines).

    Ticks are written partitioned by ticker and date (replacing those partitions).
    """
    seen = Observation("archive lines")
    overwrite_partitions(rebalance_by_day(archived_ticks(lines, seen)), tick_root, ["ticker", "date"])
    schema = "sequence_number string, minute_ts timestamp, bid double, ask double, ticker string, date date"
    stored = lines.sparkSession.read.schema(schema).parquet(tick_root)
    return stored.select("sequence_number", "ticker", "minute_ts", "bid", "ask", "date"), 0 if lines.isEmpty() else seen.get["unreadable"]


def reconcile_archive(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare raw archive lines with the tick store lines written from the same stream.

    See :func:`barsmith.operators.audit.reconcile_ticks`.  Both sides are parsed
    once and kept as ticks, since each is compared with the other.
    """
    shared_root(archive.sparkSession)
    return audit.reconcile_ticks(archived_ticks(archive).checkpoint(), read_ticks_csv(lines, keep_location=True).checkpoint())


def mend_tick_store(archive: DataFrame, lines: DataFrame, tick_root: str, stray_root: str, bars_root: str) -> DataFrame:
    """Mend a tick store from the raw archive of its feed, and the bars with it.

    The mended store at ``tick_root`` holds every archived record once, and each
    tick that only the store has.  Lines with prices that were never converted to
    USD go to ``stray_root``, with path and line number.  Bars are rebuilt for all
    days of either source; a ticker and day left without ticks keeps no bar.
    Returns the stored bars with their number of ``ticks``.
    """
    spark = archive.sparkSession
    shared_root(spark)
    recorded = archived_ticks(archive).select("ticker", "minute_ts", "bid", "ask", "date").checkpoint()
    envelopes = parse_envelopes(archive).where("readable").select("data")
    strays = R.unconverted_quotes(envelopes).distinct().checkpoint()
    stored = read_ticks_csv(lines, keep_location=True).checkpoint()
    audit.without_match(stored, strays, keep="left_semi").write.mode("overwrite").parquet(stray_root)
    unknown = audit.without_match(stored, recorded.unionByName(strays)).select(*recorded.columns).distinct()
    ticks = recorded.unionByName(unknown)
    overwrite_partitions(rebalance_by_day(ticks), tick_root, ["ticker", "date"])
    mended = read_store(spark, tick_root, "minute_ts timestamp, bid double, ask double, ticker string, date date")
    days = [row.date for row in stored.select("date").union(recorded.select("date")).distinct().collect()]
    return _counted_bars(mended, "price", bars_root, days)


def _counted_bars(ticks: DataFrame, tie_break: str, bars_root: str, days: Sequence[date] = ()) -> DataFrame:
    """Store the bars of ``ticks``, replacing ``days``; returns them as stored, with their number of ticks."""
    spark = ticks.sparkSession
    bars = B.daily_bars(ticks, tie_break, counted=True).persist(StorageLevel.DISK_ONLY)
    write_daily_bars(bars, bars_root, days)
    return bars.select("ticker", "date", "ticks").join(bars_as_doubles(read_stored_bars(spark, bars_root)), ["ticker", "date"])


def responses_to_bars(responses: DataFrame, root: str) -> DataFrame:
    """The whole collection side in one job: responses become records, a raw archive, ticks in USD and daily bars.

    Under ``root`` lie ``records``, ``unpublishable`` responses, ``archive``,
    ``ticks``, ``rejects`` and ``bars``.  Every store takes only what it lacks, so
    a second run adds nothing, and new responses extend the stores.  Returns the
    stored bars with their number of ``ticks``.
    """
    spark = responses.sparkSession
    publish_records(published_records(responses), f"{root}/records")
    unpublishable_responses(responses).write.mode("overwrite").parquet(f"{root}/unpublishable")
    published = spark.read.schema("response_id long, partition_key string, data string, published_at timestamp").parquet(f"{root}/records")
    records = published.select(F.col("response_id").alias("seq"), "partition_key", "data", F.col("published_at").alias("arrived_at"))
    verdicts = R.classify_records(records).persist(StorageLevel.DISK_ONLY)
    try:
        write_raw_archive(verdicts.where("has_first_price"), f"{root}/archive")
        store_verdicts(verdicts, f"{root}/ticks", f"{root}/rejects")
    finally:
        verdicts.unpersist()
    return _counted_bars(read_tick_store(spark, f"{root}/ticks"), "seq", f"{root}/bars")


def check_stored_bars(bars: DataFrame, lines: DataFrame, today: date | str | None = None) -> DataFrame:
    """Prices of stored bars before ``today`` (default: the current UTC day) that the tick store's lines contradict.

    See :func:`barsmith.operators.audit.wrong_bar_prices`.  Nothing is corrected;
    rolling up the days listed does that.
    """
    today = date.fromisoformat(str(today)) if today is not None else datetime.now(timezone.utc).date()
    right = B.daily_bars(read_ticks_csv(lines).where(F.col("date") < today), tie_break="price")
    return audit.wrong_bar_prices(distinct_bars(bars), right)


def date_bounds(start: str | None, end: str | None) -> tuple[Column, Column]:
    """Free-text bounds as DATE columns (null = unbounded)."""
    as_col = (lambda t: parse_date_bound(F.lit(t)) if t is not None else F.lit(None).cast("date"))
    return as_col(start), as_col(end)


def historical(bars: DataFrame, first: str, second: str | None, start: str | None, end: str | None,
               metrics: Sequence[str], shape: str = "wide") -> DataFrame:
    """Chosen metrics of one or two instruments over an inclusive date range.

    ``bars``: stored bars (any ticker case; identical repeats count once).
    ``shape="wide"`` lines the second instrument up on the first one's dates
    (``date, first_<m>..., second_<m>...``); ``shape="long"`` gives labelled
    series ``series, date, value``.  Rows come in order of time.
    """
    metrics = S.check_metrics(metrics)
    lo, hi = date_bounds(start, end)
    kept = S.filter_date_range(S.select_instruments(distinct_bars(bars), first, second), lo, hi)
    if shape == "wide":
        return S.compare_history(kept, first, second, metrics).orderBy("date")
    if shape == "long":
        return S.order_series(S.label_series(kept, metrics), series="series")
    raise ValueError("shape must be 'wide' or 'long'")


def minute_series(ticks: DataFrame) -> DataFrame:
    """Per-minute mean bid and ask of tick-store ticks with US/Pacific local time."""
    means = B.minute_mean(ticks)
    return S.with_local_time(means).select("ticker", "minute_ts", "local_ts", "bid", "ask")


def _trailing_days(now: datetime | str, hours: int) -> tuple[datetime, list[date]]:
    """``now`` as a datetime, and the UTC days that the ``hours`` before it touch."""
    now = datetime.fromisoformat(now) if isinstance(now, str) else now
    start = now - timedelta(hours=hours)
    return now, [start.date() + timedelta(days=i) for i in range((now.date() - start.date()).days + 1)]


def last_24_hours(lines: DataFrame, first: str, second: str | None, now: datetime | str,
                  hours: int = 24) -> DataFrame:
    """Per-minute bid and ask of one or two instruments over ``(now - 24h, now]``, with local time.

    Reads only the chosen tickers' files of the UTC days the window touches.
    Rows come by ticker, in order of time.
    """
    now, days = _trailing_days(now, hours)
    ticks = scan_ticks(lines, S.instrument_list(first, second), days)
    return S.order_series(minute_series(S.trailing_window(ticks, now, hours)), "minute_ts")


def last_24_hours_live(spark: SparkSession, tick_root: str, first: str, second: str | None, now: datetime | str,
                       hours: int = 24) -> DataFrame:
    """:func:`last_24_hours` from the typed tick store, as the ingest writes it.

    Reads only the partitions of the chosen tickers and of the UTC days the window touches.
    """
    now, days = _trailing_days(now, hours)
    ticks = read_tick_store(spark, tick_root).where(F.col("ticker").isin(S.instrument_list(first, second)) & F.col("date").isin(days))
    return S.order_series(minute_series(S.trailing_window(ticks, now, hours)), "minute_ts")


def answer_daily_requests(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every last-24-hours request answered from tick-store ticks; only days that some request touches are averaged."""
    return Q.answer_daily_requests(requests, minute_series(Q.requested_ticks(requests, ticks)))


def answer_requests_by_mode(requests: DataFrame, bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Answer all form requests, of both modes, in one job.

    Returns ``request_id, mode, status, series, date, minute_ts, local_ts,
    value``: daily values have a date, last-24-hours values a minute.  A
    request without answers has one row, null from ``series`` on.  Each series
    comes in order of time.
    """
    bound = Q.validate_requests(requests)
    stored = distinct_bars(bars)
    by_day = Q.answer_historical_requests(bound, stored).select(
        "request_id", F.lit("historical").alias("mode"), "series", "date", F.col("value").cast("double").alias("value"))
    shared_root(requests.sparkSession)
    means = minute_series(Q.requested_ticks(requests, ticks)).checkpoint()  # ticks are parsed once for both uses
    minutes = Q.answer_daily_requests(requests, means).unpivot(
        ["request_id", "ticker", "minute_ts", "local_ts"], list(B.SIDES), "side", "value")
    by_minute = minutes.withColumn("series", F.concat_ws("_", "ticker", "side")).withColumn("mode", F.lit("daily")).drop("ticker", "side")
    answers = by_day.unionByName(by_minute, allowMissingColumns=True).withColumn("status", F.lit("ok"))
    # The answers can be billions of rows, so requests without any are found from the requests alone.
    answered = Q.requests_with_bars(bound, stored).union(Q.requests_with_minutes(requests, means))
    unanswered = bound.select("request_id", "mode", "status").join(answered, "request_id", "left_anti")
    return answers.unionByName(unanswered, allowMissingColumns=True).select(
        "request_id", "mode", "status", "series", "date", "minute_ts", "local_ts", "value")


def day_minutes(lines: DataFrame, ticker: str, day: date | str) -> DataFrame:
    """One ticker's per-minute means for one UTC day (means taken within that day)."""
    ticks = scan_ticks(lines, [ticker], [day])
    return B.minute_mean(ticks).select("ticker", "minute_ts", "bid", "ask")


def publish_responses(spark: SparkSession, responses: DataFrame, target: str | None = None,
                      fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Publish API responses as one-line keyed records.

    Returns (published records, unpublishable responses).  With ``target``
    the records are appended there.
    """
    published = published_records(responses)
    if target is not None:
        publish_records(published, target, fmt)
    return published, unpublishable_responses(responses)
