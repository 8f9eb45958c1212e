"""Ready-made queries over a folder of the pipeline's tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``quote_records``, ``tick_lines``, ``archive_lines``, ``archive_tick_lines``,
``bar_history``, ``query_requests`` and ``api_responses`` as Parquet, and returns a
DataFrame.  The parameters a nightly run or the query form would pass
(a day, a pair of instruments, a date range, metrics) are fixed here so
each query can be run, timed and checked as is.  Queries that write
(the tick store, bar table, archive, streams) write into a fresh folder
under ``spark.checkpoint.dir`` and return what reads back from it.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numbers import format_tick_line as format_tick_line_of
from barsmith.functions.payload import canonical_json as canonical_json_of
from barsmith.functions.payload import parse_payload
from barsmith.functions.times import day_key as day_key_of
from barsmith.functions.times import epoch_to_minute as epoch_to_minute_of
from barsmith.functions.times import parse_date_bound as parse_date_bound_of
from barsmith.functions.times import to_local_time as to_local_time_of
from barsmith.operators import audit
from barsmith.operators import bars as B
from barsmith.operators import records as R
from barsmith.operators import requests as Q
from barsmith.operators import series as S
from barsmith.operators.crosses import convert_cross_quotes as convert_crosses
from barsmith.plans import jobs as J
from barsmith.schemas import BAR_METRICS, RECORDS
from barsmith.session import run_folder, use_utc
from barsmith.sinks.archive import read_raw_archive
from barsmith.sinks.archive import write_raw_archive as write_raw_archive_to
from barsmith.sinks.bars import bars_as_doubles, exact_bars, read_stored_bars
from barsmith.sinks.bars import write_daily_bars as write_daily_bars_to
from barsmith.sinks.files import path_exists
from barsmith.sinks.tick_buffer import read_buffered_ticks
from barsmith.sinks.ticks import read_tick_store
from barsmith.sinks.ticks import write_ticks as write_ticks_to
from barsmith.sources import bar_store
from barsmith.sources import tick_store as T
from barsmith.sources.tables import read_table
from barsmith.streaming import ingest as SI
from barsmith.streaming.bars import dropped_quotes as dropped_quotes_of
from barsmith.streaming.bars import keep_bars_current as start_current_bars
from barsmith.streaming.bars import read_streamed_bars
from barsmith.streaming.bars import stream_daily_bars as start_bar_stream
from barsmith.streaming.consumer import run_consumer
from barsmith.streaming.sources import stream_stored_records

ROLLUP_DAY = "2024-02-14"


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _records(spark, root):
    return _load(spark, root, "quote_records")


def _lines(spark, root):
    return _load(spark, root, "tick_lines")


@lru_cache(maxsize=8)
def _laid_out_lines(spark, root):
    store = f"{run_folder(spark, 'line-store')}/lines"
    T.lay_out_lines(_lines(spark, root), store)
    return store


def _line_store(spark, root):
    """The tick_lines table laid out by day: made once in a session, then shared by all queries for some days only.

    It is made again if the shared folder was cleared in the meantime.
    """
    use_utc(spark)
    if not path_exists(spark, _laid_out_lines(spark, root)):
        _laid_out_lines.cache_clear()
    return T.read_line_store(spark, _laid_out_lines(spark, root))


def _bars(spark, root):
    return _load(spark, root, "bar_history")


def _record_ticks(spark, root, swap_sides=False, dedupe=False, keep=()):
    return R.ticks_from_records(_records(spark, root), swap_sides=swap_sides, dedupe=dedupe, keep=keep)


def _stream(spark, root, per_trigger=1_000_000):
    """The quote_records table read as a record stream, at most ``per_trigger`` records at a time."""
    return stream_stored_records(_records(spark, root), f"{run_folder(spark, 'landing')}/records", per_trigger)


# ---- rollups and the bar table ------------------------------------------------

def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll one UTC day of the tick store into bars and store them (day 2024-02-14)."""
    return J.daily_rollup(_line_store(spark, root), run_folder(spark, "bars"), ROLLUP_DAY)


def rollup_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Backfill bars for every day in the tick store in one pass."""
    return bars_as_doubles(J.rollup_days(_lines(spark, root), run_folder(spark, "bars")))


def fill_missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of tickers and days before 2024-04-01 that have ticks but no stored bar, added to the bar table."""
    target = run_folder(spark, "filled-bars")
    write_daily_bars_to(_bars(spark, root), target)
    return J.fill_missing_bars(_lines(spark, root), target, "2024-04-01")


def keep_bars_current(spark: SparkSession, root: str) -> DataFrame:
    """The bar table after the record stream has refreshed every day that its quotes touch."""
    out = run_folder(spark, "current-bars")
    start_current_bars(_stream(spark, root), f"{out}/ticks", f"{out}/rejects", f"{out}/bars", f"{out}/checkpoint",
                       "availableNow").awaitTermination()
    return bars_as_doubles(read_stored_bars(spark, f"{out}/bars"))


def write_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Store all days' bars with exact decimal prices and read the table back."""
    target = run_folder(spark, "bars")
    bars = B.daily_bars(T.read_ticks_csv(_lines(spark, root)), tie_break="price")
    write_daily_bars_to(bars, target)
    return read_stored_bars(spark, target)


def read_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars as one typed table with upper-case tickers and DOUBLE prices."""
    return bar_store.read_daily_bars(_bars(spark, root))


def stream_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of each closed day from the record stream, 10 minutes of lateness."""
    out = run_folder(spark, "stream-bars")
    start_bar_stream(_stream(spark, root), f"{out}/bars", f"{out}/checkpoint", "10 minutes",
                     "availableNow").awaitTermination()
    return read_streamed_bars(spark, f"{out}/bars").select("ticker", "date", *BAR_METRICS)


def dropped_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Tickers and days whose streamed bar lacks late quotes, with bars streamed from 2,000 records at a time."""
    out = run_folder(spark, "dropped-quotes")
    start_bar_stream(_stream(spark, root, 2_000), f"{out}/bars", f"{out}/checkpoint", "10 minutes",
                     "availableNow").awaitTermination()
    return dropped_quotes_of(_records(spark, root), read_streamed_bars(spark, f"{out}/bars"))


# ---- the tick store -----------------------------------------------------------

def load_tick_store(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks of every good line, with path and line number; bad lines set aside."""
    lines = _lines(spark, root)
    T.bad_tick_lines(lines).write.parquet(f"{run_folder(spark, 'bad-tick-lines')}/lines")
    return T.read_ticks_csv(lines, keep_location=True)


def read_ticks_csv(spark: SparkSession, root: str) -> DataFrame:
    """Tick lines parsed into ``ticker, minute_ts, bid, ask, date`` (repeats kept)."""
    return T.read_ticks_csv(_lines(spark, root))


def scan_day(spark: SparkSession, root: str) -> DataFrame:
    """All instruments' ticks of 2024-02-14, from that day's files only."""
    return T.scan_day(_line_store(spark, root), ROLLUP_DAY)


def scan_instrument_days(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of EUR and JPY on 2024-02-13 and 2024-02-14, from those files only."""
    return T.scan_instrument_days(_line_store(spark, root), ["eur", "JPY"], ["2024-02-13", "2024-02-14"])


def compact_tick_store(spark: SparkSession, root: str) -> DataFrame:
    """The tick store rewritten with every tick once, and how many lines held it."""
    out = run_folder(spark, "compact-ticks")
    return J.compact_tick_store(_lines(spark, root), f"{out}/ticks", f"{out}/bad-lines")


def tick_store_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day, the minutes without a tick between the first and the last one."""
    return audit.tick_gaps(T.read_ticks_csv(_lines(spark, root)))


def archive_vs_ticks_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Archived records missing from their tick store, and stored ticks without an archived record."""
    return J.reconcile_archive(_load(spark, root, "archive_lines"), _load(spark, root, "archive_tick_lines"))


def mend_tick_store(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the archive's tick store after lost ticks returned and repeated and unconverted lines went."""
    out = run_folder(spark, "mended")
    return J.mend_tick_store(_load(spark, root, "archive_lines"), _load(spark, root, "archive_tick_lines"),
                             f"{out}/ticks", f"{out}/strays", f"{out}/bars")


def check_stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every wrong or missing price of the stored bars before 2024-04-01, with the right one beside it."""
    return J.check_stored_bars(_bars(spark, root), _lines(spark, root), "2024-04-01")


def minute_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute mean bid and ask of every ticker, with US/Pacific local time."""
    return J.minute_series(T.read_ticks_csv(_lines(spark, root)))


def last_24_hours(spark: SparkSession, root: str) -> DataFrame:
    """EUR and JPY by minute over the 24 hours before 2024-03-15 12:00 UTC."""
    return J.last_24_hours(_line_store(spark, root), "eur", "jpy", "2024-03-15 12:00:00")


def last_24_hours_live(spark: SparkSession, root: str) -> DataFrame:
    """EUR and JPY by minute over the 24 hours before 2024-03-15 12:00 UTC, from the store that the ingest writes."""
    target = f"{run_folder(spark, 'live-ticks')}/ticks"
    J.ingest_records_batch(_records(spark, root), target)
    return J.last_24_hours_live(spark, target, "eur", "jpy", "2024-03-15 12:00:00")


def trailing_window(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's minutes in (2024-02-19 00:00, 2024-02-20 00:00], from two days' files."""
    ticks = T.scan_ticks(_line_store(spark, root), None, ["2024-02-19", "2024-02-20"])
    means = B.minute_mean(S.trailing_window(ticks, "2024-02-20 00:00:00"))
    return means.select("ticker", "minute_ts", "bid", "ask")


def union_days(spark: SparkSession, root: str) -> DataFrame:
    """EUR's minutes of 2024-02-19 followed by those of 2024-02-20."""
    lines = _line_store(spark, root)
    yesterday = J.day_minutes(lines, "EUR", "2024-02-19").withColumn("day", F.lit("yesterday"))
    today = J.day_minutes(lines, "EUR", "2024-02-20").withColumn("day", F.lit("today"))
    return S.union_days(yesterday, today)


def overlay_instruments(spark: SparkSession, root: str) -> DataFrame:
    """EUR's and XAU's minutes of 2024-02-20 stacked, each on its own time axis."""
    lines = _line_store(spark, root)
    return S.overlay_instruments(J.day_minutes(lines, "EUR", "2024-02-20"),
                                 J.day_minutes(lines, "XAU", "2024-02-20"))


# ---- records, quotes and ticks -------------------------------------------------

def valid_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose payload has a first price element (copies kept)."""
    return R.valid_records(_records(spark, root))


def extract_quote(spark: SparkSession, root: str) -> DataFrame:
    """The four quote fields of each record's first price, one row per seq."""
    return R.extract_quote(_records(spark, root))


def normalize_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Quotes in US dollars under a three-letter ticker (reciprocals, sides kept)."""
    return R.normalize_to_usd(R.extract_quote(_records(spark, root)))


def normalize_to_usd_swapped(spark: SparkSession, root: str) -> DataFrame:
    """Quotes in US dollars with sides swapped on inversion."""
    return R.normalize_to_usd(R.extract_quote(_records(spark, root)), swap_sides=True)


def convert_cross_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of pairs without USD as USD ticks, through the second currency's dollar price at that moment."""
    return convert_crosses(_records(spark, root))


def epoch_to_minute(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's epoch microseconds and its UTC minute."""
    quotes = R.extract_quote(_records(spark, root))
    return quotes.select("seq", "time_us", epoch_to_minute_of(F.col("time_us")).alias("minute_ts"))


def day_key(spark: SparkSession, root: str) -> DataFrame:
    """Folder day keys of each tick's day and of the day before."""
    ticks = _record_ticks(spark, root, dedupe=True)
    return ticks.select("seq", day_key_of(F.col("date")).alias("day_key"),
                        day_key_of(F.col("date"), 1).alias("prev_day_key"))


def format_tick_line(spark: SparkSession, root: str) -> DataFrame:
    """Each tick rendered as the tick store's CSV line."""
    ticks = _record_ticks(spark, root, dedupe=True)
    line = format_tick_line_of(F.col("ticker"), F.col("minute_ts"), F.col("bid"), F.col("ask"))
    return ticks.select("seq", line.alias("line"))



def split_sides(spark: SparkSession, root: str) -> DataFrame:
    """Each tick as a bid row and an ask row."""
    ticks = _record_ticks(spark, root, dedupe=True)
    return B.split_sides(ticks).select("seq", "ticker", "minute_ts", "date", "side", "price")


def to_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct tick minute with its US/Pacific wall-clock time."""
    minutes = B.distinct_minutes(_record_ticks(spark, root))
    return minutes.select("minute_ts", to_local_time_of(F.col("minute_ts")).alias("local_ts"))


def opening_values(spark: SparkSession, root: str) -> DataFrame:
    """Each day's opening bid and ask per ticker and the minute it came."""
    return B.opening_values(_record_ticks(spark, root))


def closing_values(spark: SparkSession, root: str) -> DataFrame:
    """Each day's closing bid and ask per ticker and the minute it came."""
    return B.closing_values(_record_ticks(spark, root))


def max_values(spark: SparkSession, root: str) -> DataFrame:
    """Each day's highest bid and ask per ticker and the earliest minute it occurred."""
    return B.max_values(_record_ticks(spark, root))


def min_values(spark: SparkSession, root: str) -> DataFrame:
    """Each day's lowest bid and ask per ticker and the earliest minute it occurred."""
    return B.min_values(_record_ticks(spark, root))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, max, min and close of bid and ask per ticker from the record feed."""
    return B.daily_bars(_record_ticks(spark, root))


def daily_bars_swapped(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with sides swapped on inversion, so every bid sits below its ask."""
    return B.daily_bars(_record_ticks(spark, root, swap_sides=True))


def to_exact_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Daily bar prices as DECIMAL(38,20) of their printed digits."""
    return exact_bars(B.daily_bars(_record_ticks(spark, root)))


def minute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean bid and ask per ticker and minute from the record feed (each seq once)."""
    return B.minute_mean(_record_ticks(spark, root), dedupe_seq=True)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and quote day: ticks, ticks that arrived after the day closed, last arrival."""
    return B.late_arrival_report(_record_ticks(spark, root, keep=("arrived_at",)))


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records, each with its reason, written to a quarantine table."""
    target = f"{run_folder(spark, 'quarantine')}/records"
    R.quarantine_records(_records(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per UTC arrival day and reason."""
    return R.reject_summary(_records(spark, root))


def ingest_records_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the tick store from all stored records, same rules as the stream."""
    out = run_folder(spark, "ingest-batch")
    return J.ingest_records_batch(_records(spark, root), f"{out}/ticks", f"{out}/rejects")


def write_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Append ticks to a store by ticker and quote day, each record once, and read it back."""
    target = f"{run_folder(spark, 'tick-store')}/ticks"
    write_ticks_to(_record_ticks(spark, root), target)
    return read_tick_store(spark, target)


def write_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store passing records as JSON envelope lines by arrival day and read them back."""
    target = f"{run_folder(spark, 'archive')}/raw"
    write_raw_archive_to(R.valid_records(_records(spark, root)), target)
    return read_raw_archive(spark, target)


def replay_archive_to_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ticks from the raw archive lines."""
    ticks, _ = J.replay_archive_to_ticks(_load(spark, root, "archive_lines"),
                                         f"{run_folder(spark, 'replay')}/ticks")
    return ticks


# ---- streams --------------------------------------------------------------------

def read_record_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record read once through the stream source into a table."""
    out = run_folder(spark, "record-stream")
    query = (_stream(spark, root).writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
             .start(f"{out}/records"))
    query.awaitTermination()
    return spark.read.schema(RECORDS).parquet(f"{out}/records")


def ingest_quote_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream records into the tick store and quarantine; the tick store read back."""
    out = run_folder(spark, "ingest-stream")
    SI.ingest_quote_stream(_stream(spark, root), f"{out}/ticks", f"{out}/rejects", f"{out}/checkpoints",
                           "availableNow").awaitTermination()
    return read_tick_store(spark, f"{out}/ticks")


def ingest_small_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stream records in batches of 2,000 into a tick store that settles every fourth of them; the store read back."""
    out = run_folder(spark, "small-batches")
    SI.ingest_small_batches(_stream(spark, root, 2_000), f"{out}/ticks", f"{out}/rejects", f"{out}/checkpoint",
                            "availableNow", settle_every=4).awaitTermination()
    return read_buffered_ticks(spark, f"{out}/ticks")


def archive_raw_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream records with a first price into the raw archive; the archive read back."""
    out = run_folder(spark, "archive-stream")
    SI.archive_raw_stream(_stream(spark, root), f"{out}/archive", f"{out}/checkpoint",
                          "availableNow").awaitTermination()
    return SI.read_archive_sink(spark, f"{out}/archive")


def fan_out_stream(spark: SparkSession, root: str) -> DataFrame:
    """One stream into the archive and the tick store; per seq, where it went."""
    out = run_folder(spark, "fan-out")
    SI.fan_out(_stream(spark, root), f"{out}/archive", f"{out}/ticks", f"{out}/rejects",
               f"{out}/checkpoints", "availableNow").await_all()
    archived = SI.read_archive_sink(spark, f"{out}/archive").select("seq", F.lit(True).alias("archived"))
    ticked = read_tick_store(spark, f"{out}/ticks").select("seq", F.lit(None).cast("string").alias("reason"))
    rejected = SI.read_rejects(spark, f"{out}/rejects").select("seq", "reason")
    outcomes = ticked.unionByName(rejected)
    joined = outcomes.join(archived, "seq", "left")
    return joined.select("seq", F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
                         F.col("reason").isNull().alias("ticked"), "reason")


def custom_consumer(spark: SparkSession, root: str) -> DataFrame:
    """A user consumer: keep records with a first price, count them per partition key and batch."""
    out = run_folder(spark, "consumer")

    def process(records: DataFrame) -> DataFrame:
        inspected = R.inspect_records(records)
        return inspected.groupBy("partition_key").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reason").isNull()).alias("good_quotes"),
        )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/counts/batch_id={batch_id}")

    has_price = parse_payload(F.col("data"))["structural"].isNull()
    run_consumer(_stream(spark, root), process, sink, f"{out}/checkpoint", has_price, "availableNow").awaitTermination()
    return spark.read.parquet(f"{out}/counts")


# ---- API responses ---------------------------------------------------------------

def canonical_json(spark: SparkSession, root: str) -> DataFrame:
    """Response bodies that parse as JSON, re-serialised on one line."""
    responses = _load(spark, root, "api_responses")
    data = canonical_json_of(F.col("body"))
    return responses.select("response_id", data.alias("data")).where(F.col("data").isNotNull())


def publish_responses(spark: SparkSession, root: str) -> DataFrame:
    """Publish responses whose body is a JSON object as keyed records; read the target back."""
    out = run_folder(spark, "published")
    _, unpublishable = J.publish_responses(spark, _load(spark, root, "api_responses"), f"{out}/records")
    unpublishable.write.parquet(f"{out}/unpublishable")
    return spark.read.parquet(f"{out}/records")


def responses_to_bars(spark: SparkSession, root: str) -> DataFrame:
    """From fetched responses to stored daily bars, through published records, the archive and the tick store."""
    return J.responses_to_bars(_load(spark, root, "api_responses"), run_folder(spark, "collected"))


# ---- stored bars and the query form ----------------------------------------------

def select_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of XAU (no second instrument), tickers upper-cased."""
    return bar_store.normalize_bars(S.select_instruments(_bars(spark, root), "XAU", "no_thanks"))


def select_metrics(spark: SparkSession, root: str) -> DataFrame:
    """EUR's dates with close_ask and open_bid, in that order."""
    eur = S.select_instruments(_bars(spark, root), "eur")
    return S.select_metrics(eur, ["close_ask", "open_bid"])


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with '2023 06 01' <= date <= '2024-1-31' (repeats kept)."""
    lo, hi = J.date_bounds("2023 06 01", "2024-1-31")
    return bar_store.normalize_bars(S.filter_date_range(_bars(spark, root), lo, hi))


def label_series(spark: SparkSession, root: str) -> DataFrame:
    """open_bid and max_ask of every stored row as labelled series."""
    return S.label_series(bar_store.normalize_bars(_bars(spark, root)), ["open_bid", "max_ask"])


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """close_bid series of every ticker in ascending date order."""
    bars = bar_store.normalize_bars(_bars(spark, root)).select("ticker", "date", "close_bid")
    return S.order_series(bars)


def compare_history(spark: SparkSession, root: str) -> DataFrame:
    """XAU's open_bid and close_ask with EUR's beside them on XAU's dates."""
    return S.compare_history(bar_store.distinct_bars(_bars(spark, root)), "xau", "eur", ["open_bid", "close_ask"])


def historical_query(spark: SparkSession, root: str) -> DataFrame:
    """EUR and JPY close_bid and max_ask side by side, 2023/06/01 to 2024-01-31."""
    return J.historical(_bars(spark, root), "eur", "jpy", "2023/06/01", "2024-01-31",
                        ["close_bid", "max_ask"], shape="wide")


def historical_long_series(spark: SparkSession, root: str) -> DataFrame:
    """EUR and JPY open_bid and min_ask up to '2024 1 31' as labelled series."""
    return J.historical(_bars(spark, root), "eur", "jpy", "", "2024 1 31", ["open_bid", "min_ask"], shape="long")


def parse_date_bound(spark: SparkSession, root: str) -> DataFrame:
    """Each request's free-text bounds parsed into dates."""
    requests = _load(spark, root, "query_requests")
    return requests.select("request_id", parse_date_bound_of(F.col("start_date")).alias("start"),
                           parse_date_bound_of(F.col("end_date")).alias("end"))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every form request bound and given a status."""
    return Q.validate_requests(_load(spark, root, "query_requests"))


def answer_historical_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every valid historical request answered against stored bars in one job."""
    bound = Q.validate_requests(_load(spark, root, "query_requests"))
    return Q.answer_historical_requests(bound, bar_store.distinct_bars(_bars(spark, root)))


def answer_daily_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every last-24-hours request answered with its own request time as now."""
    requests = _load(spark, root, "query_requests")
    return J.answer_daily_requests(requests, T.read_ticks_csv(Q.requested_lines(requests, _line_store(spark, root))))


def answer_requests_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Every form request, of either mode, with its status and its answers."""
    return J.answer_requests_by_mode(
        _load(spark, root, "query_requests"), _bars(spark, root), T.read_ticks_csv(_lines(spark, root)))
