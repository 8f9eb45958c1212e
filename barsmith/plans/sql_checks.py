"""What some of the ready-made queries return, restated in plain SQL for DuckDB.

The statements read the pipeline's tables as views named after them
(``quote_records``, ``tick_lines``, ``bar_history``, ``query_requests``) and
restate each query's rules without the Spark code, so the two can be
compared row by row.  Timestamps are UTC.
"""

from __future__ import annotations

# Accepted record ticks: first price element of a JSON object payload,
# integer time, finite prices above zero, a USD pair; one row per seq.
PARSED_TICKS = """
WITH r AS (SELECT DISTINCT seq, data, arrived_at FROM {records}),
q AS (
  SELECT seq, arrived_at,
         json_extract_string(data, '$.prices[0].instrument') AS instrument,
         json_extract_string(data, '$.prices[0].time') AS t,
         TRY_CAST(json_extract_string(data, '$.prices[0].bid') AS DOUBLE) AS b,
         TRY_CAST(json_extract_string(data, '$.prices[0].ask') AS DOUBLE) AS a
  FROM r
  WHERE json_valid(data) AND json_type(data) = 'OBJECT'
),
good AS (
  SELECT seq, arrived_at, instrument, CAST(t AS BIGINT) AS time_us, b AS bid, a AS ask
  FROM q
  WHERE instrument IS NOT NULL AND regexp_full_match(t, '-?[0-9]{1,19}') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    AND b > 0 AND isfinite(b) AND a > 0 AND isfinite(a)
),
usd AS (
  SELECT seq, arrived_at, time_us,
         CASE WHEN regexp_full_match(instrument, 'USD_[A-Z]{3}') THEN substr(instrument, 5, 3)
              WHEN regexp_full_match(instrument, '[A-Z]{3}_USD') THEN substr(instrument, 1, 3) END AS ticker,
         CASE WHEN regexp_full_match(instrument, 'USD_[A-Z]{3}') THEN 1.0 / bid ELSE bid END AS bid,
         CASE WHEN regexp_full_match(instrument, 'USD_[A-Z]{3}') THEN 1.0 / ask ELSE ask END AS ask,
         CASE WHEN regexp_full_match(instrument, 'USD_[A-Z]{3}') THEN 1.0 / ask ELSE bid END AS swapped_bid,
         CASE WHEN regexp_full_match(instrument, 'USD_[A-Z]{3}') THEN 1.0 / bid ELSE ask END AS swapped_ask
  FROM good
),
ticks AS (
  SELECT seq, arrived_at, time_us, ticker, bid, ask, swapped_bid, swapped_ask,
         make_timestamp(time_us - (time_us % 60000000)) AS minute_ts,
         CAST(make_timestamp(time_us - (time_us % 60000000)) AS DATE) AS date
  FROM usd WHERE ticker IS NOT NULL
)
"""

RECORD_TICKS = PARSED_TICKS.replace("{records}", "quote_records")

DAILY_BARS_SQL = RECORD_TICKS + """
SELECT ticker, date,
       arg_min(bid, (minute_ts, seq)) AS open_bid, arg_min(ask, (minute_ts, seq)) AS open_ask,
       max(bid) AS max_bid, max(ask) AS max_ask, min(bid) AS min_bid, min(ask) AS min_ask,
       arg_max(bid, (minute_ts, seq)) AS close_bid, arg_max(ask, (minute_ts, seq)) AS close_ask
FROM ticks GROUP BY ticker, date
"""

DAILY_BARS_SWAPPED_SQL = RECORD_TICKS + """
SELECT ticker, date,
       arg_min(swapped_bid, (minute_ts, seq)) AS open_bid, arg_min(swapped_ask, (minute_ts, seq)) AS open_ask,
       max(swapped_bid) AS max_bid, max(swapped_ask) AS max_ask,
       min(swapped_bid) AS min_bid, min(swapped_ask) AS min_ask,
       arg_max(swapped_bid, (minute_ts, seq)) AS close_bid, arg_max(swapped_ask, (minute_ts, seq)) AS close_ask
FROM ticks GROUP BY ticker, date
"""

SIDES = """,
sides AS (
  SELECT seq, ticker, minute_ts, date, 'bid' AS side, bid AS price FROM ticks
  UNION ALL
  SELECT seq, ticker, minute_ts, date, 'ask' AS side, ask AS price FROM ticks
)
"""

OPENING_VALUES_SQL = RECORD_TICKS + SIDES + """
SELECT ticker, date, side, arg_min(price, (minute_ts, seq)) AS price, min(minute_ts) AS minute_ts
FROM sides GROUP BY ticker, date, side
"""

CLOSING_VALUES_SQL = RECORD_TICKS + SIDES + """
SELECT ticker, date, side, arg_max(price, (minute_ts, seq)) AS price, max(minute_ts) AS minute_ts
FROM sides GROUP BY ticker, date, side
"""

MAX_VALUES_SQL = RECORD_TICKS + SIDES + """
SELECT s.ticker, s.date, s.side, m.price, min(s.minute_ts) AS minute_ts
FROM sides s JOIN (SELECT ticker, date, side, max(price) AS price FROM sides GROUP BY ALL) m
  ON s.ticker = m.ticker AND s.date = m.date AND s.side = m.side AND s.price = m.price
GROUP BY s.ticker, s.date, s.side, m.price
"""

MIN_VALUES_SQL = RECORD_TICKS + SIDES + """
SELECT s.ticker, s.date, s.side, m.price, min(s.minute_ts) AS minute_ts
FROM sides s JOIN (SELECT ticker, date, side, min(price) AS price FROM sides GROUP BY ALL) m
  ON s.ticker = m.ticker AND s.date = m.date AND s.side = m.side AND s.price = m.price
GROUP BY s.ticker, s.date, s.side, m.price
"""

SPLIT_SIDES_SQL = RECORD_TICKS + SIDES + """
SELECT seq, ticker, minute_ts, date, side, price FROM sides
"""

MINUTE_MEAN_SQL = RECORD_TICKS + """
SELECT ticker, minute_ts, avg(bid) AS bid, avg(ask) AS ask FROM ticks GROUP BY ticker, minute_ts
"""

NORMALIZE_TO_USD_SQL = RECORD_TICKS + """
SELECT seq, ticker, time_us, bid, ask FROM ticks
"""

INGESTED_TICKS_SQL = RECORD_TICKS + """
SELECT seq, ticker, minute_ts, bid, ask, date FROM ticks
"""

NORMALIZE_TO_USD_SWAPPED_SQL = RECORD_TICKS + """
SELECT seq, ticker, time_us, swapped_bid AS bid, swapped_ask AS ask FROM ticks
"""

EXTRACT_QUOTE_SQL = RECORD_TICKS + """
SELECT seq, instrument, time_us, bid, ask FROM good
"""

EPOCH_TO_MINUTE_SQL = RECORD_TICKS + """
SELECT seq, time_us, make_timestamp(time_us - (time_us % 60000000)) AS minute_ts FROM good
"""

DAY_KEY_SQL = RECORD_TICKS + """
SELECT seq, strftime(date, '%Y/%m/%d') AS day_key, strftime(date - INTERVAL 1 DAY, '%Y/%m/%d') AS prev_day_key
FROM ticks
"""

LATE_ARRIVAL_REPORT_SQL = RECORD_TICKS + """
SELECT ticker, date, count(*) AS ticks,
       count(*) FILTER (WHERE CAST(timezone('UTC', arrived_at) AS DATE) > date) AS late_ticks,
       max(arrived_at) AS last_arrival
FROM ticks GROUP BY ticker, date
"""

# Good tick-store lines: four fields, a real minute, finite prices above zero.
PARSED_LINES = """
f AS (SELECT path, line_no, string_split(line, ',') AS p FROM {lines}),
{ticks} AS (
  SELECT path, line_no, upper(trim(p[1])) AS ticker,
         CAST(strptime(p[2], '%Y-%m-%d %H:%M') AS TIMESTAMP) AS minute_ts,
         CAST(p[3] AS DOUBLE) AS bid, CAST(p[4] AS DOUBLE) AS ask,
         CAST(strptime(p[2], '%Y-%m-%d %H:%M') AS DATE) AS date
  FROM f
  WHERE len(p) = 4 AND regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
    AND try_strptime(p[2], '%Y-%m-%d %H:%M') IS NOT NULL
    AND TRY_CAST(p[3] AS DOUBLE) > 0 AND isfinite(TRY_CAST(p[3] AS DOUBLE))
    AND TRY_CAST(p[4] AS DOUBLE) > 0 AND isfinite(TRY_CAST(p[4] AS DOUBLE))
)
"""

TICK_LINE_TICKS = "WITH " + PARSED_LINES.replace("{lines}", "tick_lines").replace("{ticks}", "ticks")

READ_TICKS_CSV_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, bid, ask, date FROM ticks
"""

LOAD_TICK_STORE_SQL = TICK_LINE_TICKS + """
SELECT path, line_no, ticker, minute_ts, bid, ask, date FROM ticks
"""

SCAN_DAY_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, bid, ask, date FROM ticks
WHERE date = DATE '2024-02-14' AND path LIKE '%/2024/02/14/%'
"""

SCAN_INSTRUMENT_DAYS_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, bid, ask, date FROM ticks
WHERE ticker IN ('EUR', 'JPY') AND date IN (DATE '2024-02-13', DATE '2024-02-14')
  AND regexp_matches(path, '/(EUR|JPY)/2024/02/1[34]/')
"""

ROLLUP_BARS = """
SELECT ticker, date,
       arg_min(bid, (minute_ts, bid)) AS open_bid, arg_min(ask, (minute_ts, ask)) AS open_ask,
       max(bid) AS max_bid, max(ask) AS max_ask, min(bid) AS min_bid, min(ask) AS min_ask,
       arg_max(bid, (minute_ts, bid)) AS close_bid, arg_max(ask, (minute_ts, ask)) AS close_ask
FROM ticks {where} GROUP BY ticker, date
"""

ROLLUP_ALL_DAYS_SQL = TICK_LINE_TICKS + ROLLUP_BARS.format(where="")

DAILY_ROLLUP_SQL = TICK_LINE_TICKS + ROLLUP_BARS.format(where="WHERE date = DATE '2024-02-14'")

TRAILING_WINDOW_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, avg(bid) AS bid, avg(ask) AS ask FROM ticks
WHERE minute_ts > TIMESTAMP '2024-02-19 00:00:00' AND minute_ts <= TIMESTAMP '2024-02-20 00:00:00'
GROUP BY ticker, minute_ts
"""

UNION_DAYS_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, avg(bid) AS bid, avg(ask) AS ask,
       CASE WHEN date = DATE '2024-02-19' THEN 'yesterday' ELSE 'today' END AS day
FROM ticks WHERE ticker = 'EUR' AND date IN (DATE '2024-02-19', DATE '2024-02-20')
GROUP BY ticker, minute_ts, date
"""

OVERLAY_INSTRUMENTS_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, avg(bid) AS bid, avg(ask) AS ask FROM ticks
WHERE ticker IN ('EUR', 'XAU') AND date = DATE '2024-02-20'
GROUP BY ticker, minute_ts
"""

# Free-text date bound: yyyy/M/d, yyyy-M-d or yyyy M d (spaces may repeat).
DATE_BOUND = """
CASE WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
       OR regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
       OR regexp_full_match({s}, '[0-9]{{4}} +[0-9]{{1,2}} +[0-9]{{1,2}}')
     THEN CAST(try_strptime(regexp_replace(regexp_replace({s}, ' +', '-', 'g'), '/', '-', 'g'), '%Y-%m-%d') AS DATE)
END"""

PARSE_DATE_BOUND_SQL = f"""
SELECT request_id, {DATE_BOUND.format(s='start_date')} AS "start", {DATE_BOUND.format(s='end_date')} AS "end"
FROM query_requests
"""

METRICS = ["open_bid", "open_ask", "max_bid", "max_ask", "min_bid", "min_ask", "close_bid", "close_ask"]
_PRICES = ", ".join(METRICS)

READ_DAILY_BARS_SQL = f"""
SELECT upper(trim(ticker)) AS ticker, date, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in METRICS)}
FROM bar_history
"""

SELECT_INSTRUMENTS_SQL = f"""
SELECT upper(trim(ticker)) AS ticker, date, {_PRICES} FROM bar_history WHERE upper(trim(ticker)) = 'XAU'
"""

SELECT_METRICS_SQL = """
SELECT date, close_ask, open_bid FROM bar_history WHERE upper(trim(ticker)) = 'EUR'
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT upper(trim(ticker)) AS ticker, date, {_PRICES} FROM bar_history
WHERE date >= DATE '2023-06-01' AND date <= DATE '2024-01-31'
"""

LABEL_SERIES_SQL = """
SELECT upper(trim(ticker)) || '_open_bid' AS series, date, open_bid AS value FROM bar_history
UNION ALL
SELECT upper(trim(ticker)) || '_max_ask' AS series, date, max_ask AS value FROM bar_history
"""

DISTINCT_BARS = f"""
WITH b AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, date, {_PRICES} FROM bar_history)
"""

COMPARE_HISTORY_SQL = DISTINCT_BARS + """
SELECT x.date, x.open_bid AS first_open_bid, x.close_ask AS first_close_ask,
       e.open_bid AS second_open_bid, e.close_ask AS second_close_ask
FROM (SELECT * FROM b WHERE ticker = 'XAU') x
LEFT JOIN (SELECT * FROM b WHERE ticker = 'EUR') e ON x.date = e.date
"""

HISTORICAL_QUERY_SQL = DISTINCT_BARS + """
SELECT x.date, x.close_bid AS first_close_bid, x.max_ask AS first_max_ask,
       j.close_bid AS second_close_bid, j.max_ask AS second_max_ask
FROM (SELECT * FROM b WHERE ticker = 'EUR' AND date BETWEEN DATE '2023-06-01' AND DATE '2024-01-31') x
LEFT JOIN (SELECT * FROM b WHERE ticker = 'JPY') j ON x.date = j.date
"""

HISTORICAL_LONG_SERIES_SQL = DISTINCT_BARS + """
SELECT ticker || '_open_bid' AS series, date, open_bid AS value FROM b
WHERE ticker IN ('EUR', 'JPY') AND date <= DATE '2024-01-31'
UNION ALL
SELECT ticker || '_min_ask' AS series, date, min_ask AS value FROM b
WHERE ticker IN ('EUR', 'JPY') AND date <= DATE '2024-01-31'
"""

VALIDATE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, upper(trim(instrument_one)) AS "first",
         CASE WHEN instrument_two IS NULL OR lower(trim(instrument_two)) = 'no_thanks' THEN NULL
              ELSE upper(trim(instrument_two)) END AS "second",
         CASE WHEN data_range IN ('historical', 'daily') THEN data_range END AS mode,
         {DATE_BOUND.format(s='start_date')} AS "start",
         {DATE_BOUND.format(s='end_date')} AS "end",
         list_filter(values_to_show, lambda x, i: list_position(values_to_show, x) = i) AS metrics
  FROM query_requests
)
SELECT request_id, "first", "second", mode, "start", "end", metrics,
       CASE WHEN mode IS NULL THEN 'bad_mode'
            WHEN mode = 'historical' AND len(metrics) = 0 THEN 'no_metrics'
            WHEN mode = 'historical'
             AND len(list_filter(metrics, lambda m: m IS NULL OR NOT list_contains({METRICS!r}, m))) > 0
            THEN 'unknown_metric'
            ELSE 'ok' END AS status
FROM r
"""

FILL_MISSING_BARS_SQL = TICK_LINE_TICKS + ROLLUP_BARS.format(where="""
WHERE date < DATE '2024-04-01'
  AND (ticker, date) NOT IN (SELECT (upper(trim(ticker)), date) FROM bar_history)
""")

COMPACT_TICK_STORE_SQL = TICK_LINE_TICKS + """
SELECT ticker, minute_ts, bid, ask, date, count(*) AS copies FROM ticks GROUP BY ALL
"""

TICK_STORE_GAPS_SQL = TICK_LINE_TICKS + """,
m AS (SELECT DISTINCT ticker, date, minute_ts FROM ticks),
g AS (
  SELECT ticker, date, minute_ts,
         coalesce(date_diff('minute', minute_ts, lead(minute_ts) OVER (PARTITION BY ticker, date ORDER BY minute_ts)) - 1, 0) AS n
  FROM m
)
SELECT ticker, date, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, sum(n) AS empty_minutes, max(n) AS longest_gap,
       CASE WHEN max(n) > 0 THEN arg_max(minute_ts, (n, -epoch(minute_ts))) + INTERVAL 1 MINUTE END AS longest_gap_start
FROM g GROUP BY ticker, date
"""

LOCAL_TIME = "timezone('America/Los_Angeles', timezone('UTC', minute_ts))"

LAST_24_HOURS_LIVE_SQL = RECORD_TICKS + f"""
SELECT ticker, minute_ts, {LOCAL_TIME} AS local_ts, avg(bid) AS bid, avg(ask) AS ask
FROM ticks
WHERE ticker IN ('EUR', 'JPY') AND minute_ts > TIMESTAMP '2024-03-14 12:00:00' AND minute_ts <= TIMESTAMP '2024-03-15 12:00:00'
GROUP BY ticker, minute_ts
"""

ARCHIVED_RECORDS = """(
  SELECT json_extract_string(line, '$.SequenceNumber') AS seq, json_extract_string(line, '$.Data') AS data, NULL AS arrived_at
  FROM archive_lines WHERE json_valid(line)
)"""

ARCHIVE_VS_TICKS_SQL = (
    PARSED_TICKS.replace("{records}", ARCHIVED_RECORDS)
    + ","
    + PARSED_LINES.replace("{lines}", "archive_tick_lines").replace("{ticks}", "stored")
    + """,
pairs AS (
  SELECT t.seq, s.path, s.line_no FROM ticks t JOIN stored s
  ON t.ticker = s.ticker AND t.minute_ts = s.minute_ts AND abs(t.bid - s.bid) < 1e-9 * t.bid AND abs(t.ask - s.ask) < 1e-9 * t.ask
)
SELECT 'not_stored' AS finding, seq AS source, ticker, minute_ts, bid, ask FROM ticks WHERE seq NOT IN (SELECT seq FROM pairs)
UNION ALL
SELECT 'not_archived', path || ':' || line_no, ticker, minute_ts, bid, ask FROM stored
WHERE (path, line_no) NOT IN (SELECT (path, line_no) FROM pairs)
"""
)

ANSWER_REQUESTS_BY_MODE_SQL = TICK_LINE_TICKS + f""",
v AS ({VALIDATE_REQUESTS_SQL}),
chosen AS (
  SELECT v.*, "first" AS ticker FROM v WHERE status = 'ok'
  UNION ALL
  SELECT v.*, "second" AS ticker FROM v WHERE status = 'ok' AND "second" <> "first"
),
b AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, date, {_PRICES} FROM bar_history),
values_by_day AS (SELECT * FROM b UNPIVOT (value FOR metric IN ({_PRICES}))),
minutes AS (
  SELECT ticker, minute_ts, {LOCAL_TIME} AS local_ts, avg(bid) AS bid, avg(ask) AS ask FROM ticks GROUP BY ticker, minute_ts
),
values_by_minute AS (SELECT * FROM minutes UNPIVOT (value FOR side IN (bid, ask))),
answers AS (
  SELECT c.request_id, d.ticker || '_' || d.metric AS series, d.date, NULL AS minute_ts, NULL AS local_ts, CAST(d.value AS DOUBLE) AS value
  FROM chosen c JOIN values_by_day d ON c.ticker = d.ticker AND list_contains(c.metrics, d.metric)
  WHERE c.mode = 'historical' AND (c."start" IS NULL OR d.date >= c."start") AND (c."end" IS NULL OR d.date <= c."end")
  UNION ALL
  SELECT c.request_id, m.ticker || '_' || m.side, NULL, m.minute_ts, m.local_ts, m.value
  FROM chosen c JOIN query_requests q ON q.request_id = c.request_id JOIN values_by_minute m ON c.ticker = m.ticker
  WHERE c.mode = 'daily' AND m.minute_ts <= timezone('UTC', q.requested_at)
    AND m.minute_ts > timezone('UTC', q.requested_at) - INTERVAL 24 HOURS
)
SELECT v.request_id, v.mode, v.status, a.series, a.date, a.minute_ts, a.local_ts, a.value
FROM v LEFT JOIN answers a ON v.request_id = a.request_id
"""

CHECK_STORED_BARS_SQL = TICK_LINE_TICKS + ",\nright_bars AS (" + ROLLUP_BARS.format(where="WHERE date < DATE '2024-04-01'") + "),\n" + f"""
stored AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, date, {_PRICES} FROM bar_history),
prices AS (
""" + "\nUNION ALL\n".join(
    f"SELECT r.ticker, r.date, '{m}' AS metric, s.{m} AS stored, r.{m} AS expected FROM right_bars r LEFT JOIN stored s USING (ticker, date)"
    for m in METRICS
) + """)
SELECT * FROM prices
WHERE stored IS NULL OR (abs(CAST(stored AS DOUBLE) - expected) > 1e-9 * expected AND abs(CAST(stored AS DOUBLE) - expected) > 1e-12)
"""

CONVERT_CROSS_QUOTES_SQL = RECORD_TICKS + """,
crosses AS (
  SELECT seq, time_us, instrument[1:3] AS ticker, instrument[5:7] AS currency, bid, ask FROM good
  WHERE regexp_full_match(instrument, '[A-Z]{3}_[A-Z]{3}') AND seq NOT IN (SELECT seq FROM ticks)
),
rated AS (
  SELECT c.seq, arg_max(t, (t.time_us, t.seq)) AS rate
  FROM crosses c JOIN ticks t ON t.ticker = c.currency AND t.time_us <= c.time_us GROUP BY c.seq
)
SELECT seq, ticker, make_timestamp(time_us - (time_us % 60000000)) AS minute_ts, bid * rate.swapped_bid AS bid,
       ask * rate.swapped_ask AS ask, CAST(make_timestamp(time_us) AS DATE) AS date, rate.seq AS rate_seq
FROM crosses LEFT JOIN rated USING (seq)
"""

RESPONSES_TO_BARS_SQL = PARSED_TICKS.replace("{records}", """(
  SELECT response_id AS seq, body AS data, fetched_at AS arrived_at FROM api_responses WHERE json_valid(body)
)""") + """
SELECT ticker, date, count(*) AS ticks,
       arg_min(bid, (minute_ts, seq)) AS open_bid, arg_min(ask, (minute_ts, seq)) AS open_ask,
       max(bid) AS max_bid, max(ask) AS max_ask, min(bid) AS min_bid, min(ask) AS min_ask,
       arg_max(bid, (minute_ts, seq)) AS close_bid, arg_max(ask, (minute_ts, seq)) AS close_ask
FROM ticks GROUP BY ticker, date
"""

# A line of the store is a record's tick if both prices differ by less than a billionth.
MEND_TICK_STORE_SQL = (
    PARSED_TICKS.replace("{records}", ARCHIVED_RECORDS).replace("ticks AS (", "recorded AS (") + ",\n"
    + PARSED_LINES.replace("{lines}", "archive_tick_lines").replace("{ticks}", "line_ticks") + """,
known AS (
  SELECT ticker, minute_ts, bid, ask FROM recorded
  UNION ALL
  SELECT instrument[1:3], make_timestamp(time_us - (time_us % 60000000)), bid, ask FROM good
  WHERE NOT regexp_full_match(instrument, 'USD_[A-Z]{3}|[A-Z]{3}_USD')
),
ticks AS (
  SELECT ticker, minute_ts, bid, ask, date FROM recorded
  UNION ALL
  SELECT DISTINCT ticker, minute_ts, bid, ask, date FROM line_ticks l WHERE NOT EXISTS (
    SELECT 1 FROM known k WHERE k.ticker = l.ticker AND k.minute_ts = l.minute_ts
      AND abs(k.bid - l.bid) < 1e-9 * l.bid AND abs(k.ask - l.ask) < 1e-9 * l.ask)
)
""" + ROLLUP_BARS.format(where="").replace("SELECT ticker, date,", "SELECT ticker, date, count(*) AS ticks,"))


ORACLE_SQL: dict[str, str] = {
    "daily_bars": DAILY_BARS_SQL,
    "daily_bars_swapped": DAILY_BARS_SWAPPED_SQL,
    "opening_values": OPENING_VALUES_SQL,
    "closing_values": CLOSING_VALUES_SQL,
    "max_values": MAX_VALUES_SQL,
    "min_values": MIN_VALUES_SQL,
    "split_sides": SPLIT_SIDES_SQL,
    "minute_mean": MINUTE_MEAN_SQL,
    "normalize_to_usd": NORMALIZE_TO_USD_SQL,
    "normalize_to_usd_swapped": NORMALIZE_TO_USD_SWAPPED_SQL,
    "extract_quote": EXTRACT_QUOTE_SQL,
    "epoch_to_minute": EPOCH_TO_MINUTE_SQL,
    "day_key": DAY_KEY_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "read_ticks_csv": READ_TICKS_CSV_SQL,
    "load_tick_store": LOAD_TICK_STORE_SQL,
    "scan_day": SCAN_DAY_SQL,
    "scan_instrument_days": SCAN_INSTRUMENT_DAYS_SQL,
    "rollup_all_days": ROLLUP_ALL_DAYS_SQL,
    "daily_rollup": DAILY_ROLLUP_SQL,
    "trailing_window": TRAILING_WINDOW_SQL,
    "union_days": UNION_DAYS_SQL,
    "overlay_instruments": OVERLAY_INSTRUMENTS_SQL,
    "parse_date_bound": PARSE_DATE_BOUND_SQL,
    "read_daily_bars": READ_DAILY_BARS_SQL,
    "select_instruments": SELECT_INSTRUMENTS_SQL,
    "select_metrics": SELECT_METRICS_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "label_series": LABEL_SERIES_SQL,
    "compare_history": COMPARE_HISTORY_SQL,
    "historical_query": HISTORICAL_QUERY_SQL,
    "historical_long_series": HISTORICAL_LONG_SERIES_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "keep_bars_current": DAILY_BARS_SQL,
    "ingest_small_batches": INGESTED_TICKS_SQL,
    "fill_missing_bars": FILL_MISSING_BARS_SQL,
    "compact_tick_store": COMPACT_TICK_STORE_SQL,
    "tick_store_gaps": TICK_STORE_GAPS_SQL,
    "last_24_hours_live": LAST_24_HOURS_LIVE_SQL,
    "archive_vs_ticks_reconciliation": ARCHIVE_VS_TICKS_SQL,
    "answer_requests_by_mode": ANSWER_REQUESTS_BY_MODE_SQL,
    "check_stored_bars": CHECK_STORED_BARS_SQL,
    "convert_cross_quotes": CONVERT_CROSS_QUOTES_SQL,
    "responses_to_bars": RESPONSES_TO_BARS_SQL,
    "mend_tick_store": MEND_TICK_STORE_SQL,
}
