"""Record validation, USD conversion and daily bars on hand-worked records."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import records as R
from barsmith.session import use_utc
from barsmith.sources.tables import read_table
from tests.conftest import tables_dir


def micros(text: str) -> int:
    ts = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


# Invented quotes: open, max, min, same-minute, close, day boundary and ties,
# an inverted pair with integer prices, and gold on both sides of 1,000.
GOLDEN = [
    (1, "EUR_USD", "2024-01-01 00:00:15", 1.1, 1.1002),
    (2, "EUR_USD", "2024-01-01 00:59:10", 1.104, 1.1042),
    (3, "EUR_USD", "2024-01-01 12:30:05", 1.095, 1.0952),
    (4, "EUR_USD", "2024-01-01 12:30:45", 1.097, 1.0972),
    (5, "EUR_USD", "2024-01-01 23:58:30", 1.101, 1.1012),
    (6, "EUR_USD", "2024-01-02 00:00:00", 1.102, 1.1022),
    (7, "EUR_USD", "2024-01-02 00:00:40", 1.1, 1.1002),
    (8, "USD_JPY", "2024-01-01 09:00:00", 125, 128),
    (9, "XAU_USD", "2024-01-01 08:10:00", 999.5, 999.9),
    (10, "XAU_USD", "2024-01-01 16:05:00", 1000.5, 1000.9),
]


def golden_records(spark, extra=()):
    rows = []
    for seq, pair, ts, bid, ask in GOLDEN:
        data = f'{{"prices": [{{"instrument": "{pair}", "time": "{micros(ts)}", "bid": {bid}, "ask": {ask}}}]}}'
        rows.append((seq, pair, data, datetime.fromisoformat(ts)))
    rows += list(extra)
    use_utc(spark)
    return spark.createDataFrame(rows, "seq bigint, partition_key string, data string, arrived_at timestamp")


def test_golden_daily_bars(spark):
    bars = {(r.ticker, r.date): r for r in B.daily_bars(R.ticks_from_records(golden_records(spark))).collect()}
    eur1 = bars[("EUR", date(2024, 1, 1))]
    assert (eur1.open_bid, eur1.max_bid, eur1.min_bid, eur1.close_bid) == (1.1, 1.104, 1.095, 1.101)
    assert (eur1.open_ask, eur1.max_ask, eur1.min_ask, eur1.close_ask) == (1.1002, 1.1042, 1.0952, 1.1012)
    eur2 = bars[("EUR", date(2024, 1, 2))]
    assert (eur2.open_bid, eur2.max_bid, eur2.min_bid, eur2.close_bid) == (1.102, 1.102, 1.1, 1.1)
    jpy = bars[("JPY", date(2024, 1, 1))]
    assert (jpy.open_bid, jpy.open_ask) == (1 / 125, 1 / 128)
    xau = bars[("XAU", date(2024, 1, 1))]
    assert (xau.open_bid, xau.max_bid, xau.min_bid, xau.close_bid) == (999.5, 1000.5, 999.5, 1000.5)
    assert len(bars) == 4


def test_swapped_sides_keep_bid_below_ask(spark):
    ticks = R.ticks_from_records(golden_records(spark), swap_sides=True)
    jpy = ticks.where("ticker = 'JPY'").first()
    assert (jpy.bid, jpy.ask) == (1 / 128, 1 / 125)


def test_copies_do_not_change_bars_but_count_once(spark):
    copies = [(1, "EUR_USD", golden_records(spark).where("seq = 1").first().data, datetime(2024, 1, 1))]
    recs = golden_records(spark, extra=copies * 3)
    assert R.ticks_from_records(recs).count() == 10
    plain = sorted(B.daily_bars(R.ticks_from_records(golden_records(spark), dedupe=False)).collect())
    with_copies = sorted(B.daily_bars(R.ticks_from_records(recs, dedupe=False)).collect())
    assert plain == with_copies
    means = {(r.ticker, r.minute_ts): r.bid for r in
             B.minute_mean(R.ticks_from_records(recs, dedupe=False), dedupe_seq=True).collect()}
    assert means[("EUR", datetime(2024, 1, 1, 12, 30))] == pytest.approx(1.096)
    assert means[("EUR", datetime(2024, 1, 1, 0, 0))] == 1.1


# Invented payloads, one per rule the ingest applies (first match wins).
EDGE_PAYLOADS = [
    (100, '{"prices": [{"instrument": "EUR_USD", "time": 1704067215000000, "bid": 1.1, "ask": 1.2}, {"x": 1}]}', None, True),
    (101, '{"message": "no quote"}', "no_prices", False),
    (102, '{"prices": []}', "empty_prices", False),
    (103, '{"prices": null}', "empty_prices", False),
    (104, '{"prices": [', "malformed_json", False),
    (105, '', "malformed_json", False),
    (106, '{"prices": [{"instrument": "EUR_USD", "time": "1704067215000000", "ask": 1.2}]}', "bad_quote", True),
    (107, '{"prices": [{"instrument": "USD_JPY", "time": "1704067215000000", "bid": 0, "ask": 1.2}]}', "bad_quote", True),
    (108, '{"prices": [{"instrument": "EUR_USD", "time": "1704067215000000", "bid": "NaN", "ask": 1.2}]}', "bad_quote", True),
    (109, '{"prices": [{"instrument": "EUR_USD", "time": "1704067215000000", "bid": NaN, "ask": NaN}]}', "bad_quote", True),
    (110, '{"prices": [{"instrument": "EUR_GBP", "time": "1704067215000000", "bid": 0.8, "ask": 0.9}]}', "not_usd_pair", True),
    (111, '{"prices": [{"instrument": "EUR_USD", "time": "2024-01-01T00:00:00Z", "bid": 1.1, "ask": 1.2}]}', "bad_quote", True),
    (112, '{"prices": [{"instrument": "EUR_USD", "time": "", "bid": 1.1, "ask": 1.2}]}', "bad_quote", True),
    (113, '{"prices": [{"instrument": "EUR_USD", "time": "1704067215000000", "bid": 1.1, "ask": -1}]}', "bad_quote", True),
    (114, '{"prices": [7]}', "bad_quote", True),
    (115, '[{"prices": []}]', "malformed_json", False),
]


def test_edge_payloads_get_their_reason(spark):
    use_utc(spark)
    rows = [(seq, "k", data, datetime(2024, 1, 1)) for seq, data, _, _ in EDGE_PAYLOADS]
    recs = spark.createDataFrame(rows, "seq bigint, partition_key string, data string, arrived_at timestamp")
    got = {r.seq: (r.reason, r.has_first_price) for r in R.classify_records(recs).collect()}
    want = {seq: (reason, first) for seq, _, reason, first in EDGE_PAYLOADS}
    assert got == want
    tick = R.ticks_from_records(recs).first()
    assert (tick.seq, tick.ticker, tick.bid, tick.minute_ts) == (100, "EUR", 1.1, datetime(2024, 1, 1, 0, 0))


def test_kept_plus_rejected_is_every_seq(spark):
    recs = read_table(spark, tables_dir("sf0.001"), "quote_records")
    use_utc(spark)
    distinct = recs.select("seq").distinct().count()
    kept = R.ticks_from_records(recs).count()
    rejected = R.quarantine_records(recs).count()
    assert kept + rejected == distinct
    assert R.record_outcomes(recs).count() == distinct


def test_bar_laws_hold_on_the_feed(spark):
    use_utc(spark)
    bars = B.daily_bars(R.ticks_from_records(read_table(spark, tables_dir("sf0.01"), "quote_records"), dedupe=False))
    for side in ("bid", "ask"):
        bad = bars.where(
            (F.col(f"min_{side}") > F.col(f"open_{side}")) | (F.col(f"open_{side}") > F.col(f"max_{side}"))
            | (F.col(f"min_{side}") > F.col(f"close_{side}")) | (F.col(f"close_{side}") > F.col(f"max_{side}")))
        assert bad.count() == 0


def test_bars_do_not_depend_on_partitioning(spark):
    use_utc(spark)
    recs = read_table(spark, tables_dir("sf0.01"), "quote_records")
    a = sorted(B.daily_bars(R.ticks_from_records(recs, dedupe=False)).collect())
    b = sorted(B.daily_bars(R.ticks_from_records(recs.repartition(13).sortWithinPartitions(F.rand(7)),
                                                 dedupe=False)).collect())
    assert a == b


def test_reject_summary_counts_each_rejected_seq_once(spark):
    use_utc(spark)
    recs = read_table(spark, tables_dir("sf0.01"), "quote_records")
    summary = {(r.arrival_date, r.reason): r.records for r in R.reject_summary(recs).collect()}
    brute = {}
    for r in R.quarantine_records(recs).collect():
        key = (r.arrived_at.date(), r.reason)
        brute[key] = brute.get(key, 0) + 1
    assert summary == brute


def test_text_after_the_object_is_malformed_and_long_strings_are_fine(spark):
    from barsmith.functions.payload import canonical_json, is_json_object

    long_text = '{"a": "' + "x " * 50_000 + '"}'
    rows = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', ' {"a" : 1}\n', long_text]  # made up for the test
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    got = [tuple(r) for r in df.select(is_json_object(df.t), canonical_json(df.t)).collect()]
    assert got == [(False, None)] * 3 + [(True, '{"a":1}'), (True, long_text.replace('": "', '":"'))]
