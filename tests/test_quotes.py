"""Decoding, typing and validation of quote records."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import decoder as D
from builders import messages, short_quote
from tickstream.functions.quotes import parse_trade_time
from tickstream.operators import quotes as Q
from tickstream.plans import quotes as PQ

LIVE = json.dumps([{"Index": "XTST", "LastTradeWithCurrency": "€87.41",
                    "LastTradeDateTime": "2026-03-03T09:41:07Z", "LastTradePrice": "87.41",
                    "LastTradeTime": "9:41AM", "LastTradeDateTimeLong": "Mar 3, 9:41AM",
                    "StockSymbol": "QZRT", "ID": "501"}]).encode()

# Each value is made up for the test, including the deliberately broken ones.
EDGE_CASES = [
    (1, LIVE, None),
    (2, b'[{"StockSymbol":"A","LastTradePrice":"1.5","LastTradeDateTime":"2016-08-19T16:00Z"},'
        b'{"StockSymbol":"B","LastTradePrice":"9"}]', None),
    (3, b'[{"StockSymbol":"A","LastTradePrice":" 12.50 ","LastTradeDateTime":"2016-08-19T16:00Z","X":1}]', None),
    (4, b'[{"StockSymbol":"A","LastTradePrice":"1.234e+01","LastTradeDateTime":"2016-08-19T16:00:01.5Z"}]', None),
    (5, b"[]", "bad_envelope"),
    (6, b"[null]", "bad_envelope"),
    (7, None, "bad_envelope"),
    (8, b"not json", "bad_envelope"),
    (9, b"\xff\xfe[1]", "bad_envelope"),
    (10, b'{"StockSymbol":"A","LastTradePrice":"1"}', "bad_envelope"),
    (11, b'[{"StockSymbol":"A","LastTr', "bad_envelope"),
    (12, b'[{"StockSymbol":"A","LastTradeDateTime":"2016-08-19T16:00Z"}]', "bad_price"),
    (13, b'[{"StockSymbol":"A","LastTradePrice":"","LastTradeDateTime":"2016-08-19T16:00Z"}]', "bad_price"),
    (14, b'[{"StockSymbol":"A","LastTradePrice":"1,234.56","LastTradeDateTime":"2016-08-19T16:00Z"}]', "bad_price"),
    (15, b'[{"StockSymbol":"A","LastTradePrice":"NaN","LastTradeDateTime":"2016-08-19T16:00Z"}]', "bad_price"),
    (16, b'[{"StockSymbol":"A","LastTradePrice":true,"LastTradeDateTime":"2016-08-19T16:00Z"}]', "bad_price"),
    (17, b'[{"LastTradePrice":"5","LastTradeDateTime":"2016-08-19T16:00Z"}]', "missing_symbol"),
    (18, b'[{"StockSymbol":"","LastTradePrice":"5","LastTradeDateTime":"2016-08-19T16:00Z"}]', "missing_symbol"),
    (19, b'[{"StockSymbol":"O\'X","LastTradePrice":"5","LastTradeDateTime":"2016-08-19T16:00Z"}]', None),
    (20, b'[{"StockSymbol":"A","LastTradePrice":"5"}]', "bad_time"),
    (21, b'[{"StockSymbol":"A","LastTradePrice":"5","LastTradeDateTime":"1471622400"}]', "bad_time"),
    (22, '[{"StockSymbol":"ÄPFEL","LastTradePrice":57,"LastTradeDateTime":"2016-08-19T16:00Z"}]'.encode(), None),
    (23, b'[{"StockSymbol":"A","LastTradePrice":"1e999","LastTradeDateTime":"2016-08-19T16:00Z"}]', "bad_price"),
    (24, b"[{'StockSymbol':'A'}]", "bad_envelope"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return messages(spark, [(o, float(o), v) for o, v, _ in EDGE_CASES])


def test_reasons_follow_the_check_order(edge):
    got = {r.offset: r.reject_reason for r in Q.quote_rejects(edge).collect()}
    want = {o: reason for o, _, reason in EDGE_CASES if reason}
    assert got == want


def test_ticks_match_the_plain_python_decoder(edge):
    got = {r.offset: (r.symbol, r.price) for r in Q.to_ticks(edge).collect()}
    want = {o: D.tick(v)[:2] for o, v, _ in EDGE_CASES if D.tick(v) is not None}
    assert got == want
    assert got[3] == ("A", 12.5) and got[4] == ("A", 12.34) and got[22] == ("ÄPFEL", 57.0)


def test_parse_keeps_json_text_of_numbers_and_first_element_only(edge):
    rows = {r.offset: r for r in Q.parse_quotes(edge).collect()}
    assert rows[22].LastTradePrice == "57"
    assert rows[2].StockSymbol == "A"
    assert rows[3].LastTradePrice == " 12.50 "
    assert all(getattr(rows[8], f) is None for f in D.QUOTE_FIELDS)


def test_history_price_is_a_32_bit_float(spark, edge):
    rows = Q.to_history_rows(Q.valid_history_ticks(edge)).collect()
    live = [r for r in rows if r.offset == 1][0]
    assert live.trade_price == pytest.approx(87.41000366210938, abs=0)


def test_multi_quote_records(edge):
    rows = Q.multi_quote_records(edge).collect()
    assert [(r.offset, r.elements, r.first_symbol) for r in rows] == [(2, 2, "A")]


def test_encoded_quotes_round_trip(spark, edge):
    ticks = Q.valid_history_ticks(edge)
    for encoder in (Q.encode_live_quotes, Q.encode_short_quotes):
        enc = encoder(ticks).withColumnRenamed("value", "v")
        back = Q.to_ticks(enc.selectExpr("topic", "partition", "offset", "timestamp'2020-01-01' as timestamp",
                                         "cast(v as binary) as value"))
        got = {r.offset: (r.symbol, r.price) for r in back.collect()}
        want = {r.offset: (r.symbol, r.price) for r in ticks.collect()}
        assert got == want


@pytest.mark.parametrize("table_dir", ["sf001", "odd"])
def test_whole_table_matches_decoder(spark, request, table_dir):
    data_dir = request.getfixturevalue(table_dir)
    rows = pq.read_table(f"{data_dir}/quote_messages.parquet").to_pylist()
    want_ticks, want_rejects = {}, {}
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        t = D.tick(r["value"])
        if t is not None:
            want_ticks[key] = t[:2]
        reason = D.reject_reason(r["value"])
        if reason:
            want_rejects[key] = reason
    got = {(r.topic, r.partition, r.offset): (r.symbol, r.price)
           for r in PQ.to_ticks(spark, data_dir).toLocalIterator()}
    assert got == want_ticks
    got_r = {(r.topic, r.partition, r.offset): r.reject_reason
             for r in PQ.quote_rejects(spark, data_dir).toLocalIterator()}
    assert got_r == want_rejects


def test_dedupe_counts_every_delivery(spark, odd):
    df = PQ.dedupe_messages(spark, odd)
    total = spark.read.parquet(f"{odd}/quote_messages.parquet").count()
    assert df.agg({"copies": "sum"}).first()[0] == total
    assert df.count() == df.select("topic", "partition", "offset").distinct().count()


def test_a_bad_record_can_stop_the_job(spark):
    good, bad = (messages(spark, [(7, 0.0, short_quote("A", price))]) for price in (1, "none"))
    assert Q.split_invalid(good, on_error="fail")[0].count() == 1
    with pytest.raises(Exception, match="bad record: bad_price quotes.test 0 7"):
        Q.split_invalid(bad, on_error="fail")[0].collect()
    with pytest.raises(ValueError, match="on_error"):
        Q.split_invalid(good, on_error="skip")


@pytest.mark.parametrize("text, seconds", [
    ("2026-03-02T10:20:30Z", 1772446830), ("2026-03-02T10:20Z", 1772446800), ("1969-12-31T23:59:59Z", -1),
    ("2026-02-30T10:20:30Z", None), ("2026-03-02T24:00:00Z", None), ("2026-03-02T23:59:60Z", None), ("2026-03-02 10:20:30Z", None), ("2026-03-02T10:20:3.Z", None)])
def test_trade_times_of_every_length(spark, text, seconds):
    found = spark.createDataFrame([(text,)], "text string").select(F.unix_seconds(parse_trade_time(F.col("text"))))
    assert found.first()[0] == seconds
