"""Daily bars, price moves, the audit of published averages, and polls without a quote."""

import math
from datetime import date

from builders import at, commands
from tickstream.operators import reports as R
from tickstream.operators import watchlist as W
from tickstream.plans.quotes import quote_rejects

HISTORY = "stock_symbol string, trade_time timestamp, trade_price float"


def test_daily_bars(spark):
    day = 86400
    rows = [("A", at(9), 4.0), ("A", at(1), 2.0), ("A", at(5), 8.0), ("A", at(0), None), ("A", at(10), math.nan), ("A", at(11), math.inf),
            ("A", at(day), 3.0), ("a", at(2), 1.0), ("None", at(day), math.nan)]
    assert sorted(map(tuple, R.daily_bars(spark.createDataFrame(rows, HISTORY)).collect())) == [
        ("A", date(2016, 8, 19), 2.0, 8.0, 2.0, 4.0, 3), ("A", date(2016, 8, 20), 3.0, 3.0, 3.0, 3.0, 1),
        ("a", date(2016, 8, 19), 1.0, 1.0, 1.0, 1.0, 1)]


def test_price_moves(spark):
    watched = W.subscription_intervals(commands(spark, [
        (1, 10, "A", "add"), (2, 20, "A", "add"), (3, 10, "B", "add"), (4, 10, "C", "add"), (5, 10, "D", "add"), (6, 12, "D", "remove"), (7, 10, "Z", "add")]))
    rows = [("A", at(3), 1.0), ("A", at(10), 2.0), ("A", at(15), 3.0), ("A", at(30), None), ("B", at(11), 5.0), ("D", at(1), 1.0), ("Z", at(1), 0.0)]
    assert sorted(map(tuple, R.price_moves(spark.createDataFrame(rows, HISTORY), watched).collect())) == [
        ("A", at(10), 2.0, 3.0, 0.5), ("B", at(10), None, 5.0, None), ("C", at(10), None, None, None), ("Z", at(10), 0.0, 0.0, None)]


def test_audit_of_published_averages(spark):
    start = 1471622400  # at(0) in epoch seconds
    averages = spark.createDataFrame([(at(5 * i), symbol, 10.0) for i, symbol in enumerate(["lost", "twice", "wrong", "fine"])] + [(at(0), None, 1.0)],
                                     "window_start timestamp, symbol string, average double")
    points = spark.createDataFrame(
        [("twice", start + 10.0, 3.0, at(20), 0, 2), ("twice", start + 14.99, 10.0, at(20), 1, 1), ("wrong", start + 15.0, 10.1, at(0), 0, 3),
         ("fine", start + 20.5, 10.000001, at(0), 0, 4), ("new", start + 4.0, 1.0, at(0), 0, 5), ("new", -1.0, 1.0, at(0), 0, 6), ("new", 1e12, 1.0, at(0), 0, 7)],
        "symbol string, x double, y double, ts timestamp, partition int, offset long")
    found = {r.symbol: (r.window_start, r.expected, r.published, r.reported, r.status) for r in R.audit_averages(averages, points).collect()}
    assert found == {"lost": (at(0), 10.0, 0, None, "lost"), "twice": (at(5), 10.0, 2, 10.0, "repeated"), "wrong": (at(10), 10.0, 1, 10.1, "wrong"),
                     "fine": (at(15), 10.0, 1, 10.000001, "ok"), "new": (at(-5), None, 1, 1.0, "unexpected")}


def test_rejects_are_read_from_their_quarantine(spark, sf0001):
    rejects = quote_rejects(spark, sf0001)
    assert len(rejects.inputFiles()) > 0 and not any(sf0001 in name for name in rejects.inputFiles())
