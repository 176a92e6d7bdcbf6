"""Reports on the feed and the poller against plain loops over invented ticks and requests."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from builders import at, commands
from tickstream.operators import feed
from tickstream.operators import reports as R
from tickstream.operators import watchlist as W

TICKS = "topic string, partition int, offset long, ts timestamp, symbol string, price double, trade_time timestamp"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    made = []
    for i in range(1500):
        t = rng.choice([rng.uniform(0, 9000), float(rng.randint(0, 40)), 3600.0 * rng.randint(0, 2)])
        lag = rng.choice([None, 0.0, -2.0, rng.uniform(0, 3), 60.0, 7200.5])
        made.append((rng.choice(["live", "test"]), rng.randint(0, 2), i, at(t), rng.choice(["A", "A", "A", "a", "", None, "é"]),
                     rng.choice([None, 1.0, 1.0, 2.0, 57.0]), None if lag is None else at(t - lag)))
    return made


@pytest.fixture(scope="module")
def ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS)


def test_latency_percentiles(ticks, rows):
    hours = defaultdict(list)
    for topic, _, _, ts, _, _, traded in rows:
        if traded:
            hours[topic, ts.replace(minute=0, second=0, microsecond=0)].append((ts - traded) / timedelta(seconds=1))
    want = {}
    for key, delays in hours.items():
        delays.sort()
        want[key] = (len(delays), *[delays[-(-p * len(delays) // 100) - 1] for p in (50, 95, 99)], delays[-1])
    assert {(r.topic, r.hour): (r.n, r.p50, r.p95, r.p99, r.longest) for r in feed.feed_latency(ticks).collect()} == want


def test_price_changes(ticks, rows):
    want, held = [], defaultdict(list)
    for topic, partition, offset, ts, symbol, price, _ in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        if symbol is not None and price is not None:
            runs = held[topic, symbol]
            if not runs or runs[-1][4] != price:
                runs.append([topic, partition, offset, symbol, price, runs[-1][4] if runs else None, ts, ts, 0])
            runs[-1][7], runs[-1][8] = ts, runs[-1][8] + 1
    want = sorted(tuple(r) for runs in held.values() for r in runs)
    assert sorted(map(tuple, feed.price_changes(ticks, block_seconds=600).collect()), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


@pytest.fixture(scope="module")
def intervals(spark):
    rng = random.Random(3)
    # Some requests are logged late, so subscriptions overlap or end before they start.
    asked = [(i, 25.0 * i - rng.choice([0, 0, 0, 90, 400]), rng.choice(["A", "a", "é", "none", ""]), rng.choice(["add", "add", "remove"])) for i in range(200)]
    return W.subscription_intervals(commands(spark, asked))


def plain_intervals(intervals, until):
    return [(r.from_seq, r.symbol, r.active_from, r.active_to or until) for r in intervals.collect() if r.active_from < (r.active_to or until)]


def test_outages(ticks, rows, intervals):
    until, limit, want = at(9500), timedelta(seconds=5), set()
    for seq, symbol, begin, end in plain_intervals(intervals, until):
        cuts = [begin, *sorted(r[3] for r in rows if r[4] == symbol and r[5] is not None and begin <= r[3] < end), end]
        want |= {(seq, symbol, a, b, (b - a) / timedelta(seconds=1)) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > limit}
    found = feed.feed_outages(ticks, intervals, until).collect()
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


def test_watch_load(intervals):
    until, want = at(9500), {}
    active = plain_intervals(intervals, until)
    moments = sorted({t for _, _, a, b in active for t in (a, b)} | {at(3600 * h) for h in range(-1, 4)})
    for a, b in zip(moments, moments[1:], strict=False):
        watched = {s for _, s, begin, end in active if begin <= a < end}
        if watched:
            hour = want.setdefault(a.replace(minute=0, second=0, microsecond=0), [set(), 0, 0.0])
            hour[0] |= watched
            hour[1], hour[2] = max(hour[1], len(watched)), hour[2] + len(watched) * (b - a) / timedelta(seconds=1)
    found = {r.hour: (r.symbols, r.peak, round(r.watched_seconds, 3)) for r in feed.watch_load(intervals, until).collect()}
    assert found == {hour: (len(s), peak, round(seconds, 3)) for hour, (s, peak, seconds) in want.items()}


def test_daily_movers(spark):
    day = lambda n: date(2026, 3, n)
    closes = {"A": [1.0, 2.0, 1.0], "B": [2.0, 4.0, 4.0], "C": [4.0, 1.0, None], "D": [0.0, 5.0, 4.0], "E": [None, 3.0, 1.5], "F": [None, None, 1.0]}
    bars = spark.createDataFrame([(s, day(i), c) for s, row in closes.items() for i, c in enumerate(row, 1) if c is not None], "stock_symbol string, trade_date date, close float")
    assert sorted(map(tuple, R.daily_movers(bars, 2).collect())) == [
        (day(2), "down", 1, "C", 1.0, 4.0, -0.75), (day(2), "up", 1, "A", 2.0, 1.0, 1.0), (day(2), "up", 2, "B", 4.0, 2.0, 1.0),
        (day(3), "down", 1, "A", 1.0, 2.0, -0.5), (day(3), "down", 2, "E", 1.5, 3.0, -0.5)]
