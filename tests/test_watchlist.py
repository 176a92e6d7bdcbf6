"""Watchlist state, subscription intervals, interval joins and polled samples."""

from datetime import datetime, timezone

import pytest

from builders import GOLDEN_COMMANDS, at, commands, golden_messages, messages, short_quote
from tickstream.operators import quotes as Q
from tickstream.operators import watchlist as W


@pytest.fixture(scope="module")
def cmds(spark):
    return commands(spark, GOLDEN_COMMANDS)


def test_current_watchlist(cmds):
    assert sorted(r.symbol for r in W.current_watchlist(cmds).collect()) == ["AAPL", "ADSK"]


def test_watchlist_at_time(cmds):
    assert sorted(r.symbol for r in W.watchlist_at(cmds, at(5)).collect()) == ["AAPL", "ADSK"]
    assert sorted(r.symbol for r in W.watchlist_at(cmds, at(10)).collect()) == ["ADSK"]


def test_intervals(cmds):
    got = sorted((r.symbol, r.from_seq, r.active_from, r.active_to)
                 for r in W.subscription_intervals(cmds).collect())
    assert got == [("AAPL", 1, at(0), at(6)), ("AAPL", 7, at(30), None), ("ADSK", 4, at(3), None)]


def test_copies_of_a_command_are_one_request(spark):
    rows = [(1, 0, "A", "add"), (2, 5, "A", "remove"), (2, 5, "A", "remove"), (3, 9, "A", "add")]
    got = W.subscription_intervals(commands(spark, rows)).collect()
    assert sorted((r.from_seq, r.active_to) for r in got) == [(1, at(5)), (3, None)]


def test_filter_subscribed_golden(spark, cmds):
    ticks = Q.to_ticks(golden_messages(spark))
    kept = W.filter_subscribed(ticks, W.subscription_intervals(cmds))
    assert sorted(r.offset for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7]


def test_filter_subscribed_with_overlapping_and_reversed_intervals(spark):
    # A late-logged remove makes an interval end before it starts; overlaps keep a tick once.
    iv = spark.createDataFrame(
        [(1, "A", at(0), at(10)), (2, "A", at(5), at(20)), (3, "A", at(30), at(25)),
         (4, "B", at(100), None), (5, "A", at(40), None)],
        "from_seq long, symbol string, active_from timestamp, active_to timestamp")
    df = messages(spark, [(i, t, short_quote(s, 1)) for i, (t, s) in enumerate(
        [(0, "A"), (7, "A"), (19.9, "A"), (20, "A"), (27, "A"), (40, "A"), (99, "B"),
         (100, "B"), (86400 * 3, "B")])])
    kept = W.filter_subscribed(Q.to_ticks(df), iv)
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 2, 5, 7, 8]


def _brute_samples(ticks, intervals, every, until):
    """Every poll of every interval, each taking the latest earlier tick, by plain loops."""
    out = {}
    for sym, start, end in intervals:
        end = end if end is not None else until
        k = 1
        while start + k * every < end:
            p = start + k * every
            best = None
            for s, t, part, off, price in ticks:
                if s == sym and t <= p and (best is None or (t, part, off) > best[0]):
                    best = ((t, part, off), price)
            if best is not None:
                out[(sym, p)] = best[1]
            k += 1
    return out
