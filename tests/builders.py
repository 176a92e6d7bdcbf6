"""Small input tables that tests build row by row.

All quotes, symbols and commands here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from tickstream.schemas import COMMAND_SCHEMA, MESSAGE_SCHEMA

BASE = datetime(2016, 8, 19, 16, 0, 0, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return (BASE + timedelta(seconds=seconds)).replace(tzinfo=None)


def short_quote(symbol, price, trade_time="2016-08-19T16:00Z") -> bytes:
    return json.dumps([{"StockSymbol": symbol, "LastTradePrice": price,
                        "LastTradeDateTime": trade_time}]).encode()


def messages(spark, rows):
    """rows: (offset, seconds after BASE, value bytes or None[, topic, partition])."""
    out = []
    for r in rows:
        offset, t, value = r[:3]
        topic = r[3] if len(r) > 3 else "quotes.test"
        part = r[4] if len(r) > 4 else 0
        out.append((topic, part, offset, at(t), 0, None, value))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def golden_messages(spark):
    """Eight short quotes over two windows and a later minute."""
    rows = [
        (0, 0.0, short_quote("AAPL", 100)),
        (1, 0.5, short_quote("ADSK", 60)),
        (2, 1.0, short_quote("AAPL", 103)),
        (3, 4.999, short_quote("AAPL", 109)),
        (4, 5.0, short_quote("AAPL", 110)),
        (5, 5.5, short_quote("ADSK", 61)),
        (6, 6.5, short_quote("ADSK", 64)),
        (7, 60.0, short_quote("AAPL", 90, "2016-08-19T16:01Z")),
    ]
    return messages(spark, rows)


def commands(spark, rows):
    """rows: (seq, seconds after BASE, symbol, action)."""
    return spark.createDataFrame([(s, at(t), sym, a) for s, t, sym, a in rows], COMMAND_SCHEMA)


GOLDEN_COMMANDS = [
    (1, 0, "AAPL", "add"),
    (2, 1, "AAPL", "add"),
    (3, 2, "MSFT", "remove"),
    (4, 3, "ADSK", "add"),
    (5, 6, "AAPL", "remove"),
    (6, 7, "", "add"),
    (7, 30, "AAPL", "add"),
]
