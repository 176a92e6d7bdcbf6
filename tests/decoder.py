"""A plain-Python decoder of quote and average messages, used as a brute-force check.

It follows the message rules record by record with the standard ``json``
module, independently of the Spark expressions under test.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

QUOTE_FIELDS = ["Index", "LastTradeWithCurrency", "LastTradeDateTime", "LastTradePrice",
                "LastTradeTime", "LastTradeDateTimeLong", "StockSymbol", "ID"]
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?Z")


def _text(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def first_quote(value):
    """(quote dict, element count) of a usable message, else None."""
    text = _text(value)
    if text is None:
        return None
    try:
        arr = json.loads(text)
    except ValueError:
        return None
    if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict):
        return None
    return arr[0], len(arr)


def price(raw):
    if raw is None or isinstance(raw, bool):
        return None
    if isinstance(raw, (int, float)):
        v = float(raw)
    elif isinstance(raw, str):
        s = raw.strip(" \t\n\r\f\v")
        if not NUMBER.fullmatch(s):
            return None
        v = float(s)
    else:
        return None
    return v if math.isfinite(v) else None


def trade_time(raw):
    if not isinstance(raw, str):
        return None
    m = TIME.fullmatch(raw)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                        int((frac or "0").ljust(6, "0")), tzinfo=timezone.utc)
    except ValueError:
        return None


def tick(value):
    """(symbol, price, trade_time) of a usable message, else None."""
    found = first_quote(value)
    if found is None:
        return None
    q = found[0]
    sym = q.get("StockSymbol")
    return (sym if isinstance(sym, str) else (None if sym is None else json.dumps(sym)),
            price(q.get("LastTradePrice")), trade_time(q.get("LastTradeDateTime")))


def reject_reason(value, checks=("bad_envelope", "bad_price", "missing_symbol", "bad_time")):
    t = tick(value)
    tests = {
        "bad_envelope": t is None,
        "bad_price": t is not None and t[1] is None,
        "missing_symbol": t is not None and (t[0] is None or t[0] == ""),
        "bad_time": t is not None and t[2] is None,
    }
    for name in checks:
        if tests[name]:
            return name
    return None


def point(value):
    """(symbol, x, y) of an average message, or the reason it gives no point."""
    text = _text(value)
    if text is None or text == "":
        return "bad_json"
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    sym, ts, avg = obj.get("symbol"), obj.get("timestamp"), obj.get("average")
    if not isinstance(sym, str):
        return "missing_symbol"
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return "bad_timestamp"
    if isinstance(avg, bool) or not isinstance(avg, (int, float)) or not math.isfinite(avg):
        return "bad_average"
    return sym, float(ts), float(avg)
