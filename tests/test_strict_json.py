"""Messages that hold more, or other, than one JSON value of the right kind. All texts are made up for the test."""

import decoder as D
import pytest
from builders import messages

from tickstream.operators import quotes as Q

QUOTE = '{"StockSymbol": "A", "LastTradePrice": 5, "LastTradeDateTime": "2016-08-19T16:00Z"}'
QUOTES = [f"[{QUOTE}]", f" [ {QUOTE} ] \n", f"[{QUOTE}, 7]", f"[{QUOTE}, null]", f"[{QUOTE}, {QUOTE}]", "[{}]",
          f"[{QUOTE}] junk", f"[{QUOTE}][{QUOTE}]", f"[{QUOTE}],[{QUOTE}]", f"[{QUOTE}]]", f"[{QUOTE}]}}",
          '["{\\"StockSymbol\\": \\"A\\", \\"LastTradePrice\\": 5}"]', f"[null, {QUOTE}]", f"[[{QUOTE}]]", f"[{QUOTE}", QUOTE, "[]", ""]
AVERAGE = '{"symbol": "A", "timestamp": 1.5, "average": 2}'
AVERAGES = [AVERAGE, f" {AVERAGE}\n", f"{AVERAGE} junk", f"{AVERAGE}{AVERAGE}", f"{AVERAGE},{AVERAGE}", f"{AVERAGE}]", f"{AVERAGE}}}",
            f"[{AVERAGE}]", '{"symbol": 7, "timestamp": 1, "average": 2}', '{"symbol": {"a": 1}, "timestamp": 1, "average": 2}',
            '{"symbol": "A", "timestamp": "NaN", "average": 2}', '{"symbol": "A", "timestamp": "1", "average": 2}',
            '{"symbol": "A", "timestamp": 1, "average": NaN}', '{"symbol": "A", "timestamp": 1, "average": "NaN"}',
            '{"symbol": "A", "timestamp": 1772553845123, "average": -Infinity}', "{}", "null", "7", '"text"', ""]


def test_quotes(spark):
    df = messages(spark, [(i, i, text.encode()) for i, text in enumerate(QUOTES)])
    got = {r.offset: (r.symbol, r.price) for r in Q.to_ticks(df).collect()}
    want = {i: D.tick(text.encode()) for i, text in enumerate(QUOTES)}
    assert got == {i: tick[:2] for i, tick in want.items() if tick}
