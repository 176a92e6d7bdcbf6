"""Live chart state per symbol, kept across micro-batches.

An add opens an empty series, each point extends it, a remove deletes it and
a later add starts again from empty. The state per symbol is bounded: the
last applied command and the newest ``limit`` points by arrival order
``(timestamp, partition, offset)``. Keeping the newest points whatever the
watch state is exact: the series is the newest ``limit`` points at or after
the opening add, and every point newer than one of those is also after it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EVENT_SCHEMA = ("symbol string, kind string, seq long, action string, ts timestamp, "
                "partition int, offset long, x double, y double")
OUTPUT_SCHEMA = "symbol string, watched boolean, points array<struct<x:double,y:double>>"
POINT_COLUMNS = ["ts", "partition", "offset", "x", "y"]
STATE_SCHEMA = "last_seq long, watched boolean, open_us long, points string"


def series_events(points: DataFrame, commands: DataFrame) -> DataFrame:
    """Points and accepted commands as one stream of per-symbol events."""
    p = points.filter(F.col("symbol").isNotNull()).select(
        "symbol", F.lit("point").alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("action"), "ts", "partition", "offset", "x", "y")
    c = commands.filter(F.col("symbol").isNotNull() & (F.col("symbol") != F.lit(""))).select(
        "symbol", F.lit("command").alias("kind"), "seq", "action", "ts",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    return p.unionByName(c)


def _micros(series: pd.Series) -> pd.Series:
    return pd.to_datetime(series).astype("datetime64[us]").astype("int64")


def _newest(held: pd.DataFrame, chunk: pd.DataFrame, limit: int) -> pd.DataFrame:
    """The newest ``limit`` points by arrival, each record once."""
    points = chunk[chunk["kind"] == "point"]
    fresh = pd.DataFrame({"ts": _micros(points["ts"]), **{c: points[c] for c in POINT_COLUMNS[1:]}})
    both = pd.concat([held, fresh]) if len(held) else fresh
    return both.drop_duplicates(["partition", "offset"]).sort_values(POINT_COLUMNS[:3]).tail(limit)


def _watch_state(commands: pd.DataFrame, watched: bool, open_us: int | None) -> tuple[bool, int | None]:
    """Whether the symbol is watched after the commands, and since when."""
    for action, ts_us in zip(commands["action"], _micros(commands["ts"]), strict=True):
        if (action == "add") != watched:
            watched, open_us = action == "add", int(ts_us) if action == "add" else None
    return watched, open_us


def make_update(limit: int = 100):
    """The state function for ``applyInPandasWithState``.

    A symbol's events come in chunks and in any order. Each chunk's points are cut to the newest
    ``limit`` at once, so a replay of a busy symbol holds one chunk at a time; only its commands, which are
    few, are gathered before they are applied in order.
    """

    def update(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_seq, watched, open_us, stored = state.get if state.exists else (None, False, None, "[]")
        points, commands = pd.DataFrame(json.loads(stored), columns=POINT_COLUMNS), []
        for chunk in pdfs:
            points = _newest(points, chunk, limit)
            asked = chunk.loc[chunk["kind"] == "command", ["seq", "action", "ts"]]
            commands.append(asked if last_seq is None else asked[asked["seq"] > last_seq])
        commands = pd.concat(commands).drop_duplicates("seq").sort_values("seq")
        if len(commands):
            watched, open_us = _watch_state(commands, watched, open_us)
            last_seq = int(commands["seq"].iloc[-1])
        state.update((last_seq, watched, open_us, json.dumps(points.astype(object).values.tolist())))
        shown = points[points["ts"] >= open_us] if watched else points[:0]
        series = [{"x": float(x), "y": float(y)} for x, y in zip(shown["x"], shown["y"], strict=True)]
        yield pd.DataFrame({"symbol": [key[0]], "watched": [watched], "points": [series]})

    return update


def live_series(events: DataFrame, limit: int = 100) -> DataFrame:
    """Per-symbol series state over an event stream; emits changed symbols (update mode).

    The state function is shipped to the executors by value, so they need
    only pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return events.groupBy("symbol").applyInPandasWithState(
        make_update(limit), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
