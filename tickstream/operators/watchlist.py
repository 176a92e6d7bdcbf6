"""Watchlist state from add/remove commands, and the joins that use it.

Commands are applied per symbol in ``seq`` order. Adding a watched symbol or
removing an unwatched one does nothing, so a symbol's state after any prefix
of its commands is simply the action of the last of them; a command changes
the state exactly when its action differs from the previous command's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADD = "add"
REMOVE = "remove"


def accepted_commands(commands: DataFrame) -> DataFrame:
    """Commands that are not refused (empty or missing symbol), each request once.

    Rows repeating a request are equal in every column, so equal rows are
    dropped (a hash aggregate on the row).
    """
    accepted = commands.filter(F.col("symbol").isNotNull() & (F.col("symbol") != F.lit("")))
    return accepted.distinct()


def last_action(commands: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Per symbol, the action of its last command by ``order``.

    A ``max_by`` hash aggregate: partial per task, so a hot symbol is reduced
    to one row per task before the shuffle.
    """
    order = order or ["seq"]
    key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    return commands.groupBy("symbol").agg(F.max_by("action", key).alias("action"))


def current_watchlist(commands: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Symbols whose last accepted command is an add."""
    return (last_action(accepted_commands(commands), order)
            .filter(F.col("action") == F.lit(ADD)).select("symbol"))


def watchlist_at(commands: DataFrame, at, order: list[str] | None = None) -> DataFrame:
    """The watchlist as it stood at ``at``: only commands logged at or before it apply."""
    return current_watchlist(commands.filter(F.col("ts") <= F.lit(at).cast("timestamp")), order)


def state_changes(commands: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The accepted commands that change a symbol's state: alternating add, remove."""
    order = order or ["seq"]
    w = Window.partitionBy("symbol").orderBy(*order)
    return (accepted_commands(commands)
            .withColumn("_prev", F.lag("action", 1, REMOVE).over(w))
            .filter(F.col("action") != F.col("_prev")).drop("_prev"))


def subscription_intervals(commands: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per subscription: ``from_seq, symbol, active_from, active_to``.

    The add that makes a symbol watched opens an interval and the next remove
    closes it (``active_to`` null while open). Late-logged requests can make
    ``active_to`` earlier than ``active_from``; such intervals are kept.
    """
    order = order or ["seq"]
    w = Window.partitionBy("symbol").orderBy(*order)
    changes = state_changes(commands, order)
    return (changes.withColumn("active_to", F.lead("ts").over(w))
            .filter(F.col("action") == F.lit(ADD))
            .select(F.col(order[0]).alias("from_seq"), "symbol",
                    F.col("ts").alias("active_from"), "active_to"))


def filter_watchlist(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose symbol is on the watchlist (exact text).

    A left semi join: each row at most once. The watchlist holds one row per
    symbol; Spark broadcasts it when its measured size is under the broadcast
    threshold and otherwise shuffles both sides on the symbol.
    """
    return rows.join(watchlist.select("symbol").distinct(), "symbol", "left_semi").select(*rows.columns)


def covered_ranges(intervals: DataFrame) -> DataFrame:
    """Per symbol, the union of its subscription intervals as disjoint ranges.

    Empty intervals (``active_to <= active_from``) are dropped; overlapping or
    touching ones are merged. ``range_to`` is null for an open range. The
    input is command-derived, a small table next to the quotes.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    iv = (intervals.filter(F.col("active_to").isNull() | (F.col("active_to") > F.col("active_from")))
          .select("symbol", F.col("active_from").alias("s"),
                  F.coalesce(F.col("active_to"), far).alias("e")))
    w = Window.partitionBy("symbol").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (iv.withColumn("_new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    merged = islands.groupBy("symbol", "_island").agg(F.min("s").alias("range_from"),
                                                     F.max("e").alias("range_to"))
    return merged.select("symbol", "range_from",
                         F.when(F.col("range_to") < far, F.col("range_to")).alias("range_to"))


def filter_in_ranges(rows: DataFrame, ranges: DataFrame, time_col: str = "ts") -> DataFrame:
    """Rows whose ``time_col`` lies in a covered range of their symbol, each row once.

    Closed ranges are cut into UTC days and joined on ``(symbol, day)``, so a
    row is compared only with the few ranges that touch its own day, never
    with every range of a hot symbol. A symbol has at most one open range;
    it is matched on the symbol alone. Ranges are disjoint, so each side of
    the join matches a row at most once, and the rows are read in one pass.
    """
    closed = (ranges.filter(F.col("range_to").isNotNull())
              .withColumn("_day", F.explode(F.sequence(F.to_date("range_from"), F.to_date("range_to"))))
              .select(F.col("symbol").alias("_cs"), "_day",
                      F.col("range_from").alias("_cf"), F.col("range_to").alias("_ct")))
    opened = (ranges.filter(F.col("range_to").isNull())
              .select(F.col("symbol").alias("_os"), F.col("range_from").alias("_of")))
    t = F.col(time_col)
    keyed = rows.withColumn("_day", F.to_date(t))
    with_open = keyed.join(opened, keyed["symbol"] == opened["_os"], "left")
    matched = with_open.join(
        closed, (with_open["symbol"] == closed["_cs"]) & (with_open["_day"] == closed["_day"])
        & (closed["_cf"] <= t) & (t < closed["_ct"]), "left")
    return (matched.filter((F.col("_of") <= t) | F.col("_cf").isNotNull())
            .select(*[rows[c] for c in rows.columns]))


def filter_subscribed(rows: DataFrame, intervals: DataFrame, time_col: str = "ts") -> DataFrame:
    """Rows that arrived while their symbol was subscribed (each row once)."""
    return filter_in_ranges(rows, covered_ranges(intervals), time_col)
