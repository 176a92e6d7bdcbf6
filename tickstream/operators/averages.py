"""Windowed mean prices, per symbol or over all symbols, and their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.quotes import epoch_seconds


def window_average(ticks: DataFrame, every: str = "5 seconds", time_col: str = "ts",
                   by_symbol: bool = True, value_col: str = "price",
                   require_value: bool = True, within: list[str] | None = None) -> DataFrame:
    """Mean of ``value_col`` per tumbling window of ``time_col`` (and per symbol).

    Windows are aligned to the epoch and half-open, ``[start, end)``. Rows
    with a null value do not count; a window with no counted row gives
    nothing, unless ``require_value`` is false: then every window with a row
    appears, with ``n = 0`` and a null mean when none has a value. Null
    symbols form one group. The mean is ``sum / count``, kept as
    Spark's partial (map-side) plus final hash aggregate, so a hot symbol is
    pre-aggregated in every task before the shuffle. ``within`` names columns that are equal in all rows
    of a window and symbol: rows already dealt by them are then averaged where they are.
    """
    keys = [F.window(time_col, every).alias("window")]
    if by_symbol:
        keys.append(F.col("symbol"))
    keys += within or []
    kept = F.col(time_col).isNotNull()
    if require_value:
        kept = kept & F.col(value_col).isNotNull()
    out = (ticks.filter(kept)
           .groupBy(*keys)
           .agg(F.count(value_col).alias("n"), F.avg(value_col).alias("average")))
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    if by_symbol:
        cols.append(F.col("symbol"))
    return out.select(*cols, "n", "average")


def average_revisions(ticks: DataFrame, by_symbol: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Each window's mean at every time at which ticks joined it, numbered from 1 by ``revision``.

    ``ticks`` has ``window_start, window_end, published_at, price`` and, unless ``by_symbol`` is
    false, ``symbol``. ``n`` and ``average`` cover all ticks that had joined by ``published_at``. The
    ``keep`` columns are equal within a window.
    """
    keys = ["window_start", "window_end"] + ["symbol"] * by_symbol + (keep or [])
    joined = ticks.groupBy(*keys, "published_at").agg(F.count("price").alias("n"), F.sum("price").alias("total"))
    so_far = Window.partitionBy(*keys).orderBy("published_at")
    return (joined.withColumn("revision", F.row_number().over(so_far).cast("long"))
            .withColumn("n", F.sum("n").over(so_far)).withColumn("average", F.sum("total").over(so_far) / F.col("n"))
            .select(*keys, "revision", "published_at", "n", "average"))


def with_epoch_windows(averages: DataFrame) -> DataFrame:
    """Replace ``window_start``/``window_end`` by ``window_start`` in whole epoch seconds."""
    start = F.floor(F.unix_micros("window_start") / F.lit(1_000_000)).cast("long")
    rest = [c for c in averages.columns if c not in ("window_start", "window_end")]
    return averages.select(start.alias("window_start"), *rest)


def symbol_average(ticks: DataFrame, every: str = "5 seconds", time_col: str = "ts") -> DataFrame:
    """Mean price per symbol and window."""
    return window_average(ticks, every, time_col, by_symbol=True)


def overall_average(ticks: DataFrame, every: str = "5 seconds", time_col: str = "ts") -> DataFrame:
    """Mean price over all symbols together per window (over ticks, not symbol means)."""
    return window_average(ticks, every, time_col, by_symbol=False)


def symbol_average_value(averages: DataFrame) -> DataFrame:
    """Add ``value``: the per-symbol average message ``{symbol, timestamp, average}``."""
    body = F.struct(F.col("symbol"), epoch_seconds(F.col("window_end")).alias("timestamp"),
                    F.col("average"))
    return averages.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


def overall_average_value(averages: DataFrame) -> DataFrame:
    """Add ``value``: the overall average message ``{timestamp, average}``."""
    body = F.struct(epoch_seconds(F.col("window_end")).alias("timestamp"), F.col("average"))
    return averages.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


def encode_averages(symbol_averages: DataFrame, overall_averages: DataFrame) -> DataFrame:
    """Both kinds of averages as averages-topic messages, tagged by ``kind``."""
    per_symbol = symbol_average_value(symbol_averages).select(
        F.lit("symbol").alias("kind"), "window_start", "symbol", "value")
    overall = overall_average_value(overall_averages).select(
        F.lit("overall").alias("kind"), "window_start", F.lit(None).cast("string").alias("symbol"),
        "value")
    return per_symbol.unionByName(overall)


def average_points(averages: DataFrame) -> DataFrame:
    """Chart points of per-symbol averages: ``x`` = window end in epoch seconds, ``y`` = mean."""
    return averages.select("symbol", epoch_seconds(F.col("window_end")).alias("x"),
                           F.col("average").alias("y"))
