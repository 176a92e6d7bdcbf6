"""How well the quote feed and the poller work: delays, outages, load, and how often prices change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.sampling import tick_spans
from tickstream.operators.watchlist import covered_ranges

MICROS = 1_000_000
HOUR = 3600 * MICROS


def _whole(value: Column, by: int) -> Column:
    """The whole quotient, rounded down."""
    return ((value - F.pmod(value, F.lit(by))) / F.lit(by)).cast("long")


def feed_latency(ticks: DataFrame, percents: tuple[int, ...] = (50, 95, 99), step_seconds: int = 1) -> DataFrame:
    """Per topic and hour of arrival, how long quotes took from trade to arrival, in seconds.

    Columns: ``topic, hour, n``, an exact ``p<percent>`` for each of ``percents`` and ``longest``. Delays
    are counted in steps first. Only the steps that hold a percentile are then looked at delay by
    delay, so that no task sorts all delays of a busy hour. Ticks without a trade time are left out.
    """
    hour = ["topic", "hour"]
    delay = F.unix_micros("ts") - F.unix_micros("trade_time")
    delays = (ticks.where("trade_time is not null")
              .select("topic", _whole(F.unix_micros("ts"), HOUR).alias("hour"), delay.alias("delay"), _whole(delay, step_seconds * MICROS).alias("step"))
              .groupBy(*hour, "step", "delay").agg(F.count("*").alias("ticks")))
    steps = delays.groupBy(*hour, "step").agg(F.sum("ticks").alias("ticks"), F.max("delay").alias("longest"))
    all_steps, so_far = Window.partitionBy(*hour), Window.partitionBy(*hour).orderBy("step")
    steps = (steps.withColumn("n", F.sum("ticks").over(all_steps)).withColumn("longest", F.max("longest").over(all_steps))
             .withColumn("below", F.sum("ticks").over(so_far) - F.col("ticks")))
    # A percentile lies in the first step up to which enough ticks have come.
    needed = F.explode(F.array(*[F.lit(p) for p in percents]))
    holding = (steps.withColumn("percent", needed)
               .where((100 * F.col("below") < F.col("percent") * F.col("n")) & (100 * (F.col("below") + F.col("ticks")) >= F.col("percent") * F.col("n")))
               .drop("ticks"))
    within = Window.partitionBy(*hour, "step", "percent").orderBy("delay")
    reached = (delays.join(holding, [*hour, "step"]).withColumn("reached", F.col("below") + F.sum("ticks").over(within))
               .where(100 * F.col("reached") >= F.col("percent") * F.col("n")))
    return (reached.groupBy(*hour).agg(
        F.first("n").alias("n"), *[(F.min(F.when(F.col("percent") == p, F.col("delay"))) / MICROS).alias(f"p{p}") for p in percents],
        (F.first("longest") / MICROS).alias("longest"))
        .withColumn("hour", F.timestamp_micros(F.col("hour") * HOUR)))


def price_changes(ticks: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Each price that a symbol held on a topic, from the first tick with it to the last before another.

    Columns: ``topic, partition, offset`` and ``since`` of the first tick, ``symbol, price,
    previous_price, last_seen`` and ``quotes``, the number of ticks. Ticks are compared within time
    blocks, and blocks by their last prices, so that no task sorts all ticks of a busy symbol.
    """
    key, place = ["topic", "symbol"], ["ts", "partition", "offset"]
    priced = (ticks.where("symbol is not null and price is not null").select(*key, *place, "price")
              .withColumn("block", _whole(F.unix_micros("ts"), block_seconds * MICROS)))
    in_block = Window.partitionBy(*key, "block").orderBy(*place)
    by_block = Window.partitionBy(*key).orderBy("block")
    last = (priced.groupBy(*key, "block").agg(F.max_by("price", F.struct(*place)).alias("last"))
            .withColumn("price_before", F.lag("last").over(by_block)).drop("last"))
    compared = (priced.withColumn("previous_price", F.lag("price").over(in_block)).join(last, [*key, "block"])
                .withColumn("previous_price", F.coalesce("previous_price", "price_before"))
                .withColumn("changed", F.when(F.col("price") == F.col("previous_price"), 0).otherwise(1)))
    earlier = (compared.groupBy(*key, "block").agg(F.sum("changed").alias("changes"))
               .withColumn("runs_before", F.sum("changes").over(by_block) - F.col("changes")).drop("changes"))
    run = F.col("runs_before") + F.sum("changed").over(in_block)
    return (compared.join(earlier, [*key, "block"]).withColumn("run", run).groupBy(*key, "run")
            .agg(F.min(F.struct(*place, "price", "previous_price")).alias("first"), F.max("ts").alias("last_seen"), F.count("*").alias("quotes"))
            .select("topic", "first.partition", "first.offset", "symbol", "first.price", "first.previous_price",
                    F.col("first.ts").alias("since"), "last_seen", "quotes"))


def _until(intervals: DataFrame, until) -> DataFrame:
    """Subscriptions with an end; those that don't end after their start are left out."""
    return (intervals.withColumn("active_to", F.coalesce("active_to", F.lit(until).cast("timestamp")))
            .where(F.col("active_to") > F.col("active_from")))


def watch_load(intervals: DataFrame, until) -> DataFrame:
    """Per hour, how many symbols were watched: ``hour, symbols, peak, watched_seconds``.

    ``peak`` is the greatest number watched at one moment. Open subscriptions end at ``until``.
    """
    begin, end = F.unix_micros("range_from"), F.unix_micros("range_to")
    start = F.col("cell") * HOUR
    pieces = (covered_ranges(_until(intervals, until))
              .select("symbol", begin.alias("begin"), end.alias("end"), F.explode(F.sequence(_whole(begin, HOUR), _whole(end - 1, HOUR))).alias("cell"))
              .select("symbol", "cell", F.greatest("begin", start).alias("begin"), F.least("end", start + HOUR).alias("end")))
    totals = pieces.groupBy("cell").agg(F.count_distinct("symbol").alias("symbols"), (F.sum(F.col("end") - F.col("begin")) / MICROS).alias("watched_seconds"))
    move = lambda moment, by: F.struct(F.col(moment).alias("moment"), F.lit(by).alias("move"))
    moves = pieces.select("cell", F.inline(F.array(move("begin", 1), move("end", -1))))
    watched = F.sum("move").over(Window.partitionBy("cell").orderBy("moment"))
    peaks = moves.groupBy("cell", "moment").agg(F.sum("move").alias("move")).withColumn("watched", watched).groupBy("cell").agg(F.max("watched").alias("peak"))
    return totals.join(peaks, "cell").select(F.timestamp_micros(start).alias("hour"), "symbols", "peak", "watched_seconds")


def feed_outages(ticks: DataFrame, intervals: DataFrame, until, limit_seconds: float = 5.0) -> DataFrame:
    """Stretches of a subscription without a quote for longer than the limit.

    Columns: ``from_seq, symbol, outage_from, outage_to, seconds``. A stretch begins and ends with a priced
    tick or with the subscription. Long gaps between a symbol's ticks are found once, and meet
    the subscriptions by symbol and hour. Open subscriptions end at ``until``.
    """
    limit = int(limit_seconds * MICROS)
    asked = _until(intervals, until).select("from_seq", "symbol", F.unix_micros("active_from").alias("begin"), F.unix_micros("active_to").alias("end"))
    reach = asked.groupBy("symbol").agg(F.min("begin").alias("earliest"), F.max("end").alias("latest"))
    # A mark before each symbol's first subscription stands for the time before its first tick.
    marks = reach.select("symbol", F.timestamp_micros(F.col("earliest") - 1).alias("ts"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(0.0).alias("price"))
    arrivals = ticks.select("symbol", "ts", "partition", "offset", "price").unionByName(marks)
    hours = lambda begin, end: F.explode(F.sequence(_whole(F.col(begin), HOUR), _whole(F.col(end), HOUR))).alias("cell")
    gaps = (tick_spans(arrivals, ["price"], ["partition", "offset"]).join(reach, "symbol")
            .select("symbol", F.greatest("since", "earliest").alias("since"), F.least(F.coalesce("next", "latest"), "latest").alias("next"))
            .where(F.col("next") - F.col("since") > limit).select("*", hours("since", "next")))
    start, stop = F.greatest("since", "begin"), F.least("next", "end")
    return (asked.select("*", hours("begin", "end")).join(gaps, ["symbol", "cell"])
            .where((stop - start > limit) & (F.col("cell") == _whole(start, HOUR)))
            .select("from_seq", "symbol", F.timestamp_micros(start).alias("outage_from"), F.timestamp_micros(stop).alias("outage_to"), ((stop - start) / MICROS).alias("seconds")))
