"""Named queries that run the streaming jobs over stored tables and return their output.

Each query streams the stored table (its files become micro-batches),
processes everything available, stops, and reads back what the job wrote.
Outputs go to a fresh folder under the shared work root
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import averages as A
from tickstream.operators import history as H
from tickstream.operators import series as S
from tickstream.operators import watchlist as W
from tickstream.plans.history import stored_history
from tickstream.plans.quotes import price_ticks
from tickstream.plans.series import DEFAULT_CHANNEL
from tickstream.plans.watchlist import POLL_UNTIL, current_watchlist, quote_stretches, subscription_intervals
from tickstream.session import new_work_dir, stored
from tickstream.sources.topics import read_written, relay_to_channel, write_topic
from tickstream.streaming import jobs as J
from tickstream.streaming import sinks
from tickstream.streaming.poller import feed_records, run_watch_feed

AVAILABLE = "available"


def _quotes(data_dir: str) -> J.StreamSource:
    # A small stored table is one file: its only micro-batch is dealt over all cores before decoding.
    return J.StreamSource(data_dir, table="quote_messages", spread=True)


def _averages(data_dir: str, topic: str = DEFAULT_CHANNEL) -> J.StreamSource:
    return J.StreamSource(data_dir, table="average_messages", topic=topic)


def _window(spark: SparkSession, data_dir: str, name: str, every: str, delay: str,
            by_symbol: bool, time_col: str = "ts", target_topic: str | None = None) -> DataFrame:
    out = new_work_dir(spark, name)
    run = J.run_window_average(spark, _quotes(data_dir), out, every, delay, by_symbol, time_col,
                               target_topic=target_topic, trigger=AVAILABLE)
    return J.read_window_results(spark, run, by_symbol)


def stream_symbol_average_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol 5-second averages on the stream, windows closed by a 5-second watermark."""
    return _window(spark, data_dir, "symbol-average-window", "5 seconds", "5 seconds", True,
                   target_topic="averages.symbol").drop("value")


def stream_overall_average_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window(spark, data_dir, "overall-average-window", "5 seconds", "5 seconds", False,
                   target_topic="averages.all").drop("value")


def stream_symbol_average_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol 1-minute averages on trade time with a 10-minute watermark."""
    return _window(spark, data_dir, "symbol-average-trade-time", "1 minute", "10 minutes", True,
                   time_col="trade_time").drop("value")


def _complete(spark: SparkSession, data_dir: str, name: str, by_symbol: bool, target_topic: str) -> DataFrame:
    run = J.run_complete_average(spark, _quotes(data_dir), new_work_dir(spark, name), by_symbol=by_symbol,
                                 target_topic=target_topic, trigger=AVAILABLE)
    return J.read_published_averages(spark, run, by_symbol)


def symbol_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-symbol averages job: stream, 5-second windows, published JSON records."""
    return _complete(spark, data_dir, "symbol-average-job", True, "averages.symbol")


def average_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's 1-minute averages of trade time, with a numbered revision whenever late quotes join a minute."""
    run = J.run_complete_average(spark, _quotes(data_dir), new_work_dir(spark, "average-revisions"), "1 minute", time_col="trade_time", trigger=AVAILABLE)
    return J.read_average_revisions(spark, run).select("window_start", "symbol", "revision", "published_at", "n", "average")


def overall_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall averages job: as :func:`symbol_average_job`, over all symbols together."""
    return _complete(spark, data_dir, "overall-average-job", False, "averages.all")


def _trigger(spark: SparkSession, data_dir: str, name: str, by_symbol: bool) -> DataFrame:
    out = new_work_dir(spark, name)
    run = J.run_trigger_average(spark, _quotes(data_dir), out, by_symbol=by_symbol,
                                target_topic="averages.symbol" if by_symbol else "averages.all",
                                trigger=AVAILABLE)
    return run.read(spark, "results")


def stream_symbol_average_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol average of each processing-time micro-batch (5-second trigger)."""
    return _trigger(spark, data_dir, "symbol-average-trigger", True)


def stream_overall_average_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall average of each non-empty processing-time micro-batch."""
    return _trigger(spark, data_dir, "overall-average-trigger", False)


def stream_quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "quote-rejects")
    run = J.run_quote_rejects(spark, _quotes(data_dir), out, trigger=AVAILABLE)
    return sinks.distinct_rows(run.read(spark, "rejects"))


def _stored_quotes(spark: SparkSession, data_dir: str) -> H.HistoryStore:
    """A copy of the stored price history, with the quote stream upserted."""
    out = new_work_dir(spark, "history-storage")
    store = H.HistoryStore(spark, f"{out}/price_history").create(seed=stored_history(spark, data_dir))
    J.run_history_storage(spark, _quotes(data_dir), store, f"{out}/quarantine",
                          f"{out}/checkpoints/history", trigger=AVAILABLE)
    return store


def history_storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the quote stream and upsert it into a copy of the stored price history."""
    return _stored_quotes(spark, data_dir).table()


def history_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updated price history, rewritten into files in key order, with the file of each row."""
    store = _stored_quotes(spark, data_dir)
    store.compact()
    return store.snapshot()


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored price per symbol after the history job has merged the quote topic."""
    return H.latest_price(history_storage_job(spark, data_dir))


def average_relay_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_CHANNEL,
                      channel: str | None = None) -> DataFrame:
    out = new_work_dir(spark, "average-relay")
    run = J.run_relay(spark, _averages(data_dir, topic), channel or topic, out, trigger=AVAILABLE)
    return sinks.distinct_rows(run.read(spark, "channel"))


def stream_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "to-points")
    run = J.run_points(spark, _averages(data_dir), out, trigger=AVAILABLE)
    return sinks.distinct_rows(run.read(spark, "points"))


def stream_filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "filter-watchlist")
    run = J.run_points(spark, _averages(data_dir), out,
                       watchlist=current_watchlist(spark, data_dir), trigger=AVAILABLE)
    return sinks.distinct_rows(run.read(spark, "points"))


def stream_filter_subscribed(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "filter-subscribed")
    run = J.run_subscribed_ticks(spark, _quotes(data_dir), subscription_intervals(spark, data_dir),
                                 out, trigger=AVAILABLE)
    return sinks.distinct_rows(run.read(spark, "ticks"))


def stream_current_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "current-watchlist")
    run = J.run_watchlist(spark, J.command_stream(spark, data_dir), out, trigger=AVAILABLE)
    return J.read_watchlist(spark, run)


def stream_series(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Live chart state per watched symbol from the point and command streams."""
    run = J.run_series(spark, _averages(data_dir), J.command_stream(spark, data_dir), new_work_dir(spark, "series"), limit, trigger=AVAILABLE)
    return J.read_series(spark, run)


def write_average_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None, write_id: str = "averages") -> DataFrame:
    """Publish the per-symbol averages as topic records and read back what was written.

    ``out_dir`` is the folder that keeps the topic, by default a new one. A run that was stopped is
    repeated with the same folder and ``write_id``, and leaves each record once.
    """
    out_dir = out_dir or new_work_dir(spark, "average-topic")
    write_topic(A.symbol_average_value(A.symbol_average(price_ticks(spark, data_dir))), out_dir, "averages.symbol", write_id)
    return read_written(spark, out_dir)


def _published_samples(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The polled samples with their live-form quote records, written to ``out_dir`` as ``quotes``."""
    return stored(feed_records(quote_stretches(spark, data_dir)), out_dir, "quotes")


def watch_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the poller: each sample as a live-form quote record on the quote topic."""
    return _published_samples(spark, data_dir, new_work_dir(spark, "watch-feed")).select("symbol", "poll_time", "value")


def stream_watch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live poller on the quote and command streams, then on to the end of the period."""
    run = run_watch_feed(spark, _quotes(data_dir), J.command_stream(spark, data_dir), new_work_dir(spark, "stream-watch-feed"),
                         until=POLL_UNTIL, trigger=AVAILABLE)
    return run.read(spark, "records").drop(sinks.BATCH)


def watch_to_chart_job(spark: SparkSession, data_dir: str, limit: int = 100, out_dir: str | None = None) -> DataFrame:
    """Sample watched symbols each second, average per 5 seconds and chart the newest averages.

    Every step writes its table to ``out_dir``, by default a new folder under the work root:
    ``quotes`` (the sampled quotes as records), ``averages`` (their averages as records),
    ``channel`` (the averages as relayed) and ``series``, which is returned.
    """
    out_dir = out_dir or new_work_dir(spark, "watch-to-chart")
    averages = A.window_average(_published_samples(spark, data_dir, out_dir), "5 seconds", time_col="poll_time")
    published = stored(A.symbol_average_value(averages).select(
        F.lit("averages.symbol").alias("topic"), F.lit(0).alias("partition"), F.unix_micros("window_end").alias("offset"),
        F.col("window_end").alias("timestamp"), F.col("value").cast("binary").alias("value")), out_dir, "averages")
    relayed = stored(relay_to_channel(published, DEFAULT_CHANNEL), out_dir, "channel")
    points = S.to_points(relayed.withColumn("topic", F.col("channel")).withColumn("timestamp", F.timestamp_micros("offset")), distinct=False)
    watchlist = current_watchlist(spark, data_dir)
    series = S.newest_series(W.filter_watchlist(points.select("symbol", "x", "y"), watchlist), limit)
    return stored(S.watched_series(series, watchlist), out_dir, "series")


__all__ = [n for n in dir() if not n.startswith("_")]
