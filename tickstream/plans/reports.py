"""Named reports on prices, averages and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import feed
from tickstream.operators import quotes as Q
from tickstream.operators import reports as R
from tickstream.operators import sampling as P
from tickstream.plans.averages import symbol_average
from tickstream.plans.quotes import quote_messages, to_ticks
from tickstream.plans.series import to_points
from tickstream.plans.streams import history_storage_job
from tickstream.plans.watchlist import POLL_UNTIL, subscription_intervals


def daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's quotes in the price history, then summarise each symbol's prices per day."""
    return R.daily_bars(history_storage_job(spark, data_dir))


def watchlist_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moves of all watched symbols since they were added, from the updated price history."""
    return R.price_moves(history_storage_job(spark, data_dir), subscription_intervals(spark, data_dir))


def averages_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published averages that were lost, repeated or wrong, or that no quote explains."""
    return R.audit_averages(symbol_average(spark, data_dir), to_points(spark, data_dir))


def sample_quotes_gaps(spark: SparkSession, data_dir: str, until: str = POLL_UNTIL) -> DataFrame:
    """For each subscription, the polls that found no quote yet."""
    # Copies of a record don't change the time of a symbol's first quote.
    ticks = Q.to_ticks(quote_messages(spark, data_dir), distinct=False)
    return P.count_empty_polls(ticks, subscription_intervals(spark, data_dir), until=until)


def daily_movers_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Store the topic's quotes in the price history, then rank each day's strongest risers and fallers."""
    return R.daily_movers(daily_bars_job(spark, data_dir), k)


def feed_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour, the median and the slow tail of the time from trade to arrival."""
    return feed.feed_latency(to_ticks(spark, data_dir))


def price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote feed without its repetitions: each symbol's prices and how long each of them held."""
    return feed.price_changes(to_ticks(spark, data_dir))


def watch_load_job(spark: SparkSession, data_dir: str, until: str = POLL_UNTIL) -> DataFrame:
    """Per hour, how many symbols were watched at once, and so how many quotes a second the poller had to fetch."""
    return feed.watch_load(subscription_intervals(spark, data_dir), until)


def feed_outages_job(spark: SparkSession, data_dir: str, until: str = POLL_UNTIL) -> DataFrame:
    """The stretches of each subscription in which no quote came for more than one averaging window."""
    # Copies of a record leave no gap between them, so they need no removal here.
    ticks = Q.to_ticks(quote_messages(spark, data_dir), distinct=False).where("symbol is not null")
    return feed.feed_outages(ticks, subscription_intervals(spark, data_dir), until)
