"""Named queries for the watchlist, subscriptions and polled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import averages as A
from tickstream.operators import quotes as Q
from tickstream.operators import sampling as P
from tickstream.operators import watchlist as W
from tickstream.plans.quotes import quote_messages
from tickstream.schemas import COMMAND_SCHEMA
from tickstream.sources.topics import read_table

# End of the replayed period: open subscriptions are polled until then.
POLL_UNTIL = "2026-03-07 00:00:00Z"


def watch_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_commands", COMMAND_SCHEMA)


def current_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.current_watchlist(watch_commands(spark, data_dir))


def watchlist_at_time(spark: SparkSession, data_dir: str, at: str = "2026-03-04 15:00:00Z") -> DataFrame:
    return W.watchlist_at(watch_commands(spark, data_dir), at)


def subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.subscription_intervals(watch_commands(spark, data_dir))


def filter_subscribed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ticks that arrived while their symbol was subscribed."""
    ticks = Q.to_ticks(quote_messages(spark, data_dir), distinct=False).filter(F.col("symbol").isNotNull())
    kept = W.filter_subscribed(ticks, subscription_intervals(spark, data_dir))
    return kept.dropDuplicates(["topic", "partition", "offset"])


def quote_stretches(spark: SparkSession, data_dir: str, every_seconds: float = 1.0,
                    until: str = POLL_UNTIL, carry: list[str] | None = None) -> DataFrame:
    """Each subscription's quotes, with the polls that return them."""
    # Copies of a record tie exactly in the as-of order, so they need no removal here. Nobody can watch an
    # empty symbol; said here, this holds for both uses of the ticks, which then share one decoding.
    ticks = Q.to_ticks(quote_messages(spark, data_dir), distinct=False).filter(F.col("symbol") != F.lit(""))
    return P.quote_stretches(ticks, subscription_intervals(spark, data_dir), every_seconds, until, carry=carry)


def sample_quotes(spark: SparkSession, data_dir: str, every_seconds: float = 1.0,
                  until: str = POLL_UNTIL, carry: list[str] | None = None) -> DataFrame:
    """Each subscription's latest quote, polled once a second."""
    return P.each_poll(quote_stretches(spark, data_dir, every_seconds, until, carry), every_seconds)


def sampled_symbol_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the once-a-second samples per symbol and 5-second window of poll time."""
    samples = P.each_poll(quote_stretches(spark, data_dir, carry=["price"]), hours=True)
    # No window crosses an hour, and the samples are dealt by symbol and hour.
    return A.window_average(samples, "5 seconds", time_col="poll_time", within=["cell"])


def subscribed_symbol_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per symbol and 5-second window over subscribed ticks only."""
    return A.symbol_average(filter_subscribed(spark, data_dir).filter(F.col("price").isNotNull()))
