"""Named queries over the quote topic table: decoding, typing and validation.

Each function takes a session and a data folder holding the stored tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import quotes as Q
from tickstream.session import new_work_dir, stored
from tickstream.sources.topics import count_copies, distinct_records, read_topic


def quote_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    return read_topic(spark, data_dir, topic=topic, table="quote_messages")


def read_quote_topic(spark: SparkSession, data_dir: str, topic: str = "quotes.live") -> DataFrame:
    """Records of one quote topic, each record once, all columns unchanged."""
    return distinct_records(read_topic(spark, data_dir, topic=topic, table="quote_messages"), whole=True)


def read_average_topic(spark: SparkSession, data_dir: str, topic: str = "averages.symbol") -> DataFrame:
    """Records of one averages topic, each record once, all columns unchanged."""
    return distinct_records(read_topic(spark, data_dir, topic=topic, table="average_messages"), whole=True)


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.parse_quotes(quote_messages(spark, data_dir))


def to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.to_ticks(quote_messages(spark, data_dir))


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that the history can't store, and return the quarantine table."""
    return stored(Q.quote_rejects(quote_messages(spark, data_dir), Q.HISTORY_REASONS), new_work_dir(spark, "quote-rejects"), "quarantine")


def average_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that no average can use, and return the quarantine table."""
    return stored(Q.quote_rejects(quote_messages(spark, data_dir), Q.AVERAGE_REASONS), new_work_dir(spark, "average-rejects"), "quarantine")


def valid_history_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.valid_history_ticks(quote_messages(spark, data_dir))


def to_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.to_history_rows(valid_history_ticks(spark, data_dir))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with the number of times it was delivered."""
    return count_copies(quote_messages(spark, data_dir).drop("timestamp_type"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reject_summary(Q.quote_rejects(quote_messages(spark, data_dir), Q.HISTORY_REASONS))


def multi_quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.multi_quote_records(quote_messages(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str, limit_seconds: float = 60.0) -> DataFrame:
    return Q.late_ticks(to_ticks(spark, data_dir), limit_seconds)


def encode_live_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.encode_live_quotes(valid_history_ticks(spark, data_dir))


def encode_short_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.encode_short_quotes(valid_history_ticks(spark, data_dir))


def price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ticks with a price: the input of every average."""
    ticks = Q.to_ticks(quote_messages(spark, data_dir), distinct=False)
    return distinct_records(ticks.filter(F.col("price").isNotNull()))
