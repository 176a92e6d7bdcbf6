"""Named queries for windowed average prices on the quote topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import averages as A
from tickstream.operators import series as S
from tickstream.plans.quotes import price_ticks


def symbol_average(spark: SparkSession, data_dir: str, every: str = "5 seconds") -> DataFrame:
    """Mean price per symbol per window of arrival time (the central figure)."""
    return A.symbol_average(price_ticks(spark, data_dir), every)


def overall_average(spark: SparkSession, data_dir: str, every: str = "5 seconds") -> DataFrame:
    """Mean price over all symbols per window of arrival time."""
    return A.overall_average(price_ticks(spark, data_dir), every)


def symbol_average_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_average(spark, data_dir, "1 minute")


def symbol_average_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_average(spark, data_dir, "1 hour")


def overall_average_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_average(spark, data_dir, "1 hour")


def symbol_average_trade_time(spark: SparkSession, data_dir: str, every: str = "1 minute") -> DataFrame:
    """Mean price per symbol per window of trade time, so late quotes land where traded."""
    ticks = price_ticks(spark, data_dir).filter(F.col("trade_time").isNotNull())
    return A.symbol_average(ticks, every, time_col="trade_time")


def encode_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol and overall 5-second averages as averages-topic messages."""
    ticks = price_ticks(spark, data_dir)
    return A.encode_averages(A.symbol_average(ticks), A.overall_average(ticks))


def symbol_average_series(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Each symbol's newest ``limit`` five-second averages as a chart series."""
    averages = symbol_average(spark, data_dir).filter(F.col("symbol").isNotNull())
    return S.newest_series(A.average_points(averages), limit)
