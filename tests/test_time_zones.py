"""Times are UTC whatever the session's time zone, and tables of two folders stay apart."""

import pytest
from pyspark.sql import functions as F

from tickstream.functions.quotes import clock, format_trade_minute, format_trade_second, parse_trade_time
from tickstream.plans.history import create_history_table


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_trade_times_and_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2026-03-08T02:30:05.250Z", 1772937005250.0), ("2026-03-02T14:45Z", -1.0), ("bad", None)], "t string, x double")
        time = parse_trade_time(F.col("t"))
        found = rows.select(F.unix_micros(time), format_trade_second(time), format_trade_minute(time), clock(F.col("x"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in found] == [
        (1772937005250000, "2026-03-08T02:30:05Z", "2026-03-08T02:30Z", "05:27:30"),
        (1772462700000000, "2026-03-02T14:45:00Z", "2026-03-02T14:45Z", "23:59:59"), (None, None, None, None)]


def test_history_tables_of_two_folders(spark, sf001, sf0001):
    for folder in (sf0001, sf001):
        assert create_history_table(spark, folder).count() == spark.read.parquet(f"{folder}/price_history.parquet").count()
