"""Reports on the stored price history and on the published averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.quotes import utc_date

# Published averages differ from recomputed ones by rounding at most.
TOLERANCE = 1e-6
YEAR_10000 = 253_402_300_800


def usable_prices(history: DataFrame) -> DataFrame:
    """History rows whose price is a finite number."""
    price = F.col("trade_price")
    return history.filter(price.isNotNull() & ~F.isnan(price) & (F.abs(price) < F.lit(float("inf"))))


def daily_bars(history: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per symbol and UTC day of trade time."""
    return (usable_prices(history)
            .groupBy("stock_symbol", utc_date(F.col("trade_time")).cast("date").alias("trade_date"))
            .agg(F.min_by("trade_price", "trade_time").alias("open"), F.max("trade_price").alias("high"),
                 F.min("trade_price").alias("low"), F.max_by("trade_price", "trade_time").alias("close"),
                 F.count(F.lit(1)).alias("n")))


def daily_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` strongest risers and fallers by closing price against the symbol's previous close.

    Columns: ``trade_date, direction, rank, stock_symbol, close, previous_close, change``. Equal changes are
    ranked by symbol. Symbols without an earlier close, or with one of 0, are left out.
    """
    before = F.lag("close").over(Window.partitionBy("stock_symbol").orderBy("trade_date"))
    change = F.col("close").cast("double") / F.col("previous_close").cast("double") - 1
    moved = (bars.select("trade_date", "stock_symbol", "close").withColumn("previous_close", before)
             .where("previous_close != 0").withColumn("change", change).where("change != 0")
             .withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down")))
    strongest = Window.partitionBy("trade_date", "direction").orderBy(F.desc(F.abs("change")), "stock_symbol")
    return (moved.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= k)
            .select("trade_date", "direction", "rank", "stock_symbol", "close", "previous_close", "change"))


def price_moves(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """How the price of each symbol that is still subscribed has moved since its subscription began.

    ``price_then`` is the last price up to that time and ``price_now`` the last of all; both are
    null for a symbol without prices.
    """
    watched = intervals.filter(F.col("active_to").isNull()).select("symbol", F.col("active_from").alias("watched_since"))
    time = F.col("trade_time")
    until_then = F.when(time <= F.col("watched_since"), time)
    prices = (usable_prices(history).join(watched, F.col("stock_symbol") == F.col("symbol")).groupBy("symbol")
              .agg(F.max_by("trade_price", until_then).alias("price_then"), F.max_by("trade_price", time).alias("price_now")))
    then, now = F.col("price_then").cast("double"), F.col("price_now").cast("double")
    return (watched.join(prices, "symbol", "left")
            .select("symbol", "watched_since", "price_then", "price_now", F.when(then != 0, now / then - 1).alias("change")))


def audit_averages(averages: DataFrame, points: DataFrame) -> DataFrame:
    """Published points next to the 5-second averages that they should report.

    A point reports the window that was last to end at or before its sending time ``x``. The status
    is ``lost`` (never published), ``unexpected`` (no quote in that window), ``repeated``, ``wrong``
    or ``ok``, the first that applies.
    """
    second = F.floor("x").cast("long")
    published = (points.filter((F.col("x") >= 0) & (F.col("x") < YEAR_10000))
                 .groupBy(F.timestamp_seconds(second - F.pmod(second, F.lit(5)) - 5).alias("window_start"), "symbol")
                 .agg(F.count(F.lit(1)).alias("published"), F.max_by("y", F.struct("ts", "partition", "offset")).alias("reported")))
    expected = averages.filter(F.col("symbol").isNotNull()).select("window_start", "symbol", F.col("average").alias("expected"))
    off = F.abs(F.col("reported") - F.col("expected")) > TOLERANCE * F.abs("expected")
    status = (F.when(F.col("published") == 0, "lost").when(F.col("expected").isNull(), "unexpected")
              .when(F.col("published") > 1, "repeated").when(off, "wrong").otherwise("ok"))
    return (expected.join(published, ["window_start", "symbol"], "full")
            .select("window_start", "symbol", "expected", F.coalesce("published", F.lit(0)).cast("long").alias("published"), "reported")
            .withColumn("status", status))
