"""Quote records to typed ticks, rejects, history rows and back to messages.

A quote record's value is a UTF-8 JSON array whose element 0 is the quote.
:func:`inspect_quotes` decodes it once per row and derives every check from
that single parse, so parse, validation and typing share one pass over the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions.quotes import (array_elements, decimal_number, finite, first_quote, format_trade_minute,
                                         format_trade_second, parse_trade_time, quote_array, utf8_text, utc_date)
from tickstream.schemas import QUOTE_FIELDS, QUOTE_STRUCT, RECORD_ID, TICK_STRUCT
from tickstream.sources.topics import distinct_records

# Reasons a record is set aside, in the order they are tested.
BAD_ENVELOPE = "bad_envelope"
BAD_PRICE = "bad_price"
MISSING_SYMBOL = "missing_symbol"
BAD_TIME = "bad_time"
HISTORY_REASONS = [BAD_ENVELOPE, BAD_PRICE, MISSING_SYMBOL, BAD_TIME]
AVERAGE_REASONS = [BAD_ENVELOPE, BAD_PRICE]


def inspect_quotes(messages: DataFrame, fields: T.StructType = TICK_STRUCT, count: bool = False, price: bool = False) -> DataFrame:
    """Decode each record once: the first quote ``q`` with the given ``fields``.

    With ``count``, the array's size ``elements`` is added, with ``price`` the quote's ``price`` as a number.
    The results pass through a generator, so later filters read the generated columns instead of
    parsing the JSON or the price a second time. The JSON is parsed before it, so that Spark can compile the rest.
    """
    cols = messages.columns
    text, typed, q = F.col("_text"), F.col("_typed"), F.col("_q")
    decoded = (messages.select(*cols, utf8_text(F.col("value")).alias("_text"))
               .select(*cols, "_text", quote_array(text, fields).alias("_typed"))
               .select(*cols, first_quote(text, typed, fields).alias("_q"), *[array_elements(text).alias("_elements")] * count))
    if price:
        decoded = decoded.withColumn("_number", decimal_number(q["LastTradePrice"]))
    parsed = F.struct(q.alias("q"), *[F.col("_elements").alias("elements")] * count, *[finite(F.col("_number")).alias("price")] * price)
    return decoded.select(*cols, F.inline_outer(F.array(parsed)))


def tick_fields(messages: DataFrame) -> DataFrame:
    """Every record with ``usable``, ``symbol``, ``price`` and ``trade_time`` of its first quote."""
    q = F.col("q")
    return (inspect_quotes(messages, price=True)
            .withColumn("usable", q.isNotNull())
            .withColumn("symbol", q["StockSymbol"])
            .withColumn("trade_time", parse_trade_time(q["LastTradeDateTime"])))


def reject_reason(checks: list[str] = HISTORY_REASONS) -> Column:
    """The first failing check among ``checks``, null when all pass."""
    tests = {
        BAD_ENVELOPE: ~F.col("usable"),
        BAD_PRICE: F.col("price").isNull(),
        MISSING_SYMBOL: F.col("symbol").isNull() | (F.col("symbol") == F.lit("")),
        BAD_TIME: F.col("trade_time").isNull(),
    }
    expr = None
    for name in checks:
        expr = F.when(tests[name], F.lit(name)) if expr is None else expr.when(tests[name], F.lit(name))
    return expr


def checked_quotes(messages: DataFrame, checks: list[str] = HISTORY_REASONS) -> DataFrame:
    """Every record with its tick fields and ``reject_reason`` (null when valid)."""
    return tick_fields(messages).withColumn("reject_reason", reject_reason(checks))


def split_fields(checked: DataFrame) -> DataFrame:
    """What :func:`split_checked` needs of checked records; only rejected ones keep their bytes, so that storing them takes little room."""
    return checked.select(*RECORD_ID, "timestamp", F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
                          "symbol", "price", "trade_time", "reject_reason")


def parse_quotes(messages: DataFrame) -> DataFrame:
    """One row per distinct record with the eight quote fields of element 0 as text."""
    parsed = inspect_quotes(messages, QUOTE_STRUCT).select(
        *RECORD_ID, *[F.col("q")[f].alias(f) for f in QUOTE_FIELDS])
    return distinct_records(parsed, whole=True)


def to_ticks(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed ticks of the usable records: ``topic, partition, offset, ts, symbol, price, trade_time``.

    Copies of a record are collapsed after the projection, so the shuffle
    carries narrow tick rows rather than raw message bytes.
    """
    ticks = (tick_fields(messages)
             .filter(F.col("usable"))
             .select(*RECORD_ID, F.col("timestamp").alias("ts"), "symbol", "price", "trade_time"))
    return distinct_records(ticks) if distinct else ticks


def split_invalid(messages: DataFrame, checks: list[str] = HISTORY_REASONS,
                  distinct: bool = True, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Split records into valid ticks and rejects with their first failing reason.

    Rejects keep ``topic, partition, offset, timestamp``, the raw ``value``
    bytes and ``reject_reason``. Both sides come from one decode. With ``on_error='fail'``, reading
    either side stops with an error at the first record that fails a check.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error is 'reject' or 'fail'")
    checked = checked_quotes(messages, checks)
    if on_error == "fail":
        where = F.concat_ws(" ", F.lit("bad record:"), "reject_reason", *RECORD_ID)
        checked = checked.withColumn("reject_reason", F.when(F.col("reject_reason").isNotNull(), F.raise_error(where)))
    return split_checked(checked, distinct)


def split_checked(checked: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """:func:`split_invalid` for records that :func:`checked_quotes` has decoded."""
    ticks = (checked.filter(F.col("reject_reason").isNull())
             .select(*RECORD_ID, F.col("timestamp").alias("ts"), "symbol", "price", "trade_time"))
    rejects = (checked.filter(F.col("reject_reason").isNotNull())
               .select(*RECORD_ID, "timestamp", "value", "reject_reason"))
    if distinct:
        ticks, rejects = distinct_records(ticks), distinct_records(rejects)
    return ticks, rejects


def quote_rejects(messages: DataFrame, checks: list[str] = HISTORY_REASONS) -> DataFrame:
    """Distinct records that fail a check, with raw bytes and the first reason."""
    return split_invalid(messages, checks)[1]


def valid_history_ticks(messages: DataFrame) -> DataFrame:
    """Distinct ticks that pass every history check."""
    return split_invalid(messages, HISTORY_REASONS)[0]


def to_history_rows(ticks: DataFrame) -> DataFrame:
    """History rows: the price printed to six decimals and stored as a 32-bit float.

    The record identity and arrival time stay on the row so that writes can
    be ordered (last write wins).
    """
    return ticks.select(
        *RECORD_ID, "ts",
        F.col("symbol").alias("stock_symbol"),
        "trade_time",
        F.bround(F.col("price"), 6).cast(T.FloatType()).alias("trade_price"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records per topic, UTC day of arrival and reason."""
    return (rejects
            .groupBy("topic", utc_date(F.col("timestamp")).cast("date").alias("day"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("records")))


def multi_quote_records(messages: DataFrame) -> DataFrame:
    """Usable records whose array holds two or more quotes."""
    found = (inspect_quotes(messages, count=True)
             .filter(F.col("q").isNotNull() & (F.col("elements") >= 2))
             .select(*RECORD_ID, F.col("elements").cast(T.IntegerType()).alias("elements"),
                     F.col("q")["StockSymbol"].alias("first_symbol")))
    return distinct_records(found)


def late_ticks(ticks: DataFrame, limit_seconds: float = 60.0) -> DataFrame:
    """Ticks whose trade time trails their arrival by more than ``limit_seconds``."""
    lag = (F.unix_micros("ts") - F.unix_micros("trade_time")) / F.lit(1_000_000.0)
    return (ticks.filter(F.col("trade_time").isNotNull())
            .withColumn("lag_seconds", lag)
            .filter(F.col("lag_seconds") > F.lit(float(limit_seconds)))
            .select(*RECORD_ID, "symbol", "ts", "trade_time", "lag_seconds"))


def encode_live_quotes(ticks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ticks as live-form messages: one-element JSON arrays of string fields."""
    quote = F.struct(
        F.col("symbol").alias("StockSymbol"),
        F.col("price").cast(T.StringType()).alias("LastTradePrice"),
        format_trade_second(F.col("trade_time")).alias("LastTradeDateTime"))
    return ticks.select(*RECORD_ID, *(keep or []), F.to_json(F.array(quote), {"ignoreNullFields": "false"}).alias("value"))


def encode_short_quotes(ticks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ticks as short-form messages: numeric price, trade time to the minute."""
    quote = F.struct(
        F.col("symbol").alias("StockSymbol"),
        F.col("price").alias("LastTradePrice"),
        format_trade_minute(F.col("trade_time")).alias("LastTradeDateTime"))
    return ticks.select(*RECORD_ID, *(keep or []), F.to_json(F.array(quote), {"ignoreNullFields": "false"}).alias("value"))

