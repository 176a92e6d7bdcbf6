"""Column expressions for quote messages: envelope, price and trade time.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.schemas import QUOTE_STRUCT

# Strict JSON: single quotes are not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false"}

# A decimal number with optional sign, fraction and exponent, between any white space.
DECIMAL_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Trade time: yyyy-MM-ddTHH:mm, optional :ss and up to six fraction digits, then Z.
TRADE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?Z$"
TRADE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]X"


def utf8_text(value: Column) -> Column:
    """The bytes as a string, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast(T.StringType()))


def enclosed(text: Column) -> Column:
    """The text as the only element of an array in a larger JSON object.

    Spark's JSON readers stop after the first complete value. Enclosed, a text
    with anything behind its value breaks the object or adds an element.
    """
    return F.concat(F.lit('{"all":['), text, F.lit('],"end":1}'))


def _enclosing(schema: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("all", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])


def _only(parsed: Column) -> Column:
    """The single enclosed value, or null when there is not exactly one."""
    return F.when((parsed["end"] == 1) & (F.size(parsed["all"]) == 1), F.get(parsed["all"], 0))


def quote_array(text: Column, fields: T.StructType = QUOTE_STRUCT) -> Column:
    """Parse the enclosed message as an array of quote objects with the given fields."""
    return F.from_json(enclosed(text), _enclosing(T.ArrayType(fields)), JSON_OPTIONS)


def first_quote(text: Column, typed: Column, fields: T.StructType = QUOTE_STRUCT) -> Column:
    """Element 0 of a usable message as a quote struct, else null.

    Usable means: one complete JSON array whose first element is an object.
    ``typed`` is :func:`quote_array` of ``text``, computed once beforehand.
    It covers the common case in one parse; the fallback parses element 0
    again only for arrays that mix objects with other values.
    """
    quotes = _only(typed)
    texts = _only(F.from_json(enclosed(text), _enclosing(T.ArrayType(T.StringType())), JSON_OPTIONS))
    fallback = F.from_json(F.get(texts, 0), fields, JSON_OPTIONS)
    # Most messages begin without white space, which is seen faster than with a pattern.
    return (F.when(text.startswith("[{") | F.regexp_like(text, F.lit(r"^\s*\[\s*\{")),
                   F.when(quotes.isNotNull(), F.get(quotes, 0)).otherwise(fallback)))


def array_elements(text: Column) -> Column:
    """Number of elements of a JSON array message, null when not an array."""
    return F.when(F.regexp_like(text, F.lit(r"^\s*\[")), F.json_array_length(text))


def decimal_number(raw: Column) -> Column:
    """A price as a double from its JSON text.

    A JSON number or a numeric string (white space trimmed) gives its value;
    empty text, grouping commas, booleans, NaN, infinities and other text give
    null. Numbers too large for a double come out infinite, see :func:`finite`.
    """
    return F.regexp_extract(raw, DECIMAL_NUMBER, 1).try_cast(T.DoubleType())


def finite(number: Column) -> Column:
    """The number, or null when it is infinite."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def parse_trade_time(raw: Column) -> Column:
    """Trade time read as UTC, or null when it is not in the quote format.

    Times to the second, as live quotes have them, are also in Spark's own format, which is read much faster.
    """
    parsed = F.when(F.length(raw) == 20, raw.try_cast(T.TimestampType())).otherwise(F.try_to_timestamp(raw, F.lit(TRADE_TIME_FORMAT)))
    return F.when(F.regexp_like(raw, F.lit(TRADE_TIME_TEXT)), parsed)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp as yyyy-MM-dd, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int")).cast(T.StringType())


def clock(seconds: Column) -> Column:
    """Epoch seconds as a UTC clock time HH:mm:ss, cut to the second, for stamps of any size."""
    of_day = F.floor(F.pmod(seconds, F.lit(86400.0))).cast("int")
    parts = [F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60]
    return F.when(seconds.isNotNull(), F.concat_ws(":", *[F.lpad(part.cast(T.StringType()), 2, "0") for part in parts]))


def format_trade_second(ts: Column) -> Column:
    """Trade time as the live feed prints it: yyyy-MM-ddTHH:mm:ssZ (UTC)."""
    return F.concat(utc_date(ts), F.lit("T"), clock(epoch_seconds(ts)), F.lit("Z"))


def format_trade_minute(ts: Column) -> Column:
    """Trade time as the short feed prints it: yyyy-MM-ddTHH:mmZ (UTC)."""
    return F.concat(utc_date(ts), F.lit("T"), F.left(clock(epoch_seconds(ts)), F.lit(5)), F.lit("Z"))


def epoch_seconds(ts: Column) -> Column:
    """Timestamp as epoch seconds with a microsecond fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
