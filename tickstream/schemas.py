"""Declared schemas of every record the jobs read or write."""

from pyspark.sql import types as T

# Columns of a topic record, as stored tables and the file sink keep them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# A record is identified by these columns; rows sharing them are copies.
RECORD_ID = ["topic", "partition", "offset"]

# The eight fields of a live-form quote, in the order the feed writes them.
QUOTE_FIELDS = [
    "Index",
    "LastTradeWithCurrency",
    "LastTradeDateTime",
    "LastTradePrice",
    "LastTradeTime",
    "LastTradeDateTimeLong",
    "StockSymbol",
    "ID",
]

# Element 0 of a quote message, every field read as text so that numbers and
# booleans keep their JSON text.
QUOTE_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

# The fields that a tick is made of.
TICK_FIELDS = ["LastTradeDateTime", "LastTradePrice", "StockSymbol"]
TICK_STRUCT = T.StructType([QUOTE_STRUCT[f] for f in TICK_FIELDS])

TICK_COLUMNS = ["topic", "partition", "offset", "ts", "symbol", "price", "trade_time"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("trade_price", T.FloatType()),
])
HISTORY_KEY = ["stock_symbol", "trade_time"]

COMMAND_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("action", T.StringType()),
])

POINT_COLUMNS = ["topic", "partition", "offset", "ts", "symbol", "x", "y", "label"]

SERIES_POINT = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
