"""tickstream: market-quote analytics on Spark DataFrames and Structured Streaming.

The library turns raw quote-topic records into typed ticks, computes windowed
average prices, keeps a last-write-wins price history, tracks a watchlist of
subscribed symbols and builds bounded chart series, on stored tables and on
live streams alike.

Layout:
    tickstream.schemas      declared record schemas (nothing is inferred)
    tickstream.session      session settings the jobs expect (UTC, AQE)
    tickstream.functions    column expressions (JSON envelope, price, time)
    tickstream.sources      topic and table readers and writers
    tickstream.operators    DataFrame -> DataFrame building blocks
    tickstream.plans        named queries over a data folder
    tickstream.streaming    long-running streaming jobs
"""

__version__ = "0.1.0"
