"""Named queries for the last-write-wins price history."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import history as H
from tickstream.operators import quotes as Q
from tickstream.plans.quotes import quote_messages, to_history_rows, valid_history_ticks
from tickstream.schemas import HISTORY_SCHEMA
from tickstream.session import new_work_dir, stored
from tickstream.sources.topics import read_table, table_path


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price history table, with its declared schema."""
    return read_table(spark, data_dir, "price_history", HISTORY_SCHEMA)


def create_history_table(spark: SparkSession, data_dir: str, namespace: str = "market",
                         table: str = "price_history") -> DataFrame:
    """Create the history table at its location if it is missing, and return its rows.

    The namespace is created if missing and the table is registered on the
    stored location with ``CREATE TABLE IF NOT EXISTS``, which never changes
    an existing table's files. Its catalog name ends in a checksum of the
    location, so tables of several folders can be used side by side.
    """
    location = table_path(data_dir, table)
    table = f"{table}_{zlib.crc32(location.encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({columns}) "
              f"USING parquet LOCATION '{location}'")
    return spark.table(f"`{namespace}`.`{table}`").select(*H.HISTORY_COLUMNS)


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_by_key(to_history_rows(spark, data_dir))


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history merged with the valid quote records (records win, latest first).

    The merged table is written to a new folder under the work root and read from there.
    """
    rows = Q.to_history_rows(Q.split_invalid(quote_messages(spark, data_dir), distinct=False)[0])
    merged = H.merge_history(stored_history(spark, data_dir), rows).select(*H.HISTORY_COLUMNS)
    return stored(merged, new_work_dir(spark, "upsert-history"), "price_history")


def history_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.key_conflicts(to_history_rows(spark, data_dir))


def upsert_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.upsert_changes(stored_history(spark, data_dir), to_history_rows(spark, data_dir))


def history_symbol_range(spark: SparkSession, data_dir: str, symbol: str = "PMCY",
                         start: str = "2026-03-02 00:00:00Z",
                         end: str = "2026-03-03 00:00:00Z") -> DataFrame:
    return H.symbol_range(stored_history(spark, data_dir), symbol, start, end)


__all__ = ["create_history_table", "latest_by_key", "upsert_history", "history_key_conflicts",
           "upsert_history_changes", "history_symbol_range", "stored_history", "valid_history_ticks"]
