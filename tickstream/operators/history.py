"""Last-write-wins price history keyed by ``(stock_symbol, trade_time)``.

New rows come from quote records and carry the record's arrival order
``(ts, partition, offset)``; the latest record wins a key and a stored row
never wins over a record. The merged table keeps that order next to each
row, so applying the same records again, in any split into batches and in
any order of batches, leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tickstream.schemas import HISTORY_KEY, HISTORY_SCHEMA

# Arrival order of the record that wrote a row (null for rows stored before).
ORDER_COLUMNS = ["src_ts", "src_partition", "src_offset", "src_topic"]
STORE_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [
    T.StructField("src_ts", T.TimestampType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("src_topic", T.StringType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


def write_order() -> Column:
    """Sort key of a write: records after stored rows, then by arrival order."""
    return F.struct(F.col("src_ts").isNotNull().alias("_from_record"),
                    *[F.col(c) for c in ORDER_COLUMNS])


def as_writes(history_rows: DataFrame) -> DataFrame:
    """History rows of quote records, with their arrival order as ``src_*``."""
    return history_rows.select(
        "stock_symbol", "trade_time", "trade_price",
        F.col("ts").alias("src_ts"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), F.col("topic").alias("src_topic"))


def as_stored(history: DataFrame) -> DataFrame:
    """Stored history rows in write form, with no arrival order."""
    cols = [F.col(c) for c in HISTORY_COLUMNS]
    if all(c in history.columns for c in ORDER_COLUMNS):
        cols += [F.col(c) for c in ORDER_COLUMNS]
    else:
        cols += [F.lit(None).cast(STORE_SCHEMA[c].dataType).alias(c) for c in ORDER_COLUMNS]
    return history.select(*cols)


def latest_writes(writes: DataFrame) -> DataFrame:
    """One row per key: the write latest by :func:`write_order`.

    ``max_by`` with a struct order is planned as a sort aggregate with a
    partial step per task, so a hot key is reduced before the shuffle and
    the sort spills rather than failing. Copies of a record tie exactly and
    collapse.
    """
    value = F.struct(*[F.col(c) for c in ["trade_price"] + ORDER_COLUMNS])
    best = writes.groupBy(*HISTORY_KEY).agg(F.max_by(value, write_order()).alias("_w"))
    return best.select(*HISTORY_KEY, *[F.col("_w")[c].alias(c) for c in ["trade_price"] + ORDER_COLUMNS])


def latest_by_key(history_rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One history row per key: the one whose record arrived last.

    ``order`` names the columns that rank writes (latest wins); by default the
    record's arrival order ``ts, partition, offset``.
    """
    if order is None:
        return latest_writes(as_writes(history_rows)).select(*HISTORY_COLUMNS)
    best = (history_rows.groupBy(*HISTORY_KEY)
            .agg(F.max_by("trade_price", F.struct(*[F.col(c) for c in order])).alias("trade_price")))
    return best.select(*HISTORY_COLUMNS)


def merge_history(stored: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Stored rows merged with new rows; new rows win their keys, latest first.

    Returns the store layout (history columns plus ``src_*``), one row per key.
    """
    return latest_writes(as_stored(stored).unionByName(as_writes(history_rows)))


def key_conflicts(history_rows: DataFrame) -> DataFrame:
    """Keys written by two or more distinct records, with the winning price."""
    writes = as_writes(history_rows).distinct()
    value = F.struct(F.col("trade_price"))
    return (writes.groupBy(*HISTORY_KEY)
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.count_distinct(F.col("trade_price")).alias("prices"),
                 F.max_by(value, write_order()).alias("_w"))
            .filter(F.col("writes") >= 2)
            .select(*HISTORY_KEY, "writes", "prices", F.col("_w.trade_price").alias("trade_price")))


def upsert_changes(stored: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Each key the new rows touch: inserted, updated or unchanged, old and new price."""
    new = latest_by_key(history_rows).withColumnRenamed("trade_price", "new_price")
    old = stored.select(*HISTORY_KEY, F.col("trade_price").alias("old_price"),
                        F.lit(True).alias("_stored"))
    joined = new.join(old, HISTORY_KEY, "left")
    same = (F.col("old_price") == F.col("new_price")) | (
        F.isnan("old_price") & F.isnan("new_price"))
    change = (F.when(F.col("_stored").isNull(), F.lit("inserted"))
              .when(F.col("old_price").isNotNull() & F.coalesce(same, F.lit(False)), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return joined.select(*HISTORY_KEY, change.alias("change"), "old_price", "new_price")


def latest_price(history: DataFrame) -> DataFrame:
    """Per symbol, the stored row with the greatest trade time."""
    return (history.groupBy("stock_symbol")
            .agg(F.max_by(F.struct("trade_time", "trade_price"), F.col("trade_time")).alias("_r"))
            .select("stock_symbol", F.col("_r.trade_time").alias("trade_time"),
                    F.col("_r.trade_price").alias("trade_price")))


def symbol_range(history: DataFrame, symbol: str, start, end) -> DataFrame:
    """One symbol's rows with ``start <= trade_time < end``, in trade-time order."""
    return (history.filter((F.col("stock_symbol") == F.lit(symbol))
                           & (F.col("trade_time") >= F.lit(start).cast("timestamp"))
                           & (F.col("trade_time") < F.lit(end).cast("timestamp")))
            .select(*HISTORY_COLUMNS)
            .orderBy("trade_time"))


class HistoryStore:
    """A price history table in a folder: files in key order, and the batches written since.

    ``snapshots`` holds the table as :meth:`compact` last wrote it, sorted by symbol and trade time.
    ``writes`` holds the batches of every epoch. ``manifest`` is a small log whose last row says which
    snapshot counts, from which epoch on writes are read, and into which epoch they go. Files are only ever
    added, so a reader sees one state of the table from start to end, and a write or a compaction
    that stops halfway loses nothing. Reading keeps the latest write of each key. Rows carry the
    arrival order of the record that wrote them, which makes repeated writes harmless. Snapshots
    and epochs that no row of the manifest needs any more can be deleted once no reader uses them.
    """

    MANIFEST = "version long, snapshot string, first_epoch long, epoch long"
    RANGES = "file string, first struct<symbol:string,time:timestamp>, last struct<symbol:string,time:timestamp>"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _read(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _state(self) -> Row:
        """The last row of the manifest."""
        return self._read("manifest", self.MANIFEST).orderBy(F.desc("version")).first() or Row(version=0, snapshot=None, first_epoch=0, epoch=0)

    def _declare(self, version: int, snapshot: str | None, first_epoch: int, epoch: int) -> None:
        row = self.spark.createDataFrame([(version, snapshot, first_epoch, epoch)], self.MANIFEST)
        row.coalesce(1).write.mode("append").parquet(f"{self.location}/manifest")

    def exists(self) -> bool:
        """True when a table is stored at the location."""
        return self._state().version > 0

    def create(self, seed: DataFrame | None = None) -> "HistoryStore":
        """Create the table if it is missing, seeded with existing rows; never touch an existing one."""
        if not self.exists():
            if seed is not None:
                self._append(as_stored(seed), 0)
            self._declare(1, None, 0, 0)
        return self

    def _append(self, rows: DataFrame, epoch: int) -> None:
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA.fields])
        out.sortWithinPartitions(*HISTORY_KEY).write.mode("append").parquet(f"{self.location}/writes/epoch={epoch}")

    def _written(self, first_epoch: int, last_epoch: int) -> DataFrame:
        """The batches of some epochs, as they were written."""
        epochs = ",".join(str(e) for e in range(first_epoch, last_epoch + 1))
        return self._read(f"writes/epoch={{{epochs}}}", STORE_SCHEMA)

    def read_store(self) -> DataFrame:
        """All stored writes, overwritten ones included."""
        state = self._state()
        rows = self._written(state.first_epoch, state.epoch)
        return rows if state.snapshot is None else self._read(f"snapshots/{state.snapshot}", STORE_SCHEMA).unionByName(rows)

    def table(self) -> DataFrame:
        """The history rows, one per key: ``stock_symbol, trade_time, trade_price``."""
        return latest_writes(self.read_store()).select(*HISTORY_COLUMNS)

    def merge(self, history_rows: DataFrame) -> None:
        """Upsert new history rows; replaying them changes nothing.

        A compaction that starts meanwhile may miss rows written into the epoch that it closes, so
        they are then written into the next one too.
        """
        rows, epoch = latest_writes(as_writes(history_rows)), None
        while (now := self._state().epoch) != epoch:
            epoch = now
            self._append(rows, epoch)

    def compact(self, rows_per_file: int = 5_000_000) -> None:
        """Rewrite the table into files ordered by symbol and trade time, whose key ranges don't overlap.

        Jobs may write and read meanwhile: new writes go to a new epoch, and readers change over when
        the new files are complete. One compaction runs at a time. One that was stopped is simply run again.
        """
        state = self._state()
        opened = state.epoch + 1
        self._declare(state.version + 1, state.snapshot, state.first_epoch, opened)
        rows = self._written(state.first_epoch, state.epoch)
        if state.snapshot is not None:
            rows = rows.unionByName(self._read(f"snapshots/{state.snapshot}", STORE_SCHEMA))
        name = uuid.uuid4().hex
        (latest_writes(rows).repartitionByRange(rows.count() // rows_per_file + 1, *HISTORY_KEY).sortWithinPartitions(*HISTORY_KEY)
         .write.parquet(f"{self.location}/snapshots/{name}"))
        key = F.struct(F.col("stock_symbol").alias("symbol"), F.col("trade_time").alias("time"))
        ranges = (self._read(f"snapshots/{name}", STORE_SCHEMA).groupBy(F.col("_metadata.file_name").alias("file"))
                  .agg(F.min(key).alias("first"), F.max(key).alias("last")))
        ranges.coalesce(1).write.parquet(f"{self.location}/ranges/{name}")
        self._declare(state.version + 2, name, opened, opened)

    def snapshot(self) -> DataFrame:
        """The rows that the last compaction wrote, each with the ``file`` that holds it."""
        name = self._state().snapshot
        rows = self.spark.createDataFrame([], STORE_SCHEMA) if name is None else self._read(f"snapshots/{name}", STORE_SCHEMA)
        return rows.select(*HISTORY_COLUMNS, F.lit(None).cast("string").alias("file") if name is None else F.col("_metadata.file_name").alias("file"))

    def files_with(self, symbol: str, start, end) -> list[str]:
        """The snapshot files that can hold the symbol's rows from ``start`` to before ``end``."""
        name = self._state().snapshot
        if name is None:
            return []
        key = lambda time: F.struct(F.lit(symbol).alias("symbol"), F.lit(time).cast("timestamp").alias("time"))
        found = self._read(f"ranges/{name}", self.RANGES).where((F.col("first") < key(end)) & (F.col("last") >= key(start)))
        return [f"{self.location}/snapshots/{name}/{r.file}" for r in found.collect()]

    def symbol_range(self, symbol: str, start, end) -> DataFrame:
        """One symbol's rows with ``start <= trade_time < end``, in order, read from the files that can hold them."""
        state, files = self._state(), self.files_with(symbol, start, end)
        rows = self._written(state.first_epoch, state.epoch)
        if files:
            rows = rows.unionByName(self.spark.read.schema(STORE_SCHEMA).parquet(*files))
        return symbol_range(latest_writes(rows.where(F.col("stock_symbol") == symbol)), symbol, start, end)

    def compact_to(self, location: str) -> "HistoryStore":
        """A new store at an unused ``location`` that holds only the latest write of each key."""
        target = HistoryStore(self.spark, location)
        if target.exists():
            raise ValueError(f"{location} already holds a table")
        return target.create(seed=latest_writes(self.read_store()))
