"""Idempotent micro-batch sinks and their readers.

A ``foreachBatch`` sink runs at least once per micro-batch: after a failure
the same batch id is replayed. Each writer here replaces the folder of its own
batch id (dynamic partition overwrite), so a replay overwrites itself and
never adds copies. Readers resolve the batches back into one table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH = "batch_id"
PERIOD = "period"
FEW = 4


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: list[str] | None = None,
                cluster_by: list[str] | None = None, periods: int = 0) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replay.

    Rows that have a ``period``, of which there are ``periods``, go to ``period=<n>/batch_id=<id>``,
    so that readers of some periods don't look at the batches of others.
    """
    out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    if periods:
        out = gather_periods(out, periods)
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*[PERIOD] * bool(periods), BATCH).parquet(path))


def gather_periods(df: DataFrame, periods: int) -> DataFrame:
    """Deal rows of many periods by period, so that each gets few files; those of a few stay where they are.

    Spark splits a period that is too large for one task.
    """
    return df.hint("rebalance", PERIOD) if periods > FEW else df


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Every row written by :func:`write_batch`, with its ``batch_id``; an empty table when there is none.

    ``schema`` names the columns written; ``batch_id`` may be left out.
    """
    if isinstance(schema, StructType) and BATCH not in schema.names:
        schema = StructType([*schema.fields]).add(BATCH, LongType())
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def period_of(time: Column, seconds: int) -> Column:
    """The number of the period of ``seconds`` that a time lies in."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("long")


def read_periods(spark: SparkSession, path: str, schema: StructType | str, periods: Iterable[int]) -> DataFrame:
    """The rows of some periods. Only their folders are listed and read, however many others there are."""
    names = ",".join(f"{PERIOD}={p}" for p in sorted(set(periods)))
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{{{names}}}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (update-mode results)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", BATCH)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every row once: those of a record are equal copies, also across batches."""
    return df.drop(BATCH).distinct()
