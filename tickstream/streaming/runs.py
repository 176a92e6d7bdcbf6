"""What all streaming jobs share: where they read a topic, how a run starts and ends, and what it leaves."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstream.schemas import MESSAGE_SCHEMA
from tickstream.sources.topics import has_few_splits, read_table, read_topic
from tickstream.streaming import sinks

log = logging.getLogger("tickstream.streaming")

AVAILABLE = "available"


@dataclass
class StreamSource:
    """Where a job reads a topic: a data folder with a stored table, or Kafka brokers."""

    location: str
    table: str = "quote_messages"
    topic: str | None = None
    brokers: str | None = None
    max_files_per_trigger: int | None = None
    spread: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """The record stream; with ``spread``, small micro-batches are dealt over all cores.

        Spreading suits folders whose micro-batches hold one or a few files,
        where decoding would otherwise run in as many tasks as files. A table that already fills
        the cores when the job starts is read in its own splits, however large it is.
        """
        if self.brokers:
            return read_topic(spark, "kafka", topic=self.topic, streaming=True, brokers=self.brokers)
        df = read_topic(spark, self.location, topic=self.topic, table=self.table, streaming=True,
                        max_files_per_trigger=self.max_files_per_trigger)
        return df.repartition(spark.sparkContext.defaultParallelism) if self.spread and self._small_batches(spark) else df

    def _small_batches(self, spark: SparkSession) -> bool:
        if self.max_files_per_trigger:
            return True
        try:
            return has_few_splits(spark, read_table(spark, self.location, self.table, MESSAGE_SCHEMA))
        except AnalysisException:  # nothing is stored yet
            return True


@dataclass
class JobRun:
    """Outcome of a run: where results went, their columns, and the progress metrics that matter."""

    outputs: dict[str, str] = field(default_factory=dict)
    rows_dropped_late: int = 0
    schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def write(self, name: str, rows: DataFrame, batch_id: int, **layout) -> None:
        """Write one micro-batch's rows of the output ``name``."""
        sinks.write_batch(rows, self.outputs[name], batch_id, **layout)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Every row of the output ``name``, with its ``batch_id``; no rows when nothing was written."""
        return sinks.read_batches(spark, self.outputs[name], self.schemas[name])


def start(writer, checkpoint: str, trigger: str | None, every: str) -> StreamingQuery:
    """Start a query: on what is there now, or on a trigger that fires ``every`` so often."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger == AVAILABLE else writer.trigger(processingTime=every)).start()


def finish(queries: list[StreamingQuery], run: JobRun, trigger: str | None) -> JobRun:
    """Wait for the queries if they end by themselves."""
    if trigger == AVAILABLE:
        for query in queries:
            query.awaitTermination()
        log.info("stream run finished: %s", json.dumps({"outputs": run.outputs, "rows_dropped_late": run.rows_dropped_late}))
    return run
