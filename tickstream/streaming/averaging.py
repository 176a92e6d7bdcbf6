"""Averages on a stream that count every record, however late it comes.

A window's average is published when the window ends. Records that arrive afterwards join it
at the end of the short interval in which they arrive, and a revision with the next number is
published then. So a reader who keeps the highest revision of each window always has the average
of all records published so far.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import averages as A
from tickstream.operators import quotes as Q
from tickstream.schemas import RECORD_ID
from tickstream.sources.topics import distinct_records
from tickstream.streaming import sinks
from tickstream.streaming.published import PERIOD_SECONDS, latest_revisions, publish, read_ledger
from tickstream.streaming.runs import AVAILABLE, JobRun, StreamSource, finish, start

MICROS = 1_000_000
TICKS = ("topic string, partition int, offset long, ts timestamp, symbol string, price double, window_start timestamp, "
         "window_end timestamp, published_at timestamp, batch_id long, period long")


@dataclass
class Progress:
    """How far a job has published, stored with each batch so that a restart goes on from there.

    Times are in microseconds. ``waiting`` has, for each period with unpublished averages, the time
    at which its last one is due.
    """

    SCHEMA = "batch long, newest long, until long, waiting map<long,long>"

    batch: int = -1
    newest: int | None = None
    until: int | None = None
    waiting: dict[int, int] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, before: int | None = None) -> Progress:
        """The progress of the last batch, or of the last one ``before`` a batch that is run again."""
        rows = sinks.read_batches(spark, folder, cls.SCHEMA)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        last = rows.orderBy(F.desc("batch")).first()
        return cls(last.batch, last.newest, last.until, dict(last.waiting)) if last else cls()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Keep this progress and that of the batch before."""
        row = spark.createDataFrame([(self.batch, self.newest, self.until, self.waiting)], self.SCHEMA)
        sinks.write_batch(row, folder, self.batch % 2)

    def published(self, until: int) -> None:
        self.until = max(until, self.until if self.until is not None else until)
        self.waiting = {period: due for period, due in self.waiting.items() if due > until}


def place_ticks(ticks: DataFrame, every: str, time_col: str, step_seconds: int, until: int | None,
                period_seconds: int) -> DataFrame:
    """Give each tick its window and ``published_at``, the time at which its window's average counts it.

    That is the window's end or, for a tick that arrives later, the end of the step of
    ``step_seconds`` in which it arrives; never a time up to ``until``, which is published already.
    """
    step, window = step_seconds * MICROS, F.window(time_col, every)
    after = lambda time: time - F.pmod(time, F.lit(step)) + step
    end, arrived = F.unix_micros("window_end"), F.unix_micros("ts")
    due = F.when(arrived < end, end).otherwise(after(arrived))
    due = due if until is None else F.greatest(due, after(F.lit(until)))
    return (ticks.where(F.col(time_col).isNotNull()).withColumn("_window", window)
            .select(*RECORD_ID, "ts", "symbol", "price", F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end"))
            .withColumn("published_at", F.timestamp_micros(due))
            .withColumn(sinks.PERIOD, sinks.period_of(F.col("window_start"), period_seconds)))


def run_complete_average(spark: SparkSession, source: StreamSource, out_dir: str,
                         every: str = "5 seconds", delay_seconds: float = 5.0, by_symbol: bool = True,
                         target_topic: str | None = "averages.symbol", brokers: str | None = None,
                         trigger: str | None = None, time_col: str = "ts", step_seconds: int = 5,
                         period_seconds: int = PERIOD_SECONDS) -> JobRun:
    """Publish windowed averages of ``time_col``, and a numbered revision whenever late records join a window.

    Each micro-batch is decoded once, into ``out_dir/ticks`` and ``out_dir/rejects``. Averages are
    computed from the stored ticks, in which each record counts once, so the split into batches has
    no influence on them. On a continuous run an average is published, in ``out_dir/topic``, when the
    newest record is ``delay_seconds`` past its time; a run over the available records ends by
    publishing all that are left. Ticks and published averages are stored by period, and a
    batch reads only the periods that wait for a publication.
    """
    run = JobRun(outputs={name: f"{out_dir}/{name}" for name in ("ticks", "topic", "rejects", "progress")})
    encode = A.symbol_average_value if by_symbol else A.overall_average_value
    progress: Progress | None = None

    def publish_waiting(until: int | None = None) -> None:
        ticks = sinks.read_periods(spark, run.outputs["ticks"], TICKS, progress.waiting)
        columns = [c for c in ticks.columns if c not in ("published_at", sinks.BATCH)]
        once = ticks.groupBy(*columns).agg(F.min("published_at").alias("published_at"))
        rows = A.average_revisions(once, by_symbol, keep=[sinks.PERIOD])
        if until is not None:
            rows = rows.where(F.unix_micros("published_at") <= until)
        publish(encode(rows), run.outputs["topic"], target_topic, brokers)

    def sink(batch: DataFrame, batch_id: int) -> None:
        nonlocal progress
        if progress is None or progress.batch >= batch_id:
            progress = Progress.load(spark, run.outputs["progress"], before=batch_id)
        checked = Q.split_fields(Q.checked_quotes(batch, Q.AVERAGE_REASONS)).persist()
        ticks, rejects = Q.split_checked(checked, distinct=False)
        run.write("rejects", distinct_records(rejects), batch_id)
        placed = place_ticks(ticks, every, time_col, step_seconds, progress.until, period_seconds)
        # One row for each period of this batch.
        touched = placed.groupBy(sinks.PERIOD).agg(F.max(F.unix_micros("published_at")).alias("due"), F.max(F.unix_micros("ts")).alias("newest")).collect()
        run.write("ticks", placed, batch_id, periods=len(touched))
        checked.unpersist()
        for row in touched:
            progress.waiting[row[sinks.PERIOD]] = max(row.due, progress.waiting.get(row[sinks.PERIOD], row.due))
            progress.newest = max(row.newest, progress.newest if progress.newest is not None else row.newest)
        if trigger != AVAILABLE and progress.newest is not None:
            until = int(progress.newest - delay_seconds * MICROS)
            if progress.waiting:
                publish_waiting(until)
            progress.published(until)
        progress.batch = batch_id
        progress.save(spark, run.outputs["progress"])

    query = start(source.read(spark).writeStream.foreachBatch(sink), f"{out_dir}/checkpoints/ticks", trigger, every)
    finish([query], run, trigger)
    if trigger == AVAILABLE:
        progress = Progress.load(spark, run.outputs["progress"])
        if progress.waiting:
            publish_waiting()
            progress.published(max(progress.waiting.values()))
            progress.save(spark, run.outputs["progress"])
    return run


def read_published_averages(spark: SparkSession, run: JobRun, by_symbol: bool = True) -> DataFrame:
    """The average that counts for each published window: its last revision."""
    return latest_revisions(read_ledger(spark, run.outputs["topic"], by_symbol))


def read_average_revisions(spark: SparkSession, run: JobRun, by_symbol: bool = True) -> DataFrame:
    """Every published average with its ``revision``, from 1 for each window, and ``published_at``."""
    return read_ledger(spark, run.outputs["topic"], by_symbol)
