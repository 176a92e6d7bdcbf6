"""Long-running streaming jobs on the quote and averages topics.

Every job reads a topic as a stream (Kafka, or a folder of stored records
with the same columns), keeps its progress in a checkpoint, and writes
through idempotent micro-batch sinks, so a stop and restart neither loses
nor repeats output. ``trigger`` selects the run mode: ``None`` runs until
stopped on a processing-time trigger, ``"available"`` processes what is
there and stops (replays and tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickstream.functions.quotes import epoch_seconds
from tickstream.operators import averages as A
from tickstream.operators import history as H
from tickstream.operators import quotes as Q
from tickstream.operators import series as S
from tickstream.operators import watchlist as W
from tickstream.schemas import COMMAND_SCHEMA, RECORD_ID
from tickstream.sources.topics import distinct_records, spread, stream_table, write_kafka
from tickstream.streaming import sinks
from tickstream.streaming.averaging import read_average_revisions, read_published_averages, run_complete_average
from tickstream.streaming.published import PERIOD_SECONDS, publish
from tickstream.streaming.relay import run_relay
from tickstream.streaming.runs import AVAILABLE, JobRun, StreamSource, finish, start
from tickstream.streaming.series_state import live_series, series_events

__all__ = ["JobRun", "StreamSource", "read_average_revisions", "read_published_averages", "run_complete_average", "run_relay"]


def _publish(rows: DataFrame, run: JobRun, brokers: str | None, topic: str, batch_id: int) -> None:
    """Publish ``value`` rows as records of ``topic``: Kafka when brokers are set, else a folder."""
    out = rows.select(F.lit(topic).alias("topic"), F.col("value").cast("string").alias("value"))
    if brokers:
        write_kafka(out, brokers, topic)
    else:
        run.write("topic", out, batch_id)


# ---------------------------------------------------------------- averages


def window_average_stream(messages: DataFrame, every: str = "5 seconds", delay: str = "5 seconds",
                          by_symbol: bool = True, time_col: str = "ts") -> DataFrame:
    """Windowed averages of a message stream, windows closed by a watermark.

    Copies of a record are dropped within the watermark; records later than
    the watermark are dropped and counted by Spark as
    ``numRowsDroppedByWatermark``.
    """
    ticks = Q.to_ticks(messages, distinct=False).filter(F.col("price").isNotNull())
    if time_col != "ts":
        ticks = ticks.filter(F.col(time_col).isNotNull())
    ticks = (ticks.withWatermark(time_col, delay)
             .dropDuplicatesWithinWatermark(RECORD_ID))
    return A.window_average(ticks, every, time_col=time_col, by_symbol=by_symbol)


LATE_SCHEMA = "records long, batch_id long"


def _note_late(spark: SparkSession, query: StreamingQuery | None, folder: str) -> None:
    """Store how many late records the query's last finished batches dropped, under their batch ids."""
    for progress in (query.recentProgress[-2:] if query else []):
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0)
                      for op in progress.get("stateOperators", []) or [])
        if dropped:
            sinks.write_batch(spark.range(1).select(F.lit(dropped).cast("long").alias("records")),
                              folder, progress["batchId"])


def _watermark(query: StreamingQuery | None) -> str | None:
    """The watermark of the query's last finished batch, as ISO text in UTC."""
    progress = query.lastProgress if query else None
    return (progress.get("eventTime") or {}).get("watermark") if progress else None


def run_window_average(spark: SparkSession, source: StreamSource, out_dir: str,
                       every: str = "5 seconds", delay: str = "5 seconds", by_symbol: bool = True,
                       time_col: str = "ts", target_topic: str | None = "averages.symbol",
                       brokers: str | None = None, trigger: str | None = None,
                       quarantine: bool = True) -> JobRun:
    """Run the windowed average job; results land in ``out_dir``.

    ``out_dir/results`` holds every update of every window (latest batch
    wins), ``out_dir/topic`` one average message per finished window,
    ``out_dir/late`` the number of late records that each batch dropped and
    ``out_dir/rejects`` the records without a usable price. A window is
    finished when the watermark has passed it, or when a run over the
    available records ends.
    """
    run = JobRun(outputs={"results": f"{out_dir}/results", "topic": f"{out_dir}/topic",
                          "late": f"{out_dir}/late", "rejects": f"{out_dir}/rejects", "open": f"{out_dir}/open"})
    running: list[StreamingQuery] = []
    averages = window_average_stream(source.read(spark), every, delay, by_symbol, time_col)
    encode = A.symbol_average_value if by_symbol else A.overall_average_value
    keys = ["window_start"] + ["symbol"] * by_symbol
    run.schemas["results"] = encode(averages).schema
    run.schemas["open"] = T.StructType([*run.schemas["results"].fields]).add("as_of", T.LongType())

    def sink(batch: DataFrame, batch_id: int) -> None:
        query = running[0] if running else None
        _note_late(spark, query, run.outputs["late"])
        if trigger == AVAILABLE or not target_topic:
            run.write("results", encode(batch), batch_id)
            return
        # Windows that earlier batches left open are kept apart, so that no batch searches all results.
        rows = encode(batch).persist()
        run.write("results", rows, batch_id)
        left = run.read(spark, "open").where(F.col("as_of") == batch_id - 1)
        known = sinks.latest_per_key(left.drop("as_of", sinks.BATCH).withColumn(sinks.BATCH, F.lit(0)).unionByName(rows.withColumn(sinks.BATCH, F.lit(1))), keys).persist()
        passed = F.col("window_end") <= F.lit(_watermark(query)).cast("timestamp")
        _publish_windows(known.where(passed), run, target_topic, brokers)
        still = known.where(~F.coalesce(passed, F.lit(False))).withColumn("as_of", F.lit(batch_id).cast("long"))
        run.write("open", still, batch_id % 2)
        known.unpersist()
        rows.unpersist()

    queries = [start(averages.writeStream.outputMode("update").foreachBatch(sink),
                      f"{out_dir}/checkpoints/averages", trigger, every)]
    running.append(queries[0])
    if quarantine:
        queries.append(run_rejects_query(spark, source, run.outputs["rejects"],
                                         f"{out_dir}/checkpoints/rejects", Q.AVERAGE_REASONS,
                                         trigger, every))
    finish(queries, run, trigger)
    if trigger == AVAILABLE:
        _note_late(spark, queries[0], run.outputs["late"])
        late = sinks.read_batches(spark, run.outputs["late"], LATE_SCHEMA)
        run.rows_dropped_late = late.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
        if target_topic:
            _publish_windows(read_window_results(spark, run, by_symbol), run, target_topic, brokers)
    return run


def _publish_windows(results: DataFrame, run: JobRun, topic: str, brokers: str | None) -> None:
    """Publish finished windows once; a watermark lets no record join them later."""
    rows = results.withColumn("revision", F.lit(1).cast("long")).withColumn("published_at", F.col("window_end"))
    publish(rows.withColumn(sinks.PERIOD, sinks.period_of(F.col("window_start"), PERIOD_SECONDS)), run.outputs["topic"], topic, brokers)


def read_window_results(spark: SparkSession, run: JobRun, by_symbol: bool = True) -> DataFrame:
    """Final averages of a window job: the latest update of each window."""
    rows = run.read(spark, "results")
    # A batch updates a window once, so the results of a single batch are the latest ones already.
    if rows.select(sinks.BATCH).distinct().count() < 2:
        return rows.drop(sinks.BATCH)
    return sinks.latest_per_key(rows, ["window_start"] + ["symbol"] * by_symbol)


def run_trigger_average(spark: SparkSession, source: StreamSource, out_dir: str,
                        every: str = "5 seconds", by_symbol: bool = True,
                        target_topic: str | None = "averages.symbol", brokers: str | None = None,
                        trigger: str | None = None) -> JobRun:
    """Average each processing-time micro-batch as a whole.

    Every non-empty batch publishes one record (overall) or one per symbol
    present, stamped with the batch's processing time. Results are not
    replayable by nature: they depend on how records fall into batches.
    """
    run = JobRun(outputs={"results": f"{out_dir}/results", "topic": f"{out_dir}/topic"})
    symbol = "symbol string, " if by_symbol else ""
    run.schemas["results"] = T._parse_datatype_string(f"{symbol}n long, average double, timestamp double, value string")

    def sink(batch: DataFrame, batch_id: int) -> None:
        ticks = Q.to_ticks(spread(spark, batch), distinct=True).filter(F.col("price").isNotNull())
        keys = ["symbol"] if by_symbol else []
        stamp = epoch_seconds(F.current_timestamp())
        agg = (ticks.groupBy(*keys).agg(F.count("price").alias("n"), F.avg("price").alias("average"))
               .filter(F.col("n") > 0)
               .withColumn("timestamp", stamp))
        body = F.struct(*[F.col(k) for k in keys], F.col("timestamp"), F.col("average"))
        out = agg.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"})).persist()
        run.write("results", out, batch_id)
        if target_topic:
            _publish(out, run, brokers, target_topic, batch_id)
        out.unpersist()

    q = start(source.read(spark).writeStream.foreachBatch(sink),
               f"{out_dir}/checkpoints/trigger", trigger, every)
    return finish([q], run, trigger)


# ---------------------------------------------------------------- quarantine


def run_rejects_query(spark: SparkSession, source: StreamSource, folder: str, checkpoint: str,
                      checks: list[str] = Q.HISTORY_REASONS, trigger: str | None = None,
                      every: str = "5 seconds") -> StreamingQuery:
    """Append each micro-batch's rejected records (raw bytes and reason) to ``folder``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(Q.quote_rejects(spread(spark, batch), checks), folder, batch_id)

    return start(source.read(spark).writeStream.foreachBatch(sink), checkpoint, trigger, every)


def run_quote_rejects(spark: SparkSession, source: StreamSource, out_dir: str,
                      trigger: str | None = None, every: str = "5 seconds") -> JobRun:
    run = JobRun(outputs={"rejects": f"{out_dir}/rejects"})
    run.schemas["rejects"] = Q.quote_rejects(source.read(spark)).schema
    q = run_rejects_query(spark, source, run.outputs["rejects"], f"{out_dir}/checkpoints/rejects",
                          Q.HISTORY_REASONS, trigger, every)
    return finish([q], run, trigger)


# ---------------------------------------------------------------- history


def run_history_storage(spark: SparkSession, source: StreamSource, store: H.HistoryStore,
                        quarantine: str, checkpoint: str, trigger: str | None = None,
                        every: str = "5 seconds", copy_to: dict[str, str] | None = None) -> JobRun:
    """Validate quotes, quarantine bad records and upsert valid ones into the history store.

    Each micro-batch is decoded once and appended. A replayed batch leaves the
    table unchanged because writes are ordered by record arrival. ``copy_to`` also sends each batch's
    rows to another table store: the ``format`` and options of a Spark connector whose appended
    rows replace those with the same key.
    """
    run = JobRun(outputs={"history": store.location, "rejects": quarantine})

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = Q.split_fields(Q.checked_quotes(batch, Q.HISTORY_REASONS)).persist()
        ticks, rejects = Q.split_checked(checked, distinct=False)
        sinks.write_batch(distinct_records(rejects), quarantine, batch_id)
        rows = Q.to_history_rows(ticks)
        store.merge(rows)
        if copy_to:
            H.latest_by_key(rows).write.mode("append").options(**copy_to).format(copy_to["format"]).save()
        checked.unpersist()

    q = start(source.read(spark).writeStream.foreachBatch(sink), checkpoint, trigger, every)
    return finish([q], run, trigger)


# ---------------------------------------------------------------- averages channel


def run_points(spark: SparkSession, source: StreamSource, out_dir: str,
               watchlist: DataFrame | None = None, trigger: str | None = None,
               every: str = "5 seconds") -> JobRun:
    """Parse channel messages into chart points; set aside those that give none.

    With a ``watchlist`` (a stored table), only points of watched symbols are
    kept: a stream-static semi join.
    """
    run = JobRun(outputs={"points": f"{out_dir}/points", "rejects": f"{out_dir}/point_rejects"})
    messages = source.read(spark)
    points = S.to_points(messages, distinct=False)
    if watchlist is not None:
        points = W.filter_watchlist(points, watchlist)
    run.schemas = {"points": points.schema, "rejects": S.point_rejects(messages).schema}

    def sink_points(batch: DataFrame, batch_id: int) -> None:
        run.write("points", batch.distinct(), batch_id)

    def sink_rejects(batch: DataFrame, batch_id: int) -> None:
        run.write("rejects", S.point_rejects(batch), batch_id)

    queries = [
        start(points.writeStream.foreachBatch(sink_points), f"{out_dir}/checkpoints/points",
               trigger, every),
        start(messages.writeStream.foreachBatch(sink_rejects),
               f"{out_dir}/checkpoints/point_rejects", trigger, every),
    ]
    return finish(queries, run, trigger)


def run_subscribed_ticks(spark: SparkSession, source: StreamSource, intervals: DataFrame,
                         out_dir: str, trigger: str | None = None,
                         every: str = "5 seconds") -> JobRun:
    """Keep the ticks of the stream that arrive while their symbol is subscribed.

    ``intervals`` is a stored table; the stream is joined to its covered
    ranges with stream-static joins.
    """
    run = JobRun(outputs={"ticks": f"{out_dir}/ticks"})
    ticks = Q.to_ticks(source.read(spark), distinct=False).filter(F.col("symbol").isNotNull())
    kept = W.filter_in_ranges(ticks, W.covered_ranges(intervals))
    run.schemas["ticks"] = kept.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        run.write("ticks", batch.distinct(), batch_id)

    q = start(kept.writeStream.foreachBatch(sink), f"{out_dir}/checkpoints/ticks", trigger, every)
    return finish([q], run, trigger)


# ---------------------------------------------------------------- watchlist


def run_watchlist(spark: SparkSession, commands: DataFrame, out_dir: str,
                  trigger: str | None = None, every: str = "5 seconds") -> JobRun:
    """Keep each symbol's last action up to date from the command stream (update mode).

    Removals are emitted as well as additions, so a consumer that keeps the
    latest action per symbol always holds the current watchlist.
    """
    run = JobRun(outputs={"actions": f"{out_dir}/actions"})
    accepted = commands.filter(F.col("symbol").isNotNull() & (F.col("symbol") != F.lit("")))
    actions = W.last_action(accepted)
    run.schemas["actions"] = actions.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        run.write("actions", batch, batch_id)

    q = start(actions.writeStream.outputMode("update").foreachBatch(sink),
               f"{out_dir}/checkpoints/actions", trigger, every)
    return finish([q], run, trigger)


def read_watchlist(spark: SparkSession, run: JobRun) -> DataFrame:
    return (sinks.latest_per_key(run.read(spark, "actions"), ["symbol"])
            .filter(F.col("action") == F.lit(W.ADD)).select("symbol"))


def run_series(spark: SparkSession, source: StreamSource, commands: DataFrame, out_dir: str, limit: int = 100,
               trigger: str | None = None, every: str = "5 seconds") -> JobRun:
    """Keep each watched symbol's chart series, its newest ``limit`` points since it was added (update mode)."""
    run = JobRun(outputs={"series": f"{out_dir}/series"})
    points = S.to_points(source.read(spark), distinct=False)
    series = live_series(series_events(points, commands), limit)
    run.schemas["series"] = series.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        run.write("series", batch, batch_id)

    q = start(series.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoints/series", trigger, every)
    return finish([q], run, trigger)


def read_series(spark: SparkSession, run: JobRun) -> DataFrame:
    """The series of the symbols that are watched now: ``symbol, points``."""
    return (sinks.latest_per_key(run.read(spark, "series"), ["symbol"]).filter(F.col("watched"))
            .select("symbol", "points"))


def command_stream(spark: SparkSession, data_dir: str, table: str = "watch_commands") -> DataFrame:
    return stream_table(spark, data_dir, table, COMMAND_SCHEMA)

