"""Streams equal batches; restarts and replays add nothing."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickstream.operators import history as H
from tickstream.operators import watchlist as W
from tickstream.plans import averages as PA
from tickstream.plans import history as PH
from tickstream.plans import streams as PSt
from tickstream.streaming import jobs as J
from tickstream.streaming import sinks


def _split_table(src, dest_dir, name, parts):
    """Write a stored table as several files, in arrival order, for a multi-batch stream."""
    os.makedirs(dest_dir, exist_ok=True)
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest_dir}/{name}-{i:03d}.parquet")


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_window_job_over_several_batches_equals_batch(spark, sf0001, scratch):
    folder = f"{scratch}/split-quotes"
    _split_table(f"{sf0001}/quote_messages.parquet", folder, "quote_messages", 4)
    source = J.StreamSource(folder, table="quote_messages-*", max_files_per_trigger=1)
    # A watermark delay longer than the data's span (records from 1970 included): no record is
    # late, so the stream must equal the batch.
    run = J.run_window_average(spark, source, f"{scratch}/window-job", "1 hour", "25000 days",
                               trigger="available")
    got = J.read_window_results(spark, run)
    want = PA.symbol_average(spark, sf0001, "1 hour")
    cols = ["window_start", "symbol", "n"]
    assert _rows(got, cols) == _rows(want, cols)
    assert run.rows_dropped_late == 0
    # A restart on the same checkpoint finds nothing new and writes nothing.
    again = J.run_window_average(spark, source, f"{scratch}/window-job", "1 hour", "25000 days",
                                 trigger="available")
    assert _rows(J.read_window_results(spark, again), cols) == _rows(want, cols)


@pytest.mark.parametrize("files", [1, 4, 16])
def test_average_jobs_count_every_record_and_publish_each_window_once(spark, sf0001, scratch, files):
    folder = f"{scratch}/split-jobs-{files}"
    _split_table(f"{sf0001}/quote_messages.parquet", folder, "quote_messages", files)
    source = J.StreamSource(folder, table="quote_messages-*", max_files_per_trigger=1)
    for by_symbol, batch in ((True, PA.symbol_average), (False, PA.overall_average)):
        cols = ["window_start", "n"] + ["symbol"] * by_symbol
        want = _rows(batch(spark, sf0001), cols)
        for _ in range(2):  # the second run is a restart without new records
            run = J.run_complete_average(spark, source, f"{scratch}/jobs-{files}-{by_symbol}", by_symbol=by_symbol,
                                         trigger="available")
            assert _rows(J.read_published_averages(spark, run, by_symbol), cols) == want


def test_short_watermark_drops_late_records_and_never_over_counts(spark, sf0001, scratch):
    folder = f"{scratch}/split-quotes-5s"
    _split_table(f"{sf0001}/quote_messages.parquet", folder, "quote_messages", 4)
    source = J.StreamSource(folder, table="quote_messages-*", max_files_per_trigger=1)
    run = J.run_window_average(spark, source, f"{scratch}/window-5s", "5 seconds", "5 seconds",
                               trigger="available")
    got = {(r.window_start, r.symbol): r.n for r in J.read_window_results(spark, run).collect()}
    want = {(r.window_start, r.symbol): r.n for r in PA.symbol_average(spark, sf0001).collect()}
    assert run.rows_dropped_late > 0
    assert spark.read.parquet(run.outputs["late"]).agg(F.sum("records")).first()[0] == run.rows_dropped_late
    published = Counter((r.window_start, r.symbol) for r in J.read_published_averages(spark, run).collect())
    assert set(published) == set(got) and set(published.values()) == {1}
    assert all(key in want and n <= want[key] for key, n in got.items())


def test_history_job_equals_batch_merge(spark, sf0001):
    cols = ["stock_symbol", "trade_time", "trade_price"]
    nan_safe = F.when(F.isnan("trade_price"), F.lit(-2.0)).otherwise(F.coalesce("trade_price", F.lit(-1.0)))
    got = _rows(PSt.history_storage_job(spark, sf0001).withColumn("trade_price", nan_safe), cols)
    want = _rows(PH.upsert_history(spark, sf0001).withColumn("trade_price", nan_safe), cols)
    assert got == want


def test_live_poller_replay_equals_batch_replay(spark, sf0001):
    cols = ["symbol", "poll_time", "value"]
    assert _rows(PSt.stream_watch_feed(spark, sf0001), cols) == _rows(PSt.watch_feed_job(spark, sf0001), cols)
