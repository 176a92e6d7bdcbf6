"""Jobs that run until they are stopped, and runs that stop and start again. All quotes are made up for the tests."""

import json
import sys
from functools import partial

import pytest
from pyspark import cloudpickle

from builders import GOLDEN_COMMANDS, at, commands, messages, short_quote
from tickstream.operators import averages as A
from tickstream.operators.history import HistoryStore
from tickstream.sources.topics import read_written, write_topic
from tickstream.streaming import cli
from tickstream.streaming import jobs as J


def add_records(spark, folder, rows, table="quote_messages"):
    """Append one file to a stored table."""
    messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.fixture
def continuous(spark):
    """Let the running job process what is there; stop it in the end."""
    yield lambda: [query.processAllAvailable() for query in spark.streams.active]
    for query in spark.streams.active:
        query.stop()


def revisions(spark, run):
    return sorted((r.window_start, r.revision, r.published_at, r.n, r.average) for r in J.read_average_revisions(spark, run).collect())


def test_late_records_revise_published_averages(spark, tmp_path, continuous):
    batches = [
        [(0, 1.0, short_quote("A", 10)), (1, 20.0, short_quote("A", 50))],
        [(2, 2.0, short_quote("A", 20)), (3, 40.0, short_quote("A", 60))],
        [(2, 2.0, short_quote("A", 20)), (4, 4000.0, short_quote("A", 70))],  # offset 2 once more
        [(5, 3.0, short_quote("A", 60)), (6, 9000.0, short_quote("A", 80))],
    ]
    add_records(spark, tmp_path, batches[0])
    source = J.StreamSource(str(tmp_path), max_files_per_trigger=1)
    run = J.run_complete_average(spark, source, f"{tmp_path}/job", trigger=None, every="5 seconds")
    continuous()
    first = [(at(0), 1, at(5), 1, 10.0)]
    assert revisions(spark, run) == first
    add_records(spark, tmp_path, batches[1])
    continuous()
    second = [*first, (at(0), 2, at(20), 2, 15.0), (at(20), 1, at(25), 1, 50.0)]
    assert revisions(spark, run) == second
    # A stop and restart in between; copies of known records change nothing.
    for query in spark.streams.active:
        query.stop()
    add_records(spark, tmp_path, batches[2])
    J.run_complete_average(spark, source, f"{tmp_path}/job", trigger=None)
    continuous()
    assert revisions(spark, run) == [*second, (at(40), 1, at(45), 1, 60.0)]
    add_records(spark, tmp_path, batches[3])
    continuous()
    last = {r.window_start: (r.n, r.average) for r in J.read_published_averages(spark, run).collect()}
    assert last == {at(0): (3, 30.0), at(20): (1, 50.0), at(40): (1, 60.0), at(4000): (1, 70.0)}
    value = J.read_published_averages(spark, run).where("n = 3").first().value
    assert json.loads(value) == {"symbol": "A", "timestamp": 1471622405.0, "average": 30.0}


def test_batches_read_only_the_periods_that_wait(spark, tmp_path, continuous):
    add_records(spark, tmp_path, [(0, 1.0, short_quote("A", 10)), (1, 8000.0, short_quote("A", 20))])
    source = J.StreamSource(str(tmp_path), max_files_per_trigger=1)
    run = J.run_complete_average(spark, source, f"{tmp_path}/job", trigger=None)
    continuous()
    # A broken file, made up for the test, that any reader of the first hour would fail on.
    for name in ("ticks", "topic"):
        first = min(p for p in (tmp_path / "job" / name).iterdir() if p.name.startswith("period="))
        (first / "batch_id=9" if name == "ticks" else first).mkdir(exist_ok=True)
        (first / ("batch_id=9/broken.parquet" if name == "ticks" else "broken.parquet")).write_bytes(b"not a table")
    for i in range(2, 5):
        add_records(spark, tmp_path, [(i, 8000.0 + 10 * i, short_quote("A", 20))])
        continuous()
    later = J.sinks.read_periods(spark, run.outputs["topic"], "window_start timestamp, period long", [int(at(8000).timestamp()) // 3600])
    assert later.count() == 3


def test_average_revisions_follow_the_time_of_arrival(spark):
    rows = [("A", 0, 60, 60, 10.0), ("A", 0, 60, 60, 20.0), ("A", 0, 60, 75, 60.0), ("A", 60, 120, 120, 5.0), (None, 0, 60, 65, 1.0)]
    ticks = spark.createDataFrame([(s, at(a), at(b), at(c), p) for s, a, b, c, p in rows],
                                  "symbol string, window_start timestamp, window_end timestamp, published_at timestamp, price double")
    found = {tuple(r) for r in A.average_revisions(ticks).select("window_start", "symbol", "revision", "published_at", "n", "average").collect()}
    assert found == {(at(0), "A", 1, at(60), 2, 15.0), (at(0), "A", 2, at(75), 3, 30.0), (at(60), "A", 1, at(120), 1, 5.0), (at(0), None, 1, at(65), 1, 1.0)}


class FileChannel:
    """A stand-in for a live channel: a file for each partition, which also tells the last offset sent."""

    def __init__(self, folder, fails_at=None):
        self.folder, self.fails_at = folder, fails_at

    def _file(self, channel, partition):
        return f"{self.folder}/{channel}-{partition}"

    def last_offset(self, channel, partition):
        try:
            with open(self._file(channel, partition)) as lines:
                return int(lines.readlines()[-1].split()[0])
        except FileNotFoundError:
            return None

    def send(self, channel, partition, offset, value):
        if offset == self.fails_at:
            raise OSError("the channel is down")
        with open(self._file(channel, partition), "a") as lines:
            lines.write(f"{offset} {value!r}\n")

    def close(self):
        pass


def test_relay_sends_every_record_in_order_across_a_failure(spark, tmp_path):
    value = lambda i: None if i == 3 else b"" if i == 4 else b"\xff%d" % i
    rows = [(i, -float(i), value(i), "averages.symbol", p) for p in (0, 1, 2) for i in range(30)]
    for part in (rows[::-1][60:] + rows[:40:2], rows):  # unsorted and with copies
        messages(spark, part).repartition(3).write.mode("append").parquet(f"{tmp_path}/average_messages.parquet")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors don't have the tests
    sent = tmp_path / "sent"
    sent.mkdir()
    source = J.StreamSource(str(tmp_path), table="average_messages", topic="averages.symbol")
    relay = lambda fails_at: J.run_relay(spark, source, "live", f"{tmp_path}/job", partial(FileChannel, str(sent), fails_at), trigger="available")
    with pytest.raises(Exception, match="the channel is down"):
        relay(17)
    assert 0 < max(len(f.read_text().splitlines()) for f in sent.iterdir()) <= 17
    for _ in range(2):
        run = relay(None)
        for p in (0, 1, 2):
            assert (sent / f"live-{p}").read_text().splitlines() == [f"{i} {value(i)!r}" for i in range(30)]
    assert run.read(spark, "channel").count() == 90


def test_a_topic_write_leaves_each_record_once(spark, tmp_path):
    folder, rows = str(tmp_path), spark.createDataFrame([(f"v{i % 7}",) for i in range(50)], "value string")
    assert read_written(spark, folder).count() == 0
    # What a stopped write leaves: some records, but no note that it finished.
    rows.limit(20).selectExpr("'t' as topic", "value", "'a' as write_id").write.partitionBy("write_id").parquet(f"{folder}/records")
    assert read_written(spark, folder).count() == 0
    for write_id, total in (("a", 50), ("a", 50), ("b", 100)):
        write_topic(rows, folder, "t", write_id)
        assert read_written(spark, folder).count() == total
    assert {r.topic for r in read_written(spark, folder).collect()} == {"t"}


def test_series_over_several_batches_with_a_restart(spark, tmp_path):
    average = lambda symbol, x: json.dumps({"symbol": symbol, "timestamp": x, "average": x / 2}).encode()
    rows = [(i, float(i), average("A" if i % 3 else "B", float(i)), "averages.symbol") for i in range(400)]
    asked = [(1, 50, "A", "add"), (2, 100, "B", "add"), (3, 60, "A", "add"), (4, 200, "B", "remove"), (5, 390, "B", "add"), (6, 1, "C", "add")]
    source = J.StreamSource(str(tmp_path), table="average_messages", topic="averages.symbol", max_files_per_trigger=1)
    for points, requests in ((rows[300:] + rows[:100], asked[:3]), (rows[100:300], []), (rows[90:110], asked[3:])):
        add_records(spark, tmp_path, points, "average_messages")
        if requests:
            commands(spark, requests).coalesce(1).write.mode("append").parquet(f"{tmp_path}/watch_commands.parquet")
        run = J.run_series(spark, source, J.command_stream(spark, str(tmp_path)), f"{tmp_path}/job", 50, trigger="available")
    found = {r.symbol: [(p.x, p.y) for p in r.points] for r in J.read_series(spark, run).collect()}
    own = lambda symbol, since: [(float(i), i / 2) for i in range(since, 400) if ("A" if i % 3 else "B") == symbol][-50:]
    assert found == {"A": own("A", 50), "B": own("B", 390), "C": []}


def test_commands_of_the_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    add_records(spark, tmp_path, [(i, float(i), short_quote("A", i)) for i in range(9)])
    commands(spark, GOLDEN_COMMANDS).coalesce(1).write.parquet(f"{tmp_path}/watch_commands.parquet")
    add_records(spark, tmp_path, [(0, 0.0, b"x", "averages.symbol")], "average_messages")
    run = lambda *words: cli.main(["--folder", str(tmp_path), "--work", f"{tmp_path}/work", "--once", *words])
    history = ["market", "prices", f"{tmp_path}/store"]
    run("symbol-average", "-", "quotes.test", "averages.symbol")
    run("history-storage", "quotes.test", "-", *history)
    run("history-compaction", *history)
    run("relay", "averages.symbol", "-", "live", "none")
    run("watch-feed", "quotes.test", "-", str(tmp_path))
    assert HistoryStore(spark, f"{tmp_path}/store/market/prices").snapshot().count() == 1
    assert all(spark.read.parquet(f"{tmp_path}/work/{name}").count() for name in ("symbol-average/topic", "relay/channel"))


def test_windows_are_published_when_the_watermark_has_passed_them(spark, tmp_path, continuous):
    source = J.StreamSource(str(tmp_path), max_files_per_trigger=1)
    add_records(spark, tmp_path, [(0, 1.0, short_quote("A", 10)), (1, 2.0, short_quote("A", 20)), (2, 30.0, short_quote("A", 50))])
    run = J.run_window_average(spark, source, f"{tmp_path}/job", trigger=None, quarantine=False)
    for i in range(3, 6):
        continuous()
        add_records(spark, tmp_path, [(i, 30.0 * i, short_quote("A", i))])
    continuous()
    published = [(r.window_start, r.n, r.average) for r in J.read_published_averages(spark, run).orderBy("window_start").collect()]
    assert published[:2] == [(at(0), 2, 15.0), (at(30), 1, 50.0)] and len(published) <= 5
    assert J.read_average_revisions(spark, run).count() == len(published)
