"""How the work is dealt over tasks. All quotes are made up for the tests."""

import json

import pytest

from builders import GOLDEN_COMMANDS, at, commands, messages, short_quote
from tickstream.operators.quotes import to_ticks
from tickstream.plans import watchlist
from tickstream.sources.topics import count_copies, distinct_records, read_topic
from tickstream.streaming import sinks
from tickstream.streaming.jobs import read_window_results
from tickstream.streaming.runs import JobRun, StreamSource


@pytest.fixture
def plan(spark, capsys):
    """The physical plan of a table, as it stands before it runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def explained(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield explained
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def store(spark, folder, files):
    rows = [(i, float(i), short_quote("A", i)) for i in range(12)]
    messages(spark, rows).repartition(files).write.parquet(f"{folder}/quote_messages.parquet")


@pytest.mark.parametrize("files, dealt", [(1, True), (3, False)])
def test_only_tables_of_few_splits_are_dealt_before_decoding(spark, tmp_path, plan, files, dealt):
    store(spark, tmp_path, files)
    for streaming in (False, True):
        read = StreamSource(str(tmp_path), spread=True).read(spark) if streaming else read_topic(spark, str(tmp_path))
        assert ("RoundRobinPartitioning" in plan(read)) == dealt


def test_copies_are_dropped_where_they_meet(spark, plan):
    rows = messages(spark, [(0, 1.0, short_quote("A", 10)), (0, 1.0, short_quote("A", 10)), (1, 2.0, short_quote("A", 10))])
    for once in (distinct_records(rows), distinct_records(rows, whole=True), count_copies(rows)):
        assert once.count() == 2
        below = plan(once).split("Exchange hashpartitioning(topic", 1)[1]
        assert "HashAggregate" not in below and "Exchange" not in below


def test_sampling_decodes_the_quotes_once(spark, tmp_path, plan):
    store(spark, tmp_path, 3)
    commands(spark, GOLDEN_COMMANDS).write.parquet(f"{tmp_path}/watch_commands.parquet")
    assert plan(watchlist.sample_quotes(spark, str(tmp_path))).count("tryValidateUTF8String") == 1


def test_prices_are_read_once_and_json_before_the_generator(spark, plan):
    rows = messages(spark, [(0, 1.0, short_quote("A", 10))])
    priced = plan(to_ticks(rows, distinct=False).where("price is not null"))
    assert priced.count("regexp_extract") == 1
    assert not [line for line in priced.splitlines() if "Generate inline" in line and "from_json" in line]


def test_samples_are_averaged_where_they_are(spark, tmp_path, plan):
    store(spark, tmp_path, 3)
    commands(spark, GOLDEN_COMMANDS).write.parquet(f"{tmp_path}/watch_commands.parquet")
    above, _ = plan(watchlist.sampled_symbol_average(spark, str(tmp_path))).split("Generate explode", 1)
    assert "HashAggregate" in above and "Exchange" not in above


def test_a_large_period_can_fill_several_tasks(spark, plan):
    spark.conf.set("spark.sql.adaptive.enabled", "true")  # only adaptive execution can split partitions
    rows = spark.range(100).selectExpr("id", "id % 10 as period")
    assert "REBALANCE" in plan(sinks.gather_periods(rows, 10))


def test_windows_of_one_batch_need_no_search_for_their_latest_update(spark, tmp_path, plan):
    schema = "window_start timestamp, symbol string, n long, average double"
    run = JobRun(outputs={"results": f"{tmp_path}/results"}, schemas={"results": schema})
    run.write("results", spark.createDataFrame([(at(0), "A", 1, 1.0), (at(5), None, 1, 4.0)], schema), 0)
    once = read_window_results(spark, run)
    assert "Window " not in plan(once) and "Exchange" not in plan(once)
    assert {(r.symbol, r.n) for r in once.collect()} == {("A", 1), (None, 1)}
    run.write("results", spark.createDataFrame([(at(0), "A", 2, 2.0)], schema), 1)
    twice = read_window_results(spark, run)
    assert {(r.symbol, r.n) for r in twice.collect()} == {("A", 2), (None, 1)} and twice.columns == once.columns
