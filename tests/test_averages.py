"""Windowed averages: golden ticks, laws and plan shape."""

import json

import pytest
from pyspark.sql import functions as F

from builders import at, golden_messages, messages, short_quote
from tickstream.operators import averages as A
from tickstream.operators import quotes as Q


def _rows(df, keys):
    return {tuple(r[k] for k in keys): (r.n, r.average) for r in df.collect()}


def test_symbol_and_overall_golden(spark):
    ticks = Q.to_ticks(golden_messages(spark))
    sym = _rows(A.symbol_average(ticks), ["window_start", "symbol"])
    assert sym[(at(0), "AAPL")] == (3, pytest.approx(104.0))
    assert sym[(at(0), "ADSK")] == (1, 60.0)
    assert sym[(at(5), "AAPL")] == (1, 110.0)
    assert sym[(at(5), "ADSK")] == (2, 62.5)
    assert sym[(at(60), "AAPL")] == (1, 90.0)
    assert len(sym) == 5
    overall = _rows(A.overall_average(ticks), ["window_start"])
    assert overall == {(at(0),): (4, 93.0), (at(5),): (3, pytest.approx(78.33333333333333)),
                       (at(60),): (1, 90.0)}


def test_copies_count_once_and_repeated_quotes_each_count(spark):
    # Offset 1 is delivered twice; offset 2 repeats the same quote in a new record.
    df = messages(spark, [(1, 0.0, short_quote("A", 10)), (1, 0.0, short_quote("A", 10)),
                          (2, 1.0, short_quote("A", 10)), (3, 2.0, short_quote("A", 40))])
    out = A.symbol_average(Q.to_ticks(df)).collect()
    assert [(r.n, r.average) for r in out] == [(3, 20.0)]


def test_null_symbol_is_its_own_group(spark):
    df = messages(spark, [(1, 0.0, b'[{"LastTradePrice":"4"}]'), (2, 0.0, short_quote("A", 8))])
    out = {r.symbol: r.n for r in A.symbol_average(Q.to_ticks(df)).collect()}
    assert out == {None: 1, "A": 1}


def test_overall_is_count_weighted_mean_of_symbol_means(spark, sf001):
    from tickstream.plans import averages as PA
    sym = PA.symbol_average(spark, sf001, "1 hour")
    weighted = (sym.groupBy("window_start")
                .agg((F.sum(F.col("n") * F.col("average")) / F.sum("n")).alias("w"), F.sum("n").alias("n")))
    overall = PA.overall_average(spark, sf001, "1 hour")
    joined = overall.join(weighted, "window_start").collect()
    assert len(joined) == overall.count()
    for r in joined:
        assert r.average == pytest.approx(r.w, rel=1e-12)


def test_encoded_average_parses_back(spark):
    ticks = Q.to_ticks(golden_messages(spark))
    averages = A.symbol_average_value(A.symbol_average(ticks)).withColumn(
        "end_s", F.unix_micros("window_end") / 1e6).collect()
    assert len(averages) == 5
    for r in averages:
        body = json.loads(r.value)
        assert body == {"symbol": r.symbol, "timestamp": pytest.approx(r.end_s), "average": r.average}
    overall = A.overall_average_value(A.overall_average(ticks)).collect()
    assert all(set(json.loads(r.value)) == {"timestamp", "average"} for r in overall)
    enc = A.encode_averages(A.symbol_average(ticks), A.overall_average(ticks))
    assert enc.groupBy("kind").count().orderBy("kind").collect() == [("overall", 3), ("symbol", 5)]


def test_flagship_plan_prunes_columns_and_aggregates_in_two_steps(spark, sf001):
    from tickstream.plans import averages as PA
    plan = PA.symbol_average(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # One exchange drops copies of records, one groups by window and symbol.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 4
    assert "timestamp_type" not in plan.split("ReadSchema")[-1]
    assert "key:" not in plan.split("ReadSchema")[-1]
