"""Queries against their DuckDB reference SQL over whole stored tables."""

import pytest

from compare import diff, duck
from tickstream.plans import averages, history, quotes, reference_sql as sql, watchlist

CASES = [
    ("symbol_average", averages.symbol_average, sql.SYMBOL_AVERAGE_SQL),
    ("symbol_average_hour", averages.symbol_average_hour, sql.SYMBOL_AVERAGE_HOUR_SQL),
    ("overall_average", averages.overall_average, sql.OVERALL_AVERAGE_SQL),
    ("symbol_average_trade_time", averages.symbol_average_trade_time, sql.SYMBOL_AVERAGE_TRADE_TIME_SQL),
    ("to_ticks", quotes.to_ticks, sql.TO_TICKS_SQL),
    ("quote_rejects", quotes.quote_rejects, sql.QUOTE_REJECTS_SQL),
    ("reject_summary", quotes.reject_summary, sql.REJECT_SUMMARY_SQL),
    ("late_ticks", quotes.late_ticks, sql.LATE_TICKS_SQL),
    ("latest_by_key", history.latest_by_key, sql.LATEST_BY_KEY_SQL),
    ("history_key_conflicts", history.history_key_conflicts, sql.HISTORY_KEY_CONFLICTS_SQL),
    ("upsert_history", history.upsert_history, sql.UPSERT_HISTORY_SQL),
    ("dedupe_messages", quotes.dedupe_messages, sql.DEDUPE_MESSAGES_SQL),
    ("current_watchlist", watchlist.current_watchlist, sql.CURRENT_WATCHLIST_SQL),
    ("subscription_intervals", watchlist.subscription_intervals, sql.SUBSCRIPTION_INTERVALS_SQL),
    ("filter_subscribed", watchlist.filter_subscribed, sql.FILTER_SUBSCRIBED_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_dir", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, table_dir, name, query, reference):
    data_dir = request.getfixturevalue(table_dir)
    missing, extra = diff(query(spark, data_dir), duck(data_dir), reference)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
