"""DuckDB reference SQL for queries whose result SQL can state.

Each constant computes, over the stored tables registered as views under
their own names, what the query of the same purpose returns. Tests run the
query on Spark and the SQL on DuckDB and compare the two.
"""

# Distinct quote records decoded into ticks with a validity flag.
QUOTE_TICKS_CTE = r"""
records AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS rec_ts, any_value(value) AS value
  FROM quote_messages GROUP BY topic, "partition", "offset"),
decoded AS (
  SELECT topic, "partition", "offset", timezone('UTC', rec_ts) AS ts, rec_ts, value,
         try(decode(value)) AS txt
  FROM records),
checked AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                 THEN coalesce(json_type(txt) = 'ARRAY' AND json_type(txt, '$[0]') = 'OBJECT', false)
                 ELSE false END AS usable
  FROM decoded),
fields AS (
  SELECT *, CASE WHEN usable THEN json_extract(txt, '$[0]') END AS q FROM checked WHERE usable),
raw AS (
  SELECT *, json_extract_string(q, '$.StockSymbol') AS symbol,
         json_type(q, '$.LastTradePrice') AS price_type,
         json_extract_string(q, '$.LastTradePrice') AS price_text,
         trim(json_extract_string(q, '$.LastTradePrice'),
              ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS price_trim,
         json_extract_string(q, '$.LastTradeDateTime') AS time_text
  FROM fields),
typed AS (
  SELECT *,
    CASE
      WHEN price_type = 'VARCHAR'
           AND regexp_full_match(price_trim, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(price_trim AS DOUBLE)
      WHEN price_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(price_text AS DOUBLE)
    END AS price0,
    CASE WHEN regexp_full_match(time_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?Z')
      THEN try_cast(replace(replace(time_text, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS trade_time
  FROM raw),
ticks AS (
  SELECT topic, "partition", "offset", ts, symbol,
         CASE WHEN isfinite(price0) THEN price0 END AS price, trade_time
  FROM typed),
verdicts AS (
  SELECT c.topic, c."partition", c."offset", c.rec_ts AS "timestamp", c.value,
    CASE WHEN NOT c.usable THEN 'bad_envelope'
         WHEN t.price IS NULL THEN 'bad_price'
         WHEN t.symbol IS NULL OR t.symbol = '' THEN 'missing_symbol'
         WHEN t.trade_time IS NULL THEN 'bad_time' END AS reject_reason
  FROM checked c LEFT JOIN ticks t USING (topic, "partition", "offset"))
"""


def _with(body: str) -> str:
    return "WITH " + QUOTE_TICKS_CTE + body


def _window_average(seconds: int, time_col: str = "ts", by_symbol: bool = True,
                    where: str = "price IS NOT NULL") -> str:
    us = seconds * 1_000_000
    sym = ", symbol" if by_symbol else ""
    return _with(f"""
SELECT make_timestamp((epoch_us({time_col}) // {us}) * {us}) AS window_start,
       make_timestamp((epoch_us({time_col}) // {us}) * {us} + {us}) AS window_end{sym},
       count(price) AS n, avg(price) AS average
FROM ticks WHERE {where} GROUP BY 1, 2{sym}
""")


TO_TICKS_SQL = _with("SELECT * FROM ticks")

SYMBOL_AVERAGE_SQL = _window_average(5)
SYMBOL_AVERAGE_MINUTE_SQL = _window_average(60)
SYMBOL_AVERAGE_HOUR_SQL = _window_average(3600)
OVERALL_AVERAGE_SQL = _window_average(5, by_symbol=False)
OVERALL_AVERAGE_HOUR_SQL = _window_average(3600, by_symbol=False)
SYMBOL_AVERAGE_TRADE_TIME_SQL = _window_average(
    60, time_col="trade_time", where="price IS NOT NULL AND trade_time IS NOT NULL")

QUOTE_REJECTS_SQL = _with("SELECT * FROM verdicts WHERE reject_reason IS NOT NULL")

AVERAGE_REJECTS_SQL = _with("""
SELECT * FROM verdicts WHERE reject_reason IN ('bad_envelope', 'bad_price')
""")

VALID_HISTORY_TICKS_SQL = _with("""
SELECT t.* FROM ticks t JOIN verdicts v USING (topic, "partition", "offset")
WHERE v.reject_reason IS NULL
""")

REJECT_SUMMARY_SQL = _with("""
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, reject_reason, count(*) AS records
FROM verdicts WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
""")

LATE_TICKS_SQL = _with("""
SELECT topic, "partition", "offset", symbol, ts, trade_time,
       (epoch_us(ts) - epoch_us(trade_time)) / 1e6 AS lag_seconds
FROM ticks WHERE trade_time IS NOT NULL AND (epoch_us(ts) - epoch_us(trade_time)) / 1e6 > 60
""")

HISTORY_ROWS_CTE = """
, history_rows AS (
  SELECT t.topic, t."partition", t."offset", t.ts, t.symbol AS stock_symbol, t.trade_time,
         CAST(round(t.price, 6) AS FLOAT) AS trade_price
  FROM ticks t JOIN verdicts v USING (topic, "partition", "offset")
  WHERE v.reject_reason IS NULL)
"""

LATEST_BY_KEY_SQL = _with(HISTORY_ROWS_CTE + """
SELECT stock_symbol, trade_time, arg_max(trade_price, (ts, "partition", "offset")) AS trade_price
FROM history_rows GROUP BY 1, 2
""")

HISTORY_KEY_CONFLICTS_SQL = _with(HISTORY_ROWS_CTE + """
SELECT stock_symbol, trade_time, count(*) AS writes, count(DISTINCT trade_price) AS prices,
       arg_max(trade_price, (ts, "partition", "offset")) AS trade_price
FROM history_rows GROUP BY 1, 2 HAVING count(*) >= 2
""")

UPSERT_HISTORY_SQL = _with(HISTORY_ROWS_CTE + """
, latest AS (
  SELECT stock_symbol, trade_time, arg_max(trade_price, (ts, "partition", "offset")) AS trade_price
  FROM history_rows GROUP BY 1, 2)
SELECT * FROM latest
UNION ALL
SELECT stock_symbol, timezone('UTC', trade_time), trade_price FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.stock_symbol = p.stock_symbol
                  AND l.trade_time = timezone('UTC', p.trade_time))
""")

DEDUPE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', any_value("timestamp")) AS "timestamp",
       any_value(key) AS key, any_value(value) AS value, count(*) AS copies
FROM quote_messages GROUP BY 1, 2, 3
"""

READ_QUOTE_TOPIC_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestamp_type, key, value
FROM quote_messages WHERE topic = 'quotes.live'
"""

READ_AVERAGE_TOPIC_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestamp_type, key, value
FROM average_messages WHERE topic = 'averages.symbol'
"""

# Watchlist state: accepted commands, state changes and intervals.
COMMANDS_CTE = """
accepted AS (
  SELECT seq, any_value(timezone('UTC', ts)) AS ts, any_value(symbol) AS symbol,
         any_value(action) AS action
  FROM watch_commands WHERE symbol <> '' GROUP BY seq),
changes AS (
  SELECT * FROM (
    SELECT *, coalesce(lag(action) OVER (PARTITION BY symbol ORDER BY seq), 'remove') AS prev
    FROM accepted) WHERE action <> prev),
intervals AS (
  SELECT seq AS from_seq, symbol, ts AS active_from, active_to FROM (
    SELECT *, lead(ts) OVER (PARTITION BY symbol ORDER BY seq) AS active_to FROM changes)
  WHERE action = 'add')
"""

CURRENT_WATCHLIST_SQL = "WITH " + COMMANDS_CTE + """
SELECT symbol FROM accepted GROUP BY symbol HAVING arg_max(action, seq) = 'add'
"""

WATCHLIST_AT_TIME_SQL = "WITH " + COMMANDS_CTE + """
SELECT symbol FROM accepted WHERE ts <= TIMESTAMP '2026-03-04 15:00:00'
GROUP BY symbol HAVING arg_max(action, seq) = 'add'
"""

SUBSCRIPTION_INTERVALS_SQL = "WITH " + COMMANDS_CTE + "SELECT * FROM intervals"

FILTER_SUBSCRIBED_SQL = "WITH " + QUOTE_TICKS_CTE + ", " + COMMANDS_CTE + """
SELECT * FROM ticks t
WHERE t.symbol IS NOT NULL AND EXISTS (
  SELECT 1 FROM intervals i WHERE i.symbol = t.symbol AND i.active_from <= t.ts
    AND (i.active_to IS NULL OR t.ts < i.active_to))
"""

HISTORY_SYMBOL_RANGE_SQL = """
SELECT stock_symbol, timezone('UTC', trade_time) AS trade_time, trade_price FROM price_history
WHERE stock_symbol = 'PMCY'
  AND timezone('UTC', trade_time) >= TIMESTAMP '2026-03-02 00:00:00'
  AND timezone('UTC', trade_time) < TIMESTAMP '2026-03-03 00:00:00'
"""
