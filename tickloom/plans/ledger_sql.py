"""DuckDB reference SQL for the ledger queries."""

from tickloom.plans.ticks_sql import GET_LATEST_QUOTES, build_parse_timestamp_sql


def _latest_versions_sql(source_sql: str, key: str = "trade_id") -> str:
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrival DESC) = 1"


def _entries(trades_sql: str, portfolios_table: str) -> str:
    return f"""
WITH complete AS (SELECT * FROM ({trades_sql}) WHERE pair IS NOT NULL AND quantity + total_cost IS NOT NULL)
SELECT portfolio_id, trade_id, 'cash' AS leg, 'USD' AS currency,
       CASE side WHEN 'BUY' THEN -total_cost ELSE total_cost END AS amount FROM complete
UNION ALL SELECT portfolio_id, trade_id, 'asset', replace(pair, '-USD', ''),
       CASE side WHEN 'BUY' THEN quantity ELSE -quantity END FROM complete
UNION ALL SELECT DISTINCT portfolio_id, 'seed', 'seed', 'USD', 1000 FROM {portfolios_table}"""


def _snap_to_zero_sql(amount_expr: str) -> str:
    return f"CASE WHEN abs({amount_expr}) < 1e-6 THEN 0 ELSE {amount_expr} END"


CLEAR_ORDERS = f"""
SELECT arrival, order_id AS trade_id, portfolio_id, pair, side, price,
       price * CASE side WHEN 'BUY' THEN 1.0005 ELSE 0.9995 END AS fill_price, quantity,
       fill_price * quantity * 0.001 AS fee,
       fill_price * quantity * CASE side WHEN 'BUY' THEN 1.001 ELSE 0.999 END AS total_cost,
       signal_similarity, signal_sentiment, {build_parse_timestamp_sql("time")} AS event_time
FROM order_requests"""

_CLEARED_TRADES = _latest_versions_sql(
    f"SELECT * FROM ({CLEAR_ORDERS}) WHERE trade_id IS NOT NULL AND pair IS NOT NULL AND total_cost IS NOT NULL"
)

EXECUTED_TRADES = f"SELECT trade_id, pair, side, fill_price, quantity, fee, event_time FROM ({_CLEARED_TRADES})"

CURRENT_TRADES = _latest_versions_sql("FROM trade_journal")

SEED_LEDGER = """
SELECT portfolio_id, 'USD' AS currency, 1000::DOUBLE AS amount, 1::BIGINT AS entries
FROM (SELECT portfolio_id FROM saved_states UNION SELECT portfolio_id FROM order_requests)"""

STREAM_CLEARING = f"""
SELECT portfolio_id, currency, {_snap_to_zero_sql("sum(amount)")} AS amount, count(*) FILTER (leg <> 'seed') AS legs
FROM ({_entries(_CLEARED_TRADES, "order_requests")}) GROUP BY portfolio_id, currency"""

UPSERT_TRADES = f"""
SELECT * EXCLUDE (arrival), 'orders' AS origin FROM ({_CLEARED_TRADES})
UNION ALL BY NAME
SELECT * EXCLUDE (arrival), 'journal' AS origin FROM ({CURRENT_TRADES})
WHERE trade_id NOT IN (SELECT trade_id FROM ({_CLEARED_TRADES}))"""

BALANCE_DELTAS = _entries(CURRENT_TRADES, "trade_journal")

SNAPSHOT_BALANCES = f"""
SELECT portfolio_id, currency, {_snap_to_zero_sql("sum(amount)")} AS amount FROM ({BALANCE_DELTAS}) GROUP BY 1, 2"""

LATEST_BUYS = f"""
SELECT portfolio_id, pair, trade_id, event_time, price, quantity
FROM ({CURRENT_TRADES}) WHERE side = 'BUY' AND pair IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, pair ORDER BY event_time DESC NULLS LAST, arrival DESC) = 1"""

_POSITIONS = (
    "SELECT portfolio_id, unnest(positions, recursive := true) FROM saved_states"
)

RECONCILE_LEDGER = f"""
WITH balances AS ({SNAPSHOT_BALANCES}),
assets AS (SELECT portfolio_id, currency || '-USD' AS pair, amount AS held FROM balances WHERE currency <> 'USD'),
cash AS (
  SELECT portfolio_id, amount, coalesce(cash_balance, 1000) AS local_amount
  FROM balances LEFT JOIN saved_states USING (portfolio_id) WHERE currency = 'USD')
SELECT portfolio_id, 'USD' AS holding, local_amount, amount, NULL::DOUBLE AS entry_price,
       round(abs(local_amount - amount), 2) AS drift,
       CASE WHEN abs(local_amount - amount) > 0.01 THEN 'drift' ELSE 'ok' END AS status
FROM cash
UNION ALL
SELECT portfolio_id, pair, p.quantity, CASE WHEN held > 0 THEN held ELSE 0 END,
       CASE WHEN held > 0 THEN coalesce(b.price, p.entry_price, 0) ELSE 0 END, NULL,
       CASE WHEN held > 0 AND p.quantity IS NULL THEN 'ghost' WHEN held > 0 THEN 'ok' WHEN held IS NULL THEN 'orphan'
            WHEN p.quantity IS NULL THEN 'flat' ELSE 'closed' END
FROM ({_POSITIONS}) p FULL JOIN assets USING (portfolio_id, pair) LEFT JOIN ({LATEST_BUYS}) b USING (portfolio_id, pair)
WHERE portfolio_id IN (SELECT portfolio_id FROM balances)"""

SENT_ORDERS = _latest_versions_sql(
    "SELECT * FROM trade_log WHERE order_id IS NOT NULL AND status IS DISTINCT FROM 'BLOCKED'",
    "order_id",
)

UNMATCHED_TRADES = f"""
SELECT coalesce(t.trade_id, o.order_id) AS trade_id, coalesce(t.portfolio_id, o.portfolio_id) AS portfolio_id,
       CASE WHEN t.trade_id IS NULL THEN 'not_cleared' WHEN o.order_id IS NULL THEN 'not_logged'
            ELSE 'differs' END AS problem,
       o.price * o.quantity AS logged_value, t.price * t.quantity AS ledger_value
FROM ({SENT_ORDERS}) o FULL JOIN ({CURRENT_TRADES}) t ON o.order_id = t.trade_id
WHERE NOT coalesce(o.portfolio_id = t.portfolio_id AND o.pair = t.pair AND o.side = t.side
                   AND o.price = t.price AND o.quantity = t.quantity, false)"""

TRADE_AUDIT = f"""
SELECT portfolio_id, count(*) AS total_trades, count(*) FILTER (side = 'BUY') AS buys,
       count(*) FILTER (side = 'SELL') AS sells, round(coalesce(sum(fee), 0), 2) AS total_fees,
       round(coalesce(sum(CASE side WHEN 'SELL' THEN total_cost ELSE -total_cost END), 0), 2) AS net_pnl,
       1000::DOUBLE AS starting_balance
FROM ({CURRENT_TRADES}) GROUP BY portfolio_id"""

RECENT_TRADES = """
SELECT (row_number() OVER (PARTITION BY portfolio_id ORDER BY arrival DESC))::INT AS recency, * EXCLUDE (arrival)
FROM trade_log QUALIFY recency <= 50"""

ROUND_TRIPS = f"""
WITH trades AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, pair ORDER BY event_time, arrival) AS n
  FROM ({CURRENT_TRADES})
  WHERE side IN ('BUY', 'SELL') AND pair IS NOT NULL AND event_time IS NOT NULL AND price + quantity + fee IS NOT NULL)
SELECT b.trade_id AS buy_id, b.portfolio_id, b.pair, b.event_time AS buy_time, b.price AS buy_price, b.quantity,
       s.trade_id AS sell_id, s.event_time AS sell_time, s.price AS sell_price,
       coalesce((s.price - b.price) * b.quantity - b.fee - s.fee, 0) AS pnl, s.trade_id IS NULL AS is_open
FROM trades b
LEFT JOIN trades s ON s.portfolio_id = b.portfolio_id AND s.pair = b.pair AND s.n = b.n + 1 AND s.side = 'SELL'
WHERE b.side = 'BUY'"""

TRADE_EXCURSIONS = f"""
WITH priced AS (
  SELECT * FROM candles WHERE low > 0 AND high > 0
  QUALIFY row_number() OVER (PARTITION BY pair, window_start ORDER BY arrival) = 1)
SELECT buy_id, portfolio_id, t.pair, is_open, count(low) AS candles_held,
       CASE WHEN buy_price > 0 AND count(low) > 0 THEN least((min(low) - buy_price) / buy_price * 100, 0) END
         AS adverse_pct,
       CASE WHEN buy_price > 0 AND count(low) > 0 THEN greatest((max(high) - buy_price) / buy_price * 100, 0) END
         AS favourable_pct,
       first(window_start ORDER BY low, window_start) AS worst_at,
       first(window_start ORDER BY high DESC, window_start) AS best_at
FROM ({ROUND_TRIPS}) t
LEFT JOIN priced c ON c.pair = t.pair AND window_start >= buy_time AND window_end <= coalesce(sell_time, 'infinity')
GROUP BY buy_id, portfolio_id, t.pair, is_open, buy_price"""

FILL_QUALITY = f"""
SELECT t.trade_id, t.pair, side, fill_price, q.event_time AS quote_time,
       CASE side WHEN 'BUY' THEN best_ask ELSE best_bid END AS touch_price,
       CASE side WHEN 'BUY' THEN 1 ELSE -1 END * (fill_price - touch_price) / touch_price * 10000 AS cost_bps
FROM ({CURRENT_TRADES}) t
LEFT JOIN (SELECT * FROM archived_ticks WHERE best_bid > 0 AND best_bid <= best_ask) q
  ON q.pair = t.pair AND q.event_time BETWEEN t.event_time - INTERVAL 30 SECOND AND t.event_time
WHERE side IN ('BUY', 'SELL') AND t.pair IS NOT NULL AND t.event_time IS NOT NULL AND fill_price > 0
QUALIFY row_number() OVER (
  PARTITION BY t.trade_id ORDER BY q.event_time DESC, q.sequence DESC NULLS LAST, best_bid DESC, best_ask DESC) = 1"""

MARK_TO_MARKET = f"""
SELECT portfolio_id, pair, quantity, entry_price, price, quantity * price AS market_value,
       (price - entry_price) * quantity AS pnl
FROM ({_POSITIONS}) LEFT JOIN (SELECT * FROM ({GET_LATEST_QUOTES}) WHERE price > 0) USING (pair)"""

ENGINE_HEALTH = """
SELECT portfolio_id, saved_at, round(s.cash_balance, 2) AS cash_balance,
       coalesce(len(positions), 0)::INT AS open_positions,
       round(s.cash_balance + coalesce(list_sum([p.quantity * p.entry_price FOR p IN positions]), 0), 2) AS equity,
       CASE WHEN NOT trading_enabled THEN 2 WHEN circuit_broken THEN 1 ELSE 0 END AS status
FROM saved_states s"""

EQUITY_CURVE = f"""
WITH trades AS (
  SELECT *, coalesce(side = 'BUY', false)::INT AS buy FROM ({CURRENT_TRADES})
  WHERE pair IS NOT NULL AND event_time IS NOT NULL AND price + quantity + total_cost IS NOT NULL),
changes AS (
  SELECT *, buy * price * quantity - lag(buy * price * quantity, 1, 0) OVER p AS held,
         buy - lag(buy, 1, 0) OVER p AS opened
  FROM trades WINDOW p AS (PARTITION BY portfolio_id, pair ORDER BY event_time, arrival)),
totals AS (
  SELECT *, row_number() OVER w AS step, 1000 + sum((1 - 2 * buy) * total_cost) OVER w AS money,
         sum(held) OVER w AS assets, (sum(opened) OVER w)::BIGINT AS open_positions
  FROM changes WINDOW w AS (PARTITION BY portfolio_id ORDER BY event_time, pair, arrival))
SELECT portfolio_id, step, trade_id, event_time, pair, buy * quantity AS position_quantity, {_snap_to_zero_sql("money")} AS cash,
       {_snap_to_zero_sql("assets")} AS holdings, {_snap_to_zero_sql("money + assets")} AS equity, open_positions
FROM totals"""

MAX_DRAWDOWN = f"""
SELECT portfolio_id, count(*) AS trades, round(max((peak - equity) / peak * 100), 2) AS max_drawdown_pct,
       max(peak) AS peak_equity, arg_max(equity, step) AS final_equity
FROM (SELECT *, greatest(1000, max(equity) OVER (PARTITION BY portfolio_id ORDER BY step)) AS peak
      FROM ({EQUITY_CURVE}))
GROUP BY portfolio_id"""

DAILY_BREAKER = f"""
WITH curve AS (
  SELECT *, event_time::DATE AS day, lag(equity, 1, 1000) OVER (PARTITION BY portfolio_id ORDER BY step) AS earlier
  FROM ({EQUITY_CURVE})),
opened AS (SELECT *, first_value(earlier) OVER (PARTITION BY portfolio_id, day ORDER BY step) AS opening FROM curve),
days AS (
  SELECT portfolio_id, day, any_value(opening) AS opening_equity, min(equity) AS lowest_equity,
         min(event_time) FILTER (opening > 0 AND (equity - opening) / opening < -0.02) AS tripped_at
  FROM opened GROUP BY portfolio_id, day)
SELECT days.*, CASE WHEN NOT trading_enabled AND day = max(day) OVER (PARTITION BY portfolio_id) THEN 2
                    WHEN tripped_at IS NOT NULL THEN 1 ELSE 0 END AS status
FROM days LEFT JOIN saved_states USING (portfolio_id)"""

DAILY_MARKET_EQUITY = f"""
WITH trades AS (
  SELECT *, CASE side WHEN 'BUY' THEN 1 ELSE -1 END AS sign FROM ({CURRENT_TRADES})
  WHERE pair IS NOT NULL AND event_time IS NOT NULL AND quantity + total_cost IS NOT NULL),
standing AS (
  SELECT *, unnest(generate_series(event_time::DATE, (SELECT max(event_time)::DATE FROM trades), INTERVAL 1 DAY)) AS d
  FROM trades),
holdings AS (
  SELECT portfolio_id, pair, d::DATE AS day, sum(sign * quantity) AS held, sum(sign * total_cost) AS spent
  FROM standing GROUP BY 1, 2, 3),
closes AS (
  SELECT pair, window_start::DATE AS day, first(close ORDER BY window_start DESC, arrival) AS price
  FROM candles WHERE close > 0 GROUP BY 1, 2)
SELECT portfolio_id, h.day, 1000 - sum(spent) AS cash,
       coalesce(sum(held * price) FILTER (abs(held) >= 1e-6), 0) AS market_value, cash + market_value AS equity,
       count(*) FILTER (abs(held) >= 1e-6 AND price IS NULL) AS unpriced_pairs
FROM holdings h ASOF LEFT JOIN closes c ON c.pair = h.pair AND h.day >= c.day
GROUP BY portfolio_id, h.day"""
