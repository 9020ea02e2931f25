"""DuckDB reference SQL for the evaluation queries, evaluating every threshold set against every signal."""

from tickloom.plans.candles_sql import USABLE_CANDLES
from tickloom.plans.decisions_sql import (
    SENTIMENT,
    TRADABLE_SIGNALS,
    latest_revisions_sql,
    orders,
    with_position_sql,
)
from tickloom.plans.matches_sql import HISTORICAL_SIGNALS
from tickloom.plans.patterns_sql import build_candle_features_sql

_THRESHOLD_COLUMNS = (
    "enter_similarity, exit_similarity, min_outcome_pct, min_viability_ratio"
)

_DEFAULT_PARAM_SET = f"SELECT * FROM (VALUES (1, 0.2, 0.1, 0.1, 1.5)) sets(param_id, {_THRESHOLD_COLUMNS})"

_PARAM_GRID = f"""
SELECT (row_number() OVER (ORDER BY {_THRESHOLD_COLUMNS}))::INT AS param_id, * FROM (
  SELECT a / 20 AS enter_similarity, b / 20 AS exit_similarity, c / 10 AS min_outcome_pct, d / 2 AS min_viability_ratio
  FROM range(2, 9) w(a), range(1, 5) x(b), range(6) y(c), range(2, 6) z(d) WHERE b < a)"""

_TRIP_PNL = "coalesce((next_price - price) * quantity - (price * 1.0005 + next_price * 0.9995) * quantity * 0.001, 0)"


def _intents_sql(signals: str, param_sets: str, tolerance: str = "0") -> str:
    return f"""
SELECT *, similarity >= enter_similarity - {tolerance} AND avg_outcome > min_outcome_pct + {tolerance} AS promising,
       promising AND avg_max_outcome >= 0.3 * min_viability_ratio - {tolerance} AS wants_entry,
       similarity < exit_similarity - {tolerance} AS wants_exit
FROM ({signals}), ({param_sets}) WHERE promising OR wants_exit"""


def _scorecards_sql(signals: str, param_sets: str, tolerance: str = "0") -> str:
    return f"""
WITH intents AS MATERIALIZED ({_intents_sql(signals, param_sets, tolerance)}),
trades AS (
  SELECT param_id, pair, ts, side = 'BUY' AS buy, price * IF(buy, 1.0005, 0.9995) * quantity AS value,
         value * 0.001 AS fee, IF(buy, -value, value) - fee AS flow, flow + IF(buy, 50, -50) AS gain,
         IF(buy, {_TRIP_PNL}, NULL) AS pnl
  FROM ({orders("FROM intents", "param_id, pair")})),
path AS (
  SELECT *, 1000 + sum(flow) OVER w AS cash, 1000 + sum(gain) OVER w AS equity
  FROM trades WINDOW w AS (PARTITION BY param_id ORDER BY ts, pair)),
risks AS (
  SELECT *, greatest(1000, max(equity) OVER (PARTITION BY param_id ORDER BY ts, pair)) AS peak,
         first_value(equity - gain) OVER d AS opening,
         min(equity) OVER (d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low
  FROM path WINDOW d AS (PARTITION BY param_id, ts::DATE ORDER BY ts, pair)),
refusals AS (
  SELECT param_id, count(*) AS n FROM ({with_position_sql("FROM intents", "param_id, pair")})
  WHERE promising AND NOT wants_entry AND NOT is_long GROUP BY param_id)
SELECT param_id, {_THRESHOLD_COLUMNS}, round(1000 + coalesce(sum(gain), 0), 2) AS ending_balance,
       round(coalesce(sum(gain), 0), 2) AS net_pnl, round(coalesce(sum(gain), 0) / 10, 2) AS return_pct,
       count(pnl) AS buys, count(pnl) AS sells, coalesce(any_value(n), 0) AS blocked,
       count(*) FILTER (pnl > 0) AS wins, count(*) FILTER (pnl <= 0) AS losses,
       coalesce(floor(1000 * wins / nullif(buys, 0) + 0.5) / 10, 0) AS win_rate,
       coalesce(round(avg(pnl) FILTER (pnl > 0), 2), 0) AS avg_win,
       coalesce(round(avg(pnl) FILTER (pnl <= 0), 2), 0) AS avg_loss,
       coalesce(round(max((peak - equity) / peak * 100), 2), 0) AS max_drawdown_pct,
       coalesce(round(sum(fee), 2), 0) AS total_fees,
       IF(stddev_pop(pnl / 50) > 1e-10, round(avg(pnl / 50) / stddev_pop(pnl / 50) * sqrt(252), 2), 0) AS sharpe_ratio,
       coalesce(bool_or(buy AND (cash - flow < 50 OR opening > 0 AND (low - opening) / opening < -0.02)), false)
         AS limit_breached
FROM ({param_sets}) LEFT JOIN risks USING (param_id) LEFT JOIN refusals USING (param_id) GROUP BY param_id, {_THRESHOLD_COLUMNS}"""


def _net_results_sql(signals: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS buys,
       round(sum(coalesce(50 * next_price / price * 0.9995 * 0.999, 50) - 50 * 1.0005 * 1.001), 2) AS net_pnl
FROM ({orders(_intents_sql(signals, _PARAM_GRID), f"{keys}, pair")}) WHERE side = 'BUY' GROUP BY {keys}"""


SCORECARD = f"SELECT * EXCLUDE (param_id, {_THRESHOLD_COLUMNS}) FROM ({_scorecards_sql(TRADABLE_SIGNALS, _DEFAULT_PARAM_SET)})"

BACKTEST_REPORT = f"""
SELECT * EXCLUDE (param_id, {_THRESHOLD_COLUMNS}) FROM ({_scorecards_sql(HISTORICAL_SIGNALS, _DEFAULT_PARAM_SET, "1e-9")})"""

BACKTEST_SWEEP = f"""
SELECT param_id, {_THRESHOLD_COLUMNS}, net_pnl, return_pct, buys + sells AS total_trades, win_rate, sharpe_ratio,
       max_drawdown_pct, total_fees, limit_breached
FROM ({_scorecards_sql(HISTORICAL_SIGNALS, _PARAM_GRID, "1e-9")})"""

PAIR_BREAKDOWN = f"""
WITH trips AS (
  SELECT pair, {_TRIP_PNL} AS result FROM ({orders(_intents_sql(TRADABLE_SIGNALS, _DEFAULT_PARAM_SET))}) WHERE side = 'BUY')
SELECT pair, count(result) AS trips, count(*) FILTER (result > 0) AS wins, count(*) FILTER (result <= 0) AS losses,
       coalesce(round(sum(result), 2), 0) AS pnl, coalesce(round(max(result), 2), 0) AS best_trade,
       coalesce(round(min(result), 2), 0) AS worst_trade
FROM (SELECT DISTINCT pair FROM ({TRADABLE_SIGNALS})) LEFT JOIN trips USING (pair) GROUP BY pair"""

LEADERBOARD = f"""
SELECT (row_number() OVER (ORDER BY coalesce(r.net_pnl, 0) DESC, param_id))::INT AS rank, param_id, {_THRESHOLD_COLUMNS},
       coalesce(r.net_pnl, 0) AS net_pnl, coalesce(r.buys, 0) AS buys
FROM ({_PARAM_GRID}) LEFT JOIN ({_net_results_sql(TRADABLE_SIGNALS, "param_id")}) r USING (param_id)
QUALIFY rank <= 15 OR rank >= 524"""

_BLOCK_SIGNALS = f"SELECT *, time_bucket(INTERVAL 6 HOUR, ts) AS block_start FROM ({TRADABLE_SIGNALS})"

WALK_FORWARD_SELECTION = f"""
WITH results AS MATERIALIZED (
  SELECT block_start, param_id, coalesce(net_pnl, 0) AS pnl, coalesce(buys, 0) AS buys
  FROM (SELECT * FROM (SELECT DISTINCT block_start FROM ({_BLOCK_SIGNALS})), ({_PARAM_GRID}))
  LEFT JOIN ({_net_results_sql(_BLOCK_SIGNALS, "block_start, param_id")}) USING (block_start, param_id)),
winners AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY block_start ORDER BY pnl DESC, param_id) = 1)
SELECT r.block_start, r.param_id, earlier.pnl AS train_pnl, r.pnl AS test_pnl, r.buys AS test_buys, w.pnl AS best_pnl
FROM winners earlier
JOIN results r ON r.block_start = earlier.block_start + INTERVAL 6 HOUR AND r.param_id = earlier.param_id
JOIN winners w ON w.block_start = r.block_start"""


def _realized_returns_sql(feed: str) -> str:
    return f"""
SELECT f.*, c.change FROM ({latest_revisions_sql(feed)}) f
JOIN ({build_candle_features_sql(USABLE_CANDLES)}) c ON c.pair = f.pair AND c.ts = date_trunc('minute', f.ts)
WHERE c.change IS NOT NULL"""


SIGNAL_CALIBRATION = f"""
SELECT least(floor(similarity * 10), 9)::INT AS band, count(*) AS signals, avg(avg_outcome) AS mean_forecast,
       avg(change) AS mean_realized, avg(abs(avg_outcome - change)) AS mean_abs_error,
       avg(((avg_outcome > 0) = (change > 0))::INT) AS hit_rate
FROM ({_realized_returns_sql("signal_feed")}) WHERE similarity > 0 AND avg_outcome IS NOT NULL GROUP BY 1"""

SENTIMENT_HIT_RATE = f"""
SELECT pair, sentiment, count(*) AS comments, avg(change) AS mean_realized,
       avg((CASE sentiment WHEN 'Bullish' THEN change > 0.05 WHEN 'Bearish' THEN change < -0.05
                           WHEN 'Neutral' THEN abs(change) <= 0.05 END)::INT) AS hit_rate
FROM (SELECT *, {SENTIMENT} AS sentiment FROM ({_realized_returns_sql("narratives")})) GROUP BY pair, sentiment"""
