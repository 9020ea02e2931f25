"""DuckDB reference SQL for the matching queries, using brute-force nearest-neighbour search."""

from tickloom.plans.candles_sql import STREAM_OHLCV, USABLE_CANDLES, WARM_START_CANDLES
from tickloom.plans.patterns_sql import (
    BUILD_PATTERN_INDEX,
    TEST_CANDLES,
    TRAIN_CANDLES,
    patterns,
    runs,
)
from tickloom.plans.ticks_sql import PRICE_TREND


def _k_nearest_sql(
    queries_sql: str, candidates_sql: str, k: int, join_condition: str = "true"
) -> str:
    vector_columns = ", ".join(f"vector[{i}]::DOUBLE AS v{i}" for i in range(1, 13))
    distance_expr = " + ".join(
        f"(q.v{i} - p.v{i}) * (q.v{i} - p.v{i})" for i in range(1, 13)
    )
    return f"""
WITH q AS MATERIALIZED (SELECT pair, ts, {vector_columns} FROM ({queries_sql}) WHERE NOT is_flat),
p AS MATERIALIZED (SELECT *, {vector_columns} FROM ({candidates_sql})),
best AS (
  SELECT q.pair, q.ts, min({{'distance': {distance_expr}, 'start': p.window_start}}, {k}) AS found
  FROM q JOIN p ON p.pair = q.pair AND {join_condition} GROUP BY q.pair, q.ts),
ranked AS (SELECT pair, ts, generate_subscripts(found, 1)::INT AS rank, unnest(found, recursive := true) FROM best)
SELECT r.pair, ts, rank, window_start, window_end, distance, 1 / (1 + distance) AS similarity,
       volatility, mean_price, outcome_pct, outcome_max_pct, outcome_min_pct
FROM ranked r JOIN p ON p.pair = r.pair AND p.window_start = r.start"""


def _published_matches_sql(matches_sql: str) -> str:
    return f"""
SELECT * REPLACE (round(distance, 4) AS distance, round(similarity, 4) AS similarity,
                  round(volatility, 6) AS volatility, round(mean_price, 2) AS mean_price)
FROM ({matches_sql})"""


def _signals_sql(queries_sql: str, matches_sql: str) -> str:
    return f"""
SELECT pair, ts, any_value(q.close) AS price, coalesce(max(m.similarity), 0) AS similarity,
       CASE WHEN abs(avg(m.outcome_pct)) >= 1e-9 THEN avg(m.outcome_pct) ELSE 0 END AS avg_outcome,
       CASE WHEN abs(avg(m.outcome_max_pct)) >= 1e-9 THEN avg(m.outcome_max_pct) ELSE 0 END AS avg_max_outcome
FROM ({queries_sql}) q LEFT JOIN ({matches_sql}) m USING (pair, ts) GROUP BY pair, ts"""


_PROFITABLE_PATTERNS = f"SELECT * FROM ({BUILD_PATTERN_INDEX}) WHERE outcome_pct > 0.1"
_LATEST_MATCHES = _k_nearest_sql(runs(WARM_START_CANDLES), _PROFITABLE_PATTERNS, 5)

MATCH_PATTERNS = _published_matches_sql(_LATEST_MATCHES)

MATCH_SUMMARY = _signals_sql(runs(WARM_START_CANDLES), _LATEST_MATCHES)

MATCH_POINT_IN_TIME = f"""
SELECT * EXCLUDE (volatility, mean_price, outcome_min_pct)
FROM ({_k_nearest_sql(runs(TEST_CANDLES), patterns(TRAIN_CANDLES), 10, "p.window_end < q.ts")})"""

HISTORICAL_SIGNALS = _signals_sql(runs(TEST_CANDLES), MATCH_POINT_IN_TIME)

_LIVE_CANDLES = f"""
SELECT l.* FROM ({STREAM_OHLCV}) l
LEFT JOIN (SELECT pair, max(window_start) AS stored FROM ({USABLE_CANDLES}) GROUP BY pair) USING (pair)
WHERE close > 0 AND (stored IS NULL OR window_start > stored)"""

_LIVE_RUNS = f"""
SELECT * FROM ({runs(f"SELECT * EXCLUDE (arrival) FROM ({USABLE_CANDLES}) UNION ALL {_LIVE_CANDLES}")}) r
ANTI JOIN ({USABLE_CANDLES}) c ON c.pair = r.pair AND c.window_start = r.ts"""

STREAM_MATCHES = f"SELECT * EXCLUDE (volatility, mean_price) FROM ({_published_matches_sql(_k_nearest_sql(_LIVE_RUNS, _PROFITABLE_PATTERNS, 5))})"

LIVE_SIGNALS = _signals_sql(
    _LIVE_RUNS, _k_nearest_sql(_LIVE_RUNS, _PROFITABLE_PATTERNS, 5)
)

# Omits the alert message text.
PATTERN_ALERTS = f"""
SELECT pair, ts, row_number() OVER (PARTITION BY pair ORDER BY ts) AS alert_number,
       similarity, window_start, window_end, outcome_pct
FROM ({STREAM_MATCHES}) WHERE rank = 1 AND similarity >= 0.85"""

_COMMENT_TIMES = f"SELECT * FROM ({PRICE_TREND}) WHERE minute(ts) % 5 = 0"

# Omits the prompt text.
BUILD_PROMPTS = f"""
SELECT t.pair, t.ts, direction, change_pct, max(similarity) FILTER (rank = 1) AS best_similarity,
       max(m.window_start) FILTER (rank = 1) AS best_window_start,
       coalesce(list(similarity ORDER BY rank) FILTER (rank BETWEEN 2 AND 4), []) AS other_similarities
FROM ({_COMMENT_TIMES}) t
ASOF LEFT JOIN ({_LIVE_CANDLES}) c ON c.pair = t.pair AND t.ts >= c.window_end
LEFT JOIN ({STREAM_MATCHES}) m ON m.pair = t.pair AND m.ts = c.window_start
GROUP BY t.pair, t.ts, direction, change_pct"""


def forward_fill_narratives_sql(trends_sql: str) -> str:
    return f"""
SELECT pair, ts, direction,
       last_value(CASE direction WHEN 'rising' THEN 'Sentiment: Bullish' WHEN 'falling' THEN 'Sentiment: Bearish' END
                  IGNORE NULLS) OVER w AS narrative,
       max(ts) FILTER (direction <> 'flat') OVER w AS narrative_ts
FROM ({trends_sql}) WHERE minute(ts) % 5 = 0 WINDOW w AS (PARTITION BY pair ORDER BY ts)"""


MARKET_COMMENTARY = forward_fill_narratives_sql(PRICE_TREND)

_MATCH_COLUMNS = "window_start window_end distance similarity volatility mean_price outcome_pct outcome_max_pct outcome_min_pct"

LATEST_COMMENTARY = f"""
SELECT a.pair, a.ts, narrative, t.direction, current_price, price_15m_ago, high_15m, low_15m, change_pct,
       volatility_pct, {", ".join(f"m.{name} AS match_{name}" for name in _MATCH_COLUMNS.split())}
FROM (SELECT pair, max(narrative_ts) AS ts, arg_max(narrative, ts) AS narrative FROM ({MARKET_COMMENTARY}) GROUP BY 1) a
JOIN ({PRICE_TREND}) t ON t.pair = a.pair AND t.ts = a.ts
ASOF LEFT JOIN ({_LIVE_CANDLES}) c ON c.pair = a.pair AND a.ts >= c.window_end
LEFT JOIN ({_published_matches_sql(_k_nearest_sql(_LIVE_RUNS, _PROFITABLE_PATTERNS, 1))}) m ON m.pair = a.pair AND m.ts = c.window_start"""

# Omits the arrival sequence numbers, which depend on batch boundaries.
PUBLISH_TRADER_FEEDS = f"""
SELECT 'signal' AS feed, pair, ts + INTERVAL 1 MINUTE AS ts, price, round(similarity, 4) AS similarity,
       round(avg_outcome, 9) AS avg_outcome, round(avg_max_outcome, 9) AS avg_max_outcome
FROM ({LIVE_SIGNALS})
UNION ALL BY NAME SELECT 'comment' AS feed, pair, ts, narrative FROM ({MARKET_COMMENTARY}) WHERE ts = narrative_ts"""
