"""Expected results of the pattern queries, in DuckDB SQL."""

from tickloom.plans.candles_sql import (
    MISSING_HISTORY,
    USABLE_CANDLES,
    usable_candles_sql,
)

_OUTCOME_COLUMNS = "outcome_pct, outcome_max_pct, outcome_min_pct"


def build_candle_features_sql(series_sql: str) -> str:
    """Build SQL that computes trailing-window features and forward outcomes for each candle in a series."""
    return f"""
WITH lists AS (
  SELECT pair, window_start AS ts, window_end, close, lag(window_start, 59) OVER w AS window_start,
         list(close) OVER (w ROWS 59 PRECEDING) AS closes, lead(window_end, 60) OVER w AS horizon_end,
         list(close) OVER (w ROWS BETWEEN 1 FOLLOWING AND 60 FOLLOWING) AS ahead
  FROM ({series_sql}) WINDOW w AS (PARTITION BY pair ORDER BY window_start)),
averaged AS (
  SELECT *, list_avg(closes) AS mean_price, list_stddev_pop(closes) / list_avg(closes) * 100 AS deviation_pct,
         [list_avg(closes[i * 5 + 1 : i * 5 + 5]) FOR i IN range(12)] AS steps
  FROM lists),
centred AS (SELECT *, [s - list_avg(steps) FOR s IN steps] AS offsets FROM averaged),
scaled AS (SELECT *, sqrt(list_avg([o * o FOR o IN offsets])) AS volatility FROM centred)
SELECT * EXCLUDE (ahead, offsets), deviation_pct < 0.05 AS is_flat,
       [(CASE WHEN volatility < 1e-10 THEN 0 ELSE o / volatility END)::FLOAT FOR o IN offsets] AS vector,
       (ahead[60] - close) / close * 100 AS change,
       floor((ahead[60] - close) / close * 100 * 10000 + 0.5) / 10000 AS outcome_pct,
       floor((list_max(ahead) - close) / close * 100 * 10000 + 0.5) / 10000 AS outcome_max_pct,
       floor((list_min(ahead) - close) / close * 100 * 10000 + 0.5) / 10000 AS outcome_min_pct
FROM scaled"""


def runs(series_sql: str) -> str:
    return f"SELECT * FROM ({build_candle_features_sql(series_sql)}) WHERE window_start IS NOT NULL"


def patterns(series_sql: str) -> str:
    return f"""
SELECT pair, window_start, window_end, vector, volatility, mean_price, {_OUTCOME_COLUMNS}
FROM ({runs(series_sql)}) WHERE horizon_end IS NOT NULL AND NOT is_flat"""


COMPUTE_WINDOW_VOLATILITY = f"""
SELECT pair, window_start, window_end, mean_price, deviation_pct, is_flat FROM ({runs(USABLE_CANDLES)})"""

COMPUTE_WINDOW_VECTORS = f"""
SELECT pair, window_start, window_end, closes, steps, volatility, vector FROM ({runs(USABLE_CANDLES)})"""

COMPUTE_FORWARD_OUTCOMES = f"""
SELECT pair, ts AS window_start, close, horizon_end, {_OUTCOME_COLUMNS}
FROM ({build_candle_features_sql(USABLE_CANDLES)}) WHERE horizon_end IS NOT NULL"""

BUILD_PATTERN_INDEX = patterns(USABLE_CANDLES)

_CUTOFF = f"""
SELECT starts[floor(len(starts) * 0.7::DOUBLE)::BIGINT + 1]
FROM (SELECT list_sort(list(DISTINCT window_start)) AS starts FROM ({USABLE_CANDLES}))"""

TRAIN_CANDLES = f"SELECT * FROM ({USABLE_CANDLES}) WHERE window_start <= ({_CUTOFF})"
TEST_CANDLES = f"SELECT * FROM ({USABLE_CANDLES}) WHERE window_start > ({_CUTOFF})"

TIME_SPLIT = f"""
SELECT pair, cutoff, count(*) FILTER (window_start <= cutoff) AS train_candles,
       count(*) FILTER (window_start > cutoff) AS test_candles,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM (SELECT *, ({_CUTOFF}) AS cutoff FROM ({USABLE_CANDLES})) GROUP BY pair, cutoff"""

COMPUTE_INDEX_COVERAGE = f"""
WITH stored AS (SELECT pair, count(*) AS stored_rows FROM candles WHERE pair IS NOT NULL GROUP BY pair),
pairs AS (
  SELECT pair, stored_rows, count(ts) AS usable_candles, least(count(ts), 60)::INT AS buffer_fill,
         count(horizon_end) FILTER (window_start IS NOT NULL AND is_flat) AS flat_windows,
         count(horizon_end) FILTER (window_start IS NOT NULL AND NOT is_flat) AS patterns
  FROM stored LEFT JOIN ({build_candle_features_sql(USABLE_CANDLES)}) USING (pair) GROUP BY pair, stored_rows)
SELECT *, (sum(patterns) OVER ())::BIGINT AS index_size FROM pairs"""

_BACKFILLED = f"SELECT * FROM candles UNION ALL SELECT 0, * FROM ({MISSING_HISTORY})"

REFRESH_PATTERN_INDEX = f"""
WITH before AS MATERIALIZED (SELECT * EXCLUDE (vector, volatility) FROM ({BUILD_PATTERN_INDEX})),
after AS MATERIALIZED (SELECT * EXCLUDE (vector, volatility) FROM ({patterns(usable_candles_sql(_BACKFILLED))}))
SELECT pair, window_start, change, window_end, mean_price, {_OUTCOME_COLUMNS} FROM (
  SELECT *, 'added' AS change FROM after ANTI JOIN before USING (pair, window_start)
  UNION ALL SELECT *, 'removed' FROM before ANTI JOIN after USING (pair, window_start)
  UNION ALL SELECT a.*, 'changed' FROM after a JOIN before b USING (pair, window_start)
  WHERE a.window_end <> b.window_end OR a.outcome_pct <> b.outcome_pct
     OR a.outcome_max_pct <> b.outcome_max_pct OR a.outcome_min_pct <> b.outcome_min_pct)"""
