"""DuckDB reference SQL for the monitoring queries."""

from tickloom.plans.decisions_sql import SENTIMENT, latest_revisions_sql
from tickloom.plans.ledger_sql import SENT_ORDERS
from tickloom.plans.ticks_sql import TICKS_WITH_MAX_EVENT_TIME, GET_VALID_TICKS

_TIMED_TICKS = "SELECT *, best_ask - best_bid AS spread FROM archived_ticks WHERE pair <> '' AND event_time IS NOT NULL"

SERIES_SUMMARY = f"""
SELECT pair, event_time::DATE AS day, metric, count(*) AS samples, min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, last(amount ORDER BY event_time, sequence NULLS FIRST, amount) AS last_value
FROM ({_TIMED_TICKS}) UNPIVOT (amount FOR metric IN (price, best_bid, best_ask, volume_24h, spread))
GROUP BY 1, 2, 3"""

EVENT_RATE = f"""
SELECT pair, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS ticks,
       count(*) / 60 AS ticks_per_second
FROM (SELECT pair, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
      FROM ({_TIMED_TICKS}))
GROUP BY pair, window_start"""

LATE_TICKS = f"""
SELECT pair, delay_s, count(*) AS ticks, count(*) FILTER (late) AS late_count,
       count(DISTINCT window_start) FILTER (late) AS minutes_affected,
       greatest(max(epoch_us(frontier) - epoch_us(event_time)) / 1e6, 0) AS max_lag_s
FROM (SELECT *, frontier >= window_start + to_seconds(60 + delay_s) AS late
      FROM (SELECT *, unnest([0, 5, 30, 60, 300]) AS delay_s FROM ({TICKS_WITH_MAX_EVENT_TIME})))
GROUP BY pair, delay_s"""

FRESHNESS = """
WITH events AS (
  SELECT * FROM (
    SELECT 'price' AS feed, 60 AS limit_s, pair AS name, event_time AS time FROM archived_ticks
    UNION ALL SELECT 'signal', 180, pair, ts FROM signal_feed
    UNION ALL SELECT 'state', 300, portfolio_id::VARCHAR, saved_at FROM saved_states)
  WHERE name <> '' AND time IS NOT NULL)
SELECT feed, coalesce(name, '') AS subject, max(time) AS last_seen,
       (epoch_us(max(max(time)) OVER ()) - epoch_us(max(time))) / 1e6 AS age_s, age_s > limit_s AS stale
FROM events GROUP BY feed, limit_s, ROLLUP (name)"""

ACTIVITY_COUNTS = """
WITH trades AS (SELECT * FROM trade_log WHERE status IS DISTINCT FROM 'BLOCKED')
SELECT metric, coalesce(pair, '') AS pair, coalesce(label, '') AS label, count(*) AS events FROM (
  SELECT 'trades_by_pair_side' AS metric, pair, side AS label FROM trades
  UNION ALL SELECT 'trades_by_side', '', side FROM trades
  UNION ALL SELECT 'trades_total', '', '' FROM trades
  UNION ALL SELECT 'blocked_by_reason', '', reason FROM trade_log WHERE status = 'BLOCKED'
  UNION ALL SELECT 'checks_by_pair', pair, '' FROM signal_feed
  UNION ALL SELECT 'alerts_by_pair', pair, '' FROM signal_feed WHERE similarity >= 0.85
  UNION ALL SELECT 'comments_by_pair', pair, '' FROM narratives)
GROUP BY 1, 2, 3"""

# Omits the annotation text.
ANNOTATIONS = f"""
SELECT source, arrival, pair, ts, [source, pair, kind] AS tags FROM (
  SELECT 'matcher' AS source, 'pattern-match' AS kind, arrival, pair, ts
  FROM ({latest_revisions_sql("signal_feed")}) WHERE similarity >= 0.85
  UNION ALL SELECT 'analyst', 'llm', arrival, pair, ts FROM ({latest_revisions_sql("narratives")})
  UNION ALL SELECT 'trade', lower(side), arrival, pair, ts FROM ({SENT_ORDERS}))"""

STREAM_LATEST_NARRATIVES = f"""
SELECT pair, ts, narrative, {SENTIMENT} AS sentiment, count(*) OVER (PARTITION BY pair) AS received
FROM narratives QUALIFY row_number() OVER (PARTITION BY pair ORDER BY ts DESC, arrival DESC) = 1"""

STREAM_SIGNAL_RATE = """
SELECT pair, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS checks,
       count(*) / 5 AS checks_per_minute
FROM (SELECT pair, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM signal_feed)
GROUP BY pair, window_start"""

STREAM_FEED_OUTAGES = f"""
SELECT pair, lag(event_time) OVER (PARTITION BY pair ORDER BY event_time) AS silent_from, event_time AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
FROM (SELECT unnest([pair, '']) AS pair, event_time FROM ({GET_VALID_TICKS})) QUALIFY seconds > 60"""

# Exact reference values for the approximate quantile and distinct count queries.
SORTED_SPREADS = """
SELECT pair, list_sort(list((best_ask - best_bid) / ((best_ask + best_bid) / 2) * 10000)) AS spreads
FROM archived_ticks WHERE pair <> '' AND best_bid > 0 AND best_bid <= best_ask GROUP BY pair"""

DISTINCT_TICKS = f"""
SELECT pair, period, count(*) AS ticks, count(DISTINCT sequence) AS sequences
FROM (SELECT *, unnest([strftime(event_time, '%Y-%m-%d'), 'all']) AS period FROM ({_TIMED_TICKS}))
WHERE sequence IS NOT NULL GROUP BY pair, period ORDER BY pair, period"""
