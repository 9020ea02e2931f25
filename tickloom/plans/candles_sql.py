"""DuckDB reference SQL for the candle queries."""

from tickloom.plans.ticks_sql import TICKS_WITH_DEDUP_FLAG, TICKS_WITH_MAX_EVENT_TIME

_TICK_ORDER = "ORDER BY event_time, sequence NULLS FIRST, price"


def _prices(predicate: str = "true") -> str:
    price_filter = f"FILTER (price IS NOT NULL AND {predicate})"
    return f"""first(price {_TICK_ORDER}) {price_filter} AS open, max(price) {price_filter} AS high, min(price) {price_filter} AS low,
               last(price {_TICK_ORDER}) {price_filter} AS close, count(*) FILTER ({predicate}) AS tick_count"""


OHLCV = f"""
SELECT interval_minutes, pair, window_start, window_start + to_minutes(interval_minutes) AS window_end, {_prices()}
FROM (SELECT *, time_bucket(to_minutes(interval_minutes), event_time) AS window_start
      FROM (SELECT *, unnest([1, 60]) AS interval_minutes FROM archived_ticks)
      WHERE pair <> '' AND event_time IS NOT NULL)
GROUP BY interval_minutes, pair, window_start"""

REPLAY_CANDLES = (
    f"SELECT * EXCLUDE (interval_minutes) FROM ({OHLCV}) WHERE interval_minutes = 1"
)

DEDUPED_OHLCV = f"""
SELECT pair, date_trunc('minute', event_time) AS window_start, {_prices("accepted")},
       count(*) FILTER (NOT accepted) AS dropped_count,
       last(price {_TICK_ORDER}) FILTER (price IS NOT NULL) AS raw_close
FROM ({TICKS_WITH_DEDUP_FLAG}) WHERE event_time IS NOT NULL GROUP BY 1, 2"""

STREAM_OHLCV = f"""
SELECT pair, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {_prices()}
FROM ({TICKS_WITH_MAX_EVENT_TIME})
WHERE latest >= window_start + INTERVAL 65 SECOND AND (frontier IS NULL OR frontier < window_start + INTERVAL 65 SECOND)
GROUP BY pair, window_start"""

# When the log is read in a single micro-batch, the watermark drops no ticks as late.
STREAM_TIERS = f"""
SELECT pair, window_start, strftime(window_start, '%Y-%m-%d') AS dt, count(*) AS archived_count, {_prices()}
FROM ({TICKS_WITH_MAX_EVENT_TIME}) WHERE latest >= window_start + INTERVAL 65 SECOND GROUP BY pair, window_start"""

STAGE_BACKFILL = """
WITH pages AS (
  SELECT arrival, pair, CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON::DOUBLE[][] END END AS entries
  FROM candle_pages),
entries AS (SELECT arrival, pair, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM pages)
SELECT pair, to_timestamp(e[1]) AS window_start, to_timestamp(e[1] + 60) AS window_end,
       e[4] AS open, e[3] AS high, e[2] AS low, e[5] AS close, 1::BIGINT AS tick_count
FROM entries WHERE e[1] + e[2] + e[3] + e[4] + e[5] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair, e[1] ORDER BY arrival, place) = 1"""

MISSING_HISTORY = (
    f"SELECT * FROM ({STAGE_BACKFILL}) ANTI JOIN candles USING (pair, window_start)"
)

IMPORT_BACKFILL = f"""
SELECT * EXCLUDE (arrival), false AS imported FROM candles UNION ALL SELECT *, true FROM ({MISSING_HISTORY})"""


def usable_candles_sql(candles: str) -> str:
    return f"""
SELECT * FROM ({candles}) WHERE pair IS NOT NULL AND close > 0
QUALIFY row_number() OVER (PARTITION BY pair, window_start ORDER BY arrival) = 1"""


USABLE_CANDLES = usable_candles_sql("FROM candles")

DEDUP_CANDLES = """
SELECT * EXCLUDE (arrival), arrival, count(*) OVER w AS copies,
       count(DISTINCT [open, high, low, close]::VARCHAR) OVER w > 1 AS conflicting
FROM candles WHERE pair IS NOT NULL WINDOW w AS (PARTITION BY pair, window_start)
QUALIFY arrival = min(arrival) OVER w"""

CANDLE_RANGE = """
SELECT pair, (row_number() OVER (PARTITION BY pair ORDER BY window_start, arrival))::INT AS point,
       strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS time, open, high, low, close, tick_count AS volume
FROM candles WHERE pair IS NOT NULL AND window_start >= (SELECT max(window_end) FROM candles) - INTERVAL 60 MINUTE"""

WARM_START_CANDLES = f"""
SELECT (row_number() OVER (PARTITION BY pair ORDER BY window_start DESC))::INT AS recency, * EXCLUDE (arrival)
FROM ({USABLE_CANDLES}) QUALIFY recency <= 60"""

PREVIEW_CANDLES = (
    "SELECT * FROM candles ORDER BY pair NULLS LAST, window_start, arrival LIMIT 10"
)

CANDLE_ROLLUPS = f"""
SELECT interval_minutes, pair, bucket AS window_start, bucket + to_minutes(interval_minutes) AS window_end,
       arg_min(open, c.window_start) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, c.window_start) AS close, sum(tick_count)::BIGINT AS tick_count, count(*)::INT AS minutes_present
FROM (SELECT *, time_bucket(to_minutes(interval_minutes), window_start) AS bucket
      FROM (SELECT *, unnest([5, 60, 1440]) AS interval_minutes FROM ({DEDUP_CANDLES}))) c
GROUP BY interval_minutes, pair, bucket"""

CANDLE_GAPS = """
WITH gaps AS (
  SELECT pair, lag(window_start) OVER (PARTITION BY pair ORDER BY window_start) + INTERVAL 1 MINUTE AS gap_start,
         window_start AS gap_end
  FROM candles WHERE pair IS NOT NULL QUALIFY gap_start < gap_end),
requests AS (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 300 MINUTE)) AS request_start FROM gaps)
SELECT pair, request_start, least(request_start + INTERVAL 300 MINUTE, gap_end) AS request_end,
       date_diff('minute', request_start, request_end)::INT AS minutes,
       gap_start, date_diff('minute', gap_start, gap_end) AS gap_minutes
FROM requests"""

CANDLE_AUDIT = f"""
WITH minutes AS (
  SELECT t.pair, date_trunc('minute', t.event_time) AS start,
         CASE WHEN count(c.arrival) = 0 THEN 'missing'
              WHEN count(c.low + c.high) = 0 THEN 'blank'
              WHEN bool_or(t.price < c.low OR t.price > c.high) THEN 'outside' ELSE 'consistent' END AS kind
  FROM archived_ticks t
  LEFT JOIN ({DEDUP_CANDLES}) c ON c.pair = t.pair AND c.window_start = date_trunc('minute', t.event_time)
  WHERE t.pair <> '' AND t.event_time IS NOT NULL AND t.price > 0 GROUP BY 1, 2)
SELECT pair, start::DATE AS day, count(*) AS tick_minutes, count(*) FILTER (kind = 'missing') AS missing_minutes,
       count(*) FILTER (kind = 'blank') AS blank_minutes, count(*) FILTER (kind = 'outside') AS outside_minutes,
       count(*) FILTER (kind = 'consistent') AS consistent_minutes,
       min(start) FILTER (kind <> 'consistent') AS first_problem
FROM minutes GROUP BY 1, 2"""
