"""Expected results of the tick queries, in DuckDB SQL."""


def build_parse_number_sql(column: str) -> str:
    regex = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{regex}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def build_parse_timestamp_sql(column: str) -> str:
    regex = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?Z?"
    cast_expr = f"try_cast(left(rtrim({column}, 'Z'), 26) || '+00' AS TIMESTAMPTZ)"
    return f"CASE WHEN regexp_full_match({column}, '{regex}') THEN {cast_expr} END"


def build_minute_prices_sql(
    ticks_sql: str, end_time_sql: str = "SELECT max(event_time) FROM priced"
) -> str:
    """Build SQL that returns each pair's latest tradable price as of every minute boundary."""
    return f"""
WITH priced AS (SELECT * FROM ({ticks_sql}) WHERE pair <> '' AND event_time IS NOT NULL AND price > 0),
last_at_time AS (
  SELECT * FROM priced
  QUALIFY row_number() OVER (PARTITION BY pair, event_time ORDER BY sequence DESC NULLS LAST, price DESC) = 1),
minutes AS (
  SELECT pair, unnest(generate_series(date_trunc('minute', min(event_time)), ({end_time_sql}), INTERVAL 1 MINUTE)) AS ts
  FROM priced GROUP BY pair)
SELECT m.pair, m.ts, t.price, t.event_time AS price_ts
FROM minutes m ASOF JOIN last_at_time t ON m.pair = t.pair AND m.ts >= t.event_time"""


_FRAMES = """
SELECT arrival, payload, CASE WHEN json_valid(payload) THEN
         CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS frame
FROM ticker_messages"""

INGEST_TICKER_FEED = f"""
SELECT arrival, frame->>'product_id' AS pair, (frame->>'sequence')::BIGINT AS sequence, frame->>'price' AS price,
       frame->>'best_bid' AS best_bid, frame->>'best_ask' AS best_ask, frame->>'volume_24h' AS volume_24h,
       frame->>'time' AS time
FROM ({_FRAMES}) WHERE (frame->>'type') = 'ticker' AND (frame->>'product_id') <> ''"""

GET_FEED_REJECTS = f"""
SELECT arrival,
       CASE WHEN frame IS NULL THEN 'malformed'
            WHEN (frame->>'type') IS DISTINCT FROM 'ticker' THEN 'not_ticker' ELSE 'no_pair' END AS reason,
       frame->>'type' AS message_type, payload
FROM ({_FRAMES}) WHERE arrival NOT IN (SELECT arrival FROM ({INGEST_TICKER_FEED}))"""

TYPED_TICKS = f"""
SELECT arrival, pair, {build_parse_number_sql("price")} AS price, {build_parse_number_sql("best_bid")} AS best_bid,
       {build_parse_number_sql("best_ask")} AS best_ask, {build_parse_number_sql("volume_24h")} AS volume_24h,
       {build_parse_timestamp_sql("time")} AS event_time, sequence
FROM wire_ticks"""

GET_VALID_TICKS = f"""
SELECT *, best_ask - best_bid AS spread, coalesce(price > 0, false) AS tradable
FROM ({TYPED_TICKS}) WHERE pair <> '' AND event_time IS NOT NULL"""

TICKS_WITH_MAX_EVENT_TIME = f"""
SELECT *, date_trunc('minute', event_time) AS window_start,
       max(event_time) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier,
       max(event_time) OVER () AS latest
FROM ({GET_VALID_TICKS})"""

STREAM_HOT_TICKS = f"SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time) FROM ({TYPED_TICKS})"

DEDUP_SEQUENCE = """
SELECT *, sequence IS NULL OR sequence > high_water AS accepted FROM (
  SELECT arrival, pair, sequence, greatest(-1, max(sequence) OVER (
           PARTITION BY pair ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS high_water
  FROM wire_ticks WHERE pair <> '')"""

TICKS_WITH_DEDUP_FLAG = f"SELECT t.*, d.accepted FROM ({TYPED_TICKS}) t JOIN ({DEDUP_SEQUENCE}) d USING (arrival)"

STREAM_DEDUP = f"SELECT * FROM wire_ticks WHERE arrival IN (SELECT arrival FROM ({DEDUP_SEQUENCE}) WHERE accepted)"

GET_LATEST_QUOTES = STREAM_QUOTES = f"""
SELECT pair, arg_max(price, arrival) FILTER (accepted) AS price,
       arg_max(best_bid, arrival) FILTER (accepted) AS best_bid,
       arg_max(best_ask, arrival) FILTER (accepted) AS best_ask,
       arg_max(volume_24h, arrival) FILTER (accepted) AS volume_24h,
       arg_max(best_ask - best_bid, arrival) FILTER (accepted) AS spread,
       count(*) AS received, count(*) FILTER (accepted) AS accepted, count(*) FILTER (NOT accepted) AS duplicates
FROM ({TICKS_WITH_DEDUP_FLAG}) GROUP BY pair"""


def build_trends_sql(prices_sql: str) -> str:
    return f"""
WITH spans AS (
  SELECT pair, ts, count(*) OVER w AS samples, price AS newest, first_value(price) OVER w AS oldest,
         max(price) OVER w AS high, min(price) OVER w AS low
  FROM ({prices_sql}) WINDOW w AS (PARTITION BY pair ORDER BY ts ROWS 15 PRECEDING)),
changes AS (SELECT *, (newest - oldest) / oldest * 100 AS change FROM spans WHERE samples >= 2)
SELECT pair, ts, samples::INT AS samples, floor(newest * 100 + 0.5) / 100 AS current_price,
       floor(oldest * 100 + 0.5) / 100 AS price_15m_ago, floor(high * 100 + 0.5) / 100 AS high_15m,
       floor(low * 100 + 0.5) / 100 AS low_15m, floor(change * 1000 + 0.5) / 1000 AS change_pct,
       floor((high - low) / oldest * 100 * 1000 + 0.5) / 1000 AS volatility_pct,
       CASE WHEN change > 0.05 THEN 'rising' WHEN change < -0.05 THEN 'falling' ELSE 'flat' END AS direction
FROM changes"""


PRICE_TREND = build_trends_sql(build_minute_prices_sql(TYPED_TICKS))

SCAN_ARCHIVE = """
SELECT * FROM archived_ticks WHERE dt = '2024-03-12' AND pair IN ('QZORV-USD', 'QGQHK-USD', 'QTHJR-USD')"""

REPLAY_ARCHIVE = """
SELECT row_number() OVER w AS replay_position,
       (epoch_us(event_time) - epoch_us(min(event_time) OVER ())) / 1e6 / 60 AS offset_s,
       row_number() OVER w / count(*) OVER () * 100 AS progress_pct,
       pair, sequence, price, best_bid, best_ask, volume_24h, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS time
FROM archived_ticks WHERE event_time IS NOT NULL
WINDOW w AS (ORDER BY event_time, pair NULLS FIRST, sequence NULLS FIRST, price NULLS FIRST,
                      best_bid NULLS FIRST, best_ask NULLS FIRST, volume_24h NULLS FIRST)"""
