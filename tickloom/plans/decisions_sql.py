"""DuckDB reference SQL for the decision queries. Order IDs are omitted."""

from tickloom.plans.matches_sql import LIVE_SIGNALS, forward_fill_narratives_sql
from tickloom.plans.ticks_sql import (
    TICKS_WITH_MAX_EVENT_TIME,
    build_minute_prices_sql,
    build_trends_sql,
)

SENTIMENT = r"""
coalesce(nullif(regexp_extract(narrative, 'Sentiment:[\t-\r\x{85}\p{Z}]*(Bullish|Bearish|Neutral)', 1), ''), 'Unknown')
"""


def latest_revisions_sql(feed: str) -> str:
    return f"SELECT * FROM {feed} QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY arrival DESC) = 1"


def with_position_sql(intents: str, keys: str = "pair") -> str:
    """Build SQL that adds ``is_long``, true when the most recent preceding entry or exit intent was an entry."""
    return f"""
SELECT *, coalesce(last_value(CASE WHEN wants_entry THEN true WHEN wants_exit THEN false END IGNORE NULLS) OVER (
            PARTITION BY {keys} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_long
FROM ({intents})"""


def orders(intents: str, keys: str = "pair") -> str:
    return f"""
SELECT *, CASE WHEN is_long THEN 'SELL' ELSE 'BUY' END AS side,
       50 / CASE WHEN is_long THEN lag(price) OVER w ELSE price END AS quantity, lead(price) OVER w AS next_price
FROM ({with_position_sql(intents, keys)}) WHERE CASE WHEN is_long THEN wants_exit ELSE wants_entry END
WINDOW w AS (PARTITION BY {keys} ORDER BY ts)"""


def _tradable_signals_sql(feed: str) -> str:
    return f"""
SELECT * REPLACE (coalesce(similarity, 0) AS similarity, coalesce(avg_outcome, 0) AS avg_outcome,
                  coalesce(avg_max_outcome, 0) AS avg_max_outcome)
FROM ({feed}) WHERE price > 0"""


def _threshold_intents_sql(signals: str) -> str:
    return f"""
SELECT *, avg_max_outcome >= 0.45 AS viable, similarity >= 0.2 AND avg_outcome > 0.1 AND viable AS wants_entry,
       similarity < 0.1 AS wants_exit
FROM ({signals})"""


EXTRACT_SENTIMENT = (
    f"SELECT arrival, pair, ts, {SENTIMENT} AS sentiment FROM narratives"
)


def _signal_context_sql(prices: str, signals: str, narratives: str) -> str:
    return f"""
SELECT p.*, s.ts AS signal_ts, coalesce(s.similarity, 0) AS similarity, coalesce(s.avg_outcome, 0) AS avg_outcome,
       coalesce(s.avg_max_outcome, 0) AS avg_max_outcome, {SENTIMENT} AS sentiment
FROM ({prices}) p
ASOF LEFT JOIN ({signals}) s ON s.pair = p.pair AND p.ts >= s.ts
ASOF LEFT JOIN ({narratives}) n ON n.pair = p.pair AND p.ts >= n.ts"""


def _entry_gates_sql(context: str) -> str:
    return f"""
SELECT c.pair, c.ts, price, similarity, sentiment,
       CASE WHEN NOT trading_enabled THEN 'kill_switch'
            WHEN circuit_broken THEN 'drawdown'
            WHEN c.ts > signal_ts + INTERVAL 120 SECOND THEN 'stale_signal'
            WHEN c.ts > price_ts + INTERVAL 30 SECOND THEN 'stale_price'
            WHEN signal_lag_s > 180 THEN 'no_signal_heartbeat'
            WHEN price_lag_s > 60 THEN 'no_heartbeat'
            WHEN avg_max_outcome > 0 AND avg_max_outcome < 0.45 THEN 'uneconomic' END AS block_reason,
       block_reason IS NULL AND similarity >= 0.2 AND sentiment = 'Bullish' AND avg_outcome > 0 AS wants_entry,
       similarity < 0.1 OR sentiment = 'Bearish' AS wants_exit
FROM ({context}) c ASOF LEFT JOIN gate_status g ON c.ts >= g.ts"""


SIGNAL_CONTEXT = _signal_context_sql(
    build_minute_prices_sql("FROM archived_ticks"),
    latest_revisions_sql("signal_feed"),
    latest_revisions_sql("narratives"),
)

ENTRY_GATES = _entry_gates_sql(SIGNAL_CONTEXT)

_CLOSING_TICKS = f"""
SELECT pair, greatest(event_time, window_start + INTERVAL 1 MICROSECOND) AS event_time, sequence, price
FROM ({TICKS_WITH_MAX_EVENT_TIME}) t
WHERE price IS NOT NULL AND (frontier IS NULL OR frontier < window_start + INTERVAL 65 SECOND)
QUALIFY row_number() OVER (
  PARTITION BY pair, window_start ORDER BY t.event_time DESC, sequence DESC NULLS LAST, price DESC) = 1"""

_LIVE_PRICES = build_minute_prices_sql(
    _CLOSING_TICKS,
    f"SELECT max(latest) - INTERVAL 5 SECOND FROM ({TICKS_WITH_MAX_EVENT_TIME})",
)

# Live trading decisions shared by all engines, derived only from closed candles.
LIVE_DECISIONS = _entry_gates_sql(
    _signal_context_sql(
        _LIVE_PRICES,
        f"SELECT * REPLACE (ts + INTERVAL 1 MINUTE AS ts) FROM ({LIVE_SIGNALS})",
        forward_fill_narratives_sql(build_trends_sql(_LIVE_PRICES)),
    )
)

BLOCKED_ENTRIES = f"""
SELECT pair, ts, 'BLOCKED' AS status, block_reason AS reason, price, 50 / price AS quantity,
       round(similarity, 4) AS signal_similarity
FROM ({with_position_sql(ENTRY_GATES)})
WHERE NOT is_long AND block_reason IS NOT NULL AND similarity >= 0.2 AND sentiment = 'Bullish'"""

CONSENSUS_ORDERS = f"""
SELECT pair, ts, side, price, quantity, round(similarity, 4) AS signal_similarity, sentiment AS signal_sentiment
FROM ({orders(ENTRY_GATES)})"""

TRADABLE_SIGNALS = _tradable_signals_sql(latest_revisions_sql("signal_feed"))

THRESHOLD_INTENTS = f"""
SELECT pair, ts, price, similarity, viable, wants_entry, wants_exit FROM ({_threshold_intents_sql(TRADABLE_SIGNALS)})"""

POSITION_CHANGES = f"SELECT pair, ts, side, price, quantity, similarity FROM ({orders(THRESHOLD_INTENTS)})"

_IN_ORDER_SIGNALS = f"""
SELECT * FROM ({_tradable_signals_sql("FROM signal_feed")})
QUALIFY coalesce(ts > max(ts) OVER (
  PARTITION BY pair ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""

STREAM_POSITIONS = f"SELECT pair, ts, arrival, side, price, quantity FROM ({orders(_threshold_intents_sql(_IN_ORDER_SIGNALS))})"
