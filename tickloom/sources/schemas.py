"""Explicit schemas for every dataset. Schemas are never inferred from files."""

# Inputs. In a log, `arrival` is the row's offset: higher means received later.
TICKER_MESSAGES = "arrival BIGINT, payload STRING"
WIRE_TICKS = (
    "arrival BIGINT, pair STRING, price STRING, best_bid STRING, best_ask STRING, volume_24h STRING, "
    "time STRING, sequence BIGINT"
)
TICKS = (
    "pair STRING, price DOUBLE, best_bid DOUBLE, best_ask DOUBLE, volume_24h DOUBLE, event_time TIMESTAMP, "
    "sequence BIGINT"
)
ARCHIVED_TICKS = f"{TICKS}, dt STRING"
CANDLE_PAGES = "arrival BIGINT, pair STRING, body STRING"
CANDLES = (
    "pair STRING, window_start TIMESTAMP, window_end TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, tick_count BIGINT"
)
STORED_CANDLES = f"arrival BIGINT, {CANDLES}"
SIGNALS = "pair STRING, ts TIMESTAMP, price DOUBLE, similarity DOUBLE, avg_outcome DOUBLE, avg_max_outcome DOUBLE"
SIGNAL_FEED = f"arrival BIGINT, {SIGNALS}"
NARRATIVES = "arrival BIGINT, pair STRING, ts TIMESTAMP, narrative STRING"
GATE_STATUS = "ts TIMESTAMP, trading_enabled BOOLEAN, circuit_broken BOOLEAN, price_lag_s DOUBLE, signal_lag_s DOUBLE"
ORDER_REQUESTS = (
    "arrival BIGINT, portfolio_id BIGINT, order_id STRING, pair STRING, side STRING, price DOUBLE, "
    "quantity DOUBLE, signal_similarity DOUBLE, signal_sentiment STRING, time STRING"
)
TRADES = (
    "arrival BIGINT, trade_id STRING, portfolio_id BIGINT, pair STRING, side STRING, price DOUBLE, "
    "fill_price DOUBLE, quantity DOUBLE, fee DOUBLE, total_cost DOUBLE, signal_similarity DOUBLE, "
    "signal_sentiment STRING, event_time TIMESTAMP"
)
TRADE_LOG = (
    "arrival BIGINT, portfolio_id BIGINT, order_id STRING, pair STRING, side STRING, price DOUBLE, "
    "quantity DOUBLE, signal_similarity DOUBLE, signal_sentiment STRING, ts TIMESTAMP, status STRING, reason STRING"
)
SAVED_STATES = (
    "portfolio_id BIGINT, saved_at TIMESTAMP, cash_balance DOUBLE, "
    "positions ARRAY<STRUCT<pair STRING, quantity DOUBLE, entry_price DOUBLE>>, "
    "trading_enabled BOOLEAN, circuit_broken BOOLEAN"
)
WATCHLISTS = "portfolio_id BIGINT, pair STRING"
SWITCHES = "arrival BIGINT, ts TIMESTAMP, portfolio_id BIGINT, trading_enabled BOOLEAN"

INPUT_TABLES = {
    "ticker_messages": TICKER_MESSAGES,
    "wire_ticks": WIRE_TICKS,
    "archived_ticks": ARCHIVED_TICKS,
    "candle_pages": CANDLE_PAGES,
    "candles": STORED_CANDLES,
    "signal_feed": SIGNAL_FEED,
    "narratives": NARRATIVES,
    "gate_status": GATE_STATUS,
    "order_requests": ORDER_REQUESTS,
    "trade_journal": TRADES,
    "trade_log": TRADE_LOG,
    "saved_states": SAVED_STATES,
    "watchlists": WATCHLISTS,
}

# Outputs that more than one job reads or writes.
HOT_TICKS = f"arrival BIGINT, {TICKS}"
PRICES = "pair STRING, event_time TIMESTAMP, sequence BIGINT, price DOUBLE"
MESSAGES = "arrival BIGINT, key STRING, value STRING, route INT"
PATTERN_METRIC_FIELDS = "volatility DOUBLE, mean_price DOUBLE, outcome_pct DOUBLE, outcome_max_pct DOUBLE, outcome_min_pct DOUBLE"
PATTERNS = f"pair STRING, window_start TIMESTAMP, window_end TIMESTAMP, vector ARRAY<FLOAT>, {PATTERN_METRIC_FIELDS}"
MATCH = f"STRUCT<distance DOUBLE, window_start TIMESTAMP, window_end TIMESTAMP, {PATTERN_METRIC_FIELDS}>"
MATCH_SETS = f"pair STRING, ts TIMESTAMP, known_at TIMESTAMP, price DOUBLE, matches ARRAY<{MATCH}>"
POSITIONS = (
    "pair STRING, decided_through TIMESTAMP, quantity DOUBLE, entry_price DOUBLE"
)
BALANCE_ENTRIES = (
    "portfolio_id BIGINT, trade_id STRING, leg STRING, currency STRING, amount DOUBLE"
)
FILLS = "trade_id STRING, pair STRING, side STRING, fill_price DOUBLE, quantity DOUBLE, fee DOUBLE, event_time TIMESTAMP"
DECISIONS = (
    "pair STRING, ts TIMESTAMP, price DOUBLE, similarity DOUBLE, sentiment STRING, block_reason STRING, "
    "wants_entry BOOLEAN, wants_exit BOOLEAN, refused BOOLEAN"
)
