"""Derive positions, orders and round trips from entry and exit intents, without iterating over the signals.

Exit intents split a pair's history into segments, identified by the ``spell`` column. A segment starts flat, buys at
its first entry intent and sells at the exit intent that ends it, so it contains at most one round trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, struct, to_json

from tickloom.functions.numbers import double
from tickloom.functions.times import iso_time
from tickloom.operators.ordered import (
    assign_balanced_blocks,
    last_by,
    with_running_aggregates,
)
from tickloom.session import checkpoint
from tickloom.settings import TradingConfig

_ORDER = (
    "portfolio_id",
    "order_id",
    "pair",
    "side",
    "price",
    "quantity",
    "signal_similarity",
    "signal_sentiment",
)


def filter_in_order_signals(feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Drop late and duplicate signals, as a live trader does: keep those newer than all earlier arrivals for the pair."""
    initial_state = positions.select("pair", "decided_through")
    aggregates = {"decided_through": (F.max, "ts")}
    with_high_watermark = with_running_aggregates(
        feed,
        ["pair"],
        ["arrival"],
        assign_balanced_blocks(feed, "arrival"),
        aggregates,
        exclusive=True,
        start=initial_state,
    )
    return with_high_watermark.filter(
        "decided_through IS NULL OR ts > decided_through"
    ).drop("decided_through")


def filter_actionable_intents(intents: DataFrame) -> DataFrame:
    """Keep the intents that can produce an order or a log entry; the others need not be tracked."""
    return intents.filter("wants_entry OR wants_exit OR refused")


def track_positions(
    intents: DataFrame, keys: Sequence[str] = ("pair",), held: DataFrame | None = None
) -> DataFrame:
    """Add ``is_long``, the position just before each decision, and ``spell``, the time of the previous exit intent.

    ``intents`` must be unique by keys and ``ts``. ``held`` has the keys and ``quantity`` of positions opened earlier.
    """
    aggregates = {
        "spell": (F.max, "IF(wants_exit, ts, NULL)"),
        "entered": (F.max, "IF(wants_entry, ts, NULL)"),
        # The input is always null; this propagates the initial held quantity to every row without a join.
        "carried": (F.max, "double(NULL)"),
    }
    initial_state = None
    if held is not None:
        initial_state = held.filter("quantity > 0").selectExpr(
            *keys,
            "timestamp(NULL) AS spell",
            "timestamp(NULL) AS entered",
            "quantity AS carried",
        )
    intents = checkpoint(intents)
    tracked_intents = with_running_aggregates(
        intents,
        keys,
        ["ts"],
        assign_balanced_blocks(intents, "ts"),
        aggregates,
        exclusive=True,
        start=initial_state,
    )
    is_long = "IF(spell IS NULL, entered IS NOT NULL OR carried IS NOT NULL, coalesce(entered > spell, false))"
    return tracked_intents.withColumn("is_long", expr(is_long)).drop("entered")


def _filter_position_changes(tracked_intents: DataFrame) -> DataFrame:
    return tracked_intents.filter("IF(is_long, wants_exit, wants_entry)")


def order_id(strategy: str, keys: Sequence[str], time: str = "ts") -> Column:
    """Build a deterministic order ID by hashing the strategy name, keys and timestamp."""
    hash_input = to_json(
        struct(
            lit(strategy).alias("strategy"), *keys, expr(f"unix_micros({time}) AS ts")
        )
    )
    return sha2(hash_input, 256).substr(1, 32)


def place_orders(
    tracked_intents: DataFrame,
    strategy: str,
    config: TradingConfig = TradingConfig(),
    keys: Sequence[str] = ("pair",),
) -> DataFrame:
    """Build orders from the decisions that change a position, adding ``side``, ``quantity`` and ``order_id``.

    The ID is a hash of the strategy name, keys and timestamp, so reruns are idempotent: they send the same
    order again and the ledger deduplicates it.
    """
    keys_sql = ", ".join(keys)
    entry_quantity = f"max(IF(is_long, NULL, {double(config.trade_size)} / price)) OVER (PARTITION BY {keys_sql}, spell)"
    return _filter_position_changes(tracked_intents).withColumns(
        {
            "order_id": order_id(strategy, keys),
            "side": expr("IF(is_long, 'SELL', 'BUY')"),
            "quantity": expr(f"coalesce({entry_quantity}, carried)"),
        }
    )


def get_blocked_entries(
    tracked_intents: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return the buys that were blocked by a risk check."""
    quantity = f"{double(config.trade_size)} / price AS quantity"
    return tracked_intents.filter("refused AND NOT is_long").selectExpr(
        "*", "'BUY' AS side", quantity, "'BLOCKED' AS status"
    )


def build_strategy_round_trips(
    tracked_intents: DataFrame, keys: Sequence[str] = ("pair",)
) -> DataFrame:
    """Match each buy with the sell that closes it, if any."""
    leg_aggs = (
        expr(f"max(IF({condition}, {column}, NULL)) AS {side}_{name}")
        for side, condition in (("buy", "NOT is_long"), ("sell", "is_long"))
        for name, column in (("time", "ts"), ("price", "price"))
    )
    return (
        _filter_position_changes(tracked_intents)
        .groupBy(*keys, "spell")
        .agg(*leg_aggs)
        .drop("spell")
    )


def advance_positions(
    positions: DataFrame, decisions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Apply ``orders`` to each pair's position and advance its ``decided_through`` high watermark."""
    position_exprs = (
        "IF(side = 'BUY', quantity, 0D) AS quantity",
        "IF(side = 'BUY', price, 0D) AS entry_price",
    )
    changes = positions.unionByName(
        orders.selectExpr("pair", "ts AS decided_through", *position_exprs)
    )
    latest_positions = last_by(changes, ["pair"], "decided_through")
    high_watermarks = decisions.groupBy("pair").agg(expr("max(ts) AS ts"))
    merged = latest_positions.join(high_watermarks, "pair", "full").fillna(
        0.0, ["quantity", "entry_price"]
    )
    return merged.selectExpr(
        "pair",
        "greatest(decided_through, ts) AS decided_through",
        "quantity",
        "entry_price",
    )


def with_signal_fields(decisions: DataFrame) -> DataFrame:
    """Add the ``signal_similarity`` and ``signal_sentiment`` columns recorded on orders and log entries."""
    sentiment = "sentiment" if "sentiment" in decisions.columns else "'Unknown'"
    return decisions.selectExpr(
        "*",
        "round(similarity, 4) AS signal_similarity",
        f"{sentiment} AS signal_sentiment",
    )


def order_requests(orders: DataFrame) -> DataFrame:
    """Convert orders, which must have a ``portfolio_id``, to the request schema used by clearing."""
    arrival = (
        "arrival" if "arrival" in orders.columns else expr("unix_micros(ts) AS arrival")
    )
    return with_signal_fields(orders).select(
        arrival, *_ORDER, iso_time("ts", fraction=True).alias("time")
    )


def build_trade_log_entries(orders: DataFrame, blocked_entries: DataFrame) -> DataFrame:
    """Build an engine's trade log from the orders it sent and the entries its risk checks blocked."""
    blocked_with_reason = blocked_entries.withColumn("reason", col("block_reason"))
    log_entries = with_signal_fields(
        orders.unionByName(blocked_with_reason, allowMissingColumns=True)
    )
    return log_entries.selectExpr(
        "unix_micros(ts) AS arrival", *_ORDER, "ts", "status", "reason"
    )


def extract_order_requests(log_entries: DataFrame) -> DataFrame:
    """Extract the orders from an engine's trade log, in the request schema used by clearing."""
    return log_entries.filter("status IS NULL").select(
        "arrival", *_ORDER, iso_time("ts", fraction=True).alias("time")
    )
