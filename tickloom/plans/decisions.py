"""Queries that apply trading rules to signals and generate orders."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.parsing import parse_time
from tickloom.jobs.consensus import trade_on_consensus
from tickloom.jobs.index import build_index
from tickloom.operators import decisions, positions
from tickloom.operators.commentary import with_sentiment
from tickloom.operators.trends import PriceClock
from tickloom.session import brief_shuffles, scratch_space, new_working_dir
from tickloom.sources import schemas
from tickloom.sources.inputs import read_table, table_path
from tickloom.sources.messages import MessageLog, decode_messages
from tickloom.streaming.live import TradingDesk, start_live_trading
from tickloom.streaming.orders import start_positions
from tickloom.streaming.runner import await_queries

_ORDER = ("order_id", "side", "price", "quantity")


def _load_signal_context(
    spark: SparkSession, data_dir: str, clock: PriceClock
) -> DataFrame:
    feeds = (
        read_table(spark, data_dir, name) for name in ("signal_feed", "narratives")
    )
    return decisions.signal_context(clock, *feeds)


def _load_consensus_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = PriceClock(read_table(spark, data_dir, "archived_ticks"))
    gate_status = read_table(spark, data_dir, "gate_status")
    return decisions.build_consensus_intents(
        decisions.entry_gates(
            _load_signal_context(spark, data_dir, clock), clock.minutes(), gate_status
        )
    )


def _load_threshold_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.build_threshold_intents(
        decisions.get_tradable_signals(read_table(spark, data_dir, "signal_feed"))
    )


def extract_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sentiment label from each model-generated narrative."""
    return with_sentiment(read_table(spark, data_dir, "narratives")).drop("narrative")


def signal_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest price, signal and sentiment as of every minute."""
    return _load_signal_context(
        spark, data_dir, PriceClock(read_table(spark, data_dir, "archived_ticks"))
    )


def entry_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk gates and the consensus rule for each pair and minute."""
    columns = [
        "pair",
        "ts",
        "price",
        "similarity",
        "sentiment",
        "block_reason",
        "wants_entry",
        "wants_exit",
    ]
    return _load_consensus_intents(spark, data_dir).select(columns)


def blocked_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy orders blocked by a risk gate."""
    actionable_intents = positions.filter_actionable_intents(
        _load_consensus_intents(spark, data_dir)
    )
    blocked = positions.with_signal_fields(
        positions.get_blocked_entries(positions.track_positions(actionable_intents))
    )
    columns = [
        "pair",
        "ts",
        "status",
        "block_reason AS reason",
        "price",
        "quantity",
        "signal_similarity",
    ]
    return blocked.selectExpr(columns)


def consensus_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consensus rule over historical data and return the published orders."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("archived_ticks", "signal_feed", "narratives", "gate_status")
    )
    orders = trade_on_consensus(
        spark, *input_paths, new_working_dir(spark, "consensus")
    )
    return orders.select(
        "pair",
        parse_time("time").alias("ts"),
        *_ORDER,
        "signal_similarity",
        "signal_sentiment",
    )


def threshold_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold rule's entry and exit intents for each recorded signal."""
    intents = _load_threshold_intents(spark, data_dir)
    return intents.select(
        "pair", "ts", "price", "similarity", "viable", "wants_entry", "wants_exit"
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the threshold rule generates from the recorded signals."""
    position_states = positions.track_positions(
        positions.filter_actionable_intents(_load_threshold_intents(spark, data_dir))
    )
    return positions.place_orders(position_states, "threshold").select(
        "pair", "ts", *_ORDER, "similarity"
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold rule over the signal stream and return the published orders."""
    work_dir = new_working_dir(spark, "positions")
    log_path = table_path(data_dir, "signal_feed")
    await_queries(
        start_positions(
            spark, log_path, f"{work_dir}/orders", f"{work_dir}/checkpoint", every=None
        )
    )
    orders = decode_messages(
        MessageLog(spark, f"{work_dir}/orders").read(), schemas.ORDER_REQUESTS
    )
    return orders.select("pair", parse_time("time").alias("ts"), "arrival", *_ORDER)


def live_trading_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live trading pipeline over the tick log and report each engine's final state and activity."""
    work_dir = new_working_dir(spark, "live")
    log_path = table_path(data_dir, "wire_ticks")
    candles_path = table_path(data_dir, "candles")
    state_paths = (
        table_path(data_dir, name)
        for name in ("gate_status", "saved_states", "trade_journal", "watchlists")
    )
    index_path = f"{work_dir}/index"
    with scratch_space(spark), brief_shuffles(spark):
        build_index(spark, candles_path, index_path)
        await_queries(
            start_live_trading(
                spark,
                log_path,
                candles_path,
                index_path,
                *state_paths,
                work_dir,
                f"{work_dir}/checkpoint",
                every=None,
            )
        )
    return TradingDesk(spark, work_dir).summary()
