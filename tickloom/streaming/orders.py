"""Streaming jobs that generate orders from signals and clear them into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickloom import session
from tickloom.operators import positions
from tickloom.operators.decisions import SCORE_COLUMNS, build_threshold_intents
from tickloom.operators.ledger import IS_COMPLETE_ORDER, build_cleared_trades
from tickloom.settings import TradingConfig, SignalThresholds
from tickloom.sources import schemas
from tickloom.sources.inputs import Location, stream_source
from tickloom.sources.ledger_store import Batch, Ledger
from tickloom.sources.messages import MessageLog
from tickloom.sources.tables import AppendTable, StateTable
from tickloom.streaming.runner import start_foreach_batch


def start_positions(
    spark: SparkSession,
    signals: Location,
    orders: str,
    checkpoint: str,
    portfolio_id: int = 1,
    thresholds: SignalThresholds = SignalThresholds(),
    terms: TradingConfig = TradingConfig(),
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Apply the threshold strategy to live signals and publish its orders. Revised and late signals are skipped."""
    order_log = MessageLog(spark, orders)
    positions_table = StateTable(spark, f"{checkpoint}/positions", schemas.POSITIONS)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        prev_positions_df = positions_table.read(version - 1)
        in_order_df = session.checkpoint(
            positions.filter_in_order_signals(
                batch_df.filter("price > 0").fillna(0.0, SCORE_COLUMNS),
                prev_positions_df,
            )
        )
        tracked_df = positions.track_positions(
            positions.filter_actionable_intents(
                build_threshold_intents(in_order_df, thresholds, terms)
            ),
            held=prev_positions_df,
        )
        orders_df = session.checkpoint(
            positions.place_orders(tracked_df, f"threshold/{portfolio_id}", terms)
        )
        requests_df = positions.order_requests(
            orders_df.withColumn("portfolio_id", lit(portfolio_id))
        )
        session.run_concurrently(
            spark,
            lambda: order_log.publish(requests_df, version),
            lambda: positions_table.replace(
                positions.advance_positions(prev_positions_df, in_order_df, orders_df),
                version,
            ),
        )

    return start_foreach_batch(
        stream_source(spark, signals, schemas.SIGNAL_FEED),
        process_batch,
        [order_log, positions_table],
        checkpoint,
        every,
    )


def quarantined_orders_table(spark: SparkSession, ledger: str) -> AppendTable:
    """Return the table of orders that could not be cleared because their id, pair, price or quantity is missing."""
    return AppendTable(spark, f"{ledger}/set_aside", schemas.ORDER_REQUESTS)


def start_clearing(
    spark: SparkSession,
    orders: Location,
    ledger: str,
    checkpoint: str,
    terms: TradingConfig = TradingConfig(),
    every: str | None = "15 seconds",
) -> StreamingQuery:
    """Clear orders into trades, balance entries and fills. A portfolio is seeded when it first appears.

    Batch merges may write to the same ledger between two micro-batches.
    """
    ledger_store = Ledger(spark, ledger).create()
    quarantine_table = quarantined_orders_table(spark, ledger)

    def process_batch(requests_df: DataFrame, version: int) -> None:
        batch = Batch(str(checkpoint), version)
        session.run_concurrently(
            spark,
            lambda: ledger_store.seed(requests_df, terms),
            lambda: quarantine_table.append(
                requests_df.filter(f"NOT ({IS_COMPLETE_ORDER})"),
                version,
                batch.signature,
            ),
        )
        ledger_store.record(build_cleared_trades(requests_df, terms), "orders", batch)

    return start_foreach_batch(
        stream_source(spark, orders, schemas.ORDER_REQUESTS),
        process_batch,
        [quarantine_table],
        checkpoint,
        every,
    )
