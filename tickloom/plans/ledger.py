"""Queries on orders, trades, balances and portfolios."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import ledger as jobs
from tickloom.operators import equity, excursions, ledger, portfolios
from tickloom.operators.ticks import get_latest_quotes, cast_amounts
from tickloom.session import run_concurrently, new_working_dir
from tickloom.sources.inputs import read_table, table_path
from tickloom.sources.ledger_store import Ledger
from tickloom.streaming.orders import start_clearing
from tickloom.streaming.runner import await_queries


def _build_cleared_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    work_dir = new_working_dir(spark, "clearing")
    orders_path = table_path(data_dir, "order_requests")
    await_queries(
        start_clearing(
            spark,
            orders_path,
            f"{work_dir}/ledger",
            f"{work_dir}/checkpoint",
            every=None,
        )
    )
    return Ledger(spark, f"{work_dir}/ledger")


def clear_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order, including slippage and fees."""
    return ledger.clear_orders(read_table(spark, data_dir, "order_requests"))


def seed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new ledger with portfolios from saved states, then from order requests, and return its balances."""
    ledger_dir = new_working_dir(spark, "ledger")
    jobs.seed_ledger(spark, table_path(data_dir, "saved_states"), ledger_dir)
    return jobs.seed_ledger(
        spark, table_path(data_dir, "order_requests"), ledger_dir
    ).drop("legs")


def stream_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into a new ledger and return its balances."""
    return _build_cleared_ledger(spark, data_dir).balances().drop("entries")


def executed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into a new ledger and return the latest fill for each order."""
    return _build_cleared_ledger(spark, data_dir).fills()


def upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a ledger from the journal, upsert the new orders, and return its trades."""
    ledger_dir = new_working_dir(spark, "ledger")
    jobs.open_ledger(spark, table_path(data_dir, "trade_journal"), ledger_dir)
    return jobs.merge_orders(
        spark, table_path(data_dir, "order_requests"), ledger_dir
    ).drop("arrival")


def current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trade in the journal."""
    return ledger.current_trades(read_table(spark, data_dir, "trade_journal"))


def balance_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed ledger entries used to compute balances."""
    return ledger.build_balance_entries(read_table(spark, data_dir, "trade_journal"))


def snapshot_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the journal's balances as a JSON snapshot and return its contents."""
    return jobs.snapshot_journal(
        spark, table_path(data_dir, "trade_journal"), new_working_dir(spark, "snapshot")
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the saved states against a fresh journal snapshot and return the reconciliation report."""
    work_dir = new_working_dir(spark, "reconcile")
    now = datetime.now(UTC)
    run_concurrently(
        spark,
        lambda: jobs.snapshot_journal(
            spark, table_path(data_dir, "trade_journal"), f"{work_dir}/snapshot", now
        ),
        lambda: jobs.load_states(
            spark, table_path(data_dir, "saved_states"), f"{work_dir}/states"
        ),
    )
    return jobs.reconcile_states(
        spark, f"{work_dir}/snapshot", f"{work_dir}/states", now
    )


def unmatched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and trades that are missing or mismatched between the engine logs and the ledger."""
    return ledger.find_unmatched_trades(
        read_table(spark, data_dir, "trade_log"), current_trades(spark, data_dir)
    )


def trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade counts, fees and net cash flow per portfolio."""
    return ledger.trade_audit(current_trades(spark, data_dir))


def latest_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest buy for each portfolio and pair."""
    return ledger.latest_buys(current_trades(spark, data_dir))


def recent_trades(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the `n` most recent entries in each engine's trade log."""
    return ledger.get_recent_entries(read_table(spark, data_dir, "trade_log"), n)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each buy to its closing sell, if any, and compute the realized PnL."""
    return ledger.round_trips(current_trades(spark, data_dir))


def trade_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's maximum adverse and favourable excursions (MAE/MFE) over its holding period."""
    return excursions.trade_excursions(
        round_trips(spark, data_dir), read_table(spark, data_dir, "candles")
    )


def fill_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fill with the quote at execution time to validate the slippage assumption."""
    return ledger.fill_quality(
        current_trades(spark, data_dir), read_table(spark, data_dir, "archived_ticks")
    )


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the saved positions at the latest live prices."""
    quotes = get_latest_quotes(cast_amounts(read_table(spark, data_dir, "wire_ticks")))
    return portfolios.mark_to_market(
        portfolios.open_positions(read_table(spark, data_dir, "saved_states")), quotes
    )


def engine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each engine's cash, equity, and kill switch or circuit breaker status."""
    return portfolios.summarize_engine_health(
        read_table(spark, data_dir, "saved_states")
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's cash, holdings and equity after every trade."""
    state_columns = (
        "position_quantity",
        "cash",
        "holdings",
        "equity",
        "open_positions",
    )
    curve = equity.equity_curve(current_trades(spark, data_dir))
    return curve.select(
        "portfolio_id", "step", "trade_id", "event_time", "pair", *state_columns
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's maximum drawdown from peak equity."""
    return equity.compute_max_drawdown(
        equity.equity_curve(current_trades(spark, data_dir))
    )


def daily_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when losses tripped the circuit breaker, per portfolio and day."""
    curve = equity.equity_curve(current_trades(spark, data_dir))
    return equity.compute_daily_breaker_status(
        curve, read_table(spark, data_dir, "saved_states")
    )


def daily_market_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's mark-to-market equity at daily closing prices."""
    return equity.compute_market_equity(
        current_trades(spark, data_dir), read_table(spark, data_dir, "candles")
    )
