"""Ledger batch jobs: seeding, merging, snapshots and engine state reconciliation."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickloom.operators.engines import build_engine_controls, with_controls
from tickloom.operators.ledger import (
    build_balance_entries,
    build_cleared_trades,
    current_trades,
    latest_buys,
    sum_balances,
)
from tickloom.operators.portfolios import (
    apply_state_corrections,
    summarize_engine_health,
    reconcile,
)
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import TradingConfig
from tickloom.sources import schemas
from tickloom.sources.inputs import Location, read_source
from tickloom.sources.ledger_store import BalanceSnapshot, Batch, Ledger
from tickloom.sources.tables import AppendTable, SnapshotTable

log = logging.getLogger(__name__)

MAX_SNAPSHOT_AGE_S = 600

_JOURNAL_BATCH = Batch("journal", 0)


def seed_ledger(
    spark: SparkSession,
    portfolios: Location,
    ledger: str,
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Create the ledger if it does not exist, and credit each listed portfolio with its starting cash exactly once."""
    ledger_store = Ledger(spark, ledger).create()
    ledger_store.seed(read_source(spark, portfolios, "portfolio_id BIGINT"), terms)
    return ledger_store.balances()


def open_ledger(
    spark: SparkSession,
    journal: Location,
    ledger: str,
    terms: TradingConfig = TradingConfig(),
) -> None:
    """Bootstrap a ledger from a journal of historical trades. No-op if the ledger already has trades."""
    ledger_store = Ledger(spark, ledger).create()
    if (
        ledger_store.last_version() is None
        or ledger_store.last_version() == 1 == ledger_store.version_of(_JOURNAL_BATCH)
    ):
        trade_versions = read_source(spark, journal, schemas.TRADES)
        trades = current_trades(trade_versions)
        run_concurrently(
            spark,
            lambda: ledger_store.seed(trade_versions, terms),
            lambda: ledger_store.record(trades, "journal", _JOURNAL_BATCH),
        )


def merge_orders(
    spark: SparkSession,
    orders: Location,
    ledger: str,
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Atomically clear a batch of orders into the ledger, and return the ledger's trades."""
    ledger_store = Ledger(spark, ledger).create()
    requests = read_source(spark, orders, schemas.ORDER_REQUESTS)
    ledger_store.seed(requests, terms)
    ledger_store.record(build_cleared_trades(requests, terms), "orders")
    return ledger_store.trades()


def compact_ledger(spark: SparkSession, ledger: str) -> None:
    """Compact the ledger's accumulated changes to keep reads fast."""
    Ledger(spark, ledger).compact()


def snapshot_ledger(
    spark: SparkSession, ledger: str, snapshot: str, as_of: datetime | None = None
) -> DataFrame:
    """Export a ledger's balances and latest buys for reconciliation. Meant to run every few minutes."""
    ledger_store = Ledger(spark, ledger)
    return _export_snapshot(
        ledger_store.balances(), ledger_store.trades(), snapshot, as_of
    )


def snapshot_journal(
    spark: SparkSession,
    journal: Location,
    snapshot: str,
    as_of: datetime | None = None,
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Export the balances and latest buys computed from a trade journal."""
    trade_versions = read_source(spark, journal, schemas.TRADES)
    return _export_snapshot(
        sum_balances(build_balance_entries(trade_versions, terms)),
        current_trades(trade_versions),
        snapshot,
        as_of,
    )


def _export_snapshot(
    balances: DataFrame, trades: DataFrame, snapshot: str, as_of: datetime | None
) -> DataFrame:
    snapshot_store = BalanceSnapshot(balances.sparkSession, snapshot)
    if not snapshot_store.replace(
        balances, latest_buys(trades), as_of or datetime.now(UTC)
    ):
        log.warning(
            "there are no balances to export; the snapshot at %s is unchanged", snapshot
        )
    return snapshot_store.balances()


def load_states(spark: SparkSession, saved: Location, states: str) -> None:
    """Overwrite the engine state table with the states read from ``saved``."""
    SnapshotTable(spark, states, schemas.SAVED_STATES).replace(
        read_source(spark, saved, schemas.SAVED_STATES)
    )


def reconcile_states(
    spark: SparkSession,
    snapshot: str,
    states: str,
    as_of: datetime | None = None,
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Reconcile engine states against the snapshot and return the findings. No-op if the snapshot is stale or empty."""
    as_of = as_of or datetime.now(UTC)
    snapshot_store = BalanceSnapshot(spark, snapshot)
    state_table = SnapshotTable(spark, states, schemas.SAVED_STATES)
    version = snapshot_store.last_version()
    current_states = state_table.require("engine states")
    age_s = snapshot_store.age_s(as_of, version)
    findings = reconcile(
        current_states,
        snapshot_store.balances(version),
        snapshot_store.latest_buys(version),
        terms,
    )
    if age_s is None or age_s > MAX_SNAPSHOT_AGE_S:
        log.warning(
            "%s has no snapshot from the last %d seconds; nothing reconciled",
            snapshot,
            MAX_SNAPSHOT_AGE_S,
        )
        return findings.filter("false")
    findings = checkpoint(findings)
    state_table.replace(apply_state_corrections(current_states, findings, lit(as_of)))
    return findings


def get_kill_switch_log(spark: SparkSession, states: str) -> AppendTable:
    """Return the kill switch event log. It is stored next to the engine state table, which has its own writer."""
    return AppendTable(spark, f"{str(states).rstrip('/')}_switches", schemas.SWITCHES)


def kill_switch(
    spark: SparkSession,
    states: str,
    release: bool = False,
    portfolios: Sequence[int] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Block the given engines (default: all) from opening positions, or unblock them if ``release`` is set.

    Takes effect at ``as_of`` (default: now). Safe to call while the live system is running.
    """
    saved_states = SnapshotTable(spark, states, schemas.SAVED_STATES).require(
        "engine states"
    )
    switch_log = get_kill_switch_log(spark, states)
    effective_ts = lit(as_of or datetime.now(UTC))
    target_ids = explode(
        lit([None] if portfolios is None else list(portfolios)).cast("ARRAY<BIGINT>")
    )
    event_cols = {
        "arrival": lit(switch_log.next_version()).cast("bigint"),
        "ts": effective_ts,
        "trading_enabled": lit(release),
    }
    switch_log.append(
        spark.range(0, 1, 1, 1)
        .select(target_ids.alias("portfolio_id"))
        .withColumns(event_cols)
    )
    controls = with_controls(
        saved_states.select("portfolio_id"),
        build_engine_controls(saved_states, switch_log.read()),
        effective_ts,
    )
    return summarize_engine_health(
        saved_states.drop("trading_enabled").join(
            controls.drop("circuit_broken"), "portfolio_id"
        )
    )
