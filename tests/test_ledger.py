"""Tests for clearing, balances, risk metrics and reconciliation using hand-calculated cases."""

import random
from datetime import date

import pytest

from tests.compare import close
from tests.rows import (
    at,
    collect_sorted,
    frame,
    collect_dicts,
    format_iso_timestamp,
    write,
)
from tickloom.jobs import ledger as jobs
from tickloom.operators import equity, excursions, ledger
from tickloom.sources import schemas
from tickloom.sources.ledger_store import Ledger
from tickloom.sources.tables import SnapshotTable

BUY = (1, 1, "buy", "A-USD", "BUY", 100.0, 0.5, 0.3, "Bullish", format_iso_timestamp(0))
SELL = (
    2,
    1,
    "sell",
    "A-USD",
    "SELL",
    110.0,
    0.5,
    0.05,
    "Bearish",
    format_iso_timestamp(60),
)


def test_clearing_deduplicates_buy_and_computes_round_trip_pnl(spark):
    journal = ledger.clear_orders(
        frame(spark, schemas.ORDER_REQUESTS, [BUY, SELL, (3, *BUY[1:])])
    )
    trades = ledger.current_trades(journal)
    expected_costs = [(100.05, 0.050025, 50.075025), (109.945, 0.0549725, 54.9175275)]
    assert close(
        collect_sorted(trades, "fill_price", "fee", "total_cost"), expected_costs
    )
    balances = ledger.sum_balances(ledger.build_balance_entries(journal))
    assert close(
        collect_sorted(balances, "currency", "amount"),
        [("A", 0), ("USD", 1004.8425025)],
    )
    assert collect_sorted(ledger.trade_audit(trades), "total_fees", "net_pnl") == [
        (0.1, 4.84)
    ]
    assert close(collect_sorted(ledger.round_trips(trades), "pnl"), [(4.8950025,)])


def test_excursions_match_brute_force_for_holding_periods_from_seconds_to_decades(
    spark,
):
    rng = random.Random(1)

    def random_minute() -> int:
        return rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 7.6))

    lows = {random_minute(): float(rng.randint(1, 40)) for _ in range(600)}
    candles = [
        (i, "A", at(60 * m), at(60 * m + 60), None, low + 1, low)
        for i, (m, low) in enumerate(lows.items())
    ]
    intervals = [
        sorted(60 * random_minute() + rng.choice([0, 0.5]) for _ in range(2))
        for _ in range(300)
    ]
    round_trips = [
        (i, 1, "A", at(a), 20.0, at(b) if i % 9 else None, i % 9 == 0)
        for i, (a, b) in enumerate(intervals)
    ]
    schema = "buy_id INT, portfolio_id INT, pair STRING, buy_time TIMESTAMP, buy_price DOUBLE, sell_time TIMESTAMP"
    round_trips_df = frame(spark, f"{schema}, is_open BOOLEAN", round_trips)
    actual = excursions.trade_excursions(
        round_trips_df, frame(spark, schemas.STORED_CANDLES, candles)
    )

    expected = []
    for i, (start, end) in enumerate(intervals):
        period_lows = [
            (low, at(60 * m))
            for m, low in lows.items()
            if 60 * m >= start and (i % 9 == 0 or 60 * m + 60 <= end)
        ]
        expected.append(
            (i, len(period_lows), min(period_lows)[1] if period_lows else None)
        )
    assert collect_sorted(actual, "buy_id", "candles_held", "worst_at") == expected


def make_equity_curve(spark, changes_by_minute: dict):
    sell_trades = [
        {
            "arrival": minute,
            "trade_id": str(minute),
            "portfolio_id": 1,
            "pair": "A-USD",
            "side": "SELL",
        }
        | {
            "price": 1.0,
            "quantity": 1.0,
            "total_cost": float(change),
            "event_time": at(minutes=minute),
        }
        for minute, change in changes_by_minute.items()
    ]
    return equity.equity_curve(frame(spark, schemas.TRADES, sell_trades))


def test_drawdown_is_measured_from_the_running_peak(spark):
    assert collect_sorted(
        equity.compute_max_drawdown(make_equity_curve(spark, {0: 10, 1: -20, 2: 15}))
    ) == [(1, 3, 1.98, 1010.0, 1005.0)]


def test_circuit_breaker_stays_tripped_until_the_next_day(spark):
    curve = make_equity_curve(spark, {0: -19, 1: -2, 2: 11, 1_440: -19})
    assert collect_sorted(
        equity.compute_daily_breaker_status(
            curve, frame(spark, schemas.SAVED_STATES, [])
        )
    ) == [
        (1, date(2024, 3, 12), 1000.0, 979.0, at(minutes=1), 1),
        (1, date(2024, 3, 13), 990.0, 971.0, None, 0),
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path, crash_at):
    path = f"{tmp_path}/ledger"
    ledger_store = Ledger(spark, path)

    def collect_ledger_tables() -> list:
        return [
            collect_sorted(table)
            for table in (
                ledger_store.trades(),
                ledger_store.fills(),
                ledger_store.balances(),
            )
        ]

    jobs.merge_orders(
        spark, write(tmp_path / "first.parquet", schemas.ORDER_REQUESTS, [BUY]), path
    )
    before = collect_ledger_tables()
    corrected_buy = (3, 1, "buy", "B-USD", "BUY", 10.0, 2.0)
    second_batch = write(
        tmp_path / "later.parquet", schemas.ORDER_REQUESTS, [SELL, corrected_buy]
    )
    for crash_point in ("/trades/", "/entries/"):
        with crash_at(crash_point):
            jobs.merge_orders(spark, second_batch, path)
        assert collect_ledger_tables() == before

    # Merging a different batch completes the merge that crashed after writing its trades.
    jobs.merge_orders(
        spark, write(tmp_path / "none.parquet", schemas.ORDER_REQUESTS, []), path
    )
    after = collect_ledger_tables()
    assert collect_sorted(
        ledger_store.balances().filter("currency <> 'USD'"), "currency", "amount"
    ) == [("A", -0.5), ("B", 2.0)]
    jobs.merge_orders(spark, second_batch, path)
    jobs.compact_ledger(spark, path)
    assert close(collect_ledger_tables(), after)


@pytest.fixture
def drifted(spark, tmp_path) -> tuple[str, str]:
    """Return paths to a balance snapshot taken at time 0 and a state table that has drifted from it."""
    trades = [
        ("A", "BUY", 1.0),
        ("A", "SELL", 1.0),
        ("C", "BUY", 3.0),
        ("D", "BUY", 2.0),
        ("E", "SELL", 1.0),
    ]
    journal = [
        {
            "arrival": i,
            "trade_id": str(i),
            "portfolio_id": 1,
            "pair": f"{asset}-USD",
            "side": side,
        }
        | {"price": 8.0, "quantity": quantity, "total_cost": 50.1}
        for i, (asset, side, quantity) in enumerate(trades)
    ]
    positions = [("A-USD", 1.0, 5.0), ("B-USD", 2.0, 5.0), ("D-USD", 1.0, 5.0)]
    saved_states = [
        (1, at(-50), 950.0, positions, False, True),
        (2, at(-50), 12.0, positions, True, False),
    ]
    snapshot_path = f"{tmp_path}/snapshot"
    states_path = f"{tmp_path}/states"
    jobs.snapshot_journal(
        spark,
        write(tmp_path / "journal.parquet", schemas.TRADES, journal),
        snapshot_path,
        at(0),
    )
    jobs.load_states(
        spark,
        write(tmp_path / "saved.parquet", schemas.SAVED_STATES, saved_states),
        states_path,
    )
    return snapshot_path, states_path


def test_reconciliation_syncs_state_to_ledger_and_is_idempotent(spark, drifted):
    states = SnapshotTable(spark, drifted[1], schemas.SAVED_STATES)
    unaffected_states = collect_dicts(states.read().filter("portfolio_id = 2"))
    assert collect_sorted(
        jobs.reconcile_states(spark, *drifted, at(600)),
        "holding",
        "amount",
        "drift",
        "status",
    ) == [
        ("A-USD", 0.0, None, "closed"),
        ("B-USD", 0.0, None, "orphan"),
        ("C-USD", 3.0, None, "ghost"),
        ("D-USD", 2.0, None, "ok"),
        ("E-USD", 0.0, None, "flat"),
        ("USD", pytest.approx(949.9), 0.1, "drift"),
    ]
    reconciled = collect_dicts(states.read().orderBy("portfolio_id"))
    assert [tuple(position.values()) for position in reconciled[0]["positions"]] == [
        ("C-USD", 3, 8),
        ("D-USD", 2, 8),
    ]
    assert (reconciled[0]["trading_enabled"], reconciled[0]["circuit_broken"]) == (
        False,
        True,
    )
    assert reconciled[1:] == unaffected_states

    assert set(
        collect_sorted(jobs.reconcile_states(spark, *drifted, at(600)), "status")
    ) == {("ok",), ("flat",)}
    assert collect_dicts(states.read().orderBy("portfolio_id")) == reconciled


def test_reconciliation_skips_stale_or_missing_snapshot(spark, drifted, tmp_path):
    assert jobs.reconcile_states(spark, *drifted, at(600.001)).isEmpty()
    assert jobs.reconcile_states(
        spark, f"{tmp_path}/nowhere", drifted[1], at(0)
    ).isEmpty()
    assert SnapshotTable(spark, drifted[1], schemas.SAVED_STATES).last_version() == 1


def test_empty_journal_preserves_previous_snapshot(spark, drifted, tmp_path):
    assert (
        jobs.snapshot_journal(
            spark, write(tmp_path / "none.parquet", schemas.TRADES, []), drifted[0]
        ).count()
        == 5
    )


def test_kill_switch_takes_precedence_over_circuit_breaker(spark, drifted):
    assert collect_sorted(
        jobs.kill_switch(spark, drifted[1]), "portfolio_id", "status"
    ) == [(1, 2), (2, 2)]
    released = jobs.kill_switch(spark, drifted[1], release=True, portfolios=[1])
    assert collect_sorted(released, "portfolio_id", "status") == [(1, 1), (2, 2)]
