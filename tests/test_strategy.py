"""Tests for entry gates, positions and scorecards against hand-computed cases and a sequential reference backtest."""

import math
import random
import statistics

import pytest

from tests.rows import at, collect_sorted, frame, collect_dicts
from tickloom.operators.decisions import (
    build_consensus_intents,
    entry_gates,
    build_threshold_intents,
)
from tickloom.operators.positions import place_orders, track_positions
from tickloom.operators.scoring import StrategyResult, score_round_trips
from tickloom.operators.sweep import build_grid_table, build_grid_round_trips
from tickloom.settings import TradingConfig, SignalThresholds, threshold_grid
from tickloom.sources import schemas

CONTEXT_SCHEMA = (
    f"{schemas.SIGNALS}, price_ts TIMESTAMP, signal_ts TIMESTAMP, sentiment STRING"
)


def test_first_failing_gate_sets_block_reason(spark):
    cases = [
        (
            {
                "signal_age": 120,
                "price_age": 30,
                "price_lag_s": 60.0,
                "signal_lag_s": 180.0,
            },
            None,
        ),
        ({"trading_enabled": False, "circuit_broken": True}, "kill_switch"),
        ({"circuit_broken": True, "signal_age": 121}, "drawdown"),
        ({"signal_age": 120.000001, "price_age": 31}, "stale_signal"),
        ({"price_age": 30.000001, "signal_lag_s": 181.0}, "stale_price"),
        ({"price_lag_s": 61.0, "signal_lag_s": 181.0}, "no_signal_heartbeat"),
        ({"price_lag_s": 61.0, "avg_max_outcome": 0.4}, "no_heartbeat"),
        ({"avg_max_outcome": 0.4}, "uneconomic"),
        ({"avg_max_outcome": 0.0}, None),
    ]
    valid_signal = {
        "pair": "A",
        "similarity": 0.2,
        "avg_outcome": 0.1,
        "avg_max_outcome": 0.45,
        "sentiment": "Bullish",
    }
    rows = [
        valid_signal
        | {"ts": at(minutes=i), "trading_enabled": True, "circuit_broken": False}
        | {
            f"{feed}_ts": at(-overrides.get(f"{feed}_age", 0), i)
            for feed in ("price", "signal")
        }
        | overrides
        for i, (overrides, _) in enumerate(cases)
    ]
    context_df = frame(spark, CONTEXT_SCHEMA, rows)
    intents_df = build_consensus_intents(
        entry_gates(
            context_df, context_df.select("ts"), frame(spark, schemas.GATE_STATUS, rows)
        )
    )
    expected = [
        (at(minutes=i), reason, reason is None) for i, (_, reason) in enumerate(cases)
    ]
    assert collect_sorted(intents_df, "ts", "block_reason", "wants_entry") == expected


def make_threshold_intents(spark, *similarities: float):
    rows = [
        ("A", at(minutes=100 * i), 10.0 + i, similarity, 1.0, 1.0)
        for i, similarity in enumerate(similarities)
    ]
    return build_threshold_intents(frame(spark, schemas.SIGNALS, rows))


def test_position_is_held_between_thresholds_and_orders_are_deterministic(spark):
    intents_df = make_threshold_intents(spark, 0.05, 0.25, 0.30, 0.10, 0.05, 0.20)
    orders_df, rerun_df = (
        place_orders(track_positions(df), "test")
        for df in (intents_df, intents_df.repartition(3))
    )
    expected = [(11, "BUY", 50 / 11), (14, "SELL", 50 / 11), (15, "BUY", 50 / 15)]
    assert collect_sorted(orders_df, "price", "side", "quantity") == expected
    assert collect_sorted(orders_df, "ts", "order_id") == collect_sorted(
        rerun_df, "ts", "order_id"
    )
    assert len(set(collect_sorted(orders_df, "order_id"))) == 3


def test_existing_position_is_closed_with_held_quantity(spark):
    open_positions_df = frame(spark, "pair STRING, quantity DOUBLE", [("A", 7.0)])
    orders_df = place_orders(
        track_positions(
            make_threshold_intents(spark, 0.3, 0.05, 0.05, 0.3), held=open_positions_df
        ),
        "test",
    )
    assert collect_sorted(orders_df, "price", "side", "quantity") == [
        (11, "SELL", 7.0),
        (13, "BUY", 50 / 13),
    ]


def test_rejects_overlapping_entry_and_exit_thresholds():
    with pytest.raises(ValueError, match="exit_similarity"):
        SignalThresholds(enter_similarity=0.1, exit_similarity=0.2)


def reference_backtest(
    signals: list[tuple], thresholds: SignalThresholds, config: TradingConfig
) -> dict:
    cash = equity = peak_equity = opening_equity = config.starting_cash
    open_positions, trade_pnls, current_day = {}, [], None
    total_fees = max_drawdown_pct = blocked_count = 0
    circuit_broken = limit_breached = False
    for pair, ts, price, similarity, avg_outcome, avg_max_outcome in sorted(
        signals, key=lambda row: (row[1], row[0])
    ):
        if ts.date() != current_day:
            current_day = ts.date()
            opening_equity = equity
            circuit_broken = False
        is_entry_signal = (
            similarity >= thresholds.enter_similarity
            and avg_outcome > thresholds.min_outcome_pct
        )
        if pair in open_positions and similarity < thresholds.exit_similarity:
            quantity, entry_price, entry_fee = open_positions.pop(pair)
            exit_fee = price * 0.9995 * quantity * 0.001
            cash = cash + price * 0.9995 * quantity - exit_fee
            total_fees = total_fees + exit_fee
            trade_pnls.append((price - entry_price) * quantity - entry_fee - exit_fee)
        elif (
            pair not in open_positions
            and is_entry_signal
            and avg_max_outcome >= 0.3 * thresholds.min_viability_ratio
        ):
            limit_breached = limit_breached or circuit_broken or cash < 50
            open_positions[pair] = (50 / price, price, 0.050025)
            cash = cash - 50.075025
            total_fees = total_fees + 0.050025
        elif pair not in open_positions and is_entry_signal:
            blocked_count += 1
        equity = cash + 50 * len(open_positions)
        peak_equity = max(peak_equity, equity)
        max_drawdown_pct = max(
            max_drawdown_pct, (peak_equity - equity) / peak_equity * 100
        )
        circuit_broken = circuit_broken or (
            opening_equity > 0 and (equity - opening_equity) / opening_equity < -0.02
        )
    trade_pnls += [0.0] * len(open_positions)
    pnl_stddev = statistics.pstdev(trade_pnls or [0])
    return {
        "ending_balance": equity,
        "buys": len(trade_pnls),
        "wins": sum(pnl > 0 for pnl in trade_pnls),
        "blocked": blocked_count,
        "total_fees": total_fees,
        "max_drawdown_pct": max_drawdown_pct,
        "sharpe_ratio": (
            statistics.mean(trade_pnls) / pnl_stddev * math.sqrt(252)
            if pnl_stddev
            else 0
        ),
        "limit_breached": limit_breached,
    }


def random_signals() -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            pair,
            at(minutes=minute),
            rng.uniform(85, 115),
            *(rng.randrange(10) / scale for scale in (20, 10, 10)),
        )
        for pair, interval_minutes in (("HOT", 20), ("B", 120), ("C", 300))
        for minute in range(0, 3 * 1_440, interval_minutes)
    ]


def assert_scores(scorecard: dict, expected: dict) -> None:
    common_metrics = scorecard.keys() & expected.keys()
    assert {name: scorecard[name] for name in common_metrics} == pytest.approx(
        {name: expected[name] for name in common_metrics}, abs=0.0051
    )


@pytest.mark.parametrize("terms", [TradingConfig(), TradingConfig(starting_cash=5.0)])
def test_sweep_matches_reference_backtest_for_each_parameter_set(spark, terms):
    signals, grid = random_signals(), threshold_grid()
    round_trips_df = build_grid_round_trips(
        frame(spark, schemas.SIGNALS, signals), grid, terms
    )
    scorecards = collect_dicts(
        score_round_trips(round_trips_df, build_grid_table(spark, grid), terms).orderBy(
            "param_id"
        )
    )
    assert len(scorecards) == 528
    for scorecard, thresholds in zip(scorecards, grid):
        assert_scores(scorecard, reference_backtest(signals, thresholds, terms))
    if terms == TradingConfig():
        assert {scorecard["limit_breached"] for scorecard in scorecards} == {
            True,
            False,
        }
    else:
        assert max(scorecard["max_drawdown_pct"] for scorecard in scorecards) > 100


@pytest.mark.parametrize("signals", [random_signals(), []])
def test_single_strategy_yields_exactly_one_scorecard(spark, signals):
    thresholds = SignalThresholds(0.25, 0.25, 0.2, 2.0)
    (scorecard,) = collect_dicts(
        StrategyResult(
            build_threshold_intents(frame(spark, schemas.SIGNALS, signals), thresholds)
        ).scorecard()
    )
    assert_scores(scorecard, reference_backtest(signals, thresholds, TradingConfig()))
