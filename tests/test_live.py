"""End-to-end tests that live trading matches full-log SQL and Python references regardless of batch boundaries."""

from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_table, close, run_sql
from tests.feeds import write_file_batches
from tests.messy_market import LIVE_RANGE_S
from tests.rows import at, collect_sorted, frame, collect_dicts, write
from tickloom.jobs.index import build_index
from tickloom.jobs.ledger import kill_switch
from tickloom.operators import positions
from tickloom.operators.engines import (
    EngineCohorts,
    build_engine_controls,
    build_engine_intents,
)
from tickloom.plans import decisions, decisions_sql
from tickloom.sources import schemas
from tickloom.sources.inputs import read_table, table_path
from tickloom.sources.tables import AppendTable
from tickloom.streaming.live import TradingDesk, start_live_trading
from tickloom.streaming.runner import await_queries

HALT_INTERVAL = at(LIVE_RANGE_S[1] - 1200), at(LIVE_RANGE_S[1] - 600)


def run_in_batches(
    spark, data_dir: str, work_dir: Path, num_batches: int, crash_at
) -> TradingDesk:
    """Run live trading with all engines halted for ten minutes near the end; batch 2 crashes once and is retried."""
    history = table_path(data_dir, "candles")
    index = f"{work_dir}/index"
    output = f"{work_dir}/out"
    inputs = [
        table_path(data_dir, name)
        for name in ("gate_status", "saved_states", "trade_journal", "watchlists")
    ]
    build_index(spark, history, index)
    TradingDesk(spark, output).open(*inputs[1:])

    def process_available_ticks() -> None:
        await_queries(
            start_live_trading(
                spark,
                f"{work_dir}/log",
                history,
                index,
                *inputs,
                output,
                f"{work_dir}/at",
                every=None,
            )
        )

    for batch_number in write_file_batches(
        data_dir, "wire_ticks", work_dir / "log", num_batches
    ):
        if batch_number == min(num_batches, 2):
            for switch_time, release in zip(HALT_INTERVAL, (False, True)):
                kill_switch(spark, f"{output}/states", release, as_of=switch_time)
        if batch_number == 2:
            with crash_at("/ledger/trades/"):
                process_available_ticks()
        process_available_ticks()
    return TradingDesk(spark, output)


def reference_engine_log(
    state: dict,
    watchlist: set[str],
    balances: dict[str, float],
    decision_rows: list[dict],
) -> list[tuple]:
    """Compute one engine's expected trade log by minute, updating its per-currency ledger ``balances`` in place."""
    holdings = {
        position["pair"]: position["quantity"] for position in state["positions"]
    }
    log = []
    for time, minute_decisions in groupby(
        decision_rows, lambda decision: decision["ts"]
    ):
        if (time.hour, time.minute) == (0, 0):
            holdings = {
                f"{name}-USD": amount
                for name, amount in balances.items()
                if amount >= 1e-6
            }
        enabled = time >= HALT_INTERVAL[1] or (
            time < HALT_INTERVAL[0] and state["trading_enabled"] is not False
        )
        breaker_tripped = (
            state["circuit_broken"]
            and state["saved_at"]
            and time.date() <= state["saved_at"].date()
        )
        for decision in minute_decisions:
            pair = decision["pair"]
            reason = decision["block_reason"]
            reason = (
                "kill_switch"
                if not enabled or reason == "kill_switch"
                else "drawdown" if breaker_tripped else reason
            )
            currency = pair.replace("-USD", "")
            if pair in holdings and decision["wants_exit"]:
                balances[currency] -= holdings[pair]
                log.append(
                    (
                        state["portfolio_id"],
                        pair,
                        time,
                        "SELL",
                        holdings.pop(pair),
                        None,
                    )
                )
            elif pair in watchlist - holdings.keys() and (
                decision["wants_entry"] or decision["refused"]
            ):
                log.append(
                    (
                        state["portfolio_id"],
                        pair,
                        time,
                        "BUY",
                        50 / decision["price"],
                        reason,
                    )
                )
                if not reason:
                    holdings[pair] = 50 / decision["price"]
                    balances[currency] = balances.get(currency, 0) + holdings[pair]
    return log


def test_single_and_multi_batch_runs_produce_same_orders_log_and_balances(
    spark, messy_dir, tmp_path, crash_at
):
    single_batch, multi_batch = (
        run_in_batches(spark, messy_dir, tmp_path / str(n), n, crash_at) for n in (1, 3)
    )

    def collect_outputs(desk: TradingDesk) -> list:
        states = desk.states.read().selectExpr(
            "* EXCEPT (positions)", "positions.pair", "positions.quantity"
        )
        orders = desk.orders.read().selectExpr("get_json_object(value, '$.order_id')")
        return [
            collect_sorted(table)
            for table in (orders, desk.trade_log.read(), desk.ledger.balances(), states)
        ]

    assert close(collect_outputs(multi_batch), collect_outputs(single_batch))
    decisions_df = AppendTable(
        spark, f"{tmp_path}/3/out/decisions", schemas.DECISIONS
    ).read()
    assert_same_table(decisions_df, run_sql(messy_dir, decisions_sql.LIVE_DECISIONS))

    watchlists = collect_sorted(read_table(spark, messy_dir, "watchlists"))
    decision_rows = collect_dicts(decisions_df.orderBy("ts"))
    opening_balances = collect_sorted(
        multi_batch.ledger.entries(through=1)
        .groupBy("portfolio_id", "currency")
        .sum("amount")
    )
    expected = []
    for state in collect_dicts(multi_batch.first_states.read()):
        watchlist = {
            pair
            for portfolio_id, pair in watchlists
            if portfolio_id == state["portfolio_id"]
        }
        balances = {
            currency: amount
            for portfolio_id, currency, amount in opening_balances
            if portfolio_id == state["portfolio_id"]
        }
        expected += reference_engine_log(state, watchlist, balances, decision_rows)
    trade_log = collect_sorted(
        multi_batch.trade_log.read(),
        "portfolio_id",
        "pair",
        "ts",
        "side",
        "quantity",
        "reason",
    )
    assert close(trade_log, sorted(expected))
    assert {("BUY", None), ("SELL", None), ("BUY", "kill_switch")} <= {
        (entry[3], entry[5]) for entry in trade_log
    }

    submitted_order_ids = collect_sorted(
        multi_batch.trade_log.read().filter("status IS NULL"), "order_id"
    )
    assert (
        collect_sorted(
            multi_batch.ledger.trades().filter("origin = 'orders'"), "trade_id"
        )
        == submitted_order_ids
    )
    cash_balances = collect_sorted(
        multi_batch.ledger.balances().filter("currency = 'USD'"),
        "portfolio_id",
        "amount",
    )
    assert close(
        collect_sorted(multi_batch.states.read(), "portfolio_id", "cash_balance"),
        cash_balances,
    )


def test_summary_includes_every_engine_in_sample_data(spark, sample_dir):
    summary = decisions.live_trading_loop(spark, sample_dir).checkpoint()
    tables = ("saved_states", "trade_journal", "watchlists")
    assert_same_table(
        summary,
        run_sql(
            sample_dir, " UNION ".join(f"SELECT portfolio_id FROM {t}" for t in tables)
        ),
    )
    assert (
        min(collect_sorted(summary, "sum(buys)", "sum(sells)", "sum(blocked)")[0]) > 0
    )
    assert summary.filter("status = 2 AND buys > 0").isEmpty()


@pytest.mark.parametrize(("pairs", "breached"), [(19, False), (20, True)])
def test_new_portfolio_trades_and_flags_limit_breach_on_overspend(
    spark, tmp_path, pairs, breached
):
    pair_names = [f"P{i}-USD" for i in range(pairs)]
    desk = TradingDesk(spark, f"{tmp_path}/desk")
    desk.open(
        write(tmp_path / "states.parquet", schemas.SAVED_STATES, []),
        write(tmp_path / "journal.parquet", schemas.TRADES, []),
        write(
            tmp_path / "watchlists.parquet",
            schemas.WATCHLISTS,
            [(7, name) for name in pair_names],
        ),
    )
    decision_rows = [
        (name, at(60), 10.0, 0.5, "Bullish", None, True, False, False)
        for name in pair_names
    ]
    desk.trade(frame(spark, schemas.DECISIONS, decision_rows), lit(at(60)), 1)
    assert collect_sorted(desk.summary(), "portfolio_id", "buys", "limit_breached") == [
        (7, pairs, breached)
    ]


def test_equivalent_engines_share_position_tracking_but_emit_separate_orders(
    spark, tmp_path, monkeypatch
):
    portfolio_ids = range(200)
    minutes = 100
    intent_counts = []
    original_track_positions = positions.track_positions

    def track_positions_spy(intents, *args):
        intent_counts.append(intents.count())
        return original_track_positions(intents, *args)

    monkeypatch.setattr(positions, "track_positions", track_positions_spy)
    buy_trades = [
        (i, f"t{i}", i, "A-USD", "BUY", 1.0, 1.0, float(i), 0.0, float(i))
        for i in portfolio_ids
        if i % 2
    ]
    desk = TradingDesk(spark, f"{tmp_path}/desk")
    desk.open(
        write(tmp_path / "states.parquet", schemas.SAVED_STATES, []),
        write(tmp_path / "journal.parquet", schemas.TRADES, buy_trades),
        write(
            tmp_path / "watchlists.parquet",
            schemas.WATCHLISTS,
            [(i, "A-USD") for i in portfolio_ids],
        ),
    )
    signals = [(at(60 * m), m % 50 == 0) for m in range(1, minutes + 1)]
    decision_rows = [
        ("A-USD", time, 10.0, 0.5, "Bullish", None, not is_exit, is_exit, False)
        for time, is_exit in signals
    ]
    desk.trade(frame(spark, schemas.DECISIONS, decision_rows), lit(at(60 * minutes)), 1)
    assert intent_counts == [2 * minutes]

    def make_expected_order(
        portfolio_id: int, minute: int, side: str, quantity: float
    ) -> tuple:
        time = at(60 * minute)
        order_key = f'{{"strategy":"live","portfolio_id":{portfolio_id},"pair":"A-USD","ts":{int(time.timestamp()) * 10**6}}}'
        return (
            portfolio_id,
            time,
            side,
            quantity,
            sha256(order_key.encode()).hexdigest()[:32],
        )

    expected = []
    for i in portfolio_ids:
        first_round_trip = (
            [(50, "SELL", float(i))] if i % 2 else [(1, "BUY", 5.0), (50, "SELL", 5.0)]
        )
        expected += [
            make_expected_order(i, *trade)
            for trade in (*first_round_trip, (51, "BUY", 5.0), (100, "SELL", 5.0))
        ]
    assert (
        collect_sorted(
            desk.trade_log.read(), "portfolio_id", "ts", "side", "quantity", "order_id"
        )
        == expected
    )


def test_engines_on_hot_pair_are_split_across_cohorts(spark):
    saved_states, switches = (
        frame(spark, schema, []) for schema in (schemas.SAVED_STATES, schemas.SWITCHES)
    )
    watchlists = frame(spark, schemas.WATCHLISTS, [(i, "A") for i in range(500)])
    cohorts = EngineCohorts(
        watchlists, saved_states, build_engine_controls(saved_states, switches), size=50
    )
    assert cohorts.watchlists.count() == 10
    entries = cohorts.watchlists.withColumns({"ts": lit(at(60)), "quantity": lit(1.0)})
    assert collect_sorted(
        cohorts.member_entries(entries), "portfolio_id", "pair"
    ) == collect_sorted(watchlists)


def test_intents_apply_both_engine_and_market_risk_controls(spark):
    flags = [(True, False), (False, True), (True, True), (True, False)]
    saved_states = frame(
        spark,
        schemas.SAVED_STATES,
        [(i, at(0), 1.0, [("B", 1.0, 1.0)], *f) for i, f in enumerate(flags)],
    )
    switches = frame(
        spark, schemas.SWITCHES, [(1, at(120), 1, True), (2, at(86_400), 0, False)]
    )
    watchlists = frame(
        spark, schemas.WATCHLISTS, [(0, "A"), (0, "A"), (1, "A"), (2, "A"), (3, None)]
    )
    allowed_entry = (10.0, 0.5, "Bullish", None, True, False, False)
    blocked_entry = (10.0, 0.5, "Bullish", "stale", False, False, True)
    rows = [
        ("A", at(60), *allowed_entry),
        ("A", at(120), *blocked_entry),
        ("A", at(86_400), *allowed_entry),
        ("B", at(60), *allowed_entry),
    ]
    decisions_df = frame(spark, schemas.DECISIONS, rows)
    intents = build_engine_intents(
        decisions_df,
        watchlists,
        saved_states,
        build_engine_controls(saved_states, switches),
    )
    reasons = collect_sorted(
        intents.filter("wants_entry OR refused"), "portfolio_id", "ts", "block_reason"
    )
    assert [
        [reason for portfolio_id, _, reason in reasons if portfolio_id == i]
        for i in range(4)
    ] == [
        [None, "stale", "kill_switch"],
        ["kill_switch", "drawdown", None],
        ["drawdown", "drawdown", None],
        [],
    ]
