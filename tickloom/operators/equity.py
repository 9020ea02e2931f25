"""Running cash and equity per portfolio, and risk metrics derived from the equity curve.

Holdings are valued at cost, except in ``compute_market_equity``, which marks them to market.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.functions.numbers import double, round_total, snap_to_zero
from tickloom.functions.times import utc_day
from tickloom.operators.ledger import IS_BUY
from tickloom.operators.ordered import (
    BLOCK_ROWS,
    assign_balanced_blocks,
    with_running_aggregates,
)
from tickloom.session import checkpoint, lookup_table
from tickloom.settings import TradingConfig

DRAWDOWN_PCT = "(peak_equity - equity) / peak_equity * 100"

_RUNNING_TOTALS = {
    "step": "1L",
    "cash": "cash_change",
    "holdings": "holdings_change",
    "equity": "cash_change + holdings_change",
    "open_positions": "position_change",
}
_FRAME_THROUGH_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def exceeds_daily_loss_limit(equity_col: str, terms: TradingConfig) -> str:
    """Return a SQL predicate for ``equity_col`` falling below opening equity by more than the daily loss limit."""
    daily_return = f"try_divide({equity_col} - opening_equity, opening_equity)"
    return (
        f"(opening_equity > 0 AND {daily_return} < -{double(terms.daily_loss_limit)})"
    )


def breaches_limits(terms: TradingConfig) -> str:
    """Return a SQL predicate for buys made with insufficient cash or after the daily circuit breaker tripped."""
    insufficient_cash = f"cash - cash_change < {double(terms.trade_size)}"
    return f"cash_change < 0 AND ({insufficient_cash} OR {exceeds_daily_loss_limit('day_low', terms)})"


def compute_running_equity(
    transactions: DataFrame,
    account_col: str,
    order_cols: Sequence[str],
    terms: TradingConfig = TradingConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute each account's running balances after every transaction.

    ``transactions`` needs ``event_time``, the tie-breakers in ``order_cols``, ``cash_change``, ``holdings_change`` and
    ``position_change``. The result adds ``step``, ``cash``, ``holdings``, ``equity``, ``open_positions``, the running
    ``peak_equity``, ``day``, ``opening_equity`` and ``day_low`` (the intraday low before the transaction).

    Running totals are computed within time blocks, then offset by each block's starting state, derived from one
    summary row per block. This mitigates skew by splitting a high-volume account across as many tasks as it has blocks.
    """
    block_id = assign_balanced_blocks(
        transactions, "event_time", *order_cols, block_rows=block_rows
    )
    with_blocks = transactions.withColumns(
        {"day": utc_day("event_time"), "block": block_id}
    )
    local_totals = checkpoint(
        _with_block_running_totals(with_blocks, account_col, order_cols)
    )
    return local_totals.join(
        lookup_table(_compute_block_start_states(local_totals, account_col, terms)),
        [account_col, "day", "block"],
    ).selectExpr(
        *transactions.columns,
        *(f"start_{name} + local_{name} AS {name}" for name in _RUNNING_TOTALS),
        "greatest(earlier_peak, start_equity + local_peak) AS peak_equity",
        "day",
        "opening_equity",
        "least(earlier_low, start_equity + local_low) AS day_low",
    )


def _with_block_running_totals(
    transactions: DataFrame, account_col: str, order_cols: Sequence[str]
) -> DataFrame:
    block_window = f"PARTITION BY {account_col}, day, block ORDER BY event_time, {', '.join(order_cols)}"
    totals = (
        f"sum({delta}) OVER ({block_window} {_FRAME_THROUGH_CURRENT_ROW}) AS local_{name}"
        for name, delta in _RUNNING_TOTALS.items()
    )
    return transactions.selectExpr("*", *totals).selectExpr(
        "*",
        f"max(local_equity) OVER ({block_window} {_FRAME_THROUGH_CURRENT_ROW}) AS local_peak",
        f"min(local_equity) OVER ({block_window} {_FRAME_BEFORE_CURRENT_ROW}) AS local_low",
    )


def _compute_block_start_states(
    local_totals: DataFrame, account_col: str, terms: TradingConfig
) -> DataFrame:
    starting_cash = double(terms.starting_cash)
    initial_state = {
        "step": "0L",
        "cash": starting_cash,
        "holdings": "0D",
        "equity": starting_cash,
        "open_positions": "0L",
    }
    over_prior_blocks = f"OVER (PARTITION BY {account_col} ORDER BY day, block {_FRAME_BEFORE_CURRENT_ROW})"
    day_window = f"PARTITION BY {account_col}, day ORDER BY block"
    block_summaries = local_totals.groupBy(account_col, "day", "block").agg(
        expr("max(local_equity) AS highest"),
        expr("min(local_equity) AS lowest"),
        *(expr(f"sum({delta}) AS {name}") for name, delta in _RUNNING_TOTALS.items()),
    )
    start_exprs = (
        f"{value} + coalesce(sum({name}) {over_prior_blocks}, 0) AS start_{name}"
        for name, value in initial_state.items()
    )
    return block_summaries.selectExpr("*", *start_exprs).selectExpr(
        account_col,
        "day",
        "block",
        *(f"start_{name}" for name in initial_state),
        f"greatest({starting_cash}, max(start_equity + highest) {over_prior_blocks}) AS earlier_peak",
        f"min(start_equity + lowest) OVER ({day_window} {_FRAME_BEFORE_CURRENT_ROW}) AS earlier_low",
        f"first(start_equity) OVER ({day_window} {_FRAME_THROUGH_CURRENT_ROW}) AS opening_equity",
    )


def equity_curve(
    trades: DataFrame,
    terms: TradingConfig = TradingConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute running equity from each portfolio's complete trades. A buy sets the pair's position; any other side closes it."""
    trades = trades.dropna(
        subset=["pair", "event_time", "price", "quantity", "total_cost"]
    ).selectExpr(
        "portfolio_id",
        "trade_id",
        "event_time",
        "pair",
        "arrival",
        f"IF({IS_BUY}, -total_cost, total_cost) AS cash_change",
        f"IF({IS_BUY}, quantity, 0D) AS position_quantity",
        f"IF({IS_BUY}, price * quantity, 0D) AS at_cost",
        f"int({IS_BUY}) AS is_open",
    )
    trades = checkpoint(trades)
    previous_trade_agg = {
        "previous": (F.max, "struct(event_time, arrival, at_cost, is_open)")
    }
    block_id = assign_balanced_blocks(
        trades, "event_time", "arrival", block_rows=block_rows
    )
    with_previous = with_running_aggregates(
        trades,
        ["portfolio_id", "pair"],
        ["event_time", "arrival"],
        block_id,
        previous_trade_agg,
        exclusive=True,
    )
    transactions = with_previous.selectExpr(
        "* EXCEPT (previous, at_cost, is_open)",
        "at_cost - coalesce(previous.at_cost, 0D) AS holdings_change",
        "is_open - coalesce(previous.is_open, 0) AS position_change",
    )
    curve = compute_running_equity(
        checkpoint(transactions), "portfolio_id", ["pair", "arrival"], terms, block_rows
    )
    return curve.withColumns(
        {name: snap_to_zero(name) for name in ("cash", "holdings", "equity")}
    )


def compute_max_drawdown(curve: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown as a percentage of the preceding equity peak."""
    return curve.groupBy("portfolio_id").agg(
        expr("count(*) AS trades"),
        round_total(f"max({DRAWDOWN_PCT})").alias("max_drawdown_pct"),
        expr("max(peak_equity) AS peak_equity"),
        expr("max_by(equity, step) AS final_equity"),
    )


def compute_daily_breaker_status(
    curve: DataFrame, states: DataFrame, terms: TradingConfig = TradingConfig()
) -> DataFrame:
    """Compute the circuit breaker's status and trip time per portfolio and day.

    ``status`` is 1 if the breaker tripped and 0 otherwise. It is 2 on the latest day if the kill switch is on.
    """
    daily_stats = curve.groupBy("portfolio_id", "day").agg(
        expr("max(opening_equity) AS opening_equity"),
        expr("min(equity) AS lowest_equity"),
        expr(
            f"min(IF({exceeds_daily_loss_limit('equity', terms)}, event_time, NULL)) AS tripped_at"
        ),
    )
    is_halted = (
        "NOT trading_enabled AND day = max(day) OVER (PARTITION BY portfolio_id)"
    )
    with_kill_switch = daily_stats.join(
        states.select("portfolio_id", "trading_enabled"), "portfolio_id", "left"
    )
    return with_kill_switch.selectExpr(
        *daily_stats.columns,
        f"IF({is_halted}, 2, int(tripped_at IS NOT NULL)) AS status",
    )


def compute_market_equity(
    trades: DataFrame, candles: DataFrame, terms: TradingConfig = TradingConfig()
) -> DataFrame:
    """Compute each portfolio's end-of-day cash and mark-to-market equity for every day since its first trade."""
    cash_leg = f"string(NULL), IF({IS_BUY}, -total_cost, total_cost)"
    legs = f"stack(2, {cash_leg}, pair, IF({IS_BUY}, quantity, -quantity)) AS (pair, change)"
    daily_changes = checkpoint(
        trades.dropna(subset=["pair", "event_time", "quantity", "total_cost"])
        .select("portfolio_id", utc_day("event_time").alias("day"), expr(legs))
        .groupBy("portfolio_id", "pair", "day")
        .agg(expr("sum(change) AS change"))
    )
    last_day = daily_changes.agg(F.max("day")).scalar()
    running_balances = daily_changes.selectExpr(
        "*", "sum(change) OVER (PARTITION BY portfolio_id, pair ORDER BY day) AS amount"
    )
    daily_balances = _forward_fill_days(
        running_balances, "portfolio_id, pair", last_day
    ).filter("pair IS NULL OR abs(amount) >= 1e-6")
    closes = candles.filter("pair IS NOT NULL AND close > 0").groupBy(
        "pair", utc_day("window_start").alias("day")
    )
    closes = closes.agg(expr("max_by(close, struct(window_start, ~arrival)) AS price"))
    prices = _forward_fill_days(closes, "pair", last_day)
    return (
        daily_balances.join(
            prices.select("pair", "day", "price"), ["pair", "day"], "left"
        )
        .groupBy("portfolio_id", "day")
        .agg(
            expr(
                f"{double(terms.starting_cash)} + sum(IF(pair IS NULL, amount, 0D)) AS cash"
            ),
            expr("coalesce(sum(amount * price), 0D) AS market_value"),
            expr("count_if(pair IS NOT NULL AND price IS NULL) AS unpriced_pairs"),
        )
        .selectExpr(
            "portfolio_id",
            "day",
            "cash",
            "market_value",
            "cash + market_value AS equity",
            "unpriced_pairs",
        )
    )


def _forward_fill_days(
    df: DataFrame, partition_keys: str, last_day: Column
) -> DataFrame:
    """Forward-fill missing days for each key through ``last_day``. Expects at most one row per key and day."""
    fill_end = f"coalesce(lead(day) OVER (PARTITION BY {partition_keys} ORDER BY day) - 1, last_day)"
    return (
        df.withColumn("last_day", last_day)
        .filter("day <= last_day")
        .withColumn("days_after", expr(f"datediff({fill_end}, day)"))
        .withColumn("days_after", expr("explode(sequence(0, days_after))"))
        .withColumn("day", expr("day + days_after"))
    )
