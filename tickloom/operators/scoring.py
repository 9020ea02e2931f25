"""Compute performance scorecards from a strategy's round trips.

A round trip is a buy of ``trade_size`` notional (``buy_time``, ``buy_price``) and its sell (``sell_time``,
``sell_price``), which is null while the position is open. Open positions count as sold at that notional with zero PnL.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tickloom.functions.numbers import double, round_total
from tickloom.operators.equity import (
    DRAWDOWN_PCT,
    breaches_limits,
    compute_running_equity,
)
from tickloom.operators.positions import (
    filter_actionable_intents,
    get_blocked_entries,
    build_strategy_round_trips,
    track_positions,
)
from tickloom.session import checkpoint
from tickloom.settings import TradingConfig

TRADING_DAYS_PER_YEAR = 252
# The Sharpe ratio is not meaningful when the standard deviation of returns is at or below this value.
MIN_RETURN_DEVIATION = 1e-10

SCORECARD_COLUMNS = (
    "ending_balance",
    "net_pnl",
    "return_pct",
    "buys",
    "sells",
    "blocked",
    "wins",
    "losses",
    "win_rate",
    "avg_win",
    "avg_loss",
    "max_drawdown_pct",
    "total_fees",
    "sharpe_ratio",
    "limit_breached",
)


def price_round_trips(
    trips_df: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Add the cash flows ``paid`` and ``returned``, ``fees``, and ``pnl``, which includes fees but not slippage."""
    trade_size = double(config.trade_size)
    fee_rate = double(config.fee)
    fills_df = trips_df.selectExpr(
        "*", f"{trade_size} / buy_price AS quantity"
    ).selectExpr(
        "*",
        f"buy_price * {double(1 + config.slippage)} * quantity AS bought",
        f"sell_price * {double(1 - config.slippage)} * quantity AS sold",
    )
    return fills_df.selectExpr(
        *trips_df.columns,
        f"bought + bought * {fee_rate} AS paid",
        f"coalesce(sold - sold * {fee_rate}, {trade_size}) AS returned",
        f"(bought + coalesce(sold, 0D)) * {fee_rate} AS fees",
        f"coalesce((sell_price - buy_price) * quantity - (bought + sold) * {fee_rate}, 0D) AS pnl",
    )


def score_round_trips(
    trips_df: DataFrame, params_df: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return a scorecard for each ``param_id`` in ``params_df``, treating all pairs as one portfolio.

    The cash limit and daily circuit breaker are not enforced, since each trade would then depend on all earlier ones.
    ``limit_breached`` flags whether either would have rejected a trade.
    """
    trade_size = double(config.trade_size)
    starting_cash = double(config.starting_cash)
    buy_leg = f"buy_time, -paid, {trade_size}, 1"
    sell_leg = f"sell_time, returned, -{trade_size}, -1"
    events_df = price_round_trips(trips_df, config).selectExpr(
        "param_id",
        "pair",
        f"stack(2, {buy_leg}, pnl, returned - paid, fees, {sell_leg}, NULL, NULL, NULL)"
        " AS (event_time, cash_change, holdings_change, position_change, pnl, gain, fees)",
    )
    equity_df = compute_running_equity(
        events_df.filter("event_time IS NOT NULL"), "param_id", ["pair"], config
    )
    totals_df = equity_df.groupBy("param_id").agg(
        expr("count(pnl) AS buys"),
        expr("count_if(pnl > 0) AS wins"),
        expr("sum(gain) AS gain"),
        expr("sum(fees) AS fees"),
        expr("avg(IF(pnl > 0, pnl, NULL)) AS mean_win"),
        expr("avg(IF(pnl > 0, NULL, pnl)) AS mean_loss"),
        expr(f"avg(pnl / {trade_size}) AS mean_return"),
        expr(f"stddev_pop(pnl / {trade_size}) AS return_deviation"),
        expr(f"max({DRAWDOWN_PCT}) AS drawdown"),
        expr(f"bool_or({breaches_limits(config)}) AS limit_breached"),
    )
    sharpe_sql = f"IF(return_deviation > {double(MIN_RETURN_DEVIATION)}, mean_return / return_deviation, 0D)"
    metrics_df = params_df.join(totals_df, "param_id", "left").fillna(0).fillna(False)
    return metrics_df.select(
        *params_df.columns,
        round_total(f"{starting_cash} + gain").alias("ending_balance"),
        round_total("gain").alias("net_pnl"),
        round_total(f"gain / {starting_cash} * 100").alias("return_pct"),
        "buys",
        expr("buys AS sells"),
        "wins",
        expr("buys - wins AS losses"),
        round_total("wins / greatest(buys, 1) * 100", 1).alias("win_rate"),
        round_total("mean_win").alias("avg_win"),
        round_total("mean_loss").alias("avg_loss"),
        round_total("drawdown").alias("max_drawdown_pct"),
        round_total("fees").alias("total_fees"),
        round_total(f"{sharpe_sql} * sqrt({TRADING_DAYS_PER_YEAR})").alias(
            "sharpe_ratio"
        ),
        "limit_breached",
    )


class StrategyResult:
    """Backtest results derived from one strategy's entry and exit intents."""

    def __init__(self, intents_df: DataFrame, config: TradingConfig = TradingConfig()):
        self._terms = config
        self._pairs = intents_df.select("pair").distinct()
        selected_df = intents_df.select(
            "pair", "ts", "price", "wants_entry", "wants_exit", "refused"
        )
        self._tracked = checkpoint(
            track_positions(filter_actionable_intents(selected_df))
        )
        self.trips = build_strategy_round_trips(self._tracked)

    def scorecard(self) -> DataFrame:
        """Return a scorecard with exactly one row, even if there were no trades."""
        params_df = self.trips.sparkSession.sql(
            "SELECT * FROM VALUES (1) AS entrants(param_id)"
        )
        scorecard_df = score_round_trips(
            checkpoint(self.trips.withColumn("param_id", lit(1))),
            params_df,
            self._terms,
        )
        blocked_count = (
            get_blocked_entries(self._tracked, self._terms).agg(count("*")).scalar()
        )
        return scorecard_df.withColumn("blocked", blocked_count).select(
            *SCORECARD_COLUMNS
        )

    def by_pair(self) -> DataFrame:
        """Return trade metrics for each pair that had signals, with zeros for pairs that never traded."""
        metrics_df = (
            price_round_trips(self.trips, self._terms)
            .groupBy("pair")
            .agg(
                expr("count(*) AS trips"),
                expr("count_if(pnl > 0) AS wins"),
                expr("count_if(pnl <= 0) AS losses"),
                round_total("sum(pnl)").alias("pnl"),
                round_total("max(pnl)").alias("best_trade"),
                round_total("min(pnl)").alias("worst_trade"),
            )
        )
        return self._pairs.join(metrics_df, "pair", "left").fillna(0)
