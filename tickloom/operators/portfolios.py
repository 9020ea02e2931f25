"""The trading engines' portfolio state and its reconciliation against the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tickloom.functions.numbers import double, round_total
from tickloom.operators.ledger import CASH_CURRENCY
from tickloom.session import lookup_table
from tickloom.settings import TradingConfig

# A cash balance that differs from the ledger by more than this is reported as drift.
DRIFT_TOLERANCE = 0.01

EQUITY_AT_COST = "cash_balance + coalesce(aggregate(positions, 0D, (sum, p) -> sum + p.quantity * p.entry_price), 0D)"

_HOLDING_KEY = ["portfolio_id", "pair"]


def open_positions(states: DataFrame) -> DataFrame:
    return states.selectExpr("portfolio_id", "inline(positions)")


def get_asset_balances(balances: DataFrame) -> DataFrame:
    """Return the non-cash balances, keyed by portfolio and the asset's trading pair."""
    assets = balances.filter(f"currency <> '{CASH_CURRENCY}'")
    return assets.selectExpr(
        "portfolio_id", f"currency || '-{CASH_CURRENCY}' AS pair", "amount"
    )


def mark_to_market(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each position's market value and unrealized PnL at its pair's latest quote; null without a valid price."""
    priced = positions.join(
        lookup_table(quotes.filter("price > 0").select("pair", "price")), "pair", "left"
    )
    valuation_exprs = (
        "quantity * price AS market_value",
        "(price - entry_price) * quantity AS pnl",
    )
    return priced.selectExpr(*positions.columns, "price", *valuation_exprs)


def summarize_engine_health(states: DataFrame) -> DataFrame:
    """Return one row per engine. ``status`` is 0 if trading, 1 if the circuit breaker has tripped and 2 if disabled."""
    return states.select(
        "portfolio_id",
        "saved_at",
        round_total("cash_balance").alias("cash_balance"),
        expr("coalesce(array_size(positions), 0) AS open_positions"),
        round_total(EQUITY_AT_COST).alias("equity"),
        expr(
            "CASE WHEN NOT trading_enabled THEN 2 WHEN circuit_broken THEN 1 ELSE 0 END AS status"
        ),
    )


def reconcile(
    states: DataFrame,
    balances: DataFrame,
    buys: DataFrame,
    config: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Compare saved states with the ledger's balances for each holding. The ledger is the source of truth.

    Cash has status ``ok`` or ``drift``. A position held in the ledger is ``ok``, or ``ghost`` if it is missing from
    the engine's state. Otherwise it is ``closed``, ``flat`` (not held locally either) or ``orphan`` (missing from
    the ledger). Portfolios that are absent from the ledger are excluded.
    """
    cash = (
        balances.filter(f"currency = '{CASH_CURRENCY}'")
        .join(states, "portfolio_id", "left")
        .selectExpr(
            "portfolio_id",
            "amount",
            f"coalesce(cash_balance, {double(config.starting_cash)}) AS local_amount",
        )
        .withColumns(
            {
                "holding": lit(CASH_CURRENCY),
                "drift": round_total("abs(local_amount - amount)"),
            }
        )
        .withColumn(
            "status",
            expr(
                f"IF(abs(local_amount - amount) > {double(DRIFT_TOLERANCE)}, 'drift', 'ok')"
            ),
        )
    )
    status = """CASE WHEN amount > 0 THEN IF(quantity IS NULL, 'ghost', 'ok')
                     WHEN amount IS NULL THEN 'orphan'
                     ELSE IF(quantity IS NULL, 'flat', 'closed') END AS status"""
    positions = (
        open_positions(states.join(cash, "portfolio_id", "left_semi"))
        .join(get_asset_balances(balances), _HOLDING_KEY, "full")
        .join(buys.select(*_HOLDING_KEY, "price"), _HOLDING_KEY, "left")
        .selectExpr(
            "portfolio_id",
            "pair AS holding",
            "quantity AS local_amount",
            "IF(amount > 0, amount, 0D) AS amount",
            "IF(amount > 0, coalesce(price, entry_price, 0D), 0D) AS entry_price",
            "double(NULL) AS drift",
            status,
        )
    )
    return positions.unionByName(cash, allowMissingColumns=True)


def apply_state_corrections(
    states: DataFrame, reconciliation: DataFrame, saved_at: Column
) -> DataFrame:
    """Upsert ``reconcile`` results into ``states``. Trading flags and portfolios without results are unchanged."""
    position = "IF(drift IS NULL AND amount > 0, struct(holding AS pair, amount AS quantity, entry_price), NULL)"
    corrections = reconciliation.groupBy("portfolio_id").agg(
        expr("max(IF(drift IS NULL, NULL, amount)) AS ledger_cash"),
        expr(f"sort_array(collect_list({position})) AS ledger_positions"),
    )
    merged = states.join(
        corrections.withColumn("corrected_at", saved_at), "portfolio_id", "full"
    )
    return merged.selectExpr(
        "portfolio_id",
        "coalesce(corrected_at, saved_at) AS saved_at",
        "coalesce(ledger_cash, cash_balance) AS cash_balance",
        "coalesce(ledger_positions, positions) AS positions",
        "IF(cash_balance IS NULL, true, trading_enabled) AS trading_enabled",
        "IF(cash_balance IS NULL, false, circuit_broken) AS circuit_broken",
    )
