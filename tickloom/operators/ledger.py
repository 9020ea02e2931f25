"""Clear orders into trades, aggregate trades into balances, and audit both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, sequence, when

from tickloom.functions.numbers import double, round_total, snap_to_zero
from tickloom.functions.parsing import parse_time
from tickloom.functions.times import MINUTE, period_number, seconds_between, shift_time
from tickloom.operators.ordered import (
    as_of_join,
    assign_balanced_blocks,
    last_by,
    with_running_aggregates,
    top_per_key,
)
from tickloom.session import checkpoint, lookup_table
from tickloom.settings import TradingConfig

CASH_CURRENCY = "USD"
# Any other side, including null, is cleared as a sell.
IS_BUY = "side <=> 'BUY'"
IS_COMPLETE_ORDER = "order_id IS NOT NULL AND pair IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL"


def clear_orders(
    orders: DataFrame, terms: TradingConfig = TradingConfig()
) -> DataFrame:
    """Compute each order's fill price, fee and total cost. Slippage is always adverse, and fees apply to the fill value."""
    fill_price = f"price * IF({IS_BUY}, {double(1 + terms.slippage)}, {double(1 - terms.slippage)})"
    return orders.withColumn("event_time", parse_time("time")).selectExpr(
        "arrival",
        "order_id AS trade_id",
        "portfolio_id",
        "pair",
        "side",
        "price",
        f"{fill_price} AS fill_price",
        "quantity",
        f"{fill_price} * quantity * {double(terms.fee)} AS fee",
        f"{fill_price} * quantity * IF({IS_BUY}, {double(1 + terms.fee)}, {double(1 - terms.fee)}) AS total_cost",
        "signal_similarity",
        "signal_sentiment",
        "event_time",
    )


def current_trades(journal: DataFrame) -> DataFrame:
    """Deduplicate the journal by ``trade_id``, keeping the last version written."""
    return last_by(journal, ["trade_id"], "arrival")


def build_cleared_trades(
    orders: DataFrame, terms: TradingConfig = TradingConfig()
) -> DataFrame:
    """Clear complete orders into trades, keeping only the latest version of each order."""
    return current_trades(clear_orders(orders.filter(IS_COMPLETE_ORDER), terms))


def build_seed_entries(
    portfolios: DataFrame, terms: TradingConfig = TradingConfig()
) -> DataFrame:
    """Build one starting cash entry per distinct ``portfolio_id``."""
    cash_exprs = (
        f"'{CASH_CURRENCY}' AS currency",
        f"{double(terms.starting_cash)} AS amount",
    )
    return (
        portfolios.select("portfolio_id")
        .distinct()
        .selectExpr("*", "'seed' AS trade_id", "'seed' AS leg", *cash_exprs)
    )


def build_trade_entries(trades: DataFrame) -> DataFrame:
    """Unpivot each trade into signed cash and asset entries. Only ``complete`` entries should count towards balances."""
    cash_leg = f"'cash', '{CASH_CURRENCY}', IF({IS_BUY}, -total_cost, total_cost)"
    asset_leg = (
        f"'asset', replace(pair, '-{CASH_CURRENCY}'), IF({IS_BUY}, quantity, -quantity)"
    )
    legs = f"stack(2, {cash_leg}, {asset_leg}) AS (leg, currency, amount)"
    is_complete = "pair IS NOT NULL AND quantity IS NOT NULL AND total_cost IS NOT NULL AS complete"
    return trades.selectExpr("portfolio_id", "trade_id", legs, is_complete)


def build_balance_entries(
    journal: DataFrame, terms: TradingConfig = TradingConfig()
) -> DataFrame:
    """Build a journal's balance entries: two per complete current trade and one seed entry per portfolio."""
    legs = (
        build_trade_entries(current_trades(journal)).filter("complete").drop("complete")
    )
    return legs.unionByName(build_seed_entries(journal, terms))


def sum_balances(entries: DataFrame) -> DataFrame:
    """Sum ``amount`` per portfolio and currency, with counts of ``entries`` and trade ``legs``."""
    counts = (expr("count(*) AS entries"), expr("count_if(leg <> 'seed') AS legs"))
    return entries.groupBy("portfolio_id", "currency").agg(
        snap_to_zero("sum(amount)").alias("amount"), *counts
    )


def latest_buys(trades: DataFrame) -> DataFrame:
    """Return the latest buy per portfolio and pair. A null ``event_time`` is treated as the oldest."""
    buys = trades.filter("side = 'BUY' AND pair IS NOT NULL AND price IS NOT NULL")
    latest = top_per_key(
        buys,
        ["portfolio_id", "pair"],
        [desc("event_time"), desc("arrival")],
        1,
        "recency",
    )
    return latest.select(
        "portfolio_id", "pair", "trade_id", "event_time", "price", "quantity"
    )


def trade_audit(trades: DataFrame, terms: TradingConfig = TradingConfig()) -> DataFrame:
    """Summarise trade counts, fees and net cash flow per portfolio. An open position shows as a loss until it is sold."""
    return trades.groupBy("portfolio_id").agg(
        expr("count(*) AS total_trades"),
        expr("count_if(side = 'BUY') AS buys"),
        expr("count_if(side = 'SELL') AS sells"),
        round_total("coalesce(sum(fee), 0D)").alias("total_fees"),
        round_total(
            "coalesce(sum(IF(side = 'SELL', total_cost, -total_cost)), 0D)"
        ).alias("net_pnl"),
        expr(f"{double(terms.starting_cash)} AS starting_balance"),
    )


def get_sent_orders(trade_log: DataFrame) -> DataFrame:
    """Return the latest log entry for each sent order, excluding blocked entries."""
    return last_by(
        trade_log.filter("order_id IS NOT NULL AND NOT status <=> 'BLOCKED'"),
        ["order_id"],
        "arrival",
    )


def get_recent_entries(trade_log: DataFrame, n: int = 50) -> DataFrame:
    """Return each portfolio's last ``n`` log entries, sent or blocked, ranked by ``recency`` (1 is the newest)."""
    recent = top_per_key(trade_log, ["portfolio_id"], [desc("arrival")], n, "recency")
    return recent.selectExpr(
        "portfolio_id", "recency", "* EXCEPT (arrival, portfolio_id, recency)"
    )


def find_unmatched_trades(trade_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile engine logs against the ledger, returning each mismatched trade ID and its discrepancy type."""
    comparison_struct = "struct(portfolio_id, pair, side, price, quantity)"
    logged_orders = get_sent_orders(trade_log).selectExpr(
        "order_id AS trade_id", f"{comparison_struct} AS logged"
    )
    joined = logged_orders.join(
        trades.selectExpr("trade_id", f"{comparison_struct} AS booked"),
        "trade_id",
        "full",
    )
    return joined.filter("NOT logged <=> booked").selectExpr(
        "trade_id",
        "coalesce(booked.portfolio_id, logged.portfolio_id) AS portfolio_id",
        "IF(booked IS NULL, 'not_cleared', IF(logged IS NULL, 'not_logged', 'differs')) AS problem",
        "logged.price * logged.quantity AS logged_value",
        "booked.price * booked.quantity AS ledger_value",
    )


def round_trips(trades: DataFrame) -> DataFrame:
    """Match each buy to the next trade in its portfolio and pair, if that trade is a sell, and compute P&L net of fees."""
    order_cols = ["event_time", "arrival"]
    fields = [*order_cols, "trade_id", "side", "price", "fee"]
    trades = trades.filter("side IN ('BUY', 'SELL')").dropna(
        subset=["pair", "event_time", "price", "quantity", "fee"]
    )
    trades = checkpoint(trades.select("portfolio_id", "pair", "quantity", *fields))
    next_trade_agg = {"next": (F.min, f"struct({', '.join(fields)})")}
    block_id = assign_balanced_blocks(trades, *order_cols)
    with_next = with_running_aggregates(
        trades,
        ["portfolio_id", "pair"],
        order_cols,
        block_id,
        next_trade_agg,
        exclusive=True,
        reverse=True,
    )
    return (
        with_next.filter("side = 'BUY'")
        .selectExpr("*", "IF(next.side = 'SELL', next, NULL) AS sale")
        .selectExpr(
            "trade_id AS buy_id",
            "portfolio_id",
            "pair",
            "event_time AS buy_time",
            "price AS buy_price",
            "quantity",
            "sale.trade_id AS sell_id",
            "sale.event_time AS sell_time",
            "sale.price AS sell_price",
            "coalesce((sale.price - price) * quantity - fee - sale.fee, 0D) AS pnl",
            "sale IS NULL AS is_open",
        )
    )


def _prefilter_ticks_before_trades(
    trades: DataFrame, ticks: DataFrame, lookback_s: int
) -> DataFrame:
    """Prune ticks before any shuffle, using per-minute bounds on the lookback windows of each pair's trades."""
    lookback_ranges = (
        trades.withColumn("since", shift_time("event_time", -lookback_s))
        .withColumn(
            "slot",
            explode(
                sequence(
                    period_number("since", MINUTE), period_number("event_time", MINUTE)
                )
            ),
        )
        .groupBy("pair", "slot")
        .agg(expr("min(since) AS since"), expr("max(event_time) AS until"))
    )
    candidate_ticks = ticks.withColumn(
        "slot", period_number("event_time", MINUTE)
    ).join(lookup_table(lookback_ranges), ["pair", "slot"])
    return candidate_ticks.filter("event_time BETWEEN since AND until").select(
        ticks.columns
    )


def fill_quality(
    trades: DataFrame, ticks: DataFrame, max_quote_age_s: int = 30
) -> DataFrame:
    """Compute each fill's slippage against the prevailing quote in basis points; null if the quote is missing or stale."""
    fills = trades.filter(
        "side IN ('BUY', 'SELL') AND pair IS NOT NULL AND event_time IS NOT NULL AND fill_price > 0"
    )
    fills = checkpoint(
        fills.select("trade_id", "pair", "side", "fill_price", "event_time")
    )
    ticks = _prefilter_ticks_before_trades(
        fills, ticks.filter("best_bid > 0 AND best_bid <= best_ask"), max_quote_age_s
    )
    dedup_order = [desc(name) for name in ("sequence", "best_bid", "best_ask")]
    quotes = top_per_key(ticks, ["event_time", "pair"], dedup_order, 1, "rank")
    quotes = checkpoint(quotes.select("pair", "event_time", "best_bid", "best_ask"))
    block_id = assign_balanced_blocks(
        quotes.unionByName(fills, allowMissingColumns=True), "event_time"
    )
    fills_with_quotes = as_of_join(
        fills, {"quote": quotes}, ["pair"], "event_time", block_id
    )
    fresh_quote = when(
        seconds_between("quote.event_time", "event_time") <= max_quote_age_s,
        col("quote"),
    )
    return (
        fills_with_quotes.withColumn("quote", fresh_quote)
        .withColumn(
            "touch_price", expr("IF(side = 'BUY', quote.best_ask, quote.best_bid)")
        )
        .withColumn(
            "cost_bps",
            expr(
                "IF(side = 'BUY', 1, -1) * (fill_price - touch_price) / touch_price * 10000"
            ),
        )
        .withColumn("quote_time", col("quote.event_time"))
        .select(
            "trade_id",
            "pair",
            "side",
            "fill_price",
            "quote_time",
            "touch_price",
            "cost_bps",
        )
    )
