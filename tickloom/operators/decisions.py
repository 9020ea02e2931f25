"""Trading rules that convert signals into the intent flags ``wants_entry`` and ``wants_exit``.

The consensus rule requires the pattern signal, sentiment and risk checks to agree. The threshold rule uses only
the pattern signal, so it can be backtested on any candle history. Both also set ``refused`` on candidate entries
that were blocked only by a risk check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tickloom.functions.numbers import double
from tickloom.functions.times import (
    DAY,
    MINUTE,
    ceil_time,
    period_number,
    seconds_between,
)
from tickloom.operators.commentary import with_sentiment
from tickloom.operators.ordered import as_of_join, last_by
from tickloom.operators.trends import PriceClock
from tickloom.settings import StalenessLimits, TradingConfig, SignalThresholds

SCORE_COLUMNS = ("similarity", "avg_outcome", "avg_max_outcome")


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Deduplicate a signal or commentary feed by timestamp and pair, keeping the last record received."""
    return last_by(feed, ["ts", "pair"], "arrival")


def get_tradable_signals(feed: DataFrame) -> DataFrame:
    """Return the latest revision of each signal if its price is positive. Missing scores default to 0."""
    return (
        get_latest_revisions(feed)
        .filter("price > 0")
        .fillna(0.0, SCORE_COLUMNS)
        .select("pair", "ts", "price", *SCORE_COLUMNS)
    )


def _get_latest_per_minute(feed: DataFrame, *columns: str) -> DataFrame:
    """Downsample a feed to the latest record per pair and minute, rounding timestamps up to the minute."""
    latest = F.max(struct("ts", "arrival", *columns)).alias("latest")
    per_minute = feed.groupBy("pair", ceil_time("ts", MINUTE).alias("minute")).agg(
        latest
    )
    return per_minute.selectExpr(
        "pair",
        "minute AS ts",
        "latest.ts AS read_at",
        *(f"latest.{name}" for name in columns),
    )


def signal_context(
    clock: PriceClock, signals: DataFrame, narratives: DataFrame
) -> DataFrame:
    """Return each pair's latest price, signal and sentiment as of every minute, with no staleness limit."""
    return clock.sample(
        signal=_get_latest_per_minute(signals, *SCORE_COLUMNS),
        comment=_get_latest_per_minute(with_sentiment(narratives), "sentiment"),
    ).selectExpr(
        "pair",
        "ts",
        "price",
        "price_ts",
        "signal.read_at AS signal_ts",
        *(f"coalesce(signal.{name}, 0D) AS {name}" for name in SCORE_COLUMNS),
        "coalesce(comment.sentiment, 'Unknown') AS sentiment",
    )


def entry_gates(
    context: DataFrame,
    minutes: DataFrame,
    gate_status: DataFrame,
    thresholds: SignalThresholds = SignalThresholds(),
    limits: StalenessLimits = StalenessLimits(),
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Add ``block_reason``, the first risk check that blocks an entry. Checks that evaluate to null do not block.

    ``minutes`` must contain each possible ``ts`` of ``context`` exactly once. Passing it in avoids recomputing ``context``.
    """
    status_by_minute = as_of_join(
        minutes, {"status": gate_status}, [], "ts", period_number("ts", DAY)
    )
    min_viable_gain = double(terms.trip_cost_pct * thresholds.min_viability_ratio)
    block_conditions = {
        "kill_switch": "NOT status.trading_enabled",
        "drawdown": "status.circuit_broken",
        "stale_signal": f"signal_age_s > {double(limits.signal_age_s)}",
        "stale_price": f"price_age_s > {double(limits.price_age_s)}",
        "no_signal_heartbeat": f"status.signal_lag_s > {double(limits.signal_lag_s)}",
        "no_heartbeat": f"status.price_lag_s > {double(limits.price_lag_s)}",
        "uneconomic": f"avg_max_outcome > 0 AND avg_max_outcome < {min_viable_gain}",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in block_conditions.items()
    )
    return (
        context.join(status_by_minute, "ts", "left")
        .withColumns(
            {
                f"{feed}_age_s": seconds_between(f"{feed}_ts", "ts")
                for feed in ("signal", "price")
            }
        )
        .selectExpr(*context.columns, f"CASE {when_clauses} END AS block_reason")
    )


def build_consensus_intents(
    gated_context: DataFrame, thresholds: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Flag entries on a similar, profitable pattern with Bullish sentiment. Risk checks never block exits."""
    has_consensus = (
        f"similarity >= {double(thresholds.enter_similarity)} AND sentiment = 'Bullish'"
    )
    return gated_context.selectExpr(
        "*",
        f"{has_consensus} AND block_reason IS NULL AND avg_outcome > 0 AS wants_entry",
        f"similarity < {double(thresholds.exit_similarity)} OR sentiment = 'Bearish' AS wants_exit",
        f"{has_consensus} AND block_reason IS NOT NULL AS refused",
    )


def build_entry_conditions(
    thresholds: SignalThresholds, terms: TradingConfig, tolerance: float
) -> dict[str, str]:
    """Build the threshold rule's SQL entry predicates. Scores within ``tolerance`` of a threshold count as equal to it."""
    min_viable_gain = terms.trip_cost_pct * thresholds.min_viability_ratio
    return {
        "similar": f"similarity >= {double(thresholds.enter_similarity - tolerance)}",
        "gainful": f"avg_outcome > {double(max(thresholds.min_outcome_pct, 0) + tolerance)}",
        "viable": f"avg_max_outcome > 0 AND avg_max_outcome >= {double(min_viable_gain - tolerance)}",
    }


def build_exit_condition(thresholds: SignalThresholds, tolerance: float) -> str:
    return f"similarity < {double(thresholds.exit_similarity - tolerance)}"


def build_threshold_intents(
    signals: DataFrame,
    thresholds: SignalThresholds = SignalThresholds(),
    terms: TradingConfig = TradingConfig(),
    tolerance: float = 0.0,
) -> DataFrame:
    """Flag entries on a similar pattern with an expected gain that can cover costs, and exits when similarity drops."""
    conditions = build_entry_conditions(thresholds, terms, tolerance)
    is_candidate = f"{conditions['similar']} AND {conditions['gainful']}"
    return signals.withColumn("viable", expr(conditions["viable"])).selectExpr(
        "*",
        f"{is_candidate} AND viable AS wants_entry",
        f"{build_exit_condition(thresholds, tolerance)} AS wants_exit",
        f"{is_candidate} AND NOT viable AS refused",
    )
