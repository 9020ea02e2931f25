"""Apply shared market decisions to many trading engines, each with its own watchlist, positions and controls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tickloom.functions.times import utc_day
from tickloom.operators.ledger import IS_BUY
from tickloom.operators.ordered import last_by
from tickloom.operators.portfolios import open_positions
from tickloom.operators.positions import filter_actionable_intents
from tickloom.session import checkpoint, lookup_table, spread

ENGINE_KEY = ("portfolio_id", "pair")
COHORT_ENGINES = 1_000

_CONTROL_COLUMNS = ("was_enabled", "switches", "tripped_on")


def build_engine_controls(
    saved_states: DataFrame, switch_events: DataFrame
) -> DataFrame:
    """Build each engine's controls: the saved ``was_enabled`` flag, later ``switches`` and the breaker's ``tripped_on`` day.

    Kill switch events with a null ``portfolio_id`` apply to all engines. Events are manual, so the arrays stay small.
    """
    collect_events = expr("collect_list(struct(ts, arrival, trading_enabled))")
    portfolio_events = switch_events.groupBy("portfolio_id").agg(
        collect_events.alias("own")
    )
    global_events = (
        switch_events.filter("portfolio_id IS NULL").agg(collect_events).scalar()
    )
    return saved_states.join(portfolio_events, "portfolio_id", "left").select(
        "portfolio_id",
        col("trading_enabled").alias("was_enabled"),
        concat(coalesce("own", array()), global_events).alias("switches"),
        when(col("circuit_broken"), utc_day("saved_at")).alias("tripped_on"),
    )


def with_controls(df: DataFrame, controls: DataFrame, as_of_time: Column) -> DataFrame:
    """Set each row's ``trading_enabled`` and ``circuit_broken`` to its engine's values at ``as_of_time``.

    The latest kill switch event up to that time applies. A circuit breaker saved as tripped stays tripped for that day.
    """
    latest_switch = "array_max(filter(switches, s -> s.ts <= moment))"
    return (
        df.join(controls, "portfolio_id", "left")
        .withColumn("moment", as_of_time)
        .withColumn(
            "trading_enabled",
            expr(f"coalesce({latest_switch}.trading_enabled, was_enabled, true)"),
        )
        .withColumn(
            "circuit_broken",
            coalesce(utc_day("moment") <= col("tripped_on"), isnotnull("tripped_on")),
        )
        .drop("moment", *_CONTROL_COLUMNS)
    )


def build_engine_intents(
    decisions: DataFrame, watchlists: DataFrame, states: DataFrame, controls: DataFrame
) -> DataFrame:
    """Build per-engine trade intents. An engine enters only pairs on its watchlist, but can exit any open position.

    Entries blocked by market-level risk checks stay blocked. The engine's kill switch and circuit breaker also apply.
    """
    tracked_pairs = watchlists.withColumn("watched", lit(True)).unionByName(
        open_positions(states), True
    )
    engine_pairs = tracked_pairs.groupBy(*ENGINE_KEY).agg(
        expr("count(watched) > 0 AS watched")
    )
    intents = spread(engine_pairs, *ENGINE_KEY).join(
        lookup_table(filter_actionable_intents(decisions)), "pair"
    )
    reason = """CASE WHEN NOT trading_enabled OR block_reason = 'kill_switch' THEN 'kill_switch'
                     WHEN circuit_broken THEN 'drawdown' ELSE block_reason END"""
    return (
        with_controls(intents, controls, col("ts"))
        .withColumn("block_reason", expr(reason))
        .withColumn(
            "refused",
            expr("watched AND (wants_entry OR refused) AND block_reason IS NOT NULL"),
        )
        .withColumn(
            "wants_entry", expr("watched AND wants_entry AND block_reason IS NULL")
        )
        .select("portfolio_id", *decisions.columns)
    )


class EngineCohorts:
    """Cohorts of engines that behave identically for a pair, each with one representative engine.

    An engine's behaviour for a pair depends only on its watchlist, whether it has an open position, and its controls.
    Only the representatives, exposed as ``watchlists``, ``states`` and ``controls``, need to be joined to decisions.
    Engines on a skewed pair are hash-bucketed to cap each cohort at roughly ``size`` members.
    """

    def __init__(
        self,
        watchlists: DataFrame,
        states: DataFrame,
        controls: DataFrame,
        size: int = COHORT_ENGINES,
    ):
        tracked_pairs = watchlists.withColumn("watched", lit(True)).unionByName(
            open_positions(states), True
        )
        bucket_counts = lookup_table(
            tracked_pairs.groupBy("pair").agg(
                expr(f"ceil(count(*) / {size}) AS shares")
            )
        )
        engine_pairs = tracked_pairs.groupBy(*ENGINE_KEY).agg(
            expr("count(watched) > 0 AS watched"),
            expr("max(IF(quantity > 0, quantity, NULL)) AS held"),
        )
        self._cohorts = checkpoint(
            engine_pairs.join(bucket_counts, "pair")
            .join(controls, "portfolio_id", "left")
            .withColumns(
                {
                    "holds": isnotnull("held"),
                    "share": expr("pmod(xxhash64(portfolio_id), shares)"),
                }
            )
            .groupBy("pair", "share", "watched", "holds", *_CONTROL_COLUMNS)
            .agg(
                expr(
                    "sort_array(collect_list(struct(portfolio_id AS member, held))) AS members"
                )
            )
            .withColumn("portfolio_id", monotonically_increasing_id())
        )
        positions = "IF(holds, array(struct(pair, members[0].held AS quantity)), NULL) AS positions"
        self.watchlists = self._cohorts.filter("watched").select(*ENGINE_KEY)
        self.states = self._cohorts.selectExpr("portfolio_id", positions)
        self.controls = lookup_table(
            self._cohorts.select("portfolio_id", *_CONTROL_COLUMNS)
        )

    def member_entries(self, entries: DataFrame) -> DataFrame:
        """Fan out each representative's log entries to all cohort members, dropping ``order_id``.

        If the cohort starts with an open position, its first entry is a sell that uses each member's own quantity.
        """
        entries = entries.drop("order_id")
        return (
            spread(entries, "portfolio_id")
            .withColumn(
                "is_first",
                expr("row_number() OVER (PARTITION BY portfolio_id ORDER BY ts) = 1"),
            )
            .join(
                self._cohorts.select("portfolio_id", "members").hint("merge"),
                "portfolio_id",
            )
            .selectExpr("*", "inline(members)")
            .withColumn("portfolio_id", col("member"))
            .withColumn(
                "quantity", expr("IF(is_first, coalesce(held, quantity), quantity)")
            )
            .select(entries.columns)
        )


def apply_trades_to_states(states: DataFrame, trades: DataFrame) -> DataFrame:
    """Update each engine's cash balance and open positions from its cleared trades."""
    position_updates = trades.selectExpr(
        *ENGINE_KEY,
        "arrival",
        f"IF({IS_BUY}, quantity, 0D) AS quantity",
        "price AS entry_price",
    )
    initial_positions = open_positions(states).withColumn("arrival", lit(-(2**63)))
    latest_positions = last_by(
        initial_positions.unionByName(position_updates), ENGINE_KEY, "arrival"
    )
    positions = (
        latest_positions.filter("quantity > 0")
        .groupBy("portfolio_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(pair, quantity, entry_price))) AS held"
            )
        )
    )
    cash_flows = trades.groupBy("portfolio_id").agg(
        expr(f"sum(IF({IS_BUY}, -total_cost, total_cost)) AS flow")
    )
    return (
        states.join(positions, "portfolio_id", "left")
        .join(cash_flows, "portfolio_id", "left")
        .withColumn("cash_balance", expr("cash_balance + coalesce(flow, 0D)"))
        .withColumn("positions", expr("coalesce(held, array())"))
        .select(states.columns)
    )
