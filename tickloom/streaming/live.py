"""The end-to-end live trading pipeline as a single restartable stream.

Each micro-batch of ticks runs through every stage:

    ticks -> candles -> pattern matches -> commentary -> gated decisions -> orders -> ledger -> engine states

The pipeline runs on event time: decisions for a minute are made once its candles have closed, a kill switch change
applies from its own timestamp, and engines are reconciled with the ledger when event time passes midnight. Orders,
the trade log and balances are therefore independent of micro-batch boundaries.

Cash and loss limits do not block orders, since that would make every order depend on all previous ones.
``limit_breached`` in the summary reports whether they would have.

Each batch's intermediate results and shuffle files are released as soon as they are no longer needed, so processing
a large backlog uses little more disk space than the output tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import session
from tickloom.functions.times import DAY, floor_time, period_number
from tickloom.jobs.commentary import CommentaryTables
from tickloom.jobs.ledger import open_ledger, get_kill_switch_log
from tickloom.operators import positions
from tickloom.operators.commentary import (
    COMMENT_INTERVAL_MINUTES,
    LanguageModel,
    build_prompts,
    trend_follower,
)
from tickloom.operators.decisions import (
    SCORE_COLUMNS,
    build_consensus_intents,
    entry_gates,
    signal_context,
)
from tickloom.operators.engines import (
    ENGINE_KEY,
    EngineCohorts,
    apply_trades_to_states,
    build_engine_controls,
    build_engine_intents,
    with_controls,
)
from tickloom.operators.equity import breaches_limits, equity_curve
from tickloom.operators.ledger import (
    clear_orders,
    latest_buys,
    sum_balances,
    build_trade_entries,
)
from tickloom.operators.matching import summarize_matches
from tickloom.operators.portfolios import (
    apply_state_corrections,
    summarize_engine_health,
    open_positions,
    reconcile,
)
from tickloom.operators.trends import TREND_MINUTES, PriceClock, price_trend
from tickloom.settings import (
    StalenessLimits,
    MatchingConfig,
    PatternConfig,
    TradingConfig,
    SignalThresholds,
)
from tickloom.sources import schemas
from tickloom.sources.inputs import Location, read_source, stream_source
from tickloom.sources.ledger_store import Batch, Ledger
from tickloom.sources.messages import MessageLog
from tickloom.sources.tables import AppendTable, StateTable, create_empty_df
from tickloom.streaming.candles import LiveCandleAggregator
from tickloom.streaming.matches import LiveMatcher
from tickloom.streaming.runner import start_foreach_batch

TRADES_PER_PASS = 2_000_000

_STRATEGY = "live"


@dataclass
class _DecisionPipeline:
    """The stages shared by all engines, which turn ticks into one decision per pair and minute."""

    candles: LiveCandleAggregator
    matcher: LiveMatcher
    commentary: CommentaryTables
    recent_prices: StateTable
    decisions: AppendTable
    gate_status: Location
    model: LanguageModel
    thresholds: SignalThresholds
    limits: StalenessLimits
    terms: TradingConfig

    def decide(self, wire_ticks: DataFrame, version: int) -> tuple[DataFrame, Column]:
        """Write decisions for the minutes closed by this batch. Return them with the end of the last closed minute."""
        spark = wire_ticks.sparkSession
        closed_candles = self.candles.advance(wire_ticks, version)
        start_time = self.candles.closed_through(version - 1)
        end_time = self.candles.closed_through(version)
        is_new = coalesce(col("ts") > start_time, lit(True))
        clock = PriceClock(
            self._prices(closed_candles, version),
            start_time - expr(f"INTERVAL {TREND_MINUTES} MINUTES"),
            end_time,
        )

        new_match_sets, trends, _ = session.run_concurrently(
            spark,
            lambda: self.matcher.advance(closed_candles, version),
            lambda: session.checkpoint(
                price_trend(clock, COMMENT_INTERVAL_MINUTES).filter(is_new)
            ),
            lambda: self.recent_prices.replace(clock.recent_ticks(), version),
        )
        match_sets = self.matcher.latest.read(version - 1).unionByName(new_match_sets)
        responses = self.commentary.ask(
            build_prompts(trends, match_sets), self.model, version
        )
        responses = self.commentary.latest.read(version - 1).unionByName(responses)

        signals = summarize_matches(match_sets).selectExpr(
            "0L AS arrival", "pair", "known_at AS ts", *SCORE_COLUMNS
        )
        narratives = responses.selectExpr(
            "0L AS arrival", "pair", "ts", "answer AS narrative"
        )
        context = signal_context(clock, signals, narratives).filter(is_new)
        status = read_source(spark, self.gate_status, schemas.GATE_STATUS)
        gated_context = entry_gates(
            context, clock.minutes(), status, self.thresholds, self.limits, self.terms
        )
        self.decisions.append(
            build_consensus_intents(gated_context, self.thresholds), version
        )
        return self.decisions.read_batch(version), end_time

    def _prices(self, closed_candles: DataFrame, version: int) -> DataFrame:
        """Return the new closing prices as ticks, unioned with the earlier prices in the trend lookback window."""
        # A price timestamped exactly on the minute was not yet available when that minute's decision was made.
        event_time_expr = (
            "greatest(closed_at, window_start + INTERVAL 1 MICROSECOND) AS event_time"
        )
        new_prices = closed_candles.filter("close > 0").selectExpr(
            "pair", event_time_expr, "0L AS sequence", "close AS price"
        )
        return self.recent_prices.read(version - 1).unionByName(new_prices)


class TradingDesk:
    """Manages the trading engines' states, orders and ledger."""

    def __init__(
        self, spark: SparkSession, path: str, terms: TradingConfig = TradingConfig()
    ):
        self._spark = spark
        self._ledger_path = f"{path}/ledger"
        self._terms = terms
        self.ledger = Ledger(spark, self._ledger_path)
        self.orders = MessageLog(spark, f"{path}/orders")
        self.trade_log = AppendTable(spark, f"{path}/trade_log", schemas.TRADE_LOG)
        self.states = StateTable(spark, f"{path}/states", schemas.SAVED_STATES)
        self.first_states = AppendTable(
            spark, f"{path}/first_states", schemas.SAVED_STATES
        )
        self.outputs = [self.orders, self.trade_log, self.states]
        self._switches = get_kill_switch_log(spark, f"{path}/states")
        self._watchlists = create_empty_df(spark, schemas.WATCHLISTS)

    def open(
        self, saved_states: Location, journal: Location, watchlists: Location
    ) -> None:
        """Import historical trades and register each new engine with its saved state reconciled against them."""
        states = read_source(self._spark, saved_states, schemas.SAVED_STATES)
        self._watchlists = session.checkpoint(
            read_source(self._spark, watchlists, schemas.WATCHLISTS)
        )
        open_ledger(self._spark, journal, self._ledger_path, self._terms)
        self.ledger.seed(
            states.unionByName(self._watchlists, allowMissingColumns=True), self._terms
        )
        reconciled_states = self._reconciled(
            states, self.ledger.entries(), self.ledger.trades()
        )
        self.first_states.append(
            reconciled_states.join(
                self.first_states.read(), "portfolio_id", "left_anti"
            )
        )
        if self.states.last_version() is None:
            self.states.replace(self.first_states.read(), version=0)

    def trade(self, decisions: DataFrame, as_of: Column, version: int) -> None:
        """Log, publish and clear the orders generated from the decisions, and write the updated engine states.

        The trade log is written first and retries replay it, even if a kill switch changed between attempts.
        """
        batch, initial_states, states = (
            Batch("live", version),
            self.first_states.read(),
            self.states.read(version - 1),
        )
        states = states.unionByName(
            initial_states.join(states, "portfolio_id", "left_anti")
        )
        controls = session.lookup_table(
            build_engine_controls(initial_states, self._switches.read())
        )
        batch_log, day_col = create_empty_df(
            self._spark, schemas.TRADE_LOG
        ), period_number("ts", DAY)
        days = decisions.groupBy(day_col).agg(
            bool_or(col("ts") == floor_time("ts", DAY))
        )
        for day_number, has_midnight in sorted(days.collect()):
            if has_midnight:
                states = session.checkpoint(
                    self._at_midnight(states, self._cleared(batch_log), batch)
                )
            if self.trade_log.has(version):
                entries = self.trade_log.read_batch(version).filter(
                    day_col == day_number
                )
            else:
                entries = self._log_entries(
                    decisions.filter(day_col == day_number), states, controls
                )
            batch_log, states = batch_log.unionByName(entries), apply_trades_to_states(
                states, self._cleared(entries)
            )

        self.trade_log.append(batch_log, version)
        batch_log = self.trade_log.read_batch(version)
        states = with_controls(
            states.withColumn("saved_at", coalesce(as_of, "saved_at")), controls, as_of
        )
        session.run_concurrently(
            self._spark,
            lambda: self.orders.publish(
                positions.extract_order_requests(batch_log), version
            ),
            lambda: self.ledger.record(self._cleared(batch_log), "orders", batch),
            lambda: self.states.replace(states, version),
        )

    def summary(self) -> DataFrame:
        """Return one row per engine with its health and cumulative trading activity across all runs."""
        entries = self.trade_log.read()
        flagged_entries = entries.join(
            self._breaches().selectExpr("trade_id AS order_id", "true AS breach"),
            "order_id",
            "left",
        )
        activity = (
            flagged_entries.filter("status IS NULL")
            .groupBy("portfolio_id")
            .agg(
                expr("count_if(side = 'BUY') AS buys"),
                expr("count_if(side = 'SELL') AS sells"),
                expr("count(breach) > 0 AS limit_breached"),
            )
        )
        blocked_counts = entries.groupBy("portfolio_id").agg(
            expr("count(status) AS blocked")
        )
        engines = summarize_engine_health(self.states.read()).join(
            activity, "portfolio_id", "left"
        )
        return (
            engines.join(blocked_counts, "portfolio_id", "left").fillna(0).fillna(False)
        )

    def _breaches(self) -> DataFrame:
        """Return the ``trade_id`` of every recorded buy that breached its portfolio's limits."""
        # IDs compress poorly, so null out those that can be derived from the trade and restore them afterwards.
        derived_id = positions.order_id(_STRATEGY, ENGINE_KEY, "event_time")
        trades = self.ledger.trades().withColumn(
            "trade_id", nullif("trade_id", derived_id)
        )

        def find_breaches(trades: DataFrame) -> DataFrame:
            breaches = equity_curve(trades, self._terms).filter(
                breaches_limits(self._terms)
            )
            return breaches.select(coalesce("trade_id", derived_id).alias("trade_id"))

        with session.brief_shuffles(self._spark):
            return session.transform_in_passes(
                trades, "portfolio_id", find_breaches, TRADES_PER_PASS
            )

    def _log_entries(
        self, decisions: DataFrame, states: DataFrame, controls: DataFrame
    ) -> DataFrame:
        """Build trade log entries for all engines, adding order IDs after checkpointing."""
        entries = session.result_only(
            self._spark, lambda: self._entries_by_cohort(decisions, states, controls)
        )
        return entries.withColumn(
            "order_id",
            when(isnull("status"), positions.order_id(_STRATEGY, ENGINE_KEY)),
        )

    def _entries_by_cohort(
        self, decisions: DataFrame, states: DataFrame, controls: DataFrame
    ) -> DataFrame:
        cohorts = EngineCohorts(self._watchlists, states, controls)
        intents = positions.filter_actionable_intents(
            build_engine_intents(
                decisions, cohorts.watchlists, cohorts.states, cohorts.controls
            )
        )
        tracked_positions = session.checkpoint(
            positions.track_positions(
                intents, ENGINE_KEY, open_positions(cohorts.states)
            )
        )
        orders = positions.place_orders(
            tracked_positions, _STRATEGY, self._terms, ENGINE_KEY
        )
        blocked_entries = positions.get_blocked_entries(tracked_positions, self._terms)
        return cohorts.member_entries(
            positions.build_trade_log_entries(orders, blocked_entries)
        )

    def _cleared(self, entries: DataFrame) -> DataFrame:
        return clear_orders(positions.extract_order_requests(entries), self._terms)

    def _at_midnight(
        self, states: DataFrame, pending_trades: DataFrame, batch: Batch
    ) -> DataFrame:
        """Reconcile states against the ledger version preceding this batch plus the batch's pending trades."""
        previous_version = self.ledger.version_of(batch) - 1
        entries = self.ledger.entries(previous_version).unionByName(
            build_trade_entries(pending_trades).drop("complete")
        )
        return self._reconciled(
            states,
            entries,
            self.ledger.trades(previous_version)
            .drop("origin")
            .unionByName(pending_trades),
        )

    def _reconciled(
        self, states: DataFrame, entries: DataFrame, trades: DataFrame
    ) -> DataFrame:
        states = session.checkpoint(states)
        balances = session.checkpoint(sum_balances(entries))
        findings = reconcile(states, balances, latest_buys(trades), self._terms)
        return apply_state_corrections(states, findings, expr("timestamp(NULL)"))


def start_live_trading(
    spark: SparkSession,
    ticks: Location,
    history: str,
    index: str,
    gate_status: Location,
    saved_states: Location,
    journal: Location,
    watchlists: Location,
    output: str,
    checkpoint: str,
    model: LanguageModel = trend_follower,
    thresholds: SignalThresholds = SignalThresholds(),
    limits: StalenessLimits = StalenessLimits(),
    terms: TradingConfig = TradingConfig(),
    matching: MatchingConfig = MatchingConfig(),
    shape: PatternConfig = PatternConfig(),
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Run the full pipeline, from ticks to reconciled positions, on each micro-batch.

    ``watchlists`` lists the pairs each portfolio trades and is read on every startup. The gate status and any
    ``kill-switch`` events for ``output/states`` are reloaded in every micro-batch.
    """
    desk = TradingDesk(spark, output, terms)
    with session.brief_shuffles(spark):
        matcher, _ = session.run_concurrently(
            spark,
            lambda: LiveMatcher(
                spark, history, index, f"{output}/matches", checkpoint, matching, shape
            ),
            lambda: desk.open(saved_states, journal, watchlists),
        )
    pipeline = _DecisionPipeline(
        LiveCandleAggregator(spark, f"{output}/candles", checkpoint),
        matcher,
        CommentaryTables(spark, f"{output}/commentary"),
        StateTable(spark, f"{checkpoint}/recent_prices", schemas.PRICES),
        AppendTable(spark, f"{output}/decisions", schemas.DECISIONS),
        gate_status,
        model,
        thresholds,
        limits,
        terms,
    )

    def process_batch(wire_ticks: DataFrame, version: int) -> None:
        # The micro-batch belongs to the stream's cloned SparkSession, so configure both sessions.
        with session.brief_shuffles(spark), session.brief_shuffles(
            wire_ticks.sparkSession
        ):
            with session.scratch_space(spark):
                decisions, as_of = pipeline.decide(wire_ticks, version)
            with session.scratch_space(spark):
                desk.trade(decisions, as_of, version)

    outputs = [
        *pipeline.candles.outputs,
        *matcher.outputs,
        pipeline.decisions,
        *desk.outputs,
    ]
    return start_foreach_batch(
        stream_source(spark, ticks, schemas.WIRE_TICKS),
        process_batch,
        outputs,
        checkpoint,
        every,
    )
