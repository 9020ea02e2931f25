"""Trade on the consensus of prices, pattern signals, sentiment and risk gates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, unix_seconds

from tickloom.functions.times import DAY, collect_time_literal, floor_time
from tickloom.operators import positions
from tickloom.operators.decisions import (
    SCORE_COLUMNS,
    build_consensus_intents,
    entry_gates,
    signal_context,
)
from tickloom.operators.ordered import last_by
from tickloom.operators.trends import PriceClock
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import StalenessLimits, TradingConfig, SignalThresholds
from tickloom.sources import schemas
from tickloom.sources.archive import read_archive
from tickloom.sources.inputs import Location, read_source
from tickloom.sources.messages import MessageLog, decode_messages
from tickloom.sources.tables import AppendTable, SnapshotTable

_DECISIONS_SCHEMA = f"{schemas.DECISIONS}, price_ts TIMESTAMP, signal_ts TIMESTAMP, avg_outcome DOUBLE, avg_max_outcome DOUBLE"


class _PortfolioEngine:
    """Manages one portfolio's decisions, published orders, log of submitted and blocked entries, and open positions."""

    def __init__(
        self, spark: SparkSession, path: str, portfolio_id: int, terms: TradingConfig
    ):
        self._spark = spark
        self._portfolio_id = portfolio_id
        self._terms = terms
        self.decisions = AppendTable(spark, f"{path}/decisions", _DECISIONS_SCHEMA)
        self.last_decisions = SnapshotTable(
            spark, f"{path}/last_decisions", _DECISIONS_SCHEMA
        )
        self.orders = MessageLog(spark, f"{path}/orders")
        self.trade_log = AppendTable(spark, f"{path}/trade_log", schemas.TRADE_LOG)
        self.positions = SnapshotTable(spark, f"{path}/positions", schemas.POSITIONS)

    def act_on_stored_decisions(self) -> None:
        version = self.decisions.last_version()
        current_positions = self.positions.read()
        if version == self.positions.last_version():
            return
        decisions = self.decisions.read_batch(version).withColumn(
            "portfolio_id", expr(f"{self._portfolio_id}L")
        )
        tracked_intents = checkpoint(
            positions.track_positions(
                positions.filter_actionable_intents(decisions), held=current_positions
            )
        )
        orders = positions.place_orders(
            tracked_intents, f"consensus/{self._portfolio_id}", self._terms
        )
        log_entries = positions.build_trade_log_entries(
            orders, positions.get_blocked_entries(tracked_intents, self._terms)
        )
        latest_decisions = last_by(
            self.last_decisions.read().unionByName(decisions.drop("portfolio_id")),
            ["pair"],
            "ts",
        )
        run_concurrently(
            self._spark,
            lambda: self.last_decisions.replace(latest_decisions, version),
            lambda: self.orders.publish(positions.order_requests(orders), version),
            lambda: self.trade_log.append(log_entries, version),
        )
        self.positions.replace(
            positions.advance_positions(current_positions, decisions, orders), version
        )


def trade_on_consensus(
    spark: SparkSession,
    ticks: str,
    signals: Location,
    narratives: Location,
    gate_status: Location,
    output: str,
    portfolio_id: int = 1,
    until: datetime | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
    limits: StalenessLimits = StalenessLimits(),
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Compute decisions for unprocessed minutes, publish the resulting orders, and return all orders to date.

    Decisions are committed first and positions last. An interrupted run is first completed from its stored
    decisions, so orders, trade log and positions stay consistent even if new input has arrived since.
    Inputs are read only from the day of the last decision onward.
    """
    engine = _PortfolioEngine(spark, output, portfolio_id, terms)
    engine.act_on_stored_decisions()

    inputs = (
        read_archive(spark, ticks),
        read_source(spark, signals, schemas.SIGNAL_FEED),
        read_source(spark, narratives, schemas.NARRATIVES),
    )
    last_decisions = engine.last_decisions.read()
    since = None
    if not last_decisions.isEmpty():
        since = collect_time_literal(last_decisions, "max(ts)")
        inputs = _get_incremental_inputs(last_decisions, *inputs)
    clock = PriceClock(inputs[0], since)
    status = read_source(spark, gate_status, schemas.GATE_STATUS)
    gated_context = entry_gates(
        signal_context(clock, *inputs[1:]),
        clock.minutes(),
        status,
        thresholds,
        limits,
        terms,
    )
    pending = gated_context.join(engine.positions.read(), "pair", "left").filter(
        "decided_through IS NULL OR ts > decided_through"
    )
    if until is not None:
        pending = pending.filter(col("ts") <= until)
    engine.decisions.append(build_consensus_intents(pending, thresholds))

    engine.act_on_stored_decisions()
    return decode_messages(engine.orders.read(), schemas.ORDER_REQUESTS)


def _get_incremental_inputs(
    last_decisions: DataFrame,
    ticks: DataFrame,
    signals: DataFrame,
    narratives: DataFrame,
) -> tuple[DataFrame, ...]:
    """Return the inputs from the last decision's day onward, with earlier state taken from each pair's last decision."""
    day_start = collect_time_literal(
        last_decisions.select(floor_time("max(ts)", DAY).alias("midnight")), "midnight"
    )
    start_date = date_from_unix_date((unix_seconds(day_start) / DAY).cast("int")).cast(
        "string"
    )

    def build_incremental_feed(
        feed: DataFrame, time_col: str, *state_cols: str | Column
    ) -> DataFrame:
        prior_state = last_decisions.select("pair", *state_cols).filter(
            col(time_col) < day_start
        )
        return feed.filter(col(time_col) >= day_start).unionByName(
            prior_state, allowMissingColumns=True
        )

    prior_minute = (day_start - expr("INTERVAL 1 MINUTE")).alias("ts")
    recent_ticks = ticks.filter(
        expr("dt IS NULL OR dt = ''") | (col("dt") >= start_date)
    )
    return (
        build_incremental_feed(
            recent_ticks, "event_time", "price", expr("price_ts AS event_time")
        ),
        build_incremental_feed(signals, "ts", expr("signal_ts AS ts"), *SCORE_COLUMNS),
        build_incremental_feed(
            narratives,
            "ts",
            prior_minute,
            expr("'Sentiment: ' || sentiment AS narrative"),
        ),
    )
