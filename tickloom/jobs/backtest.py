"""Backtest the threshold strategy on out-of-sample candles held out from its pattern index."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from tickloom.functions.times import iso_time
from tickloom.operators.candles import get_latest_candles, usable_candles
from tickloom.operators.decisions import build_threshold_intents
from tickloom.operators.matching import (
    SIGNAL_METRIC_COLUMNS,
    PatternIndex,
    summarize_matches,
)
from tickloom.operators.patterns import TrainTestSplit
from tickloom.operators.scoring import StrategyResult, score_round_trips
from tickloom.operators.sweep import (
    build_grid_table,
    build_grid_round_trips,
    filter_top_and_bottom,
    rank_results,
)
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import (
    PatternConfig,
    TradingConfig,
    SignalThresholds,
    threshold_grid,
)
from tickloom.sources import schemas
from tickloom.sources.candle_store import read_candle_files
from tickloom.sources.tables import SnapshotTable, export_json

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 10
# Signals are means of rounded outcomes, so a signal exactly at a threshold may miss it due to rounding error.
SCORE_TOLERANCE = 1e-9

_SWEEP_METRICS = (
    "net_pnl",
    "return_pct",
    "buys + sells AS total_trades",
    "win_rate",
    "sharpe_ratio",
    "max_drawdown_pct",
    "total_fees",
    "limit_breached",
)


def compute_signals(
    spark: SparkSession,
    candles: str,
    output: str,
    max_candles: int | None = None,
    shape: PatternConfig = PatternConfig(),
) -> DataFrame:
    """Compute and store a signal for each test minute, using an index built only from the training period."""
    history_df = read_candle_files(spark, candles)
    if max_candles is not None:
        history_df = checkpoint(
            get_latest_candles(usable_candles(history_df), max_candles)
        )
    split = TrainTestSplit(history_df, shape)
    index = PatternIndex(split.train_patterns, NUM_NEIGHBOURS, SIGNAL_METRIC_COLUMNS)
    signals_table = SnapshotTable(spark, f"{output}/signals", schemas.SIGNALS)

    def export_split_metadata() -> None:
        metadata_df = spark.sql(f"SELECT {index.size}L AS index_size").withColumn(
            "cutoff", split.cutoff
        )
        cutoff = (
            export_json(metadata_df, f"{output}/split")
            .select(iso_time("cutoff"))
            .first()[0]
        )
        log.info(
            "training ends at %s and gives an index of %d patterns", cutoff, index.size
        )

    def write_signals() -> None:
        signals_table.replace(
            summarize_matches(index.search(split.test_queries, point_in_time=True))
        )

    run_concurrently(spark, export_split_metadata, write_signals)
    return signals_table.read()


def backtest(
    spark: SparkSession,
    candles: str,
    output: str,
    sweep: bool = False,
    max_candles: int | None = None,
    thresholds: SignalThresholds = SignalThresholds(),
    terms: TradingConfig = TradingConfig(),
    shape: PatternConfig = PatternConfig(),
) -> DataFrame:
    """Backtest one set of thresholds, or sweep the full parameter grid, and export the results as JSON."""
    signals_df = compute_signals(spark, candles, output, max_candles, shape)
    return (
        _run_parameter_sweep(signals_df, output, terms)
        if sweep
        else _export_report(signals_df, output, thresholds, terms)
    )


def _export_report(
    signals_df: DataFrame,
    output: str,
    thresholds: SignalThresholds,
    terms: TradingConfig,
) -> DataFrame:
    result = StrategyResult(
        build_threshold_intents(signals_df, thresholds, terms, SCORE_TOLERANCE), terms
    )
    map_entries_df = result.by_pair().selectExpr(
        "pair", "struct(* EXCEPT (pair)) AS result"
    )
    per_pair_df = map_entries_df.selectExpr(
        "map_from_entries(sort_array(collect_list(struct(pair, result))))"
    )
    report_df = result.scorecard().select(
        struct(
            *(lit(value).alias(name) for name, value in asdict(thresholds).items())
        ).alias("params"),
        expr("struct(*) AS summary"),
        per_pair_df.scalar().alias("per_pair"),
    )
    return export_json(report_df, f"{output}/report").select("summary.*")


def _run_parameter_sweep(
    signals_df: DataFrame, output: str, terms: TradingConfig
) -> DataFrame:
    grid = threshold_grid()
    grid_df = build_grid_table(signals_df.sparkSession, grid)
    scorecards_df = score_round_trips(
        build_grid_round_trips(signals_df, grid, terms, SCORE_TOLERANCE), grid_df, terms
    )
    ranked_df = export_json(
        rank_results(scorecards_df.selectExpr(*grid_df.columns, *_SWEEP_METRICS)),
        f"{output}/sweep",
    )
    export_json(
        filter_top_and_bottom(ranked_df).sortWithinPartitions("rank"),
        f"{output}/leaderboard",
    )
    return ranked_df.drop("rank")
