"""Queries that evaluate the performance of strategies, signals and narratives."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backtest import backtest
from tickloom.operators import calibration, sweep
from tickloom.operators.decisions import build_threshold_intents, get_tradable_signals
from tickloom.operators.scoring import StrategyResult
from tickloom.session import new_working_dir
from tickloom.settings import SignalThresholds, threshold_grid
from tickloom.sources.inputs import read_table, table_path


def _load_tradable_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_tradable_signals(read_table(spark, data_dir, "signal_feed"))


def scorecard(
    spark: SparkSession,
    data_dir: str,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Compute PnL, fees, wins, drawdown and Sharpe ratio for the threshold rule on the recorded signals."""
    return StrategyResult(
        build_threshold_intents(_load_tradable_signals(spark, data_dir), thresholds)
    ).scorecard()


def pair_breakdown(
    spark: SparkSession,
    data_dir: str,
    thresholds: SignalThresholds = SignalThresholds(),
) -> DataFrame:
    """Summarize the threshold rule's performance by pair."""
    return StrategyResult(
        build_threshold_intents(_load_tradable_signals(spark, data_dir), thresholds)
    ).by_pair()


def leaderboard(
    spark: SparkSession, data_dir: str, best: int = 15, worst: int = 5
) -> DataFrame:
    """Return the threshold sets with the highest and lowest net PnL on the recorded signals."""
    results = sweep.compute_net_results(
        _load_tradable_signals(spark, data_dir), threshold_grid()
    )
    return sweep.filter_top_and_bottom(sweep.rank_results(results), best, worst)


def walk_forward_selection(
    spark: SparkSession, data_dir: str, block_hours: int = 6
) -> DataFrame:
    """Run walk-forward validation, testing each time block's best threshold set on the next block."""
    return sweep.walk_forward(
        _load_tradable_signals(spark, data_dir), threshold_grid(), block_hours
    )


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default thresholds on the later part of the candle history and return the scorecard."""
    return backtest(
        spark, table_path(data_dir, "candles"), new_working_dir(spark, "backtest")
    )


def backtest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every threshold set on the later part of the candle history and return the scorecards."""
    return backtest(
        spark,
        table_path(data_dir, "candles"),
        new_working_dir(spark, "sweep"),
        sweep=True,
    )


def signal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast accuracy by match similarity band."""
    signals = read_table(spark, data_dir, "signal_feed")
    candles = read_table(spark, data_dir, "candles")
    return calibration.signal_calibration(signals, candles)


def sentiment_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often narrative sentiment matched the realized price direction."""
    narratives = read_table(spark, data_dir, "narratives")
    candles = read_table(spark, data_dir, "candles")
    return calibration.sentiment_hit_rate(narratives, candles)
