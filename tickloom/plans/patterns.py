"""Queries that extract and analyze patterns from candle history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backfill import copy_and_backfill_candles
from tickloom.jobs.index import build_index, refresh_index
from tickloom.operators import families, patterns
from tickloom.operators.candles import usable_candles
from tickloom.operators.patterns import PATTERN_KEY
from tickloom.operators.runs import (
    OUTCOME_COLUMNS,
    describe_candles,
    filter_complete_horizons,
    filter_complete_runs,
)
from tickloom.session import checkpoint, run_concurrently, new_working_dir
from tickloom.settings import MatchingConfig
from tickloom.sources.candle_store import CandleTable, PatternTable
from tickloom.sources.inputs import read_table, table_path
from tickloom.sources.tables import export_json


def _load_candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_candles(usable_candles(read_table(spark, data_dir, "candles")))


def compute_window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing price volatility for each complete window and flag those too flat to form a pattern."""
    windows = filter_complete_runs(_load_candle_features(spark, data_dir))
    return windows.select(
        *PATTERN_KEY, "window_end", "mean_price", "deviation_pct", "is_flat"
    )


def compute_window_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete window's raw closing prices, downsampled means and z-score normalized vector."""
    windows = filter_complete_runs(_load_candle_features(spark, data_dir))
    return windows.select(
        *PATTERN_KEY, "window_end", "closes", "steps", "volatility", "vector"
    )


def compute_forward_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final, maximum and minimum forward returns for each candle with a complete horizon."""
    labelled_candles = filter_complete_horizons(_load_candle_features(spark, data_dir))
    return labelled_candles.selectExpr(
        "pair", "ts AS window_start", "close", "horizon_end", *OUTCOME_COLUMNS
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test cutoff and a summary of the split for each pair."""
    return patterns.summarize_split(read_table(spark, data_dir, "candles"))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each pair's history is indexed and whether the pair is ready for live matching."""
    return patterns.compute_index_coverage(read_table(spark, data_dir, "candles"))


def build_pattern_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every price pattern with its outcomes, export per-pair counts as JSON, and return the index."""
    work_dir = new_working_dir(spark, "index")
    export_json(
        build_index(spark, table_path(data_dir, "candles"), f"{work_dir}/index"),
        f"{work_dir}/report",
    )
    return PatternTable(spark, f"{work_dir}/index").read()


def refresh_pattern_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored candles, import the backfill, refresh the index, and return the changes."""
    work_dir = new_working_dir(spark, "refresh")
    candles_path = table_path(data_dir, "candles")
    pages_path = table_path(data_dir, "candle_pages")
    run_concurrently(
        spark,
        lambda: build_index(spark, candles_path, f"{work_dir}/index"),
        lambda: copy_and_backfill_candles(
            spark,
            candles_path,
            pages_path,
            f"{work_dir}/staging",
            f"{work_dir}/candles",
        ),
    )
    imported_path = CandleTable(spark, f"{work_dir}/candles").imported.folder.path
    changes = refresh_index(
        spark, f"{work_dir}/candles", f"{work_dir}/index", imported_path
    )
    return changes.select(
        *PATTERN_KEY, "change", "window_end", "mean_price", *OUTCOME_COLUMNS
    )


def pattern_families(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = MatchingConfig.alert_similarity,
) -> DataFrame:
    """Group patterns into connected components, linking those that meet the `min_similarity` threshold."""
    pattern_vectors = patterns.to_patterns(
        _load_candle_features(spark, data_dir)
    ).select(*PATTERN_KEY, "vector")
    return families.pattern_families(checkpoint(pattern_vectors), min_similarity)
