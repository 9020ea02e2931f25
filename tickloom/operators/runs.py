"""Compute features over each candle's trailing window of closes (run) and forward window of closes (horizon).

Runs and horizons are measured in candles, not minutes, so they span gaps in the history.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, sqrt

from tickloom.functions import vectors
from tickloom.functions.numbers import double, round_scaled
from tickloom.operators.presence import (
    SLICE_MINUTES,
    count_candles_per_slice,
    time_slice,
)
from tickloom.session import lookup_table, spread
from tickloom.settings import PatternConfig

# Keeps a chunk and its overlap within Spark's 4,096-row in-memory window buffer.
CHUNK_ROWS = 3_200
OUTCOME_COLUMNS = ("outcome_pct", "outcome_max_pct", "outcome_min_pct")

_BASE_COLUMNS = (
    "pair",
    "ts",
    "close",
    "window_start",
    "window_end",
    "horizon_ts",
    "horizon_end",
)
_FEATURE_COLUMNS = (
    "closes",
    "mean_price",
    "deviation_pct",
    "is_flat",
    "steps",
    "volatility",
    "vector",
)
_EXTREMA_BLOCK_ROWS = 12
_CHUNK_WINDOW = "PARTITION BY chunk, pair ORDER BY ts"


def _build_overlapping_chunks(
    series: DataFrame, lookback: int, lookahead: int, chunk_rows: int
) -> DataFrame:
    """Partition each pair's candles into chunks that overlap by at least ``lookback`` and ``lookahead`` rows.

    Each time slice is replicated in full to every chunk that needs part of it, and flagged ``owned`` where it starts.
    """
    first_chunk = f"greatest(before - {lookahead + SLICE_MINUTES}, 0) div {chunk_rows}"
    last_chunk = f"(before + candles + least(after, {lookback}) - 1) div {chunk_rows}"
    slice_chunks_df = (
        count_candles_per_slice(series)
        .withColumn("chunk", F.expr(f"explode(sequence({first_chunk}, {last_chunk}))"))
        .selectExpr(
            "pair", "slice", "chunk", f"before div {chunk_rows} = chunk AS owned"
        )
    )
    chunked_df = series.withColumn("slice", time_slice("window_start")).join(
        lookup_table(slice_chunks_df), ["pair", "slice"]
    )
    return spread(chunked_df, "chunk", "pair")


def _trailing_aggregate_sql(aggregate: str, num_rows: int) -> str:
    return f"{aggregate}(close) OVER ({_CHUNK_WINDOW} ROWS {num_rows - 1} PRECEDING)"


def _build_shifted_columns(column: str, offsets: Sequence[int]) -> dict[str, str]:
    """Map output names to SQL that shifts ``column`` by each offset: lead if positive, lag if negative."""
    names = (
        f"{column}_{'after' if offset > 0 else 'before'}_{abs(offset)}"
        for offset in offsets
    )
    return {
        name: f"lag({column}, {-offset}) OVER ({_CHUNK_WINDOW})"
        for name, offset in zip(names, offsets)
    }


class _WindowFrames:
    """SQL window expressions for a pattern configuration, keyed by column name.

    Spark re-aggregates a sliding frame for every row, so long frames are composed from a few short ones:
    equal segments for run statistics, and blocks that cover the horizon for its minimum and maximum.
    """

    def __init__(self, shape: PatternConfig):
        segment_rows = math.gcd(shape.size, shape.step)
        horizon = max(shape.horizon, 1)
        block_rows = min(horizon, _EXTREMA_BLOCK_ROWS)
        self._short = {
            f"mean{shape.step}": _trailing_aggregate_sql("avg", shape.step),
            f"mean{segment_rows}": _trailing_aggregate_sql("avg", segment_rows),
            "variance": _trailing_aggregate_sql("var_pop", segment_rows),
            "high": _trailing_aggregate_sql("max", block_rows),
            "low": _trailing_aggregate_sql("min", block_rows),
        }
        segment_ends = range(segment_rows - shape.size, 1, segment_rows)
        block_ends = [*range(block_rows, horizon, block_rows), horizon]
        self.steps = _build_shifted_columns(
            f"mean{shape.step}", range(shape.step - shape.size, 1, shape.step)
        )
        self.means = _build_shifted_columns(f"mean{segment_rows}", segment_ends)
        self.variances = _build_shifted_columns("variance", segment_ends)
        self.highs = _build_shifted_columns("high", block_ends)
        self.lows = _build_shifted_columns("low", block_ends)
        self._ends = {
            "window_start": f"lag(ts, {shape.size - 1}) OVER ({_CHUNK_WINDOW})",
            "horizon_ts": f"lead(ts, {shape.horizon}) OVER ({_CHUNK_WINDOW})",
            "horizon_end": f"lead(window_end, {shape.horizon}) OVER ({_CHUNK_WINDOW})",
            "last_close": f"lead(close, {shape.horizon}) OVER ({_CHUNK_WINDOW})",
            "closes": _trailing_aggregate_sql("collect_list", shape.size),
        }

    def add_to(self, df: DataFrame) -> DataFrame:
        for columns in (
            self._short,
            self.steps
            | self.means
            | self.variances
            | self.highs
            | self.lows
            | self._ends,
        ):
            df = df.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in columns.items())
            )
        return df


def _with_shape_features(
    candles_df: DataFrame, frames: _WindowFrames, shape: PatternConfig
) -> DataFrame:
    step_cols = list(frames.steps)
    mean_cols = list(frames.means)
    # Law of total variance: a run's variance is the within-segment plus the between-segment variance.
    stddev = sqrt(
        vectors.mean(list(frames.variances)) + vectors.variance(mean_cols, "mean_price")
    )
    return (
        candles_df.withColumns(
            {"mean_price": vectors.mean(mean_cols), "centre": vectors.mean(step_cols)}
        )
        .withColumns(
            {
                "deviation": stddev,
                "volatility": sqrt(vectors.variance(step_cols, "centre")),
            }
        )
        .withColumns(
            {
                "steps": array(*step_cols),
                "vector": vectors.zscores(step_cols, "centre", "volatility"),
            }
        )
        .withColumn("deviation_pct", F.expr("try_divide(deviation, mean_price) * 100"))
        .withColumn(
            "is_flat", F.expr(f"deviation_pct < {double(shape.min_deviation_pct)}")
        )
    )


def _build_outcome_columns(frames: _WindowFrames, shape: PatternConfig) -> list[Column]:
    max_close = f"greatest(last_close, {', '.join(frames.highs)})"
    min_close = f"least(last_close, {', '.join(frames.lows)})"
    change_template = (
        "try_divide({} - close, close) * 100" if shape.horizon else "double(NULL)"
    )
    change_exprs = [
        change_template.format(future_price)
        for future_price in ("last_close", max_close, min_close)
    ]
    rounded_cols = (
        round_scaled(expr, 4).alias(name)
        for name, expr in zip(OUTCOME_COLUMNS, change_exprs)
    )
    return [F.expr(change_exprs[0]).alias("change_pct"), *rounded_cols]


def describe_candles(
    series: DataFrame,
    shape: PatternConfig = PatternConfig(),
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Compute run features and horizon outcomes per candle. ``series`` must be unique by pair and start time.

    ``ts``, ``window_end`` and ``close`` refer to the candle itself. Run features are valid only where
    ``window_start`` is not null, and outcomes only where ``horizon_end`` is not null. Spark prunes columns
    the caller does not use. Pass ``chunk_rows=None`` to skip chunking when every pair's series is known to be short.
    """
    if chunk_rows is None:
        chunked_df = series.selectExpr("*", "0 AS chunk", "true AS owned")
    else:
        chunked_df = _build_overlapping_chunks(
            series, shape.size - 1, shape.horizon, chunk_rows
        )
    frames = _WindowFrames(shape)
    windowed_df = frames.add_to(
        chunked_df.selectExpr(
            "pair", "chunk", "owned", "window_start AS ts", "window_end", "close"
        )
    )
    return _with_shape_features(windowed_df.filter("owned"), frames, shape).select(
        *_BASE_COLUMNS, *_FEATURE_COLUMNS, *_build_outcome_columns(frames, shape)
    )


def filter_complete_runs(features_df: DataFrame) -> DataFrame:
    """Keep ``describe_candles`` rows with enough preceding candles for a complete run."""
    return features_df.filter("window_start IS NOT NULL")


def filter_complete_horizons(features_df: DataFrame) -> DataFrame:
    """Keep ``describe_candles`` rows with enough following candles for their outcomes to be known."""
    return features_df.filter("horizon_end IS NOT NULL")
