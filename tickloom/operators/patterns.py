"""Price patterns: the shape of a run of closing prices, labelled with the subsequent price movement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tickloom.functions.numbers import double
from tickloom.functions.planning import with_pushdown_barrier
from tickloom.functions.times import MINUTE, collect_time_literal
from tickloom.operators.candles import get_latest_candles, usable_candles
from tickloom.operators.presence import (
    filter_by_slices,
    build_minute_bitmaps,
    bitmap_minutes_sql,
    count_candles_per_slice,
    time_slice,
)
from tickloom.operators.runs import (
    OUTCOME_COLUMNS,
    describe_candles,
    filter_complete_horizons,
    filter_complete_runs,
)
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import PatternConfig

TRAIN_FRACTION = 0.7

PATTERN_KEY = ("pair", "window_start")
PATTERN_COLUMNS = (
    *PATTERN_KEY,
    "window_end",
    "vector",
    "volatility",
    "mean_price",
    *OUTCOME_COLUMNS,
)


def to_patterns(runs: DataFrame) -> DataFrame:
    """Select the indexable runs: complete, with known outcomes and not flat."""
    labelled = filter_complete_horizons(filter_complete_runs(runs))
    return (
        labelled.withColumn("is_flat", with_pushdown_barrier(col("is_flat")))
        .filter("NOT is_flat")
        .select(*PATTERN_COLUMNS)
    )


def to_queries(runs: DataFrame) -> DataFrame:
    """Convert complete runs to search queries, available once their last candle closes. Flat runs get a null vector."""
    vector = "IF(is_flat, NULL, vector) AS vector"
    return filter_complete_runs(runs).selectExpr(
        "pair", "ts", "window_end AS known_at", "close AS price", vector
    )


def build_patterns(
    series: DataFrame, shape: PatternConfig = PatternConfig()
) -> DataFrame:
    return to_patterns(describe_candles(series, shape))


def build_latest_queries(
    series: DataFrame, shape: PatternConfig = PatternConfig()
) -> DataFrame:
    """Build a query from each pair's latest candles, skipping pairs with too few."""
    return to_queries(
        describe_candles(get_latest_candles(series, shape.size), shape, chunk_rows=None)
    )


def compute_split_cutoff(
    candles: DataFrame, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return one row with the ``cutoff``: the ``fraction`` quantile of the distinct usable start times.

    Only one bitmap row per 64 minutes is sorted, regardless of the number of pairs.
    """
    bitmaps = build_minute_bitmaps(usable_candles(candles)).withColumn(
        "starts", expr("bit_count(bits)")
    )
    offset_expr = f"int(floor(sum(starts) OVER () * {double(fraction)}) - (sum(starts) OVER (ORDER BY word) - starts))"
    cutoff_bitmap = bitmaps.withColumn("place", expr(offset_expr)).filter(
        "place >= 0 AND place < starts"
    )
    return cutoff_bitmap.selectExpr(
        f"max(timestamp_seconds(get({bitmap_minutes_sql('bits')}, place) * {MINUTE})) AS cutoff"
    )


def summarize_split(candles: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Summarize the train/test split of each pair's usable candles. Candles at the shared cutoff are training data."""
    cutoff = collect_time_literal(compute_split_cutoff(candles, fraction), "cutoff")
    series = usable_candles(candles).withColumn("trains", col("window_start") <= cutoff)
    return (
        build_minute_bitmaps(series, "pair", "trains")
        .withColumn("minutes", expr(bitmap_minutes_sql("bits")))
        .groupBy("pair")
        .agg(
            cutoff.alias("cutoff"),
            expr("sum(IF(trains, size(minutes), 0)) AS train_candles"),
            expr("sum(IF(trains, 0, size(minutes))) AS test_candles"),
            expr(
                f"timestamp_seconds(min(array_min(minutes)) * {MINUTE}) AS first_start"
            ),
            expr(
                f"timestamp_seconds(max(array_max(minutes)) * {MINUTE}) AS last_start"
            ),
        )
    )


class TrainTestSplit:
    """A chronological train/test split of candle history at a single cutoff.

    To prevent leakage, no training pattern or its horizon extends past the cutoff, and all test runs start after it.
    """

    def __init__(
        self,
        candles: DataFrame,
        shape: PatternConfig = PatternConfig(),
        fraction: float = TRAIN_FRACTION,
    ):
        columns = [
            *PATTERN_COLUMNS,
            "ts",
            "close",
            "is_flat",
            "horizon_ts",
            "horizon_end",
        ]
        self.cutoff, runs = run_concurrently(
            candles.sparkSession,
            lambda: collect_time_literal(
                compute_split_cutoff(candles, fraction), "cutoff"
            ),
            lambda: checkpoint(
                filter_complete_runs(
                    describe_candles(usable_candles(candles), shape)
                ).select(columns)
            ),
        )
        test_runs = runs.filter(col("window_start") > self.cutoff)
        self.train_patterns = to_patterns(runs.filter(col("horizon_ts") <= self.cutoff))
        self.test_patterns = to_patterns(test_runs)
        self.test_queries = to_queries(test_runs)


def compute_index_coverage(
    candles: DataFrame, shape: PatternConfig = PatternConfig()
) -> DataFrame:
    """Compute each pair's usable candle count, pattern count and initial live buffer fill."""
    is_indexable = "window_start IS NOT NULL AND horizon_ts IS NOT NULL"
    usable_counts = (
        describe_candles(usable_candles(candles), shape)
        .groupBy("pair")
        .agg(
            expr("count(*) AS usable_candles"),
            expr(f"count_if({is_indexable} AND is_flat) AS flat_windows"),
            expr(f"count_if({is_indexable} AND NOT is_flat) AS patterns"),
        )
    )
    stored_counts = (
        candles.filter("pair IS NOT NULL")
        .groupBy("pair")
        .agg(expr("count(*) AS stored_rows"))
    )
    pair_stats = checkpoint(stored_counts.join(usable_counts, "pair", "left").fillna(0))
    buffer_fill = expr(f"int(least(usable_candles, {shape.size})) AS buffer_fill")
    index_size = pair_stats.agg(F.sum("patterns")).scalar().alias("index_size")
    return pair_stats.select(
        "pair",
        "stored_rows",
        "usable_candles",
        buffer_fill,
        "flat_windows",
        "patterns",
        index_size,
    )


def diff_patterns(old_patterns: DataFrame, new_patterns: DataFrame) -> DataFrame:
    """Return the patterns that differ between two indexes; ``removed`` ones keep their old values.

    Besides ``added`` and ``removed``, a pattern is ``changed`` if its end time or an outcome differs, and ``reshaped``
    if only the closing prices within its run differ.
    """
    value_columns = [name for name in PATTERN_COLUMNS if name not in PATTERN_KEY]
    before, after = (
        df.select(*PATTERN_KEY, struct(*value_columns).alias(name))
        for df, name in ((old_patterns, "before"), (new_patterns, "after"))
    )
    same_label = " AND ".join(
        f"before.{name} <=> after.{name}" for name in ("window_end", *OUTCOME_COLUMNS)
    )
    change_type = f"""CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                      WHEN {same_label} THEN 'reshaped' ELSE 'changed' END AS change"""
    return (
        before.join(after, list(PATTERN_KEY), "full")
        .filter("NOT before <=> after")
        .selectExpr(*PATTERN_KEY, change_type, "coalesce(after, before) AS pattern")
        .select(*PATTERN_KEY, "change", "pattern.*")
    )


def diff_patterns_incrementally(
    old_patterns: DataFrame,
    series: DataFrame,
    new_candles: DataFrame,
    shape: PatternConfig = PatternConfig(),
) -> DataFrame:
    """Run ``diff_patterns`` against the patterns of ``series``, rebuilding only those that ``new_candles`` can affect.

    A pattern is ``stale`` if it starts in a time slice with a new candle, or close enough before one that
    its run or horizon may include it. Rebuilding stale patterns also requires the candles just after those slices.
    """
    span = shape.size + shape.horizon
    updated_slices = new_candles.select(
        "pair", time_slice("window_start").alias("slice"), lit(True).alias("touched")
    ).distinct()
    next_update_start = (
        "min(IF(touched, before, NULL)) OVER (PARTITION BY pair ORDER BY slice DESC)"
    )
    last_update_end = "max(IF(touched, before + candles, NULL)) OVER (PARTITION BY pair ORDER BY slice)"
    required_slices = checkpoint(
        count_candles_per_slice(series)
        .join(updated_slices, ["pair", "slice"], "left")
        .withColumn("stale", expr(f"{next_update_start} - (before + candles) < {span}"))
        .withColumn("needed", expr(f"stale OR before - {last_update_end} < {span}"))
        .filter("needed")
    )
    rebuilt_patterns = build_patterns(filter_by_slices(series, required_slices), shape)
    stale_slices = required_slices.filter("stale")
    return diff_patterns(
        filter_by_slices(old_patterns, stale_slices),
        filter_by_slices(rebuilt_patterns, stale_slices),
    )
