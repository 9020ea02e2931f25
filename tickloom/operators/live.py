"""Incremental operators for live candles and pattern queries. Each takes the current state and returns the next.

Batch jobs run them once over a full log; streaming jobs run them on each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.candles import (
    CANDLE_COLUMNS,
    finalise_partial_candles,
    merge_partial_candles,
    get_latest_candles,
    build_partial_candles,
    usable_candles,
)
from tickloom.operators.matching import PatternIndex, profitable
from tickloom.operators.ordered import top_per_key
from tickloom.operators.patterns import to_queries
from tickloom.operators.runs import describe_candles
from tickloom.operators.ticks import with_lateness
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import MatchingConfig, PatternConfig

WATERMARK_DELAY_S = 5
BUFFER_COLUMNS = ("pair", "window_start", "window_end", "close")


def advance_candles(
    ticks: DataFrame,
    open_candles: DataFrame | None = None,
    watermark_delay_s: int = WATERMARK_DELAY_S,
) -> DataFrame:
    """Merge ticks into ``open_candles`` and flag the candles that are now ``closed``.

    The watermark is global across pairs: a window closes on the first tick with an event time at least
    ``watermark_delay_s`` past its end. Late ticks for that window are dropped regardless of micro-batch boundaries.
    """
    previous_max_time = (
        None
        if open_candles is None
        else open_candles.selectExpr("max(last_seen) AS frontier")
    )
    partials = build_partial_candles(
        with_lateness(ticks, previous_max_time).filter(
            f"overdue_s < {watermark_delay_s}"
        )
    )
    if open_candles is not None:
        partials = merge_partial_candles(partials.unionByName(open_candles))
    partials = checkpoint(partials)
    with_max_time = partials.withColumn(
        "frontier", partials.agg(F.max("last_seen")).scalar()
    )
    return with_max_time.withColumn(
        "closed",
        seconds_between("window_start", "frontier") >= MINUTE + watermark_delay_s,
    ).drop("frontier")


def get_closed_candles(candle_state: DataFrame) -> DataFrame:
    """Finalise the closed candles from ``advance_candles``. ``closed_at`` is the event time of the closing tick."""
    return finalise_partial_candles(candle_state.filter("closed")).selectExpr(
        *CANDLE_COLUMNS, "last_tick.event_time AS closed_at"
    )


def build_warm_start_buffer(
    series: DataFrame, pattern_config: PatternConfig = PatternConfig()
) -> DataFrame:
    """Return each pair's latest ``pattern_config.size - 1`` candles, so the next candle completes a pattern window."""
    return get_latest_candles(series, pattern_config.size - 1).select(*BUFFER_COLUMNS)


def trim_buffer(
    buffer: DataFrame, pattern_config: PatternConfig = PatternConfig()
) -> DataFrame:
    """Trim a buffer to the size used by ``build_warm_start_buffer``. Intended for buffers only slightly over that size."""
    return top_per_key(
        buffer, ["pair"], [desc("window_start")], pattern_config.size - 1, "recency"
    ).drop("recency")


def extend_buffer(buffer: DataFrame, live_candles: DataFrame) -> DataFrame:
    """Append live candles that have a positive close and start after their pair's latest buffered candle."""
    high_water_marks = buffer.groupBy("pair").agg(
        expr("max(window_start) AS buffered_until")
    )
    should_append = (
        "close > 0 AND (buffered_until IS NULL OR window_start > buffered_until)"
    )
    new_candles = live_candles.join(high_water_marks, "pair", "left").filter(
        should_append
    )
    return buffer.unionByName(new_candles.select(*BUFFER_COLUMNS))


def match_live_log(
    ticks: DataFrame,
    candles: DataFrame,
    patterns: DataFrame,
    matching_config: MatchingConfig = MatchingConfig(),
    pattern_config: PatternConfig = PatternConfig(),
) -> DataFrame:
    """Return checkpointed pattern matches for each live candle in a tick log that follows the stored ``candles``."""
    buffer, candle_state, index = run_concurrently(
        ticks.sparkSession,
        lambda: checkpoint(
            build_warm_start_buffer(usable_candles(candles), pattern_config)
        ),
        lambda: advance_candles(ticks),
        lambda: PatternIndex(
            checkpoint(profitable(patterns, matching_config.min_gain_pct)),
            matching_config.k,
        ),
    )
    series = checkpoint(extend_buffer(buffer, get_closed_candles(candle_state)))
    return checkpoint(
        index.search(checkpoint(to_queries(describe_candles(series, pattern_config))))
    )
