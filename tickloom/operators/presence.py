"""Track which minutes have candles for each pair, using bitmaps instead of sorting the candles.

Bitmap aggregation ignores duplicates, so Spark skips any upstream deduplication and shuffles only a
small fraction of the table. Candle start times must be aligned to whole minutes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.times import MINUTE, period_number
from tickloom.session import lookup_table

WORD_MINUTES = 64
SLICE_MINUTES = 256

_EPOCH_MINUTE = f"floor(unix_seconds(window_start) / {MINUTE}D)"
_MINUTE_BITMASK = f"shiftleft(1L, int(pmod({_EPOCH_MINUTE}, {WORD_MINUTES})))"


def build_minute_bitmaps(candles_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate candle start minutes into a bitmap (``bits``) per key and 64-minute ``word``."""
    word_index = period_number("window_start", WORD_MINUTES * MINUTE).alias("word")
    return candles_df.groupBy(*keys, word_index).agg(
        expr(f"bit_or({_MINUTE_BITMASK}) AS bits")
    )


def bitmap_minutes_sql(bitmap: str) -> str:
    """Return SQL that decodes the bitmap of a ``word`` into an ascending array of epoch minutes."""
    set_bits_sql = (
        f"filter(sequence(0, {WORD_MINUTES - 1}), i -> getbit({bitmap}, i) = 1)"
    )
    return f"transform({set_bits_sql}, i -> word * {WORD_MINUTES} + i)"


def time_slice(time_col: str) -> Column:
    return period_number(time_col, SLICE_MINUTES * MINUTE)


def count_candles_per_slice(candles_df: DataFrame) -> DataFrame:
    """Count the ``candles`` per pair and time ``slice``, along with the totals ``before`` and ``after`` the slice.

    The counts give a candle's position in its pair's history, regardless of gaps.
    """
    word_index_sql = f"pmod({_EPOCH_MINUTE}, {SLICE_MINUTES}) div {WORD_MINUTES}"
    count_exprs = (
        f"bit_count(bit_or(IF({word_index_sql} = {i}, {_MINUTE_BITMASK}, 0L)))"
        for i in range(SLICE_MINUTES // WORD_MINUTES)
    )
    running_total_sql = "sum(candles) OVER (PARTITION BY pair ORDER BY slice)"
    return (
        candles_df.groupBy("pair", time_slice("window_start").alias("slice"))
        .agg(expr(" + ".join(count_exprs)).alias("candles"))
        .selectExpr(
            "*",
            f"{running_total_sql} - candles AS before",
            f"sum(candles) OVER (PARTITION BY pair) - {running_total_sql} AS after",
        )
    )


def filter_by_slices(df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Keep rows whose ``window_start`` falls in one of the given time slices for their pair."""
    lookup_df = lookup_table(
        slices_df.selectExpr("pair AS wanted_pair", "slice AS wanted_slice")
    )
    join_condition = expr("pair = wanted_pair") & (
        time_slice("window_start") == col("wanted_slice")
    )
    return df.join(lookup_df, join_condition, "left_semi")
