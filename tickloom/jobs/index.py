"""Build and refresh the pattern index."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.operators.candles import get_latest_candles, usable_candles
from tickloom.operators.patterns import (
    build_patterns,
    diff_patterns_incrementally,
    diff_patterns,
)
from tickloom.operators.presence import count_candles_per_slice
from tickloom.session import checkpoint
from tickloom.settings import PatternConfig
from tickloom.sources.candle_store import PatternTable, read_candle_files

log = logging.getLogger(__name__)


def build_index(
    spark: SparkSession,
    candles: str,
    index: str,
    max_candles: int | None = None,
    shape: PatternConfig = PatternConfig(),
) -> DataFrame:
    """Overwrite the pattern index and return the candle and pattern counts per pair.

    Empty and corrupt candle files are skipped. If no patterns are produced, the existing index is kept.
    ``max_candles`` limits each pair to its latest candles.
    """
    valid_candles = usable_candles(read_candle_files(spark, candles, skip_corrupt=True))
    if max_candles is not None:
        valid_candles = checkpoint(get_latest_candles(valid_candles, max_candles))
    table = PatternTable(spark, index)
    if not table.replace(
        build_patterns(valid_candles, shape),
        unless_empty=table.last_version() is not None,
    ):
        log.warning(
            "the candles at %s give no pattern; the index at %s is unchanged",
            candles,
            index,
        )
    candle_counts = (
        count_candles_per_slice(valid_candles)
        .groupBy("pair")
        .agg(expr("sum(candles) AS candles"))
    )
    pattern_counts = table.read().groupBy("pair").agg(expr("count(*) AS patterns"))
    return candle_counts.join(pattern_counts, "pair", "full").fillna(0)


def refresh_index(
    spark: SparkSession,
    candles: str,
    index: str,
    added: str | None = None,
    shape: PatternConfig = PatternConfig(),
) -> DataFrame:
    """Merge the pattern changes caused by new candles into the index, and return those changes.

    ``added`` is the directory of new candles; only the history around them is scanned. If omitted, the full
    index is diffed against the full history. Patterns whose span and outcomes are unchanged are updated
    but not reported.
    """
    table = PatternTable(spark, index)
    valid_candles = usable_candles(read_candle_files(spark, candles))
    if added is None:
        changes = checkpoint(
            diff_patterns(table.require(), build_patterns(valid_candles, shape))
        )
    else:
        changes = checkpoint(
            diff_patterns_incrementally(
                table.require(), valid_candles, read_candle_files(spark, added), shape
            )
        )
    table.upsert(changes, delete_when="change = 'removed'")
    return changes.filter("change <> 'reshaped'")
