"""Building, merging, repairing and serving candles."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from tickloom.functions.parsing import parse_json
from tickloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    iso_time,
    period_number,
    shift_time,
    utc_day,
)
from tickloom.operators.ordered import (
    assign_balanced_blocks,
    first_by,
    with_running_aggregates,
    top_per_key,
)
from tickloom.operators.presence import (
    WORD_MINUTES,
    filter_by_slices,
    build_minute_bitmaps,
    bitmap_minutes_sql,
    count_candles_per_slice,
)
from tickloom.operators.ticks import (
    judge_sequences,
    filter_tradable_ticks,
    filter_valid_ticks,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
CANDLE_KEY = ("window_start", "pair")
CANDLE_COLUMNS = ("pair", "window_start", "window_end", *PRICE_COLUMNS, "tick_count")
# Maximum number of candles that the exchange's history API returns per request.
CANDLES_PER_PAGE = 300

# Sort key for selecting a candle's opening and closing ticks. Null for ticks without a price.
_PRICED_TICK = "IF(price IS NULL, NULL, struct(event_time, sequence, price))"


def _tick_aggregates() -> list[Column]:
    return [
        expr(f"min({_PRICED_TICK}) AS first_tick"),
        expr(f"max({_PRICED_TICK}) AS last_tick"),
        expr("max(price) AS high"),
        expr("min(price) AS low"),
        expr("count(*) AS tick_count"),
        expr("max(event_time) AS last_seen"),
    ]


def build_partial_candles(ticks: DataFrame, interval_s: int = MINUTE) -> DataFrame:
    """Aggregate ticks into partial candles, retaining the first and last tick so more ticks can be merged in."""
    return ticks.groupBy(
        floor_time("event_time", interval_s).alias("window_start"), "pair"
    ).agg(*_tick_aggregates())


def build_watermarked_candles(ticks: DataFrame, watermark_delay_s: int) -> DataFrame:
    """Aggregate a tick stream into one-minute candles, each final once the watermark passes its window end."""
    watermarked = filter_valid_ticks(ticks).withWatermark(
        "event_time", f"{watermark_delay_s} seconds"
    )
    partials = watermarked.groupBy(window("event_time", "1 minute"), "pair").agg(
        *_tick_aggregates()
    )
    return finalise_partial_candles(
        partials.withColumn("window_start", col("window.start"))
    ).select(*CANDLE_COLUMNS)


def merge_partial_candles(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial candles by pair, window start and any ``extra_keys``."""
    return partials.groupBy(*CANDLE_KEY, *extra_keys).agg(
        *(expr(f"min({name}) AS {name}") for name in ("first_tick", "low")),
        *(
            expr(f"max({name}) AS {name}")
            for name in ("last_tick", "high", "last_seen")
        ),
        expr("sum(tick_count) AS tick_count"),
    )


def finalise_partial_candles(
    partials: DataFrame, interval_s: int | str = MINUTE
) -> DataFrame:
    open_close = {"open": col("first_tick.price"), "close": col("last_tick.price")}
    return partials.withColumns(
        {"window_end": shift_time("window_start", interval_s), **open_close}
    )


def ohlcv(ticks: DataFrame, intervals_minutes: Sequence[int] = (1,)) -> DataFrame:
    """Build candles for each interval in one pass. Ticks with a null price are counted but do not affect prices."""
    partials = build_partial_candles(
        filter_valid_ticks(ticks), math.gcd(*intervals_minutes) * MINUTE
    )
    partials = _explode_intervals(partials, intervals_minutes)
    if len(intervals_minutes) > 1:
        partials = merge_partial_candles(partials, "interval_minutes")
    return finalise_partial_candles(partials, f"interval_minutes * {MINUTE}").select(
        "interval_minutes", *CANDLE_COLUMNS
    )


def _explode_intervals(
    candles: DataFrame, intervals_minutes: Sequence[int]
) -> DataFrame:
    exploded = candles.withColumn(
        "interval_minutes", explode(lit(list(intervals_minutes)))
    )
    return exploded.withColumn(
        "window_start", floor_time("window_start", f"interval_minutes * {MINUTE}")
    )


def deduped_ohlcv(ticks: DataFrame) -> DataFrame:
    """Build one-minute candles from accepted ticks, plus a ``raw_close`` that also considers dropped ticks."""
    accepted_tick = f"IF(accepted, {_PRICED_TICK}, NULL)"
    flagged_ticks = filter_valid_ticks(judge_sequences(ticks))
    candles = flagged_ticks.groupBy(
        floor_time("event_time", MINUTE).alias("window_start"), "pair"
    ).agg(
        expr(f"min({accepted_tick}).price AS open"),
        expr("max(IF(accepted, price, NULL)) AS high"),
        expr("min(IF(accepted, price, NULL)) AS low"),
        expr(f"max({accepted_tick}).price AS close"),
        expr("count_if(accepted) AS tick_count"),
        expr("count_if(NOT accepted) AS dropped_count"),
        expr(f"max({_PRICED_TICK}).price AS raw_close"),
    )
    return candles.select(
        "pair",
        "window_start",
        *PRICE_COLUMNS,
        "tick_count",
        "dropped_count",
        "raw_close",
    )


def get_first_stored_candles(candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first stored candle per pair and minute. The table is append-only and may contain duplicates."""
    return first_by(
        candles.filter("pair IS NOT NULL"), CANDLE_KEY, "arrival", *extra_aggs
    )


def usable_candles(candles: DataFrame) -> DataFrame:
    """Return the first stored candle with a positive close per pair and minute, as input for pattern extraction."""
    return get_first_stored_candles(candles.filter("close > 0"))


def dedup_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate with ``get_first_stored_candles``, adding the number of copies and a flag for conflicting prices."""
    conflict_checks = (
        f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in PRICE_COLUMNS
    )
    deduplicated = get_first_stored_candles(
        candles,
        expr("count(*) AS copies"),
        expr(" OR ".join(conflict_checks)).alias("conflicting"),
    )
    return deduplicated.select(*CANDLE_COLUMNS, "arrival", "copies", "conflicting")


def get_latest_candles(candles: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` candles per pair, with ``recency`` 1 for the newest. Older history is never shuffled."""
    candles = filter_by_slices(
        candles, count_candles_per_slice(candles).filter(f"after < {n}")
    )
    if n < int(
        candles.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_per_key(candles, ["pair"], [desc("window_start")], n, "recency")
    day_number = period_number("window_start", DAY)
    ranked = with_running_aggregates(
        candles,
        ["pair"],
        ["window_start"],
        day_number,
        {"recency": (F.sum, "1L")},
        reverse=True,
    )
    return ranked.filter(f"recency <= {n}").withColumn("recency", expr("int(recency)"))


def resample_candles(
    candles: DataFrame, intervals_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample stored one-minute candles to longer intervals. Missing minutes are not filled."""
    minute_candles = _explode_intervals(
        get_first_stored_candles(candles).withColumn("minute", col("window_start")),
        intervals_minutes,
    )
    resampled = minute_candles.groupBy(*CANDLE_KEY, "interval_minutes").agg(
        expr("min_by(open, IF(open IS NULL, NULL, minute)) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, IF(close IS NULL, NULL, minute)) AS close"),
        expr("sum(tick_count) AS tick_count"),
        expr("int(count(*)) AS minutes_present"),
    )
    resampled = resampled.withColumn(
        "window_end", shift_time("window_start", f"interval_minutes * {MINUTE}")
    )
    return resampled.select("interval_minutes", *CANDLE_COLUMNS, "minutes_present")


def decode_pages(pages: DataFrame, granularity_s: int = MINUTE) -> DataFrame:
    """Parse raw history API responses into candles, keeping the first one received per pair and window start.

    Malformed pages and incomplete entries are skipped. The API provides no tick counts, so ``tick_count`` is 1.
    """
    # Field order within an entry. The trailing volume field is unused.
    entry_fields = ("epoch", "low", "high", "open", "close")
    entries = (
        pages.withColumn("entries", parse_json("body", "ARRAY<ARRAY<DOUBLE>>"))
        .selectExpr("arrival", "pair", "posexplode(entries) AS (place, entry)")
        .selectExpr(
            "arrival",
            "pair",
            "place",
            *(f"get(entry, {i}) AS {name}" for i, name in enumerate(entry_fields)),
        )
        .dropna(subset=entry_fields)
    )
    deduplicated = entries.groupBy("epoch", "pair").agg(
        expr(f"min(struct(arrival, place, {', '.join(PRICE_COLUMNS)})) AS first")
    )
    return deduplicated.selectExpr(
        "pair",
        "timestamp_seconds(epoch) AS window_start",
        f"timestamp_seconds(epoch + {granularity_s}) AS window_end",
        *(f"first.{name}" for name in PRICE_COLUMNS),
        "1L AS tick_count",
    )


def build_backfill_requests(
    candles: DataFrame, page_size: int = CANDLES_PER_PAGE
) -> DataFrame:
    """Build paginated requests to backfill every gap between a pair's stored minutes."""
    # Only the first and last minute of a contiguous run can be adjacent to a gap.
    run_boundaries = build_minute_bitmaps(
        candles.filter("pair IS NOT NULL"), "pair"
    ).selectExpr(
        "*",
        f"explode({bitmap_minutes_sql('bits & ~(shiftleft(bits, 1) & shiftrightunsigned(bits, 1))')}) AS minute",
    )
    gap_start_agg = {"gap_from": (F.max, "minute + 1")}
    return (
        with_running_aggregates(
            run_boundaries,
            ["pair"],
            ["minute"],
            expr("shiftright(word, 8)"),
            gap_start_agg,
            exclusive=True,
        )
        .filter(
            f"minute > gap_from AND getbit(shiftleft(bits, 1), int(pmod(minute, {WORD_MINUTES}))) = 0"
        )
        .withColumn(
            "start",
            expr(
                f"explode(sequence(gap_from, greatest(minute - 1, gap_from), {page_size}L))"
            ),
        )
        .withColumn("stop", expr(f"least(start + {page_size}, minute)"))
        .selectExpr(
            "pair",
            f"timestamp_seconds(start * {MINUTE}) AS request_start",
            f"timestamp_seconds(stop * {MINUTE}) AS request_end",
            "int(stop - start) AS minutes",
            f"timestamp_seconds(gap_from * {MINUTE}) AS gap_start",
            "minute - gap_from AS gap_minutes",
        )
    )


def chart_range(
    candles: DataFrame,
    as_of: datetime | Column,
    lookback_minutes: int = 60,
    pair: str | None = None,
) -> DataFrame:
    """Return stored candles from ``lookback_minutes`` before ``as_of`` onwards as numbered candlestick chart points."""
    start_time = timestamp_micros(
        unix_micros(lit(as_of)) - lookback_minutes * MINUTE * MICROS_PER_SECOND
    )
    recent = candles.filter(col("window_start") >= start_time)
    recent = recent.filter("pair IS NOT NULL" if pair is None else col("pair") == pair)
    order_by = ["window_start", "arrival"]
    numbered = with_running_aggregates(
        recent,
        ["pair"],
        order_by,
        assign_balanced_blocks(recent, *order_by),
        {"point": (F.sum, "1L")},
    )
    time = iso_time("window_start").alias("time")
    return numbered.select(
        "pair",
        expr("int(point) AS point"),
        time,
        *PRICE_COLUMNS,
        expr("tick_count AS volume"),
    )


def audit_against_ticks(candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count traded minutes per pair and day whose candle is missing, has a null high or low, or conflicts with ticks."""
    tick_ranges = filter_tradable_ticks(ticks).groupBy(
        floor_time("event_time", MINUTE).alias("window_start"), "pair"
    )
    tick_ranges = tick_ranges.agg(
        expr("min(price) AS lowest"), expr("max(price) AS highest")
    )
    status_sql = """CASE WHEN stored IS NULL THEN 'missing'
                      WHEN low IS NULL OR high IS NULL THEN 'blank'
                      WHEN lowest < low OR highest > high THEN 'outside'
                      ELSE 'consistent' END"""
    statuses = ("missing", "blank", "outside", "consistent")
    return (
        tick_ranges.join(
            get_first_stored_candles(candles).withColumn("stored", lit(True)),
            list(CANDLE_KEY),
            "left",
        )
        .withColumn("verdict", expr(status_sql))
        .groupBy("pair", utc_day("window_start").alias("day"))
        .agg(
            expr("count(*) AS tick_minutes"),
            *(
                expr(f"count_if(verdict = '{status}') AS {status}_minutes")
                for status in statuses
            ),
            expr(
                "min(IF(verdict = 'consistent', NULL, window_start)) AS first_problem"
            ),
        )
    )
