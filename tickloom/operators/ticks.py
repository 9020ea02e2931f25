"""Parse raw exchange frames into typed, validated and deduplicated ticks and quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.numbers import double
from tickloom.functions.parsing import parse_json, parse_number, parse_time
from tickloom.functions.planning import with_pushdown_barrier
from tickloom.functions.times import (
    MINUTE,
    collect_time_literal,
    floor_time,
    iso_time,
    seconds_between,
    shift_time,
    utc_day,
)
from tickloom.operators.ordered import (
    assign_balanced_blocks,
    number_rows,
    with_running_aggregates,
)
from tickloom.session import checkpoint

AMOUNT_FIELDS = ("price", "best_bid", "best_ask", "volume_24h")
QUOTE_FIELDS = (*AMOUNT_FIELDS, "spread")
WATERMARK_DELAYS_S = (0, 5, 30, 60, 300)

_FRAME_SCHEMA = (
    "STRUCT<type STRING, product_id STRING, sequence BIGINT, price STRING, best_bid STRING, best_ask STRING, "
    "volume_24h STRING, time STRING>"
)


def _parse_and_validate_frames(messages: DataFrame) -> DataFrame:
    reject_reason = """CASE WHEN frame IS NULL THEN 'malformed'
                     WHEN NOT frame.type <=> 'ticker' THEN 'not_ticker'
                     WHEN coalesce(frame.product_id, '') = '' THEN 'no_pair' END"""
    return messages.withColumn(
        "frame", parse_json("payload", _FRAME_SCHEMA)
    ).withColumn("reason", expr(reject_reason))


def normalize_ticker(
    messages: DataFrame, pairs: Sequence[str] | None = None
) -> DataFrame:
    """Extract wire-format ticks from exchange frames, leaving amounts and timestamps as strings."""
    fields = (f"frame.{name}" for name in ("sequence", *AMOUNT_FIELDS, "time"))
    ticks = (
        _parse_and_validate_frames(messages)
        .filter("reason IS NULL")
        .selectExpr("arrival", "frame.product_id AS pair", *fields)
    )
    return ticks if pairs is None else ticks.filter(col("pair").isin(list(pairs)))


def get_rejected_frames(messages: DataFrame) -> DataFrame:
    """Return the frames that ``normalize_ticker`` rejects, with the rejection reason."""
    rejected = _parse_and_validate_frames(messages).filter("reason IS NOT NULL")
    return rejected.selectExpr(
        "arrival", "reason", "frame.type AS message_type", "payload"
    )


def cast_amounts(wire_ticks: DataFrame) -> DataFrame:
    """Cast the amount columns to numbers; unparseable values become null."""
    return wire_ticks.withColumns({name: parse_number(name) for name in AMOUNT_FIELDS})


def cast_ticks(wire_ticks: DataFrame) -> DataFrame:
    """Cast the amount columns to numbers and ``time`` to ``event_time``; unparseable values become null."""
    timestamped = cast_amounts(wire_ticks.withColumn("event_time", parse_time("time")))
    return timestamped.select(
        "arrival", "pair", *AMOUNT_FIELDS, "event_time", "sequence"
    )


def to_wire(ticks: DataFrame) -> DataFrame:
    """Serialize ticks to wire-format strings that round-trip through ``cast_ticks``."""
    amounts = {name: expr(f"string({name})") for name in AMOUNT_FIELDS}
    return ticks.withColumns(
        {**amounts, "time": iso_time("event_time", fraction=True)}
    ).drop("event_time")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-empty pair and a non-null event time."""
    return ticks.filter("pair <> '' AND event_time IS NOT NULL")


def parse_valid_wire_ticks(wire_ticks: DataFrame) -> DataFrame:
    """Apply ``cast_ticks`` then ``filter_valid_ticks``, blocking predicate pushdown so timestamps are parsed only once."""
    return filter_valid_ticks(
        cast_ticks(wire_ticks).withColumn(
            "event_time", with_pushdown_barrier(col("event_time"))
        )
    )


def filter_tradable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks with a positive price, for use in trading decisions."""
    return filter_valid_ticks(ticks).filter("price > 0")


def with_spread(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("spread", expr("best_ask - best_bid"))


def with_partition_date(ticks: DataFrame) -> DataFrame:
    """Add the archive partition column ``dt``, the UTC date of the event time."""
    return ticks.withColumn("dt", utc_day("event_time").cast("string"))


def judge_sequences(ticks: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Add ``high_water``, the pair's highest sequence number among earlier arrivals, and an ``accepted`` flag.

    Duplicate and out-of-order ticks do not exceed the high-water mark and are rejected; null sequences are accepted.
    ``marks`` provides each pair's initial ``high_water`` from earlier batches.
    """
    ticks = ticks.filter("pair <> ''")
    aggregates = {"high_water": (F.max, "sequence")}
    return (
        with_running_aggregates(
            ticks,
            ["pair"],
            ["arrival"],
            assign_balanced_blocks(ticks, "arrival"),
            aggregates,
            exclusive=True,
            start=marks,
        )
        .withColumn("high_water", expr("greatest(high_water, -1L)"))
        .withColumn("accepted", expr("sequence IS NULL OR sequence > high_water"))
    )


def get_latest_quotes(
    ticks: DataFrame, previous_quotes: DataFrame | None = None
) -> DataFrame:
    """Return each pair's latest accepted quote values, tick counts and sequence high-water mark.

    Each field keeps its last non-null value, so a tick without a bid does not overwrite the previous bid.
    For incremental updates, pass this function's result for earlier batches as ``previous_quotes``.
    """
    flagged = with_spread(judge_sequences(ticks, previous_quotes))
    quotes = flagged.groupBy("pair").agg(
        *(_last_non_null(name, "IF(accepted, arrival, NULL)") for name in QUOTE_FIELDS),
        expr("count(*) AS received"),
        expr("count_if(accepted) AS accepted"),
        expr("count_if(NOT accepted) AS duplicates"),
        expr("max(sequence) AS high_water"),
    )
    if previous_quotes is None:
        return quotes
    combined = previous_quotes.withColumn("age", lit(0)).unionByName(
        quotes.withColumn("age", lit(1))
    )
    return combined.groupBy("pair").agg(
        *(_last_non_null(name, "age") for name in QUOTE_FIELDS),
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("received", "accepted", "duplicates")
        ),
        expr("max(high_water) AS high_water"),
    )


def _last_non_null(name: str, order_by: str) -> Column:
    return expr(f"max_by({name}, IF({name} IS NULL, NULL, {order_by})) AS {name}")


def with_lateness(ticks: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Return valid ticks with columns measuring how late each one arrived.

    ``frontier`` is the maximum event time of earlier arrivals across all pairs, and ``overdue_s`` is the seconds
    from the end of the tick's minute to ``frontier``. ``start`` provides the initial ``frontier`` from earlier batches.
    """
    blocks = assign_balanced_blocks(ticks, "arrival")
    aggregates = {"frontier": (F.max, "IF(pair <> '', event_time, NULL)")}
    return (
        filter_valid_ticks(
            with_running_aggregates(
                ticks, [], ["arrival"], blocks, aggregates, exclusive=True, start=start
            )
        )
        .withColumn("minute", floor_time("event_time", MINUTE))
        .withColumn(
            "overdue_s",
            seconds_between("minute", "coalesce(frontier, minute)") - MINUTE,
        )
    )


def count_late_ticks(
    ticks: DataFrame, delays_s: Sequence[int] = WATERMARK_DELAYS_S
) -> DataFrame:
    """Count the ticks that would be dropped as late, and the candles affected, per pair and watermark delay."""
    minute_stats = (
        with_lateness(ticks)
        .groupBy("minute", "pair")
        .agg(
            expr("count(*) AS ticks"),
            F.max(seconds_between("event_time", "frontier")).alias("lag_s"),
            *(
                expr(f"count_if(overdue_s >= {delay}) AS late_{delay}")
                for delay in delays_s
            ),
        )
    )
    delay_structs = ", ".join(
        f"struct({delay} AS delay_s, sum(late_{delay}) AS late_count, count_if(late_{delay} > 0) AS minutes_affected)"
        for delay in delays_s
    )
    pair_stats = minute_stats.groupBy("pair").agg(
        expr("sum(ticks) AS ticks"),
        expr("greatest(max(lag_s), 0D) AS max_lag_s"),
        expr(f"array({delay_structs}) AS losses"),
    )
    columns = [
        "pair",
        "delay_s",
        "ticks",
        "late_count",
        "minutes_affected",
        "max_lag_s",
    ]
    return pair_stats.selectExpr("*", "inline(losses)").select(columns)


def replay_schedule(ticks: DataFrame, speed: float = 60.0) -> DataFrame:
    """Assign each timestamped tick a global position and time offset for replay at ``speed`` times real time.

    A speed at or below zero means "as fast as possible": every ``offset_s`` is 0.
    """
    timestamped = ticks.filter("event_time IS NOT NULL").select(
        "event_time", "pair", "sequence", *AMOUNT_FIELDS
    )
    numbered, row_count = number_rows(
        timestamped, timestamped.columns, "replay_position"
    )
    elapsed = seconds_between("first_time", "event_time")
    return (
        numbered.withColumn("first_time", timestamped.agg(F.min("event_time")).scalar())
        .withColumn("offset_s", elapsed / speed if speed > 0 else lit(0.0))
        .withColumn(
            "progress_pct", expr(f"replay_position / {double(max(row_count, 1))} * 100")
        )
        .drop("first_time")
    )


def build_archive_manifest(ticks: DataFrame) -> DataFrame:
    """Summarize the archive by date and pair; any rewrite that preserves the rows yields the same manifest."""
    return ticks.groupBy("dt", "pair").agg(
        expr("count(*) AS ticks"),
        expr("count(price) AS priced_ticks"),
        expr("min(event_time) AS first_time"),
        expr("max(event_time) AS last_time"),
        expr("min(price) AS min_price"),
        expr("max(price) AS max_price"),
    )


def summarize_tick_activity(ticks: DataFrame, lookback_s: int = 60) -> DataFrame:
    """Return each pair's ``ticks`` count, ``last_time``, latest ``price`` and ``recent_ticks`` count.

    Recent ticks are those within ``lookback_s`` of the latest tick across all pairs. They are counted in a
    second scan, where predicate pushdown skips row groups that end before the cutoff.
    """
    valid_ticks = filter_valid_ticks(ticks)
    last_price = "max(IF(price IS NULL, NULL, struct(event_time, sequence, price))).price AS price"
    totals = valid_ticks.groupBy("pair").agg(
        *map(expr, ("count(*) AS ticks", "max(event_time) AS last_time", last_price))
    )
    totals = checkpoint(totals)
    cutoff = collect_time_literal(
        totals.select(shift_time("max(last_time)", -lookback_s).alias("since")), "since"
    )
    recent_counts = (
        valid_ticks.filter(col("event_time") > cutoff)
        .groupBy("pair")
        .agg(expr("count(*) AS recent_ticks"))
    )
    return totals.join(recent_counts, "pair", "left").fillna(0, ["recent_ticks"])
