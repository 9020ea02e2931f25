"""Streaming jobs that aggregate the tick log into one-minute candles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    MINUTE,
    collect_time_literal,
    floor_time,
    shift_time,
)
from tickloom.operators.candles import build_watermarked_candles
from tickloom.operators.live import (
    WATERMARK_DELAY_S,
    advance_candles,
    get_closed_candles,
)
from tickloom.operators.ticks import cast_ticks, with_partition_date
from tickloom.session import run_concurrently
from tickloom.sources import schemas
from tickloom.sources.archive import TickArchive
from tickloom.sources.candle_store import CandleTable
from tickloom.sources.inputs import Location, stream_source
from tickloom.sources.tables import StateTable
from tickloom.streaming.runner import start_aggregate, start_foreach_batch

_TICK_TYPE = "STRUCT<event_time TIMESTAMP, sequence BIGINT, price DOUBLE>"
_OPEN_CANDLES_SCHEMA = (
    f"pair STRING, window_start TIMESTAMP, first_tick {_TICK_TYPE}, last_tick {_TICK_TYPE}, high DOUBLE, low DOUBLE, "
    "tick_count BIGINT, last_seen TIMESTAMP"
)


class LiveCandleAggregator:
    """Aggregates ticks into candles across micro-batches. Its state is one partial candle per pair and open minute."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        checkpoint: str,
        wait_s: int = WATERMARK_DELAY_S,
    ):
        self.table = CandleTable(spark, table)
        self._open = StateTable(
            spark, f"{checkpoint}/open_candles", _OPEN_CANDLES_SCHEMA
        )
        self._wait_s = wait_s
        self.outputs = [self.table.streamed, self._open]

    def advance(self, ticks: DataFrame, version: int, typed: bool = False) -> DataFrame:
        """Write and return the candles closed by this batch. Ticks are cast from wire format unless ``typed``."""
        updated_candles = advance_candles(
            ticks if typed else cast_ticks(ticks),
            self._open.read(version - 1),
            self._wait_s,
        )
        closed_candles = get_closed_candles(updated_candles)
        run_concurrently(
            ticks.sparkSession,
            lambda: self.table.append(closed_candles, version),
            lambda: self._open.replace(updated_candles.filter("NOT closed"), version),
        )
        return closed_candles

    def closed_through(self, version: int) -> Column:
        """Return the end of the last closed minute as of this version, or null before the first tick."""
        watermark = self._open.read(version).select(
            shift_time("max(last_seen)", -self._wait_s).alias("time")
        )
        return collect_time_literal(
            watermark.select(floor_time("time", MINUTE).alias("minute")), "minute"
        )


def start_candles(
    spark: SparkSession,
    ticks: Location,
    table: str,
    checkpoint: str,
    wait_s: int = WATERMARK_DELAY_S,
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Append each candle once, when its minute closes. The output depends only on the log, not on batch sizes."""
    aggregator = LiveCandleAggregator(spark, table, checkpoint, wait_s)
    stream = stream_source(spark, ticks, schemas.WIRE_TICKS)
    return start_foreach_batch(
        stream, aggregator.advance, aggregator.outputs, checkpoint, every
    )


def start_tiers(
    spark: SparkSession,
    ticks: Location,
    archive: str,
    candles: str,
    checkpoint: str,
    wait_s: int = WATERMARK_DELAY_S,
    every: str | None = "30 seconds",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Archive all ticks partitioned by date, and append candles as the watermark closes them.

    The watermark advances between batches, so a late tick is still included if it is in the same batch as the tick
    that closes its minute. This avoids sorting by arrival; use ``start_candles`` for strict late-data handling.
    """
    typed_ticks = cast_ticks(stream_source(spark, ticks, schemas.WIRE_TICKS))
    tick_archive = TickArchive(spark, archive)
    candle_table = CandleTable(spark, candles)
    closed_candles = build_watermarked_candles(typed_ticks, wait_s)
    archive_query = start_foreach_batch(
        with_partition_date(typed_ticks),
        tick_archive.append,
        [tick_archive],
        f"{checkpoint}/archive",
        every,
    )
    try:
        return archive_query, start_aggregate(
            closed_candles,
            candle_table.append,
            candle_table.streamed,
            f"{checkpoint}/candles",
            every,
            "append",
        )
    except Exception:
        archive_query.stop()
        raise
