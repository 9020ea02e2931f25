"""Tick batch jobs: quarantining rejected frames, and loading, compacting and replaying the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.candles import ohlcv
from tickloom.operators.ticks import get_rejected_frames, replay_schedule, to_wire
from tickloom.sources import schemas
from tickloom.sources.archive import TickArchive, read_archive
from tickloom.sources.candle_store import cluster_by_pair
from tickloom.sources.inputs import Location, read_source
from tickloom.sources.messages import encode_messages
from tickloom.sources.tables import SnapshotTable

SCHEDULE_HEADERS = ("offset_s", "progress_pct")

_REJECTS_SCHEMA = "arrival BIGINT, reason STRING, message_type STRING, payload STRING"


def quarantine_rejects(
    spark: SparkSession, messages: Location, quarantine: str
) -> DataFrame:
    """Write the feed frames that ingestion skips to the quarantine table, each with its rejection reason."""
    table = SnapshotTable(spark, quarantine, _REJECTS_SCHEMA)
    table.replace(
        get_rejected_frames(read_source(spark, messages, schemas.TICKER_MESSAGES))
    )
    return table.read()


def load_archive(spark: SparkSession, ticks: Location, archive: str) -> None:
    """Bootstrap an archive from an existing source of typed ticks. A rerun adds only the missing date partitions."""
    TickArchive(spark, archive).append(
        read_source(spark, ticks, schemas.ARCHIVED_TICKS), version=0
    )


def compact_archive(
    spark: SparkSession, archive: str, date: str | None = None
) -> list[str]:
    """Compact the small files in one date partition (default: all), and return the dates that were rewritten."""
    return TickArchive(spark, archive).compact(date)


def replay_archive(
    spark: SparkSession,
    archive: str,
    log: str,
    speed: float = 60.0,
    date: str | None = None,
    pairs: Sequence[str] | None = None,
) -> DataFrame:
    """Write archived ticks as a time-ordered log of wire messages, each with its scheduled replay offset."""
    table = SnapshotTable(
        spark,
        log,
        f"{schemas.MESSAGES}, offset_s DOUBLE, progress_pct DOUBLE",
        split_by=["route"],
    )
    schedule = replay_schedule(read_archive(spark, archive, date, pairs), speed)
    wire_ticks = to_wire(schedule.withColumnRenamed("replay_position", "arrival"))
    table.replace(encode_messages(wire_ticks, headers=SCHEDULE_HEADERS))
    return table.read()


def replay_candles(
    spark: SparkSession,
    archive: str,
    output: str,
    date: str | None = None,
    pairs: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild one-minute candles from the archive into a table separate from the live candles."""
    table = SnapshotTable(spark, output, schemas.CANDLES)
    table.replace(cluster_by_pair(ohlcv(read_archive(spark, archive, date, pairs))))
    return table.read()
