"""Backfill the candle table with historical exchange data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.candles import decode_pages
from tickloom.session import run_concurrently
from tickloom.sources import schemas
from tickloom.sources.candle_store import CandleTable
from tickloom.sources.inputs import Location, read_source
from tickloom.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class EmptyBackfillError(ValueError):
    """Raised when the history pages contain no valid candles."""


def stage_backfill(spark: SparkSession, pages: Location, staging: str) -> DataFrame:
    """Overwrite the staging table with candles decoded from raw history pages."""
    staging_table = SnapshotTable(spark, staging, schemas.CANDLES)
    candles_df = decode_pages(read_source(spark, pages, schemas.CANDLE_PAGES))
    if not staging_table.replace(
        candles_df.sortWithinPartitions("pair", "window_start"), unless_empty=True
    ):
        raise EmptyBackfillError(
            f"no candle could be decoded from {pages}; nothing was staged"
        )
    return staging_table.read()


def stage_backfill_if_available(
    spark: SparkSession, pages: Location, staging: str
) -> None:
    """Run ``stage_backfill``, logging an empty backfill instead of raising so the calling job can continue."""
    try:
        stage_backfill(spark, pages, staging)
    except EmptyBackfillError as exc:
        log.error("%s", exc)


def import_backfill(
    spark: SparkSession, staging: str, candles: str, missing_ok: bool = False
) -> DataFrame:
    """Insert staged candles that are missing from the candle table and return the inserted rows."""
    staging_table = SnapshotTable(spark, staging, schemas.CANDLES)
    return CandleTable(spark, candles).import_missing(
        staging_table.read() if missing_ok else staging_table.require("staged candles")
    )


def copy_and_backfill_candles(
    spark: SparkSession, source: Location, pages: Location, staging: str, candles: str
) -> DataFrame:
    """Initialize a candle table from ``source``, backfill its gaps from history pages, and return its contents."""
    candle_table = CandleTable(spark, candles)
    run_concurrently(
        spark,
        lambda: candle_table.append(
            read_source(spark, source, schemas.STORED_CANDLES), version=0
        ),
        lambda: stage_backfill_if_available(spark, pages, staging),
    )
    import_backfill(spark, staging, candles, missing_ok=True)
    return candle_table.read()
