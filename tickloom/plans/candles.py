"""Queries that build, import, validate and serve candles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr

from tickloom.functions.times import (
    MINUTE,
    collect_time_literal,
    floor_time,
    seconds_between,
)
from tickloom.jobs import backfill
from tickloom.jobs import ticks as tick_jobs
from tickloom.operators import candles
from tickloom.operators.candles import CANDLE_COLUMNS, CANDLE_KEY, PRICE_COLUMNS
from tickloom.operators.live import WATERMARK_DELAY_S
from tickloom.operators.ticks import cast_ticks, filter_valid_ticks
from tickloom.session import new_working_dir
from tickloom.settings import PatternConfig
from tickloom.sources.archive import TickArchive
from tickloom.sources.candle_store import CandleTable
from tickloom.sources.inputs import read_table, table_path
from tickloom.streaming.candles import start_candles, start_tiers
from tickloom.streaming.runner import await_queries


def ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived ticks into one-minute and hourly candles."""
    return candles.ohlcv(read_table(spark, data_dir, "archived_ticks"), (1, 60))


def deduped_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles from the deduplicated tick log, with the dropped tick count and the close before deduplication."""
    return candles.deduped_ohlcv(cast_ticks(read_table(spark, data_dir, "wire_ticks")))


def stream_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick log into finalized one-minute candles and return them."""
    work_dir = new_working_dir(spark, "candles")
    log_path = table_path(data_dir, "wire_ticks")
    await_queries(
        start_candles(
            spark, log_path, f"{work_dir}/table", f"{work_dir}/checkpoint", every=None
        )
    )
    return CandleTable(spark, f"{work_dir}/table").read().select(*CANDLE_COLUMNS)


def stream_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick log to the archive and candle table, then join each closed minute's archived tick count to its candle."""
    work_dir = new_working_dir(spark, "tiers")
    log_path = table_path(data_dir, "wire_ticks")
    await_queries(
        *start_tiers(
            spark,
            log_path,
            f"{work_dir}/archive",
            f"{work_dir}/candles",
            f"{work_dir}/checkpoint",
            every=None,
        )
    )
    archived = filter_valid_ticks(TickArchive(spark, f"{work_dir}/archive").read())
    return (
        archived.groupBy(
            "pair", floor_time("event_time", MINUTE).alias("window_start"), "dt"
        )
        .agg(expr("count(*) AS archived_count"))
        .withColumn("latest", archived.agg(F.max("event_time")).scalar())
        .filter(seconds_between("window_start", "latest") >= MINUTE + WATERMARK_DELAY_S)
        .join(
            CandleTable(spark, f"{work_dir}/candles").read(), list(CANDLE_KEY), "left"
        )
        .select(
            "pair", "window_start", "dt", "archived_count", *PRICE_COLUMNS, "tick_count"
        )
    )


def replay_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild candles from archived ticks into a separate table and return it."""
    return tick_jobs.replay_candles(
        spark, table_path(data_dir, "archived_ticks"), new_working_dir(spark, "replay")
    )


def stage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage candles from the raw history pages and return them."""
    return backfill.stage_backfill(
        spark, table_path(data_dir, "candle_pages"), new_working_dir(spark, "staging")
    )


def import_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in a copy of the candle table from the history pages and return the full table."""
    work_dir = new_working_dir(spark, "backfill")
    candles_path = table_path(data_dir, "candles")
    pages_path = table_path(data_dir, "candle_pages")
    return backfill.copy_and_backfill_candles(
        spark, candles_path, pages_path, f"{work_dir}/staging", f"{work_dir}/candles"
    ).drop("arrival")


def dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candles by pair and minute, keeping the first arrival with a copy count and conflict flag."""
    return candles.dedup_candles(read_table(spark, data_dir, "candles"))


def candle_range(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    minutes: int = 60,
    pair: str | None = None,
) -> DataFrame:
    """Return chart points for the ``minutes`` before ``as_of``, which defaults to the end of the stored history."""
    stored_candles = read_table(spark, data_dir, "candles")
    return candles.chart_range(
        stored_candles,
        as_of or collect_time_literal(stored_candles, "max(window_end)"),
        minutes,
        pair,
    )


def warm_start_candles(
    spark: SparkSession, data_dir: str, n: int = PatternConfig.size
) -> DataFrame:
    """Return the latest ``n`` usable candles per pair to warm-start live matching."""
    latest_candles = candles.get_latest_candles(
        candles.usable_candles(read_table(spark, data_dir, "candles")), n
    )
    return latest_candles.select("recency", *CANDLE_COLUMNS)


def preview_candles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` candles in a deterministic order, independent of file layout."""
    return (
        read_table(spark, data_dir, "candles")
        .orderBy(asc_nulls_last("pair"), "window_start", "arrival")
        .limit(n)
    )


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample candles to five-minute, hourly and daily intervals for long-range charts."""
    return candles.resample_candles(read_table(spark, data_dir, "candles"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in candle history and split them into backfill requests within the history service's size limit."""
    return candles.build_backfill_requests(read_table(spark, data_dir, "candles"))


def candle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored candles against archived ticks and report mismatches per pair and day."""
    stored_candles = read_table(spark, data_dir, "candles")
    ticks = read_table(spark, data_dir, "archived_ticks")
    return candles.audit_against_ticks(stored_candles, ticks)
