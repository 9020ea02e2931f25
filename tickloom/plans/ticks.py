"""Queries on the exchange feed, the tick log and the tick archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.jobs import ticks as jobs
from tickloom.operators import ticks, trends
from tickloom.session import new_working_dir
from tickloom.sources import schemas
from tickloom.sources.archive import TickArchive
from tickloom.sources.inputs import read_table, table_path
from tickloom.sources.messages import MessageLog, decode_messages
from tickloom.sources.tables import AppendTable
from tickloom.streaming import ticks as streams
from tickloom.streaming.runner import await_queries


def ingest_ticker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exchange messages into a log of JSON ticks keyed by pair, and return the logged ticks."""
    work_dir = new_working_dir(spark, "ingest")
    feed_path = table_path(data_dir, "ticker_messages")
    await_queries(
        streams.start_ingest(
            spark, feed_path, work_dir, f"{work_dir}/checkpoint", every=None
        )
    )
    published_df = decode_messages(
        MessageLog(spark, f"{work_dir}/ticks").read(), schemas.WIRE_TICKS
    )
    return published_df.select(
        "arrival", "pair", "sequence", *ticks.AMOUNT_FIELDS, "time"
    )


def get_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed messages that cannot be published as ticks, each with its rejection reason."""
    return jobs.quarantine_rejects(
        spark,
        table_path(data_dir, "ticker_messages"),
        new_working_dir(spark, "quarantine"),
    )


def get_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed ticks that have a pair and an event time, with the bid-ask spread and a ``tradable`` flag."""
    valid_df = ticks.parse_valid_wire_ticks(read_table(spark, data_dir, "wire_ticks"))
    return ticks.with_spread(valid_df).withColumn(
        "tradable", expr("coalesce(price > 0, false)")
    )


def dedup_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged tick with its pair's prior sequence high-water mark and whether it passes deduplication."""
    flagged_df = ticks.judge_sequences(read_table(spark, data_dir, "wire_ticks"))
    return flagged_df.select("arrival", "pair", "sequence", "high_water", "accepted")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote and tick counts for each pair, computed in batch over the whole log."""
    return ticks.get_latest_quotes(
        ticks.cast_amounts(read_table(spark, data_dir, "wire_ticks"))
    ).drop("high_water")


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's rolling 15-minute price trend at one-minute intervals."""
    return trends.price_trend(
        trends.PriceClock(
            ticks.parse_valid_wire_ticks(read_table(spark, data_dir, "wire_ticks"))
        )
    )


def stream_hot_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick log into the hot table, and return the table's contents."""
    work_dir = new_working_dir(spark, "hot-ticks")
    log_path = table_path(data_dir, "wire_ticks")
    await_queries(
        streams.start_hot_ticks(
            spark, log_path, f"{work_dir}/table", f"{work_dir}/checkpoint", every=None
        )
    )
    return streams.read_hot_ticks(spark, f"{work_dir}/table")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick log, deduplicate it by sequence number, and return the accepted ticks."""
    work_dir = new_working_dir(spark, "dedup")
    log_path = table_path(data_dir, "wire_ticks")
    await_queries(
        streams.start_dedup(
            spark, log_path, f"{work_dir}/table", f"{work_dir}/checkpoint", every=None
        )
    )
    return AppendTable(spark, f"{work_dir}/table", schemas.WIRE_TICKS).read()


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick log into the quote table, and return its final state."""
    work_dir = new_working_dir(spark, "quotes")
    log_path = table_path(data_dir, "wire_ticks")
    await_queries(
        streams.start_quotes(
            spark, log_path, f"{work_dir}/table", f"{work_dir}/checkpoint", every=None
        )
    )
    return streams.quote_table(spark, f"{work_dir}/table").read().drop("high_water")


def scan_archive(
    spark: SparkSession,
    data_dir: str,
    date: str | None = "2024-03-12",
    pairs: Sequence[str] | None = ("QZORV-USD", "QGQHK-USD", "QTHJR-USD"),
) -> DataFrame:
    """Archive all ticks partitioned by date, then read the given date and pairs with partition pruning."""
    archive_dir = new_working_dir(spark, "archive")
    jobs.load_archive(spark, table_path(data_dir, "archived_ticks"), archive_dir)
    return TickArchive(spark, archive_dir).read(date, pairs)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a scheduled log of wire messages, and return the decoded messages."""
    log_df = jobs.replay_archive(
        spark, table_path(data_dir, "archived_ticks"), new_working_dir(spark, "replay")
    )
    amount_exprs = (f"double({name}) AS {name}" for name in ticks.AMOUNT_FIELDS)
    return decode_messages(
        log_df, schemas.WIRE_TICKS, jobs.SCHEDULE_HEADERS
    ).selectExpr(
        "arrival AS replay_position",
        *jobs.SCHEDULE_HEADERS,
        "pair",
        "sequence",
        *amount_exprs,
        "time",
    )
