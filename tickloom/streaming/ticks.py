"""Streaming jobs that consume the exchange feed and the tick log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.ticks import (
    judge_sequences,
    get_latest_quotes,
    normalize_ticker,
    summarize_tick_activity,
    cast_amounts,
    cast_ticks,
)
from tickloom.sources import schemas
from tickloom.sources.inputs import Location, stream_source
from tickloom.sources.messages import MessageLog
from tickloom.sources.tables import AppendTable, StateTable
from tickloom.streaming.runner import create_stream_writer, start_foreach_batch

_QUOTES_SCHEMA = (
    "pair STRING, price DOUBLE, best_bid DOUBLE, best_ask DOUBLE, volume_24h DOUBLE, spread DOUBLE, "
    "received BIGINT, accepted BIGINT, duplicates BIGINT, high_water BIGINT"
)


def published_counts_table(spark: SparkSession, output: str) -> StateTable:
    """Return the table that counts the messages published by the ingestion job for each pair."""
    return StateTable(spark, f"{output}/counts", "pair STRING, published BIGINT")


def start_ingest(
    spark: SparkSession,
    feed: Location,
    output: str,
    checkpoint: str,
    pairs: Sequence[str] | None = None,
    every: str | None = "1 second",
) -> StreamingQuery:
    """Publish the exchange's ticker messages to a log under ``output/ticks``, skipping all other message types."""
    tick_log = MessageLog(spark, f"{output}/ticks")
    counts_table = published_counts_table(spark, output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        tick_log.publish(batch_df, version)
        increments_df = tick_log.read_batch(version).selectExpr(
            "key AS pair", "1L AS published"
        )
        counts_df = counts_table.read(version - 1).unionByName(increments_df)
        counts_table.replace(
            counts_df.groupBy("pair").agg(expr("sum(published) AS published")), version
        )

    ticks_df = normalize_ticker(
        stream_source(spark, feed, schemas.TICKER_MESSAGES), pairs
    )
    return start_foreach_batch(
        ticks_df, process_batch, [tick_log, counts_table], checkpoint, every
    )


def read_hot_ticks(spark: SparkSession, table: str) -> DataFrame:
    """Read the committed ticks from the hot table. Safe to call while the stream is writing."""
    return spark.read.schema(schemas.HOT_TICKS).parquet(str(table))


def hot_tick_activity(spark: SparkSession, table: str, recent_s: int = 60) -> DataFrame:
    """Return each pair's latest price and activity. Reads only committed ticks, so concurrent writes are safe."""
    return summarize_tick_activity(read_hot_ticks(spark, table), recent_s)


def start_hot_ticks(
    spark: SparkSession,
    ticks: Location,
    table: str,
    checkpoint: str,
    every: str | None = "10 seconds",
) -> StreamingQuery:
    """Append every tick to the hot table, casting its columns and truncating event time to milliseconds."""
    typed_df = cast_ticks(stream_source(spark, ticks, schemas.WIRE_TICKS))
    hot_ticks_df = typed_df.withColumn(
        "event_time", expr("timestamp_millis(unix_millis(event_time))")
    )
    return create_stream_writer(hot_ticks_df, checkpoint, every).start(
        str(table), "parquet"
    )


def start_dedup(
    spark: SparkSession,
    ticks: Location,
    table: str,
    checkpoint: str,
    every: str | None = "1 second",
) -> StreamingQuery:
    """Drop duplicate and out-of-order ticks, and append the rest unchanged."""
    output_table = AppendTable(spark, table, schemas.WIRE_TICKS)
    high_water_table = StateTable(
        spark, f"{checkpoint}/marks", "pair STRING, high_water BIGINT"
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        prev_high_water_df = high_water_table.read(version - 1)
        output_table.append(
            judge_sequences(batch_df, prev_high_water_df).filter("accepted"), version
        )
        sequences_df = prev_high_water_df.unionByName(
            batch_df.filter("pair <> ''").selectExpr("pair", "sequence AS high_water")
        )
        high_water_table.replace(
            sequences_df.groupBy("pair").agg(expr("max(high_water) AS high_water")),
            version,
        )

    return start_foreach_batch(
        stream_source(spark, ticks, schemas.WIRE_TICKS),
        process_batch,
        [output_table, high_water_table],
        checkpoint,
        every,
    )


def quote_table(spark: SparkSession, table: str) -> StateTable:
    return StateTable(spark, table, _QUOTES_SCHEMA)


def start_quotes(
    spark: SparkSession,
    ticks: Location,
    table: str,
    checkpoint: str,
    every: str | None = "1 second",
) -> StreamingQuery:
    """Maintain one row per pair with its latest quote, tick counts and sequence high-water mark."""
    output_table = quote_table(spark, table)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        output_table.replace(
            get_latest_quotes(cast_amounts(batch_df), output_table.read(version - 1)),
            version,
        )

    return start_foreach_batch(
        stream_source(spark, ticks, schemas.WIRE_TICKS),
        process_batch,
        [output_table],
        checkpoint,
        every,
    )
