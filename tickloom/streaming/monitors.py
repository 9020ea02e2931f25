"""Streaming jobs that update the monitoring tables. No watermarks are used, so late rows are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import session
from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.commentary import get_latest_narratives
from tickloom.operators.monitoring import count_in_sliding_windows
from tickloom.operators.outages import (
    MAX_TICK_GAP_S,
    SPANS_SCHEMA,
    compute_overall_spans,
    revise_outages,
    aggregate_tick_slots,
)
from tickloom.operators.ticks import cast_ticks
from tickloom.sources import schemas
from tickloom.sources.inputs import Location, stream_source
from tickloom.sources.tables import COMPACT_EVERY, AppendTable, KeyedTable, StateTable
from tickloom.streaming.runner import start_aggregate, start_foreach_batch


def narrative_table(spark: SparkSession, table: str) -> KeyedTable:
    schema = (
        "pair STRING, ts TIMESTAMP, narrative STRING, sentiment STRING, received BIGINT"
    )
    return KeyedTable(spark, table, schema, ["pair"])


def start_latest_narratives(
    spark: SparkSession,
    narratives: Location,
    table: str,
    checkpoint: str,
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Upsert the latest narrative and its sentiment for each pair."""
    output_table = narrative_table(spark, table)
    latest_df = get_latest_narratives(
        stream_source(spark, narratives, schemas.NARRATIVES)
    )
    return start_aggregate(
        latest_df, output_table.upsert, output_table, checkpoint, every, "update"
    )


class RateTable:
    """Signal check rates per pair and window. Each batch appends incremental counts, so the stream is stateless."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "pair STRING, window_start TIMESTAMP, window_end TIMESTAMP, events BIGINT"
        )
        self.increments = AppendTable(spark, path, schema)

    def read(self) -> DataFrame:
        by_window = self.increments.read().groupBy("pair", "window_start", "window_end")
        minutes = seconds_between("window_start", "window_end") / MINUTE
        return by_window.agg(
            F.sum("events").alias("checks"),
            (F.sum("events") / minutes).alias("checks_per_minute"),
        )


def start_signal_rate(
    spark: SparkSession,
    signals: Location,
    table: str,
    checkpoint: str,
    span_minutes: int = 5,
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Track each pair's signal checks per minute over sliding windows with a one-minute slide."""
    increments_table = RateTable(spark, table).increments

    def process_batch(batch_df: DataFrame, version: int) -> None:
        increments_table.append(
            count_in_sliding_windows(batch_df, "ts", span_minutes * MINUTE, MINUTE),
            version,
        )

    signals_df = stream_source(spark, signals, schemas.SIGNAL_FEED).select("pair", "ts")
    return start_foreach_batch(
        signals_df, process_batch, [increments_table], checkpoint, every
    )


def outage_table(spark: SparkSession, table: str) -> KeyedTable:
    schema = (
        "pair STRING, silent_from TIMESTAMP, silent_until TIMESTAMP, seconds DOUBLE"
    )
    return KeyedTable(spark, table, schema, ["pair", "silent_from"])


def start_outages(
    spark: SparkSession,
    ticks: Location,
    table: str,
    checkpoint: str,
    max_silence_s: int = MAX_TICK_GAP_S,
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Track per-pair and feed-wide outages. Feed-wide outages are stored with an empty pair."""
    output_table = outage_table(spark, table)
    spans_table = StateTable(spark, f"{checkpoint}/spans", SPANS_SCHEMA)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        slots_df = session.checkpoint(aggregate_tick_slots(batch_df, max_silence_s))
        prev_spans_df = spans_table.read(version - 1)
        changes_df = revise_outages(
            slots_df, prev_spans_df, output_table.read(version - 1), max_silence_s
        )
        spans_table.replace(
            compute_overall_spans(slots_df.unionByName(prev_spans_df)), version
        )
        output_table.upsert(changes_df, version, delete_when="silent_until IS NULL")
        if version % COMPACT_EVERY == 0:
            output_table.compact()

    tick_times_df = cast_ticks(stream_source(spark, ticks, schemas.WIRE_TICKS)).select(
        "pair", "event_time"
    )
    return start_foreach_batch(
        tick_times_df, process_batch, [spans_table, output_table], checkpoint, every
    )
