"""Helpers for running streaming queries with exactly-once output across restarts.

Spark replays an unfinished micro-batch with the same rows and batch ID. Each job writes batch n as version
n + 1 of its tables, using the state at version n. Writes are idempotent: tables skip committed versions.

Order-dependent state is stored in these tables instead of Spark's keyed state store. This lets micro-batches
use the batch operators, which distribute a skewed pair across many tasks instead of processing it in one.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.folders import Folder

BatchHandler = Callable[[DataFrame, int], object]


class Versioned(Protocol):
    def last_version(self) -> int | None: ...


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer with a processing-time trigger. If the interval is ``None``, process available data and stop."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{checkpoint}/progress"
    )
    return (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: BatchHandler,
    sinks: Sequence[Versioned],
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, version)`` for each micro-batch. Versions start at 1."""
    offset_files = Folder(
        stream_df.sparkSession, f"{checkpoint}/progress/offsets"
    ).names("")
    last_started_version = max(
        (int(name) + 1 for name in offset_files if name.isdigit()), default=0
    )
    if any((sink.last_version() or 0) > last_started_version for sink in sinks):
        raise RuntimeError(
            f"the output is ahead of the checkpoint {checkpoint}, so new batches would be skipped"
        )
    writer = create_stream_writer(stream_df, checkpoint, trigger_interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    ).start()


def start_aggregate(
    stream_df: DataFrame,
    write_batch: BatchHandler,
    sink: Versioned,
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a streaming aggregation with ``start_foreach_batch``.

    Spark commits aggregation state only if the batch is consumed, so an already written batch goes to the noop sink.
    """

    def process_batch(batch_df: DataFrame, version: int) -> None:
        if sink.last_version() == version:
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, version)

    return start_foreach_batch(
        stream_df, process_batch, [sink], checkpoint, trigger_interval, output_mode
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
