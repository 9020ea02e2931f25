"""Streaming job that matches each live candle against the pattern index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import session
from tickloom.operators.candles import usable_candles
from tickloom.operators.live import extend_buffer, trim_buffer, build_warm_start_buffer
from tickloom.operators.matching import (
    PatternIndex,
    profitable,
    format_published_signals,
    build_alerts,
)
from tickloom.operators.ordered import last_by, with_arrival
from tickloom.operators.patterns import to_queries
from tickloom.operators.runs import describe_candles
from tickloom.settings import MatchingConfig, PatternConfig
from tickloom.sources import schemas
from tickloom.sources.candle_store import PatternTable, read_candle_files
from tickloom.sources.inputs import Location, stream_source
from tickloom.sources.tables import AppendTable, StateTable
from tickloom.streaming.candles import LiveCandleAggregator
from tickloom.streaming.runner import start_foreach_batch

QUERIES_PER_PASS = 400_000

_BUFFER_SCHEMA = (
    "pair STRING, window_start TIMESTAMP, window_end TIMESTAMP, close DOUBLE"
)
_ALERTS_SCHEMA = (
    "pair STRING, ts TIMESTAMP, similarity DOUBLE, window_start TIMESTAMP, window_end TIMESTAMP, "
    "outcome_pct DOUBLE, message STRING"
)


class MatchTables:
    """Matcher output tables: all match sets, the latest match set per pair, alerts and the trading signal feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.match_sets = AppendTable(spark, f"{path}/match_sets", schemas.MATCH_SETS)
        self.latest = StateTable(spark, f"{path}/latest", schemas.MATCH_SETS)
        self.alerts = AppendTable(spark, f"{path}/alerts", _ALERTS_SCHEMA)
        self.signal_feed = AppendTable(
            spark, f"{path}/signal_feed", schemas.SIGNAL_FEED
        )


class LiveMatcher(MatchTables):
    """Buffers each pair's latest candles, warm-starting from stored history so that matching begins immediately."""

    def __init__(
        self,
        spark: SparkSession,
        history: str,
        index: str,
        output: str,
        checkpoint: str,
        matching: MatchingConfig,
        shape: PatternConfig,
    ):
        super().__init__(spark, output)
        self._matching, self._shape = matching, shape
        self._buffer = StateTable(spark, f"{checkpoint}/buffer", _BUFFER_SCHEMA)
        self.outputs = [
            self.match_sets,
            self.latest,
            self.alerts,
            self.signal_feed,
            self._buffer,
        ]
        patterns = PatternTable(spark, index).require()
        historical_candles = usable_candles(read_candle_files(spark, history))

        def initialize_buffer() -> None:
            if self._buffer.last_version() is None:
                self._buffer.replace(
                    build_warm_start_buffer(historical_candles, shape), version=0
                )

        def build_index() -> PatternIndex:
            return PatternIndex(
                profitable(patterns, matching.min_gain_pct),
                matching.k,
                checkpointed=False,
            ).stored()

        self._index, _ = session.run_concurrently(spark, build_index, initialize_buffer)

    def advance(self, candles: DataFrame, version: int) -> DataFrame:
        """Write and return the match sets for newly closed candles."""
        series = session.checkpoint(
            extend_buffer(self._buffer.read(version - 1), candles)
        )
        with session.scratch_space(candles.sparkSession):
            queries = to_queries(describe_candles(series, self._shape))
            self.match_sets.append(
                session.transform_in_passes(
                    queries, "pair", self._index.search, QUERIES_PER_PASS
                ),
                version,
            )
        new_match_sets = self.match_sets.read_batch(version)
        latest_match_sets = last_by(
            self.latest.read(version - 1).unionByName(new_match_sets), ["pair"], "ts"
        )
        session.run_concurrently(
            candles.sparkSession,
            lambda: self.latest.replace(latest_match_sets, version),
            lambda: self.alerts.append(
                build_alerts(new_match_sets, self._matching.alert_similarity), version
            ),
            lambda: self.signal_feed.append(
                with_arrival(format_published_signals(new_match_sets), version), version
            ),
            lambda: self._buffer.replace(trim_buffer(series, self._shape), version),
        )
        return new_match_sets


def start_matches(
    spark: SparkSession,
    ticks: Location,
    history: str,
    index: str,
    output: str,
    checkpoint: str,
    matching: MatchingConfig = MatchingConfig(),
    shape: PatternConfig = PatternConfig(),
    every: str | None = "30 seconds",
) -> StreamingQuery:
    """Find the most similar profitable patterns for every live candle, and alert on high-similarity matches.

    Trading jobs can use ``output/signal_feed`` as their signal source.
    """
    matcher = LiveMatcher(spark, history, index, output, checkpoint, matching, shape)
    aggregator = LiveCandleAggregator(spark, f"{output}/candles", checkpoint)

    def process_batch(wire_ticks: DataFrame, version: int) -> None:
        matcher.advance(aggregator.advance(wire_ticks, version), version)

    stream = stream_source(spark, ticks, schemas.WIRE_TICKS)
    return start_foreach_batch(
        stream, process_batch, aggregator.outputs + matcher.outputs, checkpoint, every
    )
