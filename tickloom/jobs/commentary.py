"""Generate language model commentary for every pair at a fixed interval."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tickloom.functions.times import MINUTE, collect_time_literal, floor_time
from tickloom.operators.commentary import (
    COMMENT_INTERVAL_MINUTES,
    LanguageModel,
    invoke_model,
    build_prompts,
    build_commentary_reports,
    forward_fill_narratives,
    trend_follower,
)
from tickloom.operators.ordered import last_by, with_arrival
from tickloom.operators.ticks import parse_valid_wire_ticks
from tickloom.operators.trends import TREND_MINUTES, PriceClock, price_trend
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import MatchingConfig, PatternConfig
from tickloom.sources import schemas
from tickloom.sources.inputs import Location, read_source
from tickloom.sources.tables import AppendTable, StateTable
from tickloom.streaming.candles import LiveCandleAggregator
from tickloom.streaming.matches import LiveMatcher, MatchTables

log = logging.getLogger(__name__)

_ANSWERS_SCHEMA = (
    "pair STRING, ts TIMESTAMP, answer STRING, current_price DOUBLE, price_15m_ago DOUBLE, high_15m DOUBLE, "
    "low_15m DOUBLE, change_pct DOUBLE, volatility_pct DOUBLE, direction STRING, best_similarity DOUBLE, "
    f"top_match {schemas.MATCH}"
)

# Maps a batch's valid ticks and version number to the match sets available to its prompts.
_MatchSource = Callable[[DataFrame, int], DataFrame]


class CommentaryTables:
    """Output tables of the commentary job.

    ``answers`` records every model call with its trend and top match, ``latest`` holds the latest valid answer
    per pair, and ``narratives`` is the log of valid answers consumed by the trading jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.answers = AppendTable(spark, f"{path}/answers", _ANSWERS_SCHEMA)
        self.narratives = AppendTable(spark, f"{path}/narratives", schemas.NARRATIVES)
        self.latest = StateTable(spark, f"{path}/latest", _ANSWERS_SCHEMA)

    def ask(self, prompts: DataFrame, model: LanguageModel, version: int) -> DataFrame:
        """Persist the model's answers and return the non-null ones. Committed versions do not call the model again."""
        self.answers.append(invoke_model(prompts, model), version)
        answers = self.answers.read_batch(version)
        call_count, failure_count = answers.selectExpr(
            "count(*)", "count_if(answer IS NULL)"
        ).first()
        log.info("%d of %d model calls failed or were blank", failure_count, call_count)
        valid_answers = answers.filter("answer IS NOT NULL")
        self.narratives.append(
            with_arrival(
                valid_answers.selectExpr("pair", "ts", "answer AS narrative"), version
            ),
            version,
        )
        self.latest.replace(
            last_by(
                self.latest.read(version - 1).unionByName(valid_answers), ["pair"], "ts"
            ),
            version,
        )
        return valid_answers


def latest_comments(
    spark: SparkSession, commentary: str, pair: str | None = None
) -> DataFrame:
    """Return the latest stored comment per pair with its trend and top match, optionally filtered to ``pair``."""
    latest = CommentaryTables(spark, commentary).latest.require("commentary")
    if pair is not None:
        latest = latest.filter(col("pair") == pair)
        if latest.isEmpty():
            log.warning("there is no comment on %s yet", pair)
    return build_commentary_reports(latest)


def comment_on_market(
    spark: SparkSession,
    ticks: Location,
    candles: str,
    index: str,
    output: str,
    model: LanguageModel = trend_follower,
    every_minutes: int = COMMENT_INTERVAL_MINUTES,
    matching: MatchingConfig = MatchingConfig(),
    shape: PatternConfig = PatternConfig(),
    matches: str | None = None,
) -> DataFrame:
    """Prompt the model for each pair and interval since the last run, and return the forward-filled comments.

    Ticks are read incrementally, and an interrupted run is completed first.
    The trading jobs can read the comments from ``output/narratives``.

    ``matches`` is the output path of a matcher that has caught up with the same tick log. If given, its match sets
    are reused instead of recomputed, and ``candles``, ``index``, ``matching`` and ``shape`` are ignored.
    """
    commentary = CommentaryTables(spark, output)
    state_path = f"{output}/state"
    wire_ticks = read_source(spark, ticks, schemas.WIRE_TICKS)
    if matches is None:
        find_matches = _computed_match_source(
            spark,
            candles,
            index,
            state_path,
            commentary.latest.next_version(),
            matching,
            shape,
        )
    else:
        find_matches = _stored_match_source(spark, matches, wire_ticks)
    offset_table = StateTable(spark, f"{state_path}/progress", "arrival BIGINT")
    price_table = StateTable(spark, f"{state_path}/prices", schemas.PRICES)

    def process_batch(version: int) -> None:
        new_ticks = _read_log_increment(wire_ticks, offset_table, version)
        valid_ticks = parse_valid_wire_ticks(new_ticks).select(
            "arrival", "pair", "event_time", "sequence", "price"
        )
        if matches is None:
            # Checkpoint so that the four passes for trends and candles do not each re-read and re-parse the log.
            valid_ticks = checkpoint(valid_ticks)
        trends, match_sets = run_concurrently(
            spark,
            lambda: _compute_new_trends(
                valid_ticks, price_table, version, every_minutes
            ),
            lambda: find_matches(valid_ticks, version),
        )
        commentary.ask(build_prompts(trends, match_sets), model, version)

    for version in range(
        commentary.latest.next_version(), offset_table.next_version() + 1
    ):
        process_batch(version)
    return forward_fill_narratives(commentary.answers.read())


def _computed_match_source(
    spark: SparkSession,
    candles: str,
    index: str,
    state_path: str,
    first_version: int,
    matching: MatchingConfig,
    shape: PatternConfig,
) -> _MatchSource:
    """Return a match source that aggregates live candles and searches the index, resuming at ``first_version``."""
    live_candles = LiveCandleAggregator(spark, f"{state_path}/candles", state_path)
    matcher = LiveMatcher(
        spark, candles, index, f"{state_path}/matches", state_path, matching, shape
    )
    if matcher.latest.next_version() < first_version:
        raise RuntimeError(
            f"the runs recorded in {state_path} quoted a matcher's output, so this one must be given it too"
        )

    def compute_match_sets(ticks: DataFrame, version: int) -> DataFrame:
        new_match_sets = matcher.advance(
            live_candles.advance(ticks, version, typed=True), version
        )
        return matcher.latest.read(version - 1).unionByName(new_match_sets)

    return compute_match_sets


def _stored_match_source(
    spark: SparkSession, matches: str, wire_ticks: DataFrame
) -> _MatchSource:
    """Return a match source that reads all stored match sets, since the matcher uses different batch boundaries."""
    match_sets = MatchTables(spark, matches).match_sets
    if match_sets.last_version() is None and not wire_ticks.isEmpty():
        raise FileNotFoundError(f"no match sets at {matches}")
    return lambda *_: match_sets.read()


def _read_log_increment(
    wire_ticks: DataFrame, offset_table: StateTable, version: int
) -> DataFrame:
    """Return the log rows for this version. The end offset is committed first, so a retry reads the same rows."""
    previous_offsets = offset_table.read(version - 1)
    last_offset = previous_offsets.agg(F.max("arrival")).first()[0]
    new_ticks = (
        wire_ticks
        if last_offset is None
        else wire_ticks.filter(col("arrival") > last_offset)
    )
    offset_table.replace(
        new_ticks.select("arrival")
        .unionByName(previous_offsets)
        .selectExpr("max(arrival) AS arrival"),
        version,
    )
    return new_ticks.filter(
        col("arrival") <= lit(offset_table.read(version).first()[0])
    )


def _compute_new_trends(
    ticks: DataFrame, price_table: StateTable, version: int, every_minutes: int
) -> DataFrame:
    """Update the price state and compute trends at the interval boundaries crossed by these ticks."""
    previous_prices = price_table.read(version - 1)
    watermark = collect_time_literal(
        previous_prices.select(floor_time("max(event_time)", MINUTE).alias("minute")),
        "minute",
    )
    lookback_start = watermark - expr(f"INTERVAL {TREND_MINUTES} MINUTES")
    clock = PriceClock(
        previous_prices.unionByName(ticks.select(previous_prices.columns)),
        lookback_start,
    )
    price_table.replace(clock.recent_ticks(), version)
    return checkpoint(
        price_trend(clock, every_minutes).filter(
            coalesce(col("ts") > watermark, lit(True))
        )
    )
