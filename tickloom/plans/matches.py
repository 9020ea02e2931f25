"""Pattern similarity search queries and their downstream outputs: signals, alerts, prompts and commentary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.jobs.backtest import NUM_NEIGHBOURS, compute_signals
from tickloom.jobs.commentary import (
    CommentaryTables,
    comment_on_market,
    latest_comments,
)
from tickloom.jobs.index import build_index
from tickloom.operators import commentary, matching
from tickloom.operators.candles import usable_candles
from tickloom.operators.commentary import LanguageModel, trend_follower
from tickloom.operators.live import match_live_log
from tickloom.operators.matching import SIGNAL_METRIC_COLUMNS, PatternIndex
from tickloom.operators.patterns import (
    TrainTestSplit,
    build_patterns,
    build_latest_queries,
)
from tickloom.operators.ticks import cast_ticks, parse_valid_wire_ticks
from tickloom.operators.trends import PriceClock, price_trend
from tickloom.session import checkpoint, run_concurrently, new_working_dir
from tickloom.settings import MatchingConfig
from tickloom.sources.inputs import read_table, table_path
from tickloom.streaming.matches import MatchTables, start_matches
from tickloom.streaming.runner import await_queries

# Approximate search uses small cells and probes others only within this fraction of a query's initial distance bound.
APPROXIMATE_CELL_ROWS = 2_000
APPROXIMATE_REACH = 0.3


def _search_latest_match_sets(
    spark: SparkSession, data_dir: str, k: int, min_gain_pct: float
) -> DataFrame:
    candles = usable_candles(read_table(spark, data_dir, "candles"))
    index, queries = run_concurrently(
        spark,
        lambda: PatternIndex(
            checkpoint(matching.profitable(build_patterns(candles), min_gain_pct)), k
        ),
        lambda: checkpoint(build_latest_queries(candles)),
    )
    return index.search(queries)


def _search_live_match_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = read_table(spark, data_dir, "candles")
    ticks = cast_ticks(read_table(spark, data_dir, "wire_ticks"))
    return match_live_log(ticks, candles, build_patterns(usable_candles(candles)))


def match_patterns(
    spark: SparkSession,
    data_dir: str,
    k: int = MatchingConfig.k,
    min_gain_pct: float = MatchingConfig.min_gain_pct,
) -> DataFrame:
    """Find the `k` profitable patterns most similar to each pair's latest candle window."""
    return matching.format_published_matches(
        _search_latest_match_sets(spark, data_dir, k, min_gain_pct)
    )


def match_summary(
    spark: SparkSession,
    data_dir: str,
    k: int = MatchingConfig.k,
    min_gain_pct: float = MatchingConfig.min_gain_pct,
) -> DataFrame:
    """Aggregate each pair's latest matches into a signal. Metrics are zero when there are no matches."""
    return matching.summarize_matches(
        _search_latest_match_sets(spark, data_dir, k, min_gain_pct)
    ).drop("known_at")


def match_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test window's exact nearest neighbours among the training patterns."""
    split = TrainTestSplit(read_table(spark, data_dir, "candles"))
    match_sets = PatternIndex(
        split.train_patterns, NUM_NEIGHBOURS, SIGNAL_METRIC_COLUMNS
    ).search(split.test_queries, point_in_time=True)
    columns = [
        "pair",
        "ts",
        "rank",
        "window_start",
        "window_end",
        "distance",
        "similarity",
        *SIGNAL_METRIC_COLUMNS,
    ]
    return matching.explode_ranked_matches(match_sets).select(columns)


def approx_pattern_matches(
    spark: SparkSession, data_dir: str, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Find each test window's approximate nearest training patterns, with far fewer comparisons than exact search."""
    split = TrainTestSplit(read_table(spark, data_dir, "candles"))
    index = PatternIndex(
        split.train_patterns, NUM_NEIGHBOURS, facts=(), cell_rows=APPROXIMATE_CELL_ROWS
    )
    match_sets = index.search(split.test_queries, point_in_time=True, reach=reach)
    return matching.explode_ranked_matches(match_sets).select(
        "pair", "ts", "rank", "window_start", "distance", "similarity"
    )


def historical_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the signal for each minute of the test period to a table and return it."""
    return compute_signals(
        spark, table_path(data_dir, "candles"), new_working_dir(spark, "signals")
    )


def stream_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored candles, match the tick stream against the index, and return each live candle's matches."""
    work_dir = new_working_dir(spark, "matches")
    ticks_path = table_path(data_dir, "wire_ticks")
    candles_path = table_path(data_dir, "candles")
    build_index(spark, candles_path, f"{work_dir}/index")
    await_queries(
        start_matches(
            spark,
            ticks_path,
            candles_path,
            f"{work_dir}/index",
            f"{work_dir}/output",
            f"{work_dir}/checkpoint",
            every=None,
        )
    )
    match_sets = MatchTables(spark, f"{work_dir}/output").match_sets.read()
    return matching.format_published_matches(match_sets).drop(
        "volatility", "mean_price"
    )


def pattern_alerts(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = MatchingConfig.alert_similarity,
) -> DataFrame:
    """Return alerts for live candle windows that match a profitable pattern at or above `min_similarity`."""
    return matching.number_alerts(
        matching.build_alerts(_search_live_match_sets(spark, data_dir), min_similarity)
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a language model prompt for each pair at five-minute intervals."""
    ticks = parse_valid_wire_ticks(read_table(spark, data_dir, "wire_ticks"))
    trends, match_sets = run_concurrently(
        spark,
        lambda: checkpoint(
            price_trend(PriceClock(ticks), commentary.COMMENT_INTERVAL_MINUTES)
        ),
        lambda: _search_live_match_sets(spark, data_dir),
    )
    best_match_exprs = (
        "best_similarity",
        "top_match.window_start AS best_window_start",
    )
    prompts = commentary.build_prompts(trends, match_sets)
    return prompts.selectExpr(
        "pair",
        "ts",
        "direction",
        "change_pct",
        *best_match_exprs,
        "other_similarities",
        "prompt",
    )


def market_commentary(
    spark: SparkSession, data_dir: str, model: LanguageModel = trend_follower
) -> DataFrame:
    """Run the model on every prompt and return the latest comment as of each prompt's timestamp."""
    work_dir = new_working_dir(spark, "commentary")
    ticks_path = table_path(data_dir, "wire_ticks")
    candles_path = table_path(data_dir, "candles")
    build_index(spark, candles_path, f"{work_dir}/index")
    comments = comment_on_market(
        spark,
        ticks_path,
        candles_path,
        f"{work_dir}/index",
        f"{work_dir}/output",
        model,
    )
    return comments.select("pair", "ts", "direction", "narrative", "narrative_ts")


def latest_commentary(
    spark: SparkSession, data_dir: str, model: LanguageModel = trend_follower
) -> DataFrame:
    """Generate commentary from the tick log and return each pair's latest comment with its trend and top match."""
    work_dir = new_working_dir(spark, "commentary")
    ticks_path = table_path(data_dir, "wire_ticks")
    candles_path = table_path(data_dir, "candles")
    build_index(spark, candles_path, f"{work_dir}/index")
    comment_on_market(
        spark,
        ticks_path,
        candles_path,
        f"{work_dir}/index",
        f"{work_dir}/output",
        model,
    )
    return latest_comments(spark, f"{work_dir}/output")


def publish_trader_feeds(
    spark: SparkSession, data_dir: str, model: LanguageModel = trend_follower
) -> DataFrame:
    """Run the matching and commentary jobs and return the union of the feeds they publish for the trading jobs."""
    work_dir = new_working_dir(spark, "trader-feeds")
    ticks_path = table_path(data_dir, "wire_ticks")
    candles_path = table_path(data_dir, "candles")
    index_path = f"{work_dir}/index"
    build_index(spark, candles_path, index_path)
    await_queries(
        start_matches(
            spark,
            ticks_path,
            candles_path,
            index_path,
            f"{work_dir}/matches",
            f"{work_dir}/checkpoint",
            every=None,
        )
    )
    comment_on_market(
        spark,
        ticks_path,
        candles_path,
        index_path,
        f"{work_dir}/commentary",
        model,
        matches=f"{work_dir}/matches",
    )
    signals = (
        MatchTables(spark, f"{work_dir}/matches")
        .signal_feed.read()
        .withColumn("feed", lit("signal"))
    )
    comments = (
        CommentaryTables(spark, f"{work_dir}/commentary")
        .narratives.read()
        .withColumn("feed", lit("comment"))
    )
    feeds = signals.unionByName(comments, allowMissingColumns=True)
    return feeds.selectExpr("feed", "pair", "ts", "* EXCEPT (feed, pair, ts)")
