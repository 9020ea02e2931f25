"""Monitoring metrics: event rates, feed freshness, activity counts and chart annotations."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit, percentile_approx

from tickloom.functions.numbers import double
from tickloom.functions.times import floor_time, seconds_between, utc_day
from tickloom.operators.decisions import get_latest_revisions
from tickloom.operators.ledger import get_sent_orders
from tickloom.operators.ticks import QUOTE_FIELDS, filter_valid_ticks, with_spread
from tickloom.session import checkpoint

# Seconds without an update after which a feed is stale.
STALE_AFTER_S = {"price": 60, "signal": 180, "state": 300}
SPREAD_QUANTILES = {"p50_bps": 0.5, "p90_bps": 0.9, "p99_bps": 0.99}


def summarize_series(
    ticks: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Compute count, min, max, mean and last value of each quote field per pair and day, optionally in [start, end)."""
    if start is not None:
        ticks = ticks.filter(col("event_time") >= start)
    if end is not None:
        ticks = ticks.filter(col("event_time") < end)
    summary_template = """struct(
        count({0}) AS samples, min({0}) AS min_value, max({0}) AS max_value, avg({0}) AS mean_value,
        max(IF({0} IS NULL, NULL, struct(event_time, sequence, {0} AS value))).value AS last_value) AS {0}"""
    ticks_by_day = with_spread(filter_valid_ticks(ticks)).groupBy(
        "pair", utc_day("event_time").alias("day")
    )
    daily_stats = ticks_by_day.agg(
        *(expr(summary_template.format(name)) for name in QUOTE_FIELDS)
    )
    metrics = daily_stats.unpivot(
        ["pair", "day"], list(QUOTE_FIELDS), "metric", "summary"
    )
    return metrics.select("pair", "day", "metric", "summary.*").filter("samples > 0")


def count_in_sliding_windows(
    events: DataFrame, time_column: str, window_s: int, slide_s: int, weight: str = "1L"
) -> DataFrame:
    """Count ``events`` per pair in epoch-aligned sliding windows. Also supports streaming DataFrames."""
    window = F.window(time_column, f"{window_s} seconds", f"{slide_s} seconds")
    counts = events.groupBy("pair", window).agg(expr(f"sum({weight}) AS events"))
    return counts.selectExpr(
        "pair", "window.start AS window_start", "window.end AS window_end", "events"
    )


def compute_tick_rate(
    ticks: DataFrame, window_s: int = 60, slide_s: int = 15
) -> DataFrame:
    """Compute ticks per second in sliding windows, pre-aggregating by slot so only counts are copied to each window."""
    slot = floor_time("event_time", math.gcd(window_s, slide_s)).alias("slot")
    counts = count_in_sliding_windows(
        filter_valid_ticks(ticks).groupBy("pair", slot).count(),
        "slot",
        window_s,
        slide_s,
        "count",
    )
    return counts.selectExpr(
        "* EXCEPT (events)",
        "events AS ticks",
        f"events / {window_s} AS ticks_per_second",
    )


def freshness(
    feeds: Mapping[str, DataFrame],
    as_of: datetime | None = None,
    stale_after_s: Mapping[str, float] = STALE_AFTER_S,
) -> DataFrame:
    """Compute the time since the last update for each feed and subject; subject '' represents the whole feed.

    Each feed has two columns: the subject and a timestamp. ``as_of`` defaults to the latest timestamp across all feeds.
    """
    latest_per_feed = (
        df.toDF("subject", "time")
        .selectExpr("string(subject) AS subject", "time")
        .filter("subject <> '' AND time IS NOT NULL")
        .groupBy("subject")
        .agg(expr("max(time) AS time"))
        .withColumns({"feed": lit(name), "limit_s": lit(float(stale_after_s[name]))})
        for name, df in feeds.items()
    )
    last_seen = checkpoint(
        reduce(DataFrame.unionByName, latest_per_feed)
        .withColumn("subject", expr("explode(array(subject, ''))"))
        .groupBy("feed", "subject", "limit_s")
        .agg(expr("max(time) AS last_seen"))
    )
    now = last_seen.agg(F.max("last_seen")).scalar() if as_of is None else lit(as_of)
    with_age = last_seen.withColumn("now", now).withColumn(
        "age_s", seconds_between("last_seen", "now")
    )
    return with_age.selectExpr(
        "feed", "subject", "last_seen", "age_s", "age_s > limit_s AS stale"
    )


def count_activity(
    trade_log: DataFrame,
    signals: DataFrame,
    narratives: DataFrame,
    alert_similarity: float,
) -> DataFrame:
    """Count events by metric, pair and label; '' marks a dimension that the metric is not grouped by."""
    is_blocked = expr("status <=> 'BLOCKED' AS blocked")
    is_alert = expr(f"similarity >= {double(alert_similarity)} AS alerting")
    counts_per_source = (
        _count_by_metric(
            trade_log.groupBy("pair", "side", "reason", is_blocked),
            "IF(blocked, NULL, 'trades_by_pair_side'), pair, side",
            "IF(blocked, NULL, 'trades_by_side'), '', side",
            "IF(blocked, NULL, 'trades_total'), '', ''",
            "IF(blocked, 'blocked_by_reason', NULL), '', reason",
        ),
        _count_by_metric(
            signals.groupBy("pair", is_alert),
            "'checks_by_pair', pair, ''",
            "IF(alerting, 'alerts_by_pair', NULL), pair, ''",
        ),
        _count_by_metric(narratives.groupBy("pair"), "'comments_by_pair', pair, ''"),
    )
    counts = (
        reduce(DataFrame.unionByName, counts_per_source)
        .filter("metric IS NOT NULL")
        .fillna("", ["pair", "label"])
    )
    return counts.groupBy("metric", "pair", "label").agg(expr("sum(count) AS events"))


def _count_by_metric(grouped: GroupedData, *metric_exprs: str) -> DataFrame:
    """Emit each group's row count once per entry in ``metric_exprs``, a SQL triple of metric, pair and label."""
    return grouped.count().selectExpr(
        f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (metric, pair, label)",
        "count",
    )


def build_annotations(
    signals: DataFrame,
    narratives: DataFrame,
    trade_log: DataFrame,
    alert_similarity: float,
) -> DataFrame:
    """Union alerts, comments and trades into one feed of chart annotations, tagged [source, pair, kind]."""
    alerts = get_latest_revisions(signals).filter(
        f"similarity >= {double(alert_similarity)}"
    )
    alert_text = "concat(pair, ': ', int(round(similarity * 100)), '% match with an earlier pattern')"
    trade_text = "format_string('%s %s: %.6f at %.2f, worth %.2f', side, pair, quantity, price, price * quantity)"
    return (
        _to_annotations(alerts, "matcher", "'pattern-match'", alert_text)
        .unionByName(
            _to_annotations(
                get_latest_revisions(narratives),
                "analyst",
                "'llm'",
                "concat(pair, ': ', narrative)",
            )
        )
        .unionByName(
            _to_annotations(
                get_sent_orders(trade_log), "trade", "lower(side)", trade_text
            )
        )
    )


def _to_annotations(
    events: DataFrame, source: str, kind_expr: str, text_expr: str
) -> DataFrame:
    tags = f"array('{source}', pair, {kind_expr}) AS tags"
    return events.selectExpr(
        f"'{source}' AS source", "arrival", "pair", "ts", tags, f"{text_expr} AS text"
    )


def filter_by_tags(annotations: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return the annotations that have all of the given tags."""
    return reduce(
        lambda df, tag: df.filter(array_contains("tags", tag)), tags, annotations
    )


def spread_quantiles(ticks: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each pair's median and tail spread in basis points, with a rank error of at most 1/``accuracy``."""
    spread_bps = expr("(best_ask - best_bid) / ((best_ask + best_bid) / 2) * 10000")
    estimates = percentile_approx(
        spread_bps, list(SPREAD_QUANTILES.values()), accuracy
    ).alias("estimates")
    valid_quotes = ticks.filter("pair <> '' AND best_bid > 0 AND best_bid <= best_ask")
    pair_stats = valid_quotes.groupBy("pair").agg(expr("count(*) AS quotes"), estimates)
    return pair_stats.selectExpr(
        "pair",
        "quotes",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(SPREAD_QUANTILES)),
    )


def distinct_tick_estimate(ticks: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct sequences per pair, for each day and for 'all' days, to about 1% at the default sketch size.

    The overall estimate merges the daily HyperLogLog sketches, so the ticks are scanned only once.
    """
    return (
        filter_valid_ticks(ticks)
        .filter("sequence IS NOT NULL")
        .groupBy("pair", utc_day("event_time").alias("day"))
        .agg(
            expr("count(*) AS ticks"),
            expr(f"hll_sketch_agg(sequence, {sketch_bits}) AS sketch"),
        )
        .withColumn("period", expr("explode(array(string(day), 'all'))"))
        .groupBy("pair", "period")
        .agg(
            expr("sum(ticks) AS ticks"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
        )
        .selectExpr(
            "pair",
            "period",
            "ticks",
            "greatest(least(estimate, ticks), 1L) AS distinct_estimate",
        )
        .withColumn("duplicate_share", expr("1 - distinct_estimate / ticks"))
    )
