"""Monitoring dashboard queries: rates, freshness, counts, outages and annotations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import monitoring
from tickloom.operators.ticks import count_late_ticks, cast_ticks
from tickloom.session import new_working_dir
from tickloom.settings import MatchingConfig
from tickloom.sources.inputs import read_table, table_path
from tickloom.streaming import monitors
from tickloom.streaming.runner import await_queries


def series_summary(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute daily statistics for each pair's price, bid, ask, volume and spread."""
    return monitoring.summarize_series(
        read_table(spark, data_dir, "archived_ticks"), start, end
    )


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's ticks per second over a one-minute sliding window."""
    return monitoring.compute_tick_rate(read_table(spark, data_dir, "archived_ticks"))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late ticks that each candidate watermark delay would drop."""
    return count_late_ticks(cast_ticks(read_table(spark, data_dir, "wire_ticks")))


def spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bid-ask spread quantiles for each pair."""
    return monitoring.spread_quantiles(read_table(spark, data_dir, "archived_ticks"))


def distinct_tick_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate of the archived ticks."""
    return monitoring.distinct_tick_estimate(
        read_table(spark, data_dir, "archived_ticks")
    )


def freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the age of the latest price, signal and saved state, and flag any that are stale."""
    feeds = {
        "price": read_table(spark, data_dir, "archived_ticks").select(
            "pair", "event_time"
        ),
        "signal": read_table(spark, data_dir, "signal_feed").select("pair", "ts"),
        "state": read_table(spark, data_dir, "saved_states").select(
            "portfolio_id", "saved_at"
        ),
    }
    return monitoring.freshness(feeds, as_of)


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades, blocked orders, signal checks, alerts and comments."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("trade_log", "signal_feed", "narratives")
    )
    return monitoring.count_activity(*logs, MatchingConfig.alert_similarity)


def annotations(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = ()
) -> DataFrame:
    """Return alerts, comments and trades as chart annotations, optionally filtered by tags."""
    logs = (
        read_table(spark, data_dir, name)
        for name in ("signal_feed", "narratives", "trade_log")
    )
    return monitoring.filter_by_tags(
        monitoring.build_annotations(*logs, MatchingConfig.alert_similarity), tags
    )


def stream_latest_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comments into a table of the latest comment per pair and return it."""
    work_dir = new_working_dir(spark, "narratives")
    narratives_path = table_path(data_dir, "narratives")
    await_queries(
        monitors.start_latest_narratives(
            spark,
            narratives_path,
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
            every=None,
        )
    )
    return monitors.narrative_table(spark, f"{work_dir}/table").read()


def stream_signal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signals into a table of checks per minute and return it."""
    work_dir = new_working_dir(spark, "signal-rate")
    signals_path = table_path(data_dir, "signal_feed")
    await_queries(
        monitors.start_signal_rate(
            spark,
            signals_path,
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
            every=None,
        )
    )
    return monitors.RateTable(spark, f"{work_dir}/table").read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the tick stream and return the resulting outage table."""
    work_dir = new_working_dir(spark, "outages")
    ticks_path = table_path(data_dir, "wire_ticks")
    await_queries(
        monitors.start_outages(
            spark, ticks_path, f"{work_dir}/table", f"{work_dir}/checkpoint", every=None
        )
    )
    return monitors.outage_table(spark, f"{work_dir}/table").read()
