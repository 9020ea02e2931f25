"""Incremental outage detection for the tick feed. Late ticks can shorten, split or remove a known outage.

Each tick *covers* an interval as long as the maximum allowed gap. A sweep line tracks coverage: +1 where an interval
starts and -1 where it ends. Existing state is one interval from the first tick to the last, with a gap for each
outage. Outages that new ticks cannot affect are skipped, so the cost of an update does not grow with their number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tickloom.functions.times import (
    DAY,
    collect_time_literal,
    period_number,
    seconds_between,
    shift_time,
)
from tickloom.operators.ordered import with_running_aggregates
from tickloom.operators.ticks import filter_valid_ticks

MAX_TICK_GAP_S = 60
SPANS_SCHEMA = "pair STRING, first TIMESTAMP, last TIMESTAMP"


def aggregate_tick_slots(
    ticks: DataFrame, max_gap_s: int = MAX_TICK_GAP_S
) -> DataFrame:
    """Return the ``first`` and ``last`` tick time per pair and time slot; pair '' represents the whole feed.

    A slot is only ``max_gap_s`` long and cannot contain an outage, so these two timestamps are sufficient.
    """
    return (
        filter_valid_ticks(ticks)
        .groupBy("pair", period_number("event_time", max_gap_s).alias("slot"))
        .agg(expr("min(event_time) AS first"), expr("max(event_time) AS last"))
        .withColumn("pair", expr("explode(array(pair, ''))"))
        .groupBy("pair", "slot")
        .agg(expr("min(first) AS first"), expr("max(last) AS last"))
        .drop("slot")
    )


def compute_overall_spans(slots: DataFrame) -> DataFrame:
    return slots.groupBy("pair").agg(
        expr("min(first) AS first"), expr("max(last) AS last")
    )


def revise_outages(
    slots: DataFrame,
    spans: DataFrame,
    known_outages: DataFrame,
    max_gap_s: int = MAX_TICK_GAP_S,
) -> DataFrame:
    """Compute the upserts and deletes that new ``slots`` cause in ``known_outages``, given the ``spans`` seen so far.

    A row with a null ``silent_until`` is a tombstone: no outage starts at its ``silent_from`` any more.
    """
    recent = known_outages.filter(
        col("silent_until") > collect_time_literal(slots, "min(first)")
    )
    affected = recent.join(compute_overall_spans(slots), "pair").filter(
        "silent_until > first AND silent_from < last"
    )

    def to_endpoints(
        df: DataFrame, start_column: str, last_tick_column: str
    ) -> DataFrame:
        intervals = df.withColumn("end", shift_time(last_tick_column, max_gap_s))
        return intervals.selectExpr(
            "pair", f"stack(2, {start_column}, false, end, true) AS (time, is_end)"
        )

    endpoints = to_endpoints(slots.unionByName(spans), "first", "last").unionByName(
        to_endpoints(affected, "silent_until", "silent_from")
    )
    aggregates = {
        "depth": (F.sum, "IF(is_end, -1L, 1L)"),
        "previous_end": (F.max, "time"),
    }
    coverage = with_running_aggregates(
        endpoints,
        ["pair"],
        ["time", "is_end"],
        period_number("time", DAY),
        aggregates,
        exclusive=True,
    )
    gaps = coverage.filter("depth = 0").withColumn(
        "silent_from", shift_time("previous_end", -max_gap_s)
    )
    return (
        gaps.selectExpr("pair", "silent_from", "time AS silent_until")
        .withColumn("seconds", seconds_between("silent_from", "silent_until"))
        .join(affected.select("pair", "silent_from"), ["pair", "silent_from"], "full")
    )
