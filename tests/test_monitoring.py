"""Tests for estimate accuracy, annotation text, feed freshness and series summaries."""

import math

import pytest

from tests.compare import run_sql
from tests.rows import at, collect_sorted, frame, collect_dicts
from tickloom.operators.monitoring import (
    build_annotations,
    freshness,
    summarize_series,
    filter_by_tags,
)
from tickloom.plans import monitoring, monitoring_sql
from tickloom.sources import schemas


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_spread_quantile_rank_error_is_within_half_percent(spark, data_dir):
    spreads = {
        row["pair"]: row["spreads"]
        for row in run_sql(data_dir, monitoring_sql.SORTED_SPREADS).to_pylist()
    }
    estimates = collect_sorted(monitoring.spread_quantiles(spark, data_dir))
    assert {pair: n for pair, n, *_ in estimates} == {
        pair: len(values) for pair, values in spreads.items()
    }
    for pair, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n), n)
            assert (
                spreads[pair][min_rank - 1] <= estimate <= spreads[pair][max_rank - 1]
            )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    estimates = collect_dicts(
        monitoring.distinct_tick_estimate(spark, data_dir).orderBy("pair", "period")
    )
    for actual, expected in zip(
        estimates,
        run_sql(data_dir, monitoring_sql.DISTINCT_TICKS).to_pylist(),
        strict=True,
    ):
        assert (actual["pair"], actual["period"], actual["ticks"]) == (
            expected["pair"],
            expected["period"],
            expected["ticks"],
        )
        assert actual["distinct_estimate"] == pytest.approx(
            expected["sequences"], rel=0.05
        )
        assert (
            0
            <= actual["duplicate_share"]
            == 1 - actual["distinct_estimate"] / actual["ticks"]
        )


def test_annotation_text_and_tag_filtering(spark):
    # The analyst comment is synthetic test data.
    annotations_df = build_annotations(
        frame(spark, schemas.SIGNAL_FEED, [(1, "A-USD", at(0), 1.0, 0.876)]),
        frame(spark, schemas.NARRATIVES, [(1, "A-USD", at(0), "Calm,\n100%s so")]),
        frame(
            spark,
            schemas.TRADE_LOG,
            [(1, 1, "id", "B-USD", "SELL", 1234.5, 0.04, 0.3, "Bearish", at(0))],
        ),
        0.85,
    )
    assert collect_sorted(annotations_df, "source", "text") == [
        ("analyst", "A-USD: Calm,\n100%s so"),
        ("matcher", "A-USD: 88% match with an earlier pattern"),
        ("trade", "SELL B-USD: 0.040000 at 1234.50, worth 49.38"),
    ]
    assert collect_sorted(
        filter_by_tags(annotations_df, ["A-USD", "pattern-match"]), "source"
    ) == [("matcher",)]


def test_feed_is_stale_only_when_age_exceeds_threshold(spark):
    prices_df = frame(
        spark,
        "pair STRING, time TIMESTAMP",
        [("A", at(0)), ("B", at(0.5)), ("", at(50)), ("C", None)],
    )
    ages = collect_sorted(
        freshness({"price": prices_df}, at(60.5)), "subject", "age_s", "stale"
    )
    assert ages == [("", 60.0, False), ("A", 60.5, True), ("B", 60.0, False)]


def test_summarize_series_filters_by_time_range(spark):
    ticks_df = frame(
        spark,
        schemas.TICKS,
        [{"pair": "A", "price": float(i), "event_time": at(i)} for i in range(9)],
    )
    assert collect_sorted(
        summarize_series(ticks_df, at(2), at(5)).drop("pair", "day")
    ) == [("price", 3, 2.0, 4.0, 3.0, 4.0)]
