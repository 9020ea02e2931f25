"""Tests for candle windows and patterns against a NumPy reference, and for the train/test split."""

import numpy as np
import pytest

from tests.rows import at, make_candle_rows, collect_sorted, frame, collect_dicts
from tickloom.operators.patterns import (
    TrainTestSplit,
    build_patterns,
    diff_patterns_incrementally,
    diff_patterns,
    compute_split_cutoff,
)
from tickloom.operators.runs import describe_candles
from tickloom.session import checkpoint
from tickloom.settings import PatternConfig
from tickloom.sources import schemas


def stored(spark, *args, **kwargs):
    return frame(spark, schemas.STORED_CANDLES, make_candle_rows(*args, **kwargs))


@pytest.mark.parametrize(
    ("shape", "chunk_rows"),
    [
        (PatternConfig(), 50),
        (PatternConfig(), 700),
        (PatternConfig(size=14, horizon=29, factor=4), 9),
        (PatternConfig(6, 3, 1), None),
    ],
)
def test_windows_and_horizons_match_numpy_for_any_chunk_size(spark, shape, chunk_rows):
    rng = np.random.default_rng(1)
    gaps = np.concatenate(
        [np.ones(900, int), rng.choice([1, 1, 1, 2, 700, 5_000], 600)]
    )
    minutes = np.cumsum(gaps)
    closes = 100 + np.cumsum(rng.normal(0, 0.1, len(gaps)))
    feature_rows = collect_dicts(
        describe_candles(
            stored(spark, closes, minutes=minutes), shape, chunk_rows
        ).orderBy("ts")
    )

    assert [row["close"] for row in feature_rows] == list(closes)
    for i, row in enumerate(feature_rows):
        assert (row["window_start"] is not None) == (i >= shape.size - 1)
        if row["window_start"]:
            window = closes[i + 1 - shape.size : i + 1]
            step_means = (
                window[: shape.dimensions * shape.step]
                .reshape(-1, shape.step)
                .mean(axis=1)
            )
            assert row["window_start"] == at(minutes=int(minutes[i + 1 - shape.size]))
            assert row["closes"] == list(window)
            actual_stats = row["mean_price"], row["deviation_pct"], row["volatility"]
            np.testing.assert_allclose(
                actual_stats,
                (window.mean(), window.std() / window.mean() * 100, step_means.std()),
                rtol=1e-9,
            )
            np.testing.assert_allclose(
                row["vector"],
                (step_means - step_means.mean()) / step_means.std(),
                atol=1e-6,
            )
        assert (row["horizon_end"] is not None) == (i + shape.horizon < len(closes))
        if row["horizon_end"]:
            returns_pct = (
                (closes[i + 1 : i + 1 + shape.horizon] - closes[i]) / closes[i] * 100
            )
            expected = (
                np.floor(
                    np.array([returns_pct[-1], returns_pct.max(), returns_pct.min()])
                    * 1e4
                    + 0.5
                )
                / 1e4
            )
            assert [
                row["outcome_pct"],
                row["outcome_max_pct"],
                row["outcome_min_pct"],
            ] == list(expected)


def test_linear_rise_of_120_candles_yields_one_pattern(spark):
    (pattern,) = collect_dicts(build_patterns(stored(spark, range(100, 220))))
    assert (pattern["window_start"], pattern["window_end"]) == (at(0), at(minutes=60))
    assert (pattern["mean_price"], pattern["volatility"]) == pytest.approx(
        (129.5, 17.260263)
    )
    assert (pattern["vector"][0], pattern["vector"][-1]) == pytest.approx(
        (-1.593255, 1.593255)
    )
    assert [pattern[name] for name in ("outcome_pct", "outcome_min_pct")] == [
        37.7358,
        0.6289,
    ]


@pytest.mark.parametrize("closes", [range(100, 219), [100] * 120])
def test_short_or_flat_history_yields_no_patterns(spark, closes):
    assert build_patterns(stored(spark, closes)).isEmpty()


def test_oscillation_with_constant_step_means_yields_zero_vector(spark):
    assert collect_sorted(
        build_patterns(stored(spark, [1, 2, 3, 4, 5] * 24)), "vector"
    ) == [([0.0] * 12,)]


def test_zero_horizon_yields_one_pattern_per_window_with_null_outcomes(spark):
    patterns_df = build_patterns(
        stored(spark, range(100, 161)), PatternConfig(horizon=0)
    )
    assert collect_sorted(patterns_df, "window_start", "outcome_pct") == [
        (at(0), None),
        (at(60), None),
    ]


def test_split_cutoff_index_uses_double_precision(spark):
    hourly_df = stored(spark, [1] * 720, minutes=range(0, 720 * 60, 60))
    assert collect_sorted(compute_split_cutoff(hourly_df)) == [(at(minutes=503 * 60),)]


def test_training_patterns_do_not_leak_future_prices(spark):
    closes = 100 + np.cumsum(np.random.default_rng(2).normal(0, 0.3, 500))
    altered_closes = np.concatenate([closes[:351], closes[351:] * 3])
    original_split, altered_split = (
        TrainTestSplit(stored(spark, history)) for history in (closes, altered_closes)
    )
    assert len(collect_sorted(original_split.train_patterns)) == 351 - 119
    assert collect_sorted(original_split.train_patterns) == collect_sorted(
        altered_split.train_patterns
    )
    assert collect_sorted(original_split.test_queries, "min(ts)") == [
        (at(minutes=351 + 59),)
    ]


def test_incremental_pattern_diff_matches_full_rebuild(spark):
    rng = np.random.default_rng(3)
    minutes = np.cumsum(
        np.concatenate([np.ones(3_000, int), rng.choice([1, 40, 900], 1_000)])
    )
    rows = make_candle_rows(
        100 + np.cumsum(rng.normal(0, 0.1, len(minutes))), minutes=minutes
    )
    added_rows = [rows[i] for i in (0, 1_151, 1_152, 2_300, 3_500, 3_999)]
    existing_rows = [row for row in rows if row not in added_rows]
    existing_df, full_df, added_df = (
        frame(spark, schemas.STORED_CANDLES, subset)
        for subset in (existing_rows, rows, added_rows)
    )
    indexed_df = checkpoint(build_patterns(existing_df))
    expected = collect_sorted(diff_patterns(indexed_df, build_patterns(full_df)))
    assert 300 < len(expected) < 400
    assert (
        collect_sorted(diff_patterns_incrementally(indexed_df, full_df, added_df))
        == expected
    )
