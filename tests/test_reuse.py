"""Tests that shared intermediate results are computed once and match independently computed results."""

from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.compare import assert_same_table, run_sql
from tests.rows import at, collect_sorted, frame, collect_dicts
from tickloom.jobs.commentary import (
    CommentaryTables,
    comment_on_market,
    latest_comments,
)
from tickloom.jobs.index import build_index
from tickloom.operators import shape_cells
from tickloom.operators.matching import PatternIndex, explode_ranked_matches
from tickloom.operators.trends import PriceClock
from tickloom.plans import candles_sql, matches_sql
from tickloom.plans.matches import publish_trader_feeds
from tickloom.sources import schemas
from tickloom.sources.candle_store import CandleTable
from tickloom.sources.inputs import table_path
from tickloom.streaming.candles import LiveCandleAggregator
from tickloom.streaming.matches import LiveMatcher, start_matches
from tickloom.streaming.runner import await_queries


@pytest.fixture
def calls_of(monkeypatch) -> Callable[[object, str], list[tuple]]:
    """Provide ``calls_of(target, name)``, which installs a spy and returns a list recording each call's positional args."""

    def spy(target: object, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy


@pytest.fixture(scope="module")
def inputs(spark, messy_dir, tmp_path_factory) -> tuple[str, str, str]:
    """Build a pattern index for the messy dataset and return the tick log, candle and index paths."""
    candles_path = table_path(messy_dir, "candles")
    index_path = f"{tmp_path_factory.mktemp('reuse')}/index"
    build_index(spark, candles_path, index_path)
    return table_path(messy_dir, "wire_ticks"), candles_path, index_path


def test_trader_feeds_share_one_search(spark, messy_dir, calls_of):
    aggregator_calls = calls_of(LiveCandleAggregator, "advance")
    matcher_calls = calls_of(LiveMatcher, "advance")
    assert collect_sorted(
        publish_trader_feeds(spark, messy_dir).select("feed").distinct()
    ) == [("comment",), ("signal",)]
    assert len(aggregator_calls) == len(matcher_calls) == 1


def test_reusing_matcher_output_yields_same_prompts_as_standalone_search(
    spark, inputs, tmp_path
):
    # Stub model that echoes its prompt.
    def echo_prompt(prompt: str, *, temperature: float, max_tokens: int) -> str:
        return prompt

    matches_dir, standalone_dir, reuse_dir = (
        f"{tmp_path}/{name}" for name in ("matches", "own", "quoting")
    )
    with pytest.raises(FileNotFoundError, match="no match sets"):
        comment_on_market(spark, *inputs, reuse_dir, echo_prompt, matches=matches_dir)
    await_queries(
        start_matches(spark, *inputs, matches_dir, f"{tmp_path}/checkpoint", every=None)
    )
    comment_on_market(spark, *inputs, standalone_dir, echo_prompt)
    for _ in range(2):
        comment_on_market(spark, *inputs, reuse_dir, echo_prompt, matches=matches_dir)

    expected, actual = (
        collect_dicts(
            CommentaryTables(spark, path).answers.read().orderBy("pair", "ts")
        )
        for path in (standalone_dir, reuse_dir)
    )
    assert actual == expected and {row["top_match"] is None for row in actual} == {
        True,
        False,
    }
    with pytest.raises(RuntimeError, match="quoted a matcher's output"):
        comment_on_market(spark, *inputs, reuse_dir, echo_prompt)


def test_empty_log_does_not_require_match_sets(spark, inputs, tmp_path):
    (tmp_path / "log").mkdir()
    comments_df = comment_on_market(
        spark,
        f"{tmp_path}/log",
        *inputs[1:],
        f"{tmp_path}/out",
        matches=f"{tmp_path}/none",
    )
    assert comments_df.isEmpty()


def test_commentary_job_parses_log_and_scans_index_once(
    spark, messy_dir, inputs, tmp_path, calls_of
):
    aggregator_calls = calls_of(LiveCandleAggregator, "advance")
    clock_calls = calls_of(PriceClock, "__init__")
    measure_calls = calls_of(shape_cells, "_measure")
    grow_calls = calls_of(shape_cells.CellIndex, "_grow")
    comment_on_market(spark, *inputs, str(tmp_path))

    assert aggregator_calls[0][1].inputFiles() == clock_calls[0][1].inputFiles() == []
    temp_files = [
        Path(urlparse(uri).path)
        for df in (measure_calls[0][0], grow_calls[0][1])
        for uri in df.inputFiles()
    ]
    assert temp_files and not any(file.exists() for file in temp_files)
    # The messy log contains duplicate ticks and ticks with a missing pair, timestamp or price.
    candles_df = CandleTable(spark, f"{tmp_path}/state/candles").read()
    assert_same_table(candles_df, run_sql(messy_dir, candles_sql.STREAM_OHLCV))
    assert_same_table(
        latest_comments(spark, str(tmp_path)),
        run_sql(messy_dir, matches_sql.LATEST_COMMENTARY),
    )


def test_empty_index_can_be_stored_and_returns_no_matches(spark):
    index = PatternIndex(
        frame(spark, schemas.PATTERNS, []), k=5, checkpointed=False
    ).stored()
    queries_df = frame(
        spark,
        "pair STRING, ts TIMESTAMP, vector ARRAY<FLOAT>",
        [("A-USD", None, [1.0, -1.0])],
    )
    assert collect_sorted(index.search(queries_df), "pair", "matches") == [
        ("A-USD", [])
    ]


def test_search_does_not_shuffle_axes_and_revisits_only_multi_cell_pairs(
    spark, calls_of
):
    rng, k = np.random.default_rng(3), 4
    vectors_by_pair = {
        pair: rng.integers(-2, 3, (n, 4)) / 2
        for pair, n in (("LONG", 400), ("FULL", 40), ("FEW", 2))
    }
    patterns = [
        (pair, at(i), at(i + 1), v.tolist())
        for pair, vectors in vectors_by_pair.items()
        for i, v in enumerate(vectors)
    ]
    queries = [
        (p, at(1_000 + i), (rng.integers(-2, 3, 4) / 2).tolist())
        for p in vectors_by_pair
        for i in range(20)
    ]
    unmatched_queries = [
        ("LONG", at(0), None),
        ("FEW", at(0), None),
        ("NEW", at(0), [1.0] * 4),
        (None, at(0), [1.0] * 4),
    ]
    grow_calls, visit_calls, within_calls = (
        calls_of(shape_cells.CellIndex, name) for name in ("_grow", "visit", "within")
    )

    index = PatternIndex(
        frame(spark, schemas.PATTERNS, patterns), k, facts=(), cell_rows=40
    )
    matches_df = index.search(
        frame(
            spark,
            "pair STRING, ts TIMESTAMP, vector ARRAY<FLOAT>",
            queries + unmatched_queries,
        )
    )

    expected = []
    for pair, ts, vector in queries:
        nearest = sorted(
            (float(np.square(candidate - vector).sum()), at(i))
            for i, candidate in enumerate(vectors_by_pair[pair])
        )
        expected += [
            (pair, ts, rank, *match) for rank, match in enumerate(nearest[:k], 1)
        ]
    assert collect_sorted(
        explode_ranked_matches(matches_df),
        "pair",
        "ts",
        "rank",
        "distance",
        "window_start",
    ) == sorted(expected)
    assert matches_df.count() == len(queries + unmatched_queries)
    assert collect_sorted(
        grow_calls[0][1].filter("levels > 0").select("pair").distinct()
    ) == [("LONG",)]
    assert collect_sorted(within_calls[0][1].select("pair").distinct()) == [("LONG",)]
    assert len(visit_calls) == 2 and not any(
        "axes" in call[1].columns for call in visit_calls
    )
