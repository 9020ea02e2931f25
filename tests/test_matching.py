"""Tests for nearest-neighbour search and pattern families against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.compare import run_sql
from tests.rows import at, collect_sorted, frame
from tickloom.operators import shape_cells
from tickloom.operators.components import connected_components
from tickloom.operators.families import pattern_families
from tickloom.operators.matching import (
    PatternIndex,
    profitable,
    build_alerts,
    explode_ranked_matches,
    summarize_matches,
)
from tickloom.operators.shape_cells import CellIndex, with_shape_coordinates
from tickloom.operators.shape_kernels import find_k_nearest
from tickloom.plans import matches, matches_sql, patterns, patterns_sql
from tickloom.session import checkpoint
from tickloom.sources import schemas

QUERIES_SCHEMA = "pair STRING, ts TIMESTAMP, vector ARRAY<FLOAT>"


def random_pattern_vectors(count: int, seed: int) -> np.ndarray:
    walks = (
        np.cumsum(np.random.default_rng(seed).normal(size=(count, 60)), axis=1)
        .reshape(count, 12, 5)
        .mean(axis=2)
    )
    return (
        (walks - walks.mean(axis=1, keepdims=True)) / walks.std(axis=1, keepdims=True)
    ).astype(np.float32)


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.square(left[:, None, :].astype(float) - right[None, :, :]), axis=2
    )[:, :, -1]


def make_patterns_df(spark, **vectors_by_pair):
    rows = [
        (
            pair,
            at(minutes=i),
            at(minutes=i + 60),
            list(vector),
            1.0,
            100.0,
            i % 3 - 1.0,
            2.0,
            -2.0,
        )
        for pair, vectors in vectors_by_pair.items()
        for i, vector in enumerate(vectors)
    ]
    return checkpoint(frame(spark, schemas.PATTERNS, rows))


@settings(max_examples=150, deadline=None, database=None)
@given(st.data(), st.integers(1, 12))
def test_find_k_nearest_matches_brute_force_with_ties(data, k):
    values = st.sampled_from(
        [-2.0, 0.0, 1.0, float(np.nextafter(np.float32(1), np.float32(2)))]
    )
    matrices = arrays(
        np.float32, st.tuples(st.integers(1, 150), st.just(3)), elements=values
    )
    queries = data.draw(matrices)
    candidates = data.draw(matrices)
    visible_counts = data.draw(
        arrays(np.int64, len(queries), elements=st.integers(0, len(candidates)))
    )
    actual = [
        hit
        for tile in find_k_nearest(queries, candidates, visible_counts, k)
        for hit in zip(*tile)
    ]
    distances = pairwise_squared_distances(queries, candidates)
    ranked = (
        (q, np.argsort(distances[q, :count], kind="stable")[:k])
        for q, count in enumerate(visible_counts)
    )
    assert actual == [(q, p, distances[q, p]) for q, nearest in ranked for p in nearest]


@pytest.mark.parametrize("point_in_time", [False, True])
@pytest.mark.parametrize(
    ("query_count", "cell_rows", "batch_rows"),
    [(1, 90, 40), (120, 5_000, 40), (120, 90, 40)],
)
def test_search_is_exact_regardless_of_partitioning(
    spark, query_count, cell_rows, batch_rows, point_in_time
):
    indexed = {
        "HOT": np.vstack(
            [
                random_pattern_vectors(600, 1),
                np.repeat(random_pattern_vectors(1, 2), 300, axis=0),
            ]
        ),
        "FEW": random_pattern_vectors(3, 3),
    }
    query_vectors = np.vstack(
        [random_pattern_vectors(1, 2), random_pattern_vectors(query_count, 4)]
    )
    queries = [
        (pair, 30 + 9 * i, vector)
        for pair in (*indexed, "NONE")
        for i, vector in enumerate(query_vectors[::-1], 3)
    ]
    rows = [
        (pair, at(minutes=minute), list(vector)) for pair, minute, vector in queries
    ] + [("HOT", at(0), None)]
    index = PatternIndex(
        make_patterns_df(spark, **indexed),
        5,
        cell_rows=cell_rows,
        batch_rows=batch_rows,
    )
    match_sets = checkpoint(
        index.search(frame(spark, QUERIES_SCHEMA, rows), point_in_time)
    )

    expected = []
    for pair, minute, vector in queries:
        if pair in indexed:
            distances = pairwise_squared_distances(
                vector[None],
                indexed[pair][: max(minute - 60, 0) if point_in_time else None],
            )[0]
            nearest = enumerate(np.argsort(distances, kind="stable")[:5].tolist(), 1)
            expected += [
                (pair, at(minutes=minute), rank, at(minutes=i), distances[i])
                for rank, i in nearest
            ]
    assert collect_sorted(
        explode_ranked_matches(match_sets),
        "pair",
        "ts",
        "rank",
        "window_start",
        "distance",
    ) == sorted(expected)
    assert match_sets.count() == len(rows)


def test_cell_sizes_stay_bounded_when_a_third_of_patterns_are_duplicates(spark):
    cells = CellIndex(
        make_patterns_df(
            spark,
            HOT=np.vstack(
                [
                    random_pattern_vectors(4_000, 1),
                    np.repeat(random_pattern_vectors(1, 2), 2_000, axis=0),
                ]
            ),
        ),
        200,
    )
    sizes = [
        size for _, size in collect_sorted(cells.residents.groupBy("cell").count())
    ]
    assert sum(sizes) == 6_000 and max(sizes) < 260
    queries = frame(
        spark,
        QUERIES_SCHEMA,
        [
            ("HOT", at(i), list(vector))
            for i, vector in enumerate(random_pattern_vectors(100, 3))
        ],
    )
    assert (
        cells.within(with_shape_coordinates(queries), "0.5D").count()
        < 100 * len(sizes) / 3
    )


def test_single_query_shuffles_only_probed_cells(spark, monkeypatch):
    shuffled, original_spread = [], shape_cells.spread

    def spread_spy(df, *keys):
        shuffled.append(collect_sorted(df, "pair", "cell"))
        return original_spread(df, *keys)

    monkeypatch.setattr(shape_cells, "spread", spread_spy)
    index = PatternIndex(
        make_patterns_df(
            spark,
            A=random_pattern_vectors(3_000, 1),
            UNASKED=random_pattern_vectors(3_000, 2),
        ),
        3,
        cell_rows=100,
    )
    match_sets = index.search(
        frame(
            spark, QUERIES_SCHEMA, [("A", at(0), list(random_pattern_vectors(1, 1)[0]))]
        )
    )
    assert collect_sorted(explode_ranked_matches(match_sets), "rank", "window_start")[
        0
    ] == (1, at(0))
    primary_probes, primary_patterns, extra_probes, extra_patterns = shuffled
    assert (
        set(primary_patterns) == set(primary_probes)
        and set(extra_patterns) == set(extra_probes)
        and len(primary_patterns + extra_patterns) < 3_000
    )


def test_approximate_search_has_at_least_90_percent_recall(spark):
    pattern_vectors = random_pattern_vectors(6_000, 1)
    query_vectors = random_pattern_vectors(300, 2)
    queries = frame(
        spark,
        QUERIES_SCHEMA,
        [("A", at(i), list(vector)) for i, vector in enumerate(query_vectors)],
    )
    index = PatternIndex(make_patterns_df(spark, A=pattern_vectors), 10, cell_rows=300)
    actual = collect_sorted(
        explode_ranked_matches(index.search(queries, reach=matches.APPROXIMATE_REACH)),
        "ts",
        "rank",
        "distance",
    )
    kth_distances = np.sort(
        pairwise_squared_distances(query_vectors, pattern_vectors), axis=1
    )[:, 9:10]
    assert (
        np.mean(
            np.array([distance for *_, distance in actual]).reshape(300, 10)
            <= kth_distances
        )
        >= 0.9
    )


def test_approximate_search_reduces_comparisons_and_is_independent_of_other_pairs(
    spark, monkeypatch
):
    comparisons, original_visit = [], CellIndex.visit

    def visit_spy(cells, probes, *args):
        sizes = cells.residents.groupBy("pair", "cell").count()
        comparisons[-1] += collect_sorted(
            checkpoint(probes).join(sizes, ["pair", "cell"]), "sum(count)"
        )[0][0]
        return original_visit(cells, probes, *args)

    def search(radius_factor: float, **other_pairs) -> list[tuple]:
        comparisons.append(0)
        index = PatternIndex(
            make_patterns_df(spark, A=random_pattern_vectors(1_500, 1), **other_pairs),
            10,
            cell_rows=100,
        )
        return collect_sorted(
            explode_ranked_matches(index.search(queries, reach=radius_factor)),
            "ts",
            "rank",
            "window_start",
        )

    monkeypatch.setattr(CellIndex, "visit", visit_spy)
    queries = frame(
        spark,
        QUERIES_SCHEMA,
        [
            ("A", at(i), list(vector))
            for i, vector in enumerate(random_pattern_vectors(200, 2))
        ],
    )
    assert (
        search(1.0)
        != search(0.1)
        == search(0.1, LARGE=random_pattern_vectors(30_000, 3))
    )
    assert 2 * comparisons[1] < comparisons[0] < 200 * 1_500 / 2


def test_query_fan_out_grows_sublinearly_with_cell_count(spark):
    def count_probes_and_cells(pattern_count: int) -> tuple[int, int]:
        pattern_vectors = random_pattern_vectors(pattern_count, 1)
        query_vectors = random_pattern_vectors(60, 2)
        kth_distances = np.partition(
            pairwise_squared_distances(query_vectors, pattern_vectors), 9, axis=1
        )[:, 9]
        rows = [
            ("A", at(i), list(vector), radius)
            for i, (vector, radius) in enumerate(zip(query_vectors, kth_distances))
        ]
        cells = CellIndex(make_patterns_df(spark, A=pattern_vectors), 100)
        probes = cells.within(
            with_shape_coordinates(
                frame(spark, f"{QUERIES_SCHEMA}, radius DOUBLE", rows)
            ),
            "radius",
        )
        return probes.count(), cells.residents.select("cell").distinct().count()

    (base_probe_count, base_cell_count), (probe_count, cell_count) = (
        count_probes_and_cells(4_000),
        count_probes_and_cells(40_000),
    )
    assert (
        probe_count / base_probe_count < cell_count / base_cell_count / 2
        and probe_count < 60 * cell_count / 10
    )


def test_approximate_matches_have_at_least_90_percent_recall_on_sample_data(
    spark, sample_dir
):
    exact = (
        run_sql(sample_dir, matches_sql.MATCH_POINT_IN_TIME)
        .to_pandas()
        .groupby(["pair", "ts"])
        .distance
    )
    actual = matches.approx_pattern_matches(spark, sample_dir).toArrow().to_pandas()
    assert (
        actual.groupby(["pair", "ts"]).window_start.nunique().to_dict()
        == exact.size().to_dict()
    )
    assert (
        actual.distance
        <= actual.join(exact.max().rename("worst"), ["pair", "ts"]).worst + 1e-6
    ).mean() >= 0.9


def test_signal_and_alert_match_hand_calculated_values(spark):
    index = PatternIndex(make_patterns_df(spark, A=[[-1.0, 1.0], [1.0, -1.0]]), 5)
    match_sets = index.search(
        frame(spark, QUERIES_SCHEMA, [("A", at(0), [1.0, -1.0]), ("A", at(60), None)])
    )
    assert collect_sorted(
        explode_ranked_matches(match_sets), "rank", "distance", "similarity"
    ) == [(1, 0.0, 1.0), (2, 8.0, 1 / 9)]
    assert collect_sorted(
        summarize_matches(match_sets), "ts", "similarity", "avg_outcome"
    ) == [(at(0), 1, -0.5), (at(60), 0, 0)]
    assert collect_sorted(build_alerts(match_sets, 0.85), "message") == [
        (
            "100% match with the pattern from 2024-03-12T00:01:00Z to 2024-03-12T01:01:00Z",
        )
    ]
    with pytest.raises(ValueError, match="values per vector"):
        index.search(frame(spark, QUERIES_SCHEMA, [("A", at(0), [1.0, 0.0, -1.0])]))


@pytest.mark.parametrize("indexed", [{}, {"OTHER": [[1.0, -1.0]]}])
def test_queries_without_candidate_cells_return_empty_match_sets(spark, indexed):
    queries = frame(
        spark,
        QUERIES_SCHEMA,
        [(None, at(0), [1.0, -1.0]), ("A", at(0), [1.0, -1.0]), ("OTHER", at(0), None)],
    )
    match_sets = PatternIndex(make_patterns_df(spark, **indexed), 5).search(queries)
    assert collect_sorted(match_sets, "pair", "size(matches)") == [
        (None, 0),
        ("A", 0),
        ("OTHER", 0),
    ]


def test_zero_minimum_gain_disables_profitability_filter(spark):
    patterns_df = make_patterns_df(spark, A=random_pattern_vectors(3, 1))
    assert [
        profitable(patterns_df, min_gain).count() for min_gain in (0.1, 0, -0.5)
    ] == [1, 3, 2]


def reference_pattern_families(
    vectors: np.ndarray, min_similarity: float
) -> list[tuple[int, int, int]]:
    """Return (lowest index in component, component size, degree) for each vector in the similarity graph."""
    adjacency = np.vstack(
        [
            1 / (1 + pairwise_squared_distances(vector[None], vectors))
            >= min_similarity
            for vector in vectors
        ]
    )
    labels = np.arange(len(vectors))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(vectors)).min(axis=1)
    ):
        labels = min_labels
    return list(
        zip(
            labels.tolist(),
            np.bincount(labels)[labels].tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
        )
    )


@pytest.mark.parametrize("cell_rows", [5_000, 120])
def test_families_are_exact_regardless_of_partitioning(spark, cell_rows):
    indexed = {
        "A": np.vstack(
            [
                random_pattern_vectors(900, 1),
                np.repeat(random_pattern_vectors(2, 1), 200, axis=0),
            ]
        ),
        "B": random_pattern_vectors(20, 1),
    }
    assert collect_sorted(
        pattern_families(make_patterns_df(spark, **indexed), 0.55, cell_rows)
    ) == [
        (pair, at(minutes=i), at(minutes=root), size, degree)
        for pair, vectors in indexed.items()
        for i, (root, size, degree) in enumerate(
            reference_pattern_families(vectors, 0.55)
        )
    ]


def test_families_match_reference_on_sample_data(spark, sample_dir):
    patterns_pdf = (
        run_sql(sample_dir, patterns_sql.BUILD_PATTERN_INDEX)
        .to_pandas()
        .sort_values("window_start")
    )
    expected = []
    for pair, rows in patterns_pdf.groupby("pair"):
        starts, families = list(rows.window_start), reference_pattern_families(
            np.vstack(rows.vector), 0.85
        )
        expected += [
            (pair, start, starts[root], size, degree)
            for start, (root, size, degree) in zip(starts, families)
        ]
    assert collect_sorted(patterns.pattern_families(spark, sample_dir)) == expected


def test_long_permuted_chain_forms_one_connected_component(spark):
    chain = np.random.default_rng(1).permutation(200).tolist()
    edges = [
        ("A", max(endpoints), min(endpoints)) for endpoints in zip(chain, chain[1:])
    ] + [("B", 5, 3)]
    components = connected_components(
        frame(spark, "pair STRING, node INT, parent INT", edges), ["pair"]
    )
    assert collect_sorted(components) == [
        *(("A", node, 0) for node in range(1, 200)),
        ("B", 5, 3),
    ]
