import numpy as np
import pytest

from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    write_corpus,
)
from tests.rows import collect_sorted, frame
from tickloom.llm import queries, vector_duplicates
from tickloom.llm.lattice import E8_ROOTS, LatticeHash, nearest_e8, unit_vectors
from tickloom.llm.vector_duplicates import find_vector_duplicates
from tickloom.session import lookup_table


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int, dimension: int = 64) -> np.ndarray:
    return unit_vectors(
        np.random.default_rng(count).standard_normal((count, dimension))
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).uniform(-5, 5, (3000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240 and (np.square(E8_ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("dimension", [8, 64, 384])
def test_lsh_reaches_target_recall_at_threshold_only_with_probing(dimension):
    def estimate_collision_rate(lattice: LatticeHash, cosine: float) -> float:
        vectors = random_unit_vectors(1500, dimension)
        a = lattice.cells(vectors)
        b = lattice.cells(random_vectors_at_cosine(vectors, cosine, 1))
        return ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).mean()

    assert (
        estimate_collision_rate(LatticeHash(), 0.93)
        >= 0.995
        > estimate_collision_rate(LatticeHash(probes=0), 0.93)
    )
    assert estimate_collision_rate(LatticeHash(), 0.0) < 0.003


@pytest.mark.parametrize("tile_vectors", [16, 512])
def test_neighbor_counts_and_groups_match_brute_force_comparison(spark, tile_vectors):
    base = random_unit_vectors(60)
    chain = [random_unit_vectors(1)]
    for step in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96, step))
    dense_cluster = random_vectors_at_cosine(
        np.repeat(base[:1], 100, axis=0), 0.985, 20
    )
    parts = [
        base,
        base[:10],
        4 * base[:5],
        random_vectors_at_cosine(base, 0.95, 21),
        random_vectors_at_cosine(base, 0.9299, 22)[1:],
        dense_cluster,
        *chain,
    ]
    vectors = np.concatenate(parts).astype(np.float32)
    labels = np.where(np.arange(len(vectors)) % 25 == 3, 1, 0)
    adjacency = (unit_vectors(vectors) @ unit_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    embeddings_df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    expected = [
        (i, adjacency[i].sum() - 1, component, component == i)
        for i, component in enumerate(components)
    ]
    assert (
        collect_sorted(find_vector_duplicates(embeddings_df, tile_vectors=tile_vectors))
        == expected
    )


def test_near_duplicates_colliding_in_every_hash_table_are_assigned_to_few_cells(
    spark, monkeypatch
):
    assignment_counts = []
    original_fn = vector_duplicates._seat

    def spy(assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_fn(assignments_df)

    monkeypatch.setattr(vector_duplicates, "_seat", spy)
    vectors = np.concatenate(
        [
            random_unit_vectors(100),
            random_vectors_at_cosine(random_unit_vectors(100), 0.999, 1),
        ]
    )
    embeddings_df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    assert collect_sorted(find_vector_duplicates(embeddings_df)) == [
        (i, 1, i % 100, i < 100) for i in range(200)
    ]
    assert sum(assignment_counts) < 2 * len(vectors)


def test_edges_are_counted_once_across_passes_without_broadcast(spark, monkeypatch):
    assignment_counts = []
    original_fn = vector_duplicates._seat

    def spy(assignments_df):
        assignment_counts.append(original_fn(assignments_df).count())
        return original_fn(assignments_df)

    monkeypatch.setattr(vector_duplicates, "_seat", spy)
    monkeypatch.setattr(vector_duplicates, "TASK_NUMBERS", 1)
    monkeypatch.setattr(
        vector_duplicates, "lookup_table", lambda df: lookup_table(df, max_rows=0)
    )
    vectors = np.concatenate(
        [
            random_vectors_at_cosine(
                np.repeat(random_unit_vectors(1), 20, axis=0), 0.99, 1
            ),
            random_unit_vectors(380),
        ]
    )
    embeddings_df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    expected = [(i, 19, 0, i == 0) if i < 20 else (i, 0, i, True) for i in range(400)]
    assert collect_sorted(find_vector_duplicates(embeddings_df)) == expected
    assert max(assignment_counts) <= len(vectors) < sum(assignment_counts)


def test_invalid_rows_have_no_neighbors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e38, 2e38], 1),
        (None, [1e-40, 2e-40], 1),
    ]
    rows += [(22, [1.0, 2.0, 0.0], 1)]
    actual = collect_sorted(
        queries.embedding_groups(spark, write_corpus(tmp_path, vectors=rows))
    )
    expected_duplicates = [(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)]
    assert actual == [
        (None, 3, 20, False),
        *((i, 0, i, True) for i in range(14)),
        *expected_duplicates,
        (22, 0, 22, True),
    ]
