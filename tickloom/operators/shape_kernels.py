"""Per-task NumPy kernels that compare a bounded batch of queries against a bounded cell of patterns.

Candidates are prefiltered with a float32 matrix product and a tolerance larger than its rounding error. Their
distances are then recomputed in float64, so results match an exact brute-force comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickloom.operators.components import union_sets

TILE_SCORES = 2_500_000
LINK_TILE = 384
LANE_LENGTH = 32
PATH_LEVELS = 20


def build_cosine_basis(dimensions: int, max_components: int = 11) -> np.ndarray:
    """Return the lowest-frequency non-constant DCT basis vectors as orthonormal rows.

    Price shapes vary mostly along the first, and projected distances never exceed the full distance.
    """
    frequencies = np.arange(1, min(max_components, dimensions - 1) + 1)[:, None]
    return np.sqrt(2 / dimensions) * np.cos(
        np.pi * frequencies * (np.arange(dimensions) + 0.5) / dimensions
    )


def locate(vectors: pa.Array) -> pa.Array:
    """Return each vector's cosine-basis coordinates and tree path (one bit per split, widest extent first)."""
    values = to_matrix(vectors)
    basis = build_cosine_basis(values.shape[1])
    # Sum column by column, since a matrix product may round differently depending on batch size.
    coordinates = sum(
        column[:, None] * weights for column, weights in zip(values.T, basis.T)
    )
    extents = 2 * np.sqrt(values.shape[1]) / np.arange(1, len(basis) + 1)
    # Clip outliers to the outermost node; otherwise they would wrap around and inflate a distant node's bounding box.
    clipped = np.clip(coordinates, -0.4999 * extents, 0.4999 * extents)
    splits = (
        (extent / 2**n, axis)
        for axis, extent in enumerate(extents)
        for n in range(1, 2 * PATH_LEVELS + 1)
    )
    path = np.ones(len(values), np.int64)
    for width, axis in sorted(splits, reverse=True)[: 2 * PATH_LEVELS]:
        path = 2 * path + np.floor(clipped[:, axis] / width).astype(np.int64) % 2
    coordinate_lists = pa.FixedSizeListArray.from_arrays(
        coordinates.ravel(), len(basis)
    ).cast(pa.list_(pa.float64()))
    return pa.StructArray.from_arrays(
        [coordinate_lists, pa.array(path)], ["axes", "path"]
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), -1)


def compute_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances along the last axis, summing in index order."""
    return sum(
        np.square(left[..., i].astype(np.float64) - right[..., i])
        for i in range(left.shape[-1])
    )


def _sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a sparse mask's true entries; several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def _build_distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return float32 matrices whose row dot products are squared distances, plus a bound on the rounding error."""
    left_norms, right_norms = (
        np.square(matrix).sum(axis=1, keepdims=True) for matrix in (left, right)
    )
    error_bound = (
        4
        * (left.shape[1] + 2)
        * np.finfo(np.float32).eps
        * float(left_norms.max() + right_norms.max())
    )
    left = np.hstack([-2 * left, left_norms, np.ones_like(left_norms)])
    right = np.hstack([right, np.ones_like(right_norms), right_norms])
    return left.astype(np.float32), right.astype(np.float32), error_bound


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid, breaking ties by lowest index."""
    left, right, error_bound = _build_distance_factors(vectors, centroids)
    scores = right @ left.T
    nearest = scores.argmin(axis=0)
    is_ambiguous = (scores <= scores.min(axis=0) + 2 * error_bound).sum(axis=0) > 1
    nearest[is_ambiguous] = compute_squared_distances(
        vectors[is_ambiguous, None, :], centroids
    ).argmin(axis=1)
    return nearest


def find_k_nearest(
    queries: np.ndarray,
    patterns: np.ndarray,
    eligible_counts: np.ndarray,
    k: int,
    radius: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query index, pattern index, squared distance) arrays for each query's ``k`` nearest neighbours.

    Each query searches only its first ``eligible_counts`` patterns. Patterns are assigned round-robin to lanes.
    The k-th smallest lane minimum is an upper bound on the k-th smallest distance, so only a few lanes are
    scanned per query. Ties go to the earlier pattern. Patterns beyond a query's ``radius`` may be omitted.
    """
    left, right, error_bound = _build_distance_factors(queries, patterns)
    num_lanes = max(-(-len(patterns) // LANE_LENGTH), 4 * k)
    right = np.ascontiguousarray(
        np.pad(right, ((0, -len(patterns) % num_lanes), (0, 0))).T
    )
    buffer = np.empty(
        (np.clip(TILE_SCORES // right.shape[1], 32, 256), right.shape[1]), np.float32
    )
    for start in range(0, len(queries), len(buffer)):
        tile = slice(start, start + len(buffer))
        cutoffs = eligible_counts[tile]
        scores = np.matmul(left[tile], right, out=buffer[: len(cutoffs)])
        scores[:, cutoffs.min() :][
            np.arange(cutoffs.min(), scores.shape[1]) >= cutoffs[:, None]
        ] = np.inf
        scores = scores.reshape(len(cutoffs), -1, num_lanes)
        lane_minima = scores.min(axis=1)
        upper_bound = np.nan_to_num(
            np.partition(lane_minima, k - 1, axis=1)[:, k - 1 : k]
            + np.float32(2 * error_bound)
        )
        if radius is not None:
            upper_bound = np.minimum(upper_bound, radius[tile, None] + error_bound)
        row, lane = _sparse_nonzero(lane_minima <= upper_bound)
        hit_idx, lane_offset = _sparse_nonzero(scores[row, :, lane] <= upper_bound[row])
        query_idx = start + row[hit_idx]
        pattern_idx = lane_offset * num_lanes + lane[hit_idx]
        distances = compute_squared_distances(queries[query_idx], patterns[pattern_idx])
        sort_order = np.lexsort((pattern_idx, distances, query_idx))
        top_k = sort_order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield query_idx[top_k], pattern_idx[top_k], distances[top_k]


def search_cell(
    queries: pa.Table, patterns: pa.Table, k: int, point_in_time: bool
) -> pa.Table:
    """Append a ``matches`` column listing each query's nearest patterns in this cell."""
    patterns = patterns.sort_by("window_start")
    eligible_counts = np.full(len(queries), len(patterns))
    if point_in_time:
        eligible_counts = np.searchsorted(
            patterns["window_end"].to_numpy(), queries["ts"].to_numpy()
        )
    radius = queries["radius"].to_numpy() if "radius" in queries.column_names else None
    result_batches = find_k_nearest(
        to_matrix(queries["vector"]),
        to_matrix(patterns["vector"]),
        eligible_counts,
        k,
        radius,
    )
    query_idx, pattern_idx, distances = (
        np.concatenate(arrays) for arrays in zip(*result_batches)
    )
    matched_patterns = patterns.drop_columns("vector").take(pattern_idx)
    fields = [
        pa.array(distances),
        *(column.combine_chunks() for column in matched_patterns.columns),
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["distance", *matched_patterns.column_names]
    )
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32)
    return queries.append_column("matches", pa.ListArray.from_arrays(offsets, matches))


def _iter_candidate_tiles(
    left: np.ndarray, right: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield compact tiles of ``left`` with the ``right`` rows within squared distance ``radius`` of each bounding box."""
    stack = [(np.arange(len(left)), np.arange(len(right)))]
    while stack:
        tile, candidates = stack.pop()
        low = left[tile].min(axis=0)
        high = left[tile].max(axis=0)
        box_offsets = right[candidates] - np.clip(right[candidates], low, high)
        candidates = candidates[
            np.einsum("ij,ij->i", box_offsets, box_offsets) <= radius
        ]
        if len(tile) <= LINK_TILE:
            yield tile, candidates
        else:
            halves = np.array_split(
                tile[np.argsort(left[tile, np.argmax(high - low)])], 2
            )
            stack += [(half, candidates) for half in halves]


def link_cell(
    visitors: pa.Table, residents: pa.Table, min_similarity: float
) -> pa.Table:
    """Count similarity edges from each query (``visitors``) to this cell's patterns (``residents``).

    Returns one row per shape involved, labelled with the earliest shape in its local connected component.
    The edge list itself never leaves the task.
    """
    combined = pa.concat_tables(
        table.select(["window_start", "copies"]) for table in (visitors, residents)
    )
    start_times, first_idx, node_ids = np.unique(
        combined["window_start"].to_numpy(), return_index=True, return_inverse=True
    )
    query_nodes = node_ids[: len(visitors)]
    pattern_nodes = node_ids[len(visitors) :]
    query_vectors = to_matrix(visitors["vector"])
    pattern_vectors = to_matrix(residents["vector"])
    copies = residents["copies"].to_numpy()
    left, right, error_bound = _build_distance_factors(query_vectors, pattern_vectors)
    radius = 1 / min_similarity - 1
    basis = build_cosine_basis(query_vectors.shape[1], 4).T

    roots = np.arange(len(start_times))
    edge_counts = np.zeros(len(start_times), np.int64)
    for tile, candidates in _iter_candidate_tiles(
        query_vectors @ basis, pattern_vectors @ basis, radius + error_bound
    ):
        scores = left[tile] @ right[candidates].T
        row, column = _sparse_nonzero(scores <= radius + error_bound)
        is_edge = scores[row, column] < radius - error_bound
        ambiguous_idx = np.flatnonzero(~is_edge)
        distances = compute_squared_distances(
            query_vectors[tile[row[ambiguous_idx]]],
            pattern_vectors[candidates[column[ambiguous_idx]]],
        )
        is_edge[ambiguous_idx] = 1 / (1 + distances) >= min_similarity
        row = row[is_edge]
        pattern_idx = candidates[column[is_edge]]
        edge_counts[query_nodes[tile]] = np.bincount(
            row, copies[pattern_idx], len(tile)
        )
        union_sets(roots, query_nodes[tile[row]], pattern_nodes[pattern_idx])

    connected_nodes = np.flatnonzero(
        (edge_counts > 0) | (roots != np.arange(len(start_times)))
    )
    return pa.table(
        {
            "pair": pa.repeat(visitors["pair"][0], len(connected_nodes)),
            "window_start": combined["window_start"].take(first_idx[connected_nodes]),
            "copies": combined["copies"].take(first_idx[connected_nodes]),
            "node": combined["window_start"].take(first_idx[roots[connected_nodes]]),
            "links": edge_counts[connected_nodes],
        }
    )
