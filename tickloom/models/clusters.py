"""K-means clustering of pattern vectors to find typical price shapes.

MLlib's k-means is initialised from random rows, so its clusters depend on the table's partitioning. This version
seeds from evenly spaced patterns and runs a fixed number of iterations, so it is deterministic for a given index.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tickloom.functions.numbers import double
from tickloom.operators.ordered import number_rows
from tickloom.operators.patterns import PATTERN_KEY
from tickloom.operators.shape_kernels import to_matrix, find_nearest_centroids
from tickloom.session import checkpoint

VECTORS_PER_BLOCK = 1_000


def assign_clusters(
    patterns: DataFrame, num_clusters: int = 16, iterations: int = 10
) -> DataFrame:
    """Run k-means and add each pattern's ``cluster_id`` from the final iteration."""
    numbered, num_patterns = number_rows(patterns, PATTERN_KEY, "position")
    if not num_patterns:
        return numbered.selectExpr(*patterns.columns, "0 AS cluster_id")
    seed_positions = [j * num_patterns // num_clusters + 1 for j in range(num_clusters)]
    seeds = dict(
        numbered.filter(col("position").isin(seed_positions))
        .select("position", "vector")
        .collect()
    )
    centroids = np.array([seeds[position] for position in seed_positions])
    blocks = checkpoint(
        numbered.select("vector").mapInArrow(_pack_vectors, "block BINARY")
    )
    for _ in range(iterations - 1):
        centroids = _update_centroids(blocks, centroids)

    @arrow_udf("int")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(
            find_nearest_centroids(to_matrix(vectors), centroids), pa.int32()
        )

    return numbered.select(
        *patterns.columns, predict_cluster("vector").alias("cluster_id")
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into binary blocks to avoid row-by-row conversion on every iteration."""
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        blocks = np.array_split(vectors, -(-len(vectors) // VECTORS_PER_BLOCK))
        yield pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its cluster. Empty clusters keep their previous centroid."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1))
        for block in (block for batch in batches for block in batch["block"]):
            vectors = np.frombuffer(block.as_buffer(), np.float32).reshape(
                -1, centroids.shape[1]
            )
            membership = np.eye(len(centroids))[
                find_nearest_centroids(vectors, centroids)
            ]
            sums += membership.T @ np.hstack([vectors, np.ones((len(vectors), 1))])
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partials = blocks.mapInArrow(compute_partial_sums, "entry BIGINT, value DOUBLE")
    sums = np.array(
        [total for _, total in sorted(partials.groupBy("entry").sum("value").collect())]
    )
    vector_sums, cluster_sizes = np.hsplit(
        sums.reshape(len(centroids), -1), [centroids.shape[1]]
    )
    return np.where(
        cluster_sizes > 0, vector_sums / np.maximum(cluster_sizes, 1), centroids
    )


def describe_clusters(
    assignments: DataFrame, dimensions: int, min_gain_pct: float
) -> DataFrame:
    """Return the size, centroid and outcome statistics of each cluster."""
    centroid_sql = ", ".join(f"avg(get(vector, {i}))" for i in range(dimensions))
    pair_counts = assignments.groupBy("cluster_id").agg(
        expr("count(DISTINCT pair) AS pairs")
    )
    cluster_stats = assignments.groupBy("cluster_id").agg(
        expr("count(*) AS patterns"),
        expr(f"array({centroid_sql}) AS centre"),
        expr("avg(outcome_pct) AS mean_outcome_pct"),
        expr(f"avg(int(outcome_pct > {double(min_gain_pct)})) AS profitable_share"),
    )
    columns = [
        "cluster_id",
        "patterns",
        "pairs",
        "centre",
        "mean_outcome_pct",
        "profitable_share",
    ]
    return cluster_stats.join(pair_counts, "cluster_id").select(columns)
