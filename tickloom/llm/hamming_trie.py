"""Find 64-bit fingerprints within Hamming distance k using a binary trie self-join.

Nodes are traversed in pairs, accumulating the distance between their prefixes; a pair that exceeds its error
budget is pruned along with its subtrees. A constant budget of k would prune late, so the bits are split into a
ring of k + 1 blocks. With at most k errors, there is a starting block such that the first j blocks contain fewer
than j errors for every j (the pigeonring principle; Qin and Xiao, 2018). Each starting block defines a *rotation*
(the ``turn`` column) with its own trie, whose budget grows from 0 to k with depth. The search is exact.

Spark expands the top levels of each trie until every node pair fits in one task, so dense branches are partitioned
more finely than sparse ones. Tasks traverse the remaining levels and return a spanning forest instead of all edges.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from tickloom.operators.components import union_sets
from tickloom.session import lookup_table, checkpoint_and_release_shuffles, spread

BITS = 64
STRIDE = 4
MAX_FINGERPRINTS_PER_TASK = 100_000
MAX_FRONTIER_PAIRS = 200_000

_TASK_KEY = ("turn", "depth", "left", "right")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_task_rows: int = MAX_FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct values of ``fingerprint``.

    The edges form the same connected components as the graph of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BITS or max_task_rows < 2:
        raise ValueError(
            f"max_distance must lie in 0 .. {BITS - 1}, and a task must hold two fingerprints"
        )
    offsets, budgets = compute_rotation_budgets(max_distance)

    def build_spanning_forest(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rotation, depth, _, _ = (part.as_py() for part in key)
        paths = group["path"].to_numpy().view(np.uint64)
        order = np.argsort(paths)
        values = group["fingerprint"].to_numpy()[order]
        roots = values[join_subtrees(paths[order], depth, budgets[rotation])]
        return pa.table({"a": values[values != roots], "b": roots[values != roots]})

    rotations = array(*(_rotate_left(col("fingerprint"), offset) for offset in offsets))
    entries = fingerprints.select(
        "fingerprint", posexplode(rotations).alias("turn", "path")
    )
    tasks = _partition_trie(entries, budgets, max_task_rows)
    return (
        spread(tasks, *_TASK_KEY)
        .groupBy(*_TASK_KEY)
        .applyInArrow(build_spanning_forest, "a BIGINT, b BIGINT")
    )


def compute_rotation_budgets(max_distance: int) -> tuple[list[int], list[list[int]]]:
    """Return each rotation's starting bit offset and its cumulative error budget at each bit, inclusive."""
    num_blocks = max_distance + 1
    bit_to_block = [bit * num_blocks // BITS for bit in range(BITS)]
    offsets = [bit_to_block.index(rotation) for rotation in range(num_blocks)]
    budgets = [
        [
            (bit_to_block[(offset + bit) % BITS] - bit_to_block[offset]) % num_blocks
            for bit in range(BITS)
        ]
        for offset in offsets
    ]
    return offsets, budgets


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, BITS - bits))
        if bits
        else value
    )


def _partition_trie(
    entries: DataFrame, budgets: list[list[int]], max_task_rows: int
) -> DataFrame:
    """Return the fingerprints under each unpruned node pair, at the first depth where they fit in one task."""
    pairs = entries.sparkSession.range(0, len(budgets), 1, 1).selectExpr(
        "int(id) AS turn", "0L AS left", "0L AS right"
    )
    tasks = []
    for depth in range(STRIDE, BITS + 1, STRIDE):
        entries = entries.withColumn("node", shiftrightunsigned("path", BITS - depth))
        max_errors = lit([budget[depth - 1] for budget in budgets])[col("turn")]
        pairs = checkpoint_and_release_shuffles(
            _expand_child_pairs(pairs, entries).filter(
                expr("bit_count(left ^ right)") <= max_errors
            )
        )

        task_nodes = lookup_table(
            _explode_nodes(pairs.filter(col("size") <= max_task_rows))
        )
        tasks.append(
            entries.join(task_nodes, ["turn", "node"])
            .withColumn("depth", lit(depth))
            .drop("node")
        )
        pairs = pairs.filter(col("size") > max_task_rows)
        if pairs.count() == 0:
            break
        nodes_to_split = lookup_table(
            _explode_nodes(pairs).select("turn", "node").distinct()
        )
        entries = checkpoint_and_release_shuffles(
            entries.join(nodes_to_split, ["turn", "node"], "left_semi")
        )
    return reduce(DataFrame.unionByName, tasks)


def _expand_child_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand each node pair into at most 256 child pairs, with their fingerprint counts."""
    nodes = entries.groupBy("turn", "node").agg(count("*").alias("size"))

    def select_children(side: str) -> DataFrame:
        parent = shiftrightunsigned("node", STRIDE).alias(side)
        return nodes.select(
            "turn", parent, struct("node", "size").alias(f"{side}_child")
        )

    return (
        pairs.join(select_children("left"), ["turn", "left"])
        .join(select_children("right"), ["turn", "right"])
        .filter("left_child.node <= right_child.node")
        .selectExpr(
            "turn",
            "left_child.node AS left",
            "right_child.node AS right",
            "left_child.size + if(left_child.node = right_child.node, 0, right_child.size) AS size",
        )
    )


def _explode_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "turn", "left", "right", "explode(array_distinct(array(left, right))) AS node"
    )


def join_subtrees(paths: np.ndarray, depth: int, budget: list[int]) -> np.ndarray:
    """Join two subtrees, or self-join one, and return the union-find root index of each path.

    ``paths`` holds the subtrees' fingerprints in sorted order, so every descendant node is a contiguous range.
    A frontier has one column per node pair: both ranges and the accumulated error count. It is processed depth
    first in bounded batches. Pairs already in the same component are skipped, which keeps dense clusters cheap.
    """
    num_paths = len(paths)
    prefixes = paths >> np.uint64(BITS - depth)
    split_index = np.searchsorted(prefixes, prefixes[-1])
    errors = int(prefixes[0] ^ prefixes[-1]).bit_count()
    stack = [
        (
            depth,
            np.array(
                [[0], [split_index or num_paths], [split_index], [num_paths], [errors]]
            ),
        )
    ]
    roots = np.arange(num_paths)
    run_ids = np.arange(num_paths)
    while stack:
        depth, frontier = stack.pop()
        a, a_end, b, b_end, _ = frontier
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        is_match = is_leaf_pair & (np.bitwise_count(paths[a] ^ paths[b]) <= budget[-1])
        if union_sets(roots, a[is_match], b[is_match]):
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        is_connected = (
            (roots[a] == roots[b])
            & (run_ids[a] == run_ids[a_end - 1])
            & (run_ids[b] == run_ids[b_end - 1])
        )
        if (needs_expansion := ~is_leaf_pair & ~is_connected).any():
            children = _expand_frontier(
                paths, frontier[:, needs_expansion], depth, budget[depth]
            )
            batch_starts = range(0, children.shape[1], MAX_FRONTIER_PAIRS)
            stack += [
                (depth + 1, children[:, start : start + MAX_FRONTIER_PAIRS])
                for start in batch_starts
            ]
    return roots


def _expand_frontier(
    paths: np.ndarray, frontier: np.ndarray, depth: int, max_errors: int
) -> np.ndarray:
    """Expand the frontier by one bit, dropping empty pairs, symmetric duplicates and pairs over the error budget."""
    a, a_end, b, b_end, errors = frontier
    shift = np.uint64(BITS - 1 - depth)
    a_split, b_split = (
        np.searchsorted(paths, (paths[start] >> shift | np.uint64(1)) << shift)
        for start in (a, b)
    )
    matching = [
        (a, a_split, b, b_split, errors),
        (a_split, a_end, b_split, b_end, errors),
    ]
    differing = [
        (a, a_split, b_split, b_end, errors + 1),
        (a_split, a_end, b, b_split, errors + 1),
    ]
    children = np.concatenate(matching + differing, axis=1)
    a, a_end, b, b_end, errors = children
    return children[:, (a < a_end) & (b < b_end) & (a <= b) & (errors <= max_errors)]
