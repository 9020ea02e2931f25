"""Cluster patterns into families, the connected components of the pattern similarity graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickloom.functions.numbers import double
from tickloom.operators.components import connected_components
from tickloom.operators.shape_cells import CELL_ROWS, CellIndex
from tickloom.operators.shape_kernels import link_cell
from tickloom.session import checkpoint, lookup_table

_LINKED_SCHEMA = (
    "pair STRING, window_start TIMESTAMP, copies BIGINT, node TIMESTAMP, links BIGINT"
)
_NODE_KEY = ["pair", "node"]
_SHAPE_KEY = ["pair", "window_start"]


def pattern_families(
    patterns: DataFrame, min_similarity: float, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each pattern's family (identified by its earliest member), family size and neighbour count.

    Identical vectors are deduplicated before comparison, keeping the earliest. Each cell computes its local connected
    components, and only the overlaps between them are merged across the cluster. ``patterns`` is read twice.
    """
    dedup_aggs = (expr("min(window_start) AS window_start"), expr("count(*) AS copies"))
    shapes = checkpoint(patterns.groupBy("pair", "vector").agg(*dedup_aggs))
    cell_index = CellIndex(shapes, cell_rows)
    probes = cell_index.within(cell_index.placed, double(1 / min_similarity - 1))
    kernel = partial(link_cell, min_similarity=min_similarity)
    components = _merge_local_components(
        cell_index.visit(
            probes,
            "window_start",
            4 * cell_rows,
            kernel,
            StructType.fromDDL(_LINKED_SCHEMA),
        )
    )

    family_sizes = (
        components.groupBy(_NODE_KEY)
        .agg(expr("sum(copies) AS family_size"))
        .filter("family_size > 1")
    )
    duplicates = (
        patterns.selectExpr("pair", "vector", "window_start AS member")
        .join(lookup_table(shapes.filter("copies > 1")), ["pair", "vector"])
        .select(*_SHAPE_KEY, "member")
    )
    return (
        components.join(lookup_table(family_sizes), _NODE_KEY, "left")
        .join(duplicates, _SHAPE_KEY, "left")
        .selectExpr(
            "pair",
            "coalesce(member, window_start) AS window_start",
            "node AS family_start",
            "coalesce(family_size, 1L) AS family_size",
            "links - 1 AS links",
        )
    )


def _merge_local_components(local_components: DataFrame) -> DataFrame:
    """Merge per-cell components that share a shape, returning one row per shape."""
    shapes = checkpoint(
        local_components.groupBy(*_SHAPE_KEY, "copies").agg(
            expr("sum(links) AS links"),
            expr("min(node) AS node"),
            expr("collect_set(node) AS nodes"),
        )
    )
    overlap_edges = shapes.selectExpr(
        "pair", "explode(nodes) AS node", "node AS parent"
    ).filter("node <> parent")
    merged = shapes.join(
        connected_components(overlap_edges, ["pair"]), _NODE_KEY, "left"
    )
    return merged.withColumn("node", expr("coalesce(root, node)")).select(
        local_components.columns
    )
