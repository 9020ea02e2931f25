"""Partition each pair's patterns into cells of similar shapes to distribute comparisons across tasks.

The vector space is recursively split into four at fixed boundaries. A vector's ``path`` is a leading 1 plus two bits
per level, so its prefixes identify the *nodes* that contain it. A node small enough for one task is a *cell*;
a short history produces a single-node tree. Each pair's tree depends only on that pair's patterns.

A node's bounding box gives a lower bound on the distance from any vector to its patterns. A search descends the
tree and prunes every branch that cannot contain a match.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    expr,
    inline,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.numbers import double
from tickloom.operators.ordered import top_per_key
from tickloom.operators.shape_kernels import PATH_LEVELS, locate, build_cosine_basis
from tickloom.session import (
    checkpoint,
    run_concurrently,
    lookup_table,
    set_aside,
    spread,
    new_working_dir,
)
from tickloom.sources.folders import Folder
from tickloom.sources.tables import create_empty_df

CELL_ROWS = 16_000
# Root node ID. The root is a cell only when all of a pair's patterns fit in one cell.
ONLY_CELL = 1
# Prevents rounding error in the lower bounds from pruning a cell that contains an exact tie.
BOUND_MARGIN = 1e-9
# Maximum number of cells to push down as an IN filter when scanning stored cells.
LISTED_CELLS = 10_000

_CELL = ["pair", "cell"]
# Shapes are skewed, so dense regions may split this many levels deeper than a uniform distribution requires.
_SPARE_LEVELS = 4
_PATH_BITS = 2 * PATH_LEVELS + 1


def with_shape_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a null vector, then add the projected coordinates (``axes``) and tree ``path``."""
    location_col = arrow_udf(locate, "axes ARRAY<DOUBLE>, path BIGINT")("vector")
    return df.where("vector IS NOT NULL").select("*", inline(array(location_col)))


class CellIndex:
    """Spatial index over ``patterns``, which should be stored or checkpointed.

    ``residents`` holds the indexed patterns with a ``cell`` column.
    ``max_copies`` declares that the caller needs only the earliest N occurrences of each identical vector.
    If ``checkpointed`` is false, only those rows are kept and counted, in a staging directory that ``store`` deletes.
    """

    def __init__(
        self,
        patterns: DataFrame,
        cell_rows: int = CELL_ROWS,
        max_copies: int | None = None,
        checkpointed: bool = True,
    ):
        spark = patterns.sparkSession
        retained_df = (
            _limit_duplicate_vectors(patterns, max_copies) if max_copies else patterns
        )
        self._draft = (
            None if checkpointed else Folder(spark, new_working_dir(spark, "patterns"))
        )
        if self._draft:
            patterns = retained_df = set_aside(retained_df, self._draft.path)
        projected_df = with_shape_coordinates(retained_df)
        (depths_df, self.size, self.dimensions), self.placed = run_concurrently(
            spark,
            lambda: _measure(patterns, cell_rows),
            lambda: checkpoint(projected_df) if checkpointed else projected_df,
        )
        self._axes = range(len(build_cosine_basis(self.dimensions or 2)))
        self._cell_rows = cell_rows
        self._is_stored = False
        self._tree = lookup_table(self._grow(self.placed.join(depths_df, "pair")))
        self._height = (self._tree.agg(F.max("node")).first()[0] or 1).bit_length() // 2

        leaves_df = self._tree.where("shares > 0").select(
            "pair", "node", "shares", "earliest"
        )
        path_nodes_df = self.placed.withColumn(
            "node", explode(array(self._nodes_on_path()))
        )
        shard_sql = (
            "IF(window_start = earliest, 0, pmod(xxhash64(window_start), shares))"
        )
        self.residents = path_nodes_df.join(leaves_df, ["pair", "node"]).select(
            *patterns.columns, _cell_id(shard_sql)
        )

    def _grow(self, projected_df: DataFrame) -> DataFrame:
        """Build one row per node: bounding box, ``size``, largest leaf (``fullest``) and leaf shard count (``shares``).

        All levels are derived from one count of the deepest nodes. A leaf that is still oversized is sharded by hash;
        its first shard, where searches start, always contains the ``earliest`` pattern.
        """
        agg_by_bound = {
            f"{side}_{i}": agg
            for i in self._axes
            for side, agg in (("low", "min"), ("high", "max"))
        }
        bound_cols = [
            expr(f"{agg}({name}) AS {name}")
            for name, agg in (*agg_by_bound.items(), ("earliest", "min"))
        ]
        deepest_nodes_df = (
            projected_df.withColumns(
                {
                    name: expr(f"get(axes, {name.partition('_')[2]})")
                    for name in agg_by_bound
                }
            )
            .withColumnRenamed("window_start", "earliest")
            .groupBy(
                "pair", expr(f"shiftright(path, 2 * ({PATH_LEVELS} - levels)) AS bud")
            )
            .agg(expr("count(*) AS size"), *bound_cols)
        )
        leaves_df = (
            deepest_nodes_df.withColumn("node", _explode_ancestors("bud"))
            .withColumn("parent", expr("shiftright(node, 2)"))
            .withColumn("above", expr("sum(size) OVER (PARTITION BY pair, parent)"))
            .where(f"node = 1 OR above > {self._cell_rows}")
            .groupBy("pair", "parent", "node")
            .agg(
                expr("sum(size) AS size"),
                expr("bool_or(node = bud) AS is_deepest"),
                *bound_cols,
            )
            .where(f"size <= {self._cell_rows} OR is_deepest")
            .withColumnRenamed("node", "leaf")
        )
        return (
            leaves_df.withColumn("node", _explode_ancestors("leaf"))
            .groupBy("pair", "node")
            .agg(
                expr("sum(size) AS size"),
                expr("max(struct(size, leaf)).leaf AS fullest"),
                expr(
                    f"sum(IF(node = leaf, ceil(size / {self._cell_rows}), 0)) AS shares"
                ),
                *bound_cols,
            )
        )

    def _nodes_on_path(self) -> list[Column]:
        return [
            shiftright("path", 2 * (PATH_LEVELS - level))
            for level in range(self._height + 1)
        ]

    def home(self, projected_df: DataFrame) -> DataFrame:
        """Assign each row the cell on its path, dropping rows whose pair has no patterns.

        A path that ends in a sparse region uses the largest nearby cell, which gives a tighter distance bound.
        """
        dense_nodes_df = self._tree.where(
            f"node = 1 OR size >= {self._cell_rows // 8}"
        ).select("pair", "node", "fullest")
        assigned_df = projected_df.selectExpr("*", "bigint(NULL) AS cell")
        for node in self._nodes_on_path():
            assigned_df = assigned_df.withColumn("node", node).join(
                dense_nodes_df, ["pair", "node"], "left"
            )
            assigned_df = assigned_df.selectExpr(
                *projected_df.columns, "coalesce(fullest, cell) AS cell"
            )
        return assigned_df.where("cell IS NOT NULL")

    def homeless(self, df: DataFrame) -> DataFrame:
        """Return rows that cannot be assigned a cell because their vector is null or their pair has no patterns."""
        indexed_pairs_df = self._tree.where("node = 1").selectExpr("pair AS indexed")
        return df.join(
            indexed_pairs_df, expr("pair = indexed AND vector IS NOT NULL"), "left_anti"
        )

    def within(self, projected_df: DataFrame, radius: str) -> DataFrame:
        """Emit each row once per cell that may contain a pattern within the squared distance ``radius``.

        Each level is one equi-join from a node to its children (at most four). A leaf is treated as its own child.
        """
        parents_sql = "explode(IF(shares > 0, array(shiftright(node, 2), node), array(shiftright(node, 2))))"
        children_df = self._tree.withColumn("parent", expr(parents_sql))
        axis_distances = (
            f"pow(greatest(low_{i} - get(axes, {i}), get(axes, {i}) - high_{i}, 0D), 2)"
            for i in self._axes
        )
        is_within_radius = (
            f"{' + '.join(axis_distances)} <= {radius} + {double(BOUND_MARGIN)}"
        )
        frontier_df = projected_df.selectExpr("*", "0L AS node")
        for _ in range(self._height + 1):
            frontier_df = frontier_df.selectExpr(
                *projected_df.columns, "node AS parent"
            ).join(children_df, ["pair", "parent"])
            frontier_df = frontier_df.where(is_within_radius)
        shards_df = frontier_df.withColumn(
            "share", expr("explode(sequence(0L, shares - 1))")
        )
        return shards_df.select(
            *projected_df.drop("axes", "path").columns, _cell_id("share")
        )

    def store(self) -> None:
        """Write the indexed patterns to Parquet, clustered by cell so that queries read only the cells they need."""
        spark = self.residents.sparkSession
        output_dir = new_working_dir(spark, "cells")
        clustered_df = self.residents.withColumn("shelf", xxhash64(*_CELL)).hint(
            "rebalance", "shelf"
        )
        clustered_df.sortWithinPartitions("shelf").write.option(
            "parquet.page.row.count.limit", 2_000
        ).parquet(output_dir)
        self.residents, self._is_stored = (
            spark.read.schema(clustered_df.schema).parquet(output_dir),
            True,
        )
        if self._draft:
            self._draft.remove()

    def visit(
        self,
        queries_df: DataFrame,
        time: str,
        batch_rows: int,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``kernel`` to each cell's patterns, cogrouped with batches of about ``batch_rows`` of its queries.

        A cell is shuffled once per batch: hot cells are replicated, and cells without queries are not shuffled.
        """
        queries_df = checkpoint(queries_df)
        if not queries_df.count():
            return create_empty_df(queries_df.sparkSession, schema.toDDL())
        batch_counts_df = lookup_table(
            queries_df.groupBy(_CELL).agg(
                expr(f"ceil(count(*) / {batch_rows}) AS batch")
            )
        )
        patterns_df = (
            _prune_unvisited_partitions(self.residents, batch_counts_df)
            if self._is_stored
            else self.residents
        )
        group_keys = [*_CELL, "batch"]
        cogroup_inputs = [
            queries_df.join(batch_counts_df, _CELL).withColumn(
                "batch", expr(f"pmod(xxhash64({time}), batch)")
            ),
            patterns_df.join(batch_counts_df, _CELL).withColumn(
                "batch", expr("explode(sequence(0L, batch - 1))")
            ),
        ]
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(query_batch: pa.Table, cell_patterns: pa.Table) -> pa.Table:
            if not query_batch.num_rows or not cell_patterns.num_rows:
                return arrow_schema.empty_table()
            return (
                kernel(query_batch, cell_patterns.drop_columns(group_keys))
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        # Both inputs may come from one table; toDF re-aliases the columns to avoid ambiguous references in the cogroup.
        left, right = (
            spread(df.toDF(*df.columns), *group_keys).groupBy(group_keys)
            for df in cogroup_inputs
        )
        return left.cogroup(right).applyInArrow(apply_kernel, schema)


def _measure(patterns: DataFrame, cell_rows: int) -> tuple[DataFrame, int, int]:
    """Compute each pair's maximum tree depth (``levels``), the total pattern count and vector length in one scan."""
    max_depth_sql = (
        f"least(ceil(log(4, n / {cell_rows})) + {_SPARE_LEVELS}, {PATH_LEVELS})"
    )
    levels_sql = f"int(IF(n <= {cell_rows}, 0, {max_depth_sql})) AS levels"
    stats_df = patterns.groupBy("pair").agg(
        expr("count(*) AS n"), expr("max(array_size(vector)) AS dimensions")
    )
    pairs_df = lookup_table(stats_df)
    pattern_count, dimensions = pairs_df.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(max(dimensions), 0)"
    ).first()
    return pairs_df.selectExpr("pair", levels_sql), pattern_count, dimensions


def _limit_duplicate_vectors(patterns: DataFrame, copies: int) -> DataFrame:
    """Keep the earliest ``copies`` rows per pair and vector. Sorting by a hash first avoids comparing arrays."""
    hashed_df = patterns.withColumn("digest", xxhash64("vector"))
    return top_per_key(
        hashed_df, ["digest", "pair", "vector"], ["window_start"], copies, "copy"
    ).drop("digest", "copy")


def _explode_ancestors(node: str) -> Column:
    """Generate one row for the node and one for each of its ancestors."""
    return expr(
        f"explode(transform(sequence(0, length(bin({node})) - 1, 2), bits -> shiftright({node}, bits)))"
    )


def _cell_id(share: str) -> Column:
    return expr(f"node + shiftleft({share}, {_PATH_BITS}) AS cell")


def _prune_unvisited_partitions(
    patterns_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    cell_hashes = [
        f"{cell_hash}L"
        for (cell_hash,) in cells_df.select(xxhash64(*_CELL)).take(LISTED_CELLS + 1)
    ]
    if len(cell_hashes) <= LISTED_CELLS:
        patterns_df = patterns_df.where(f"shelf IN ({', '.join(cell_hashes)})")
    return patterns_df.drop("shelf")
