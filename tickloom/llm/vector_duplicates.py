"""Near-duplicate embedding detection using E8 lattice hashing, verified by cosine similarity.

In each cell, the query vectors that probe it (``seekers``) are compared with the vectors indexed in it
(``residents``). Large cells are split into tiles of bounded size. A pair may collide in many hash tables but is
counted only in the first, so tasks return a link count and one spanning-forest edge per vector instead of pairs.
Identical vectors are deduplicated up front. Cells with no candidate pairs, or only previously seen ones, are pruned.

Hash tables are processed in batches, and each batch releases its shuffle files before the next begins, so disk
usage does not grow with the number of tables.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.lattice import LatticeHash, unit_vectors
from tickloom.operators.components import connected_components, union_sets
from tickloom.session import (
    lookup_table,
    checkpoint_and_release_shuffles,
    get_shuffle_partitions,
    spread,
)
from tickloom.sources.tables import create_empty_df

MIN_COSINE = 0.93
TILE_VECTORS = 512
BUNDLE_NUMBERS = 4_000_000
COUNTED_TABLES = 5
# A comparison batch may shuffle as many values as the points contain, with a minimum budget of this many per task.
TASK_NUMBERS = 500_000

_CELL = ["label", "dimension", "table", "name"]
_FOUND = "point BIGINT, links BIGINT, parent BIGINT"
_IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
_IS_USABLE = (
    f"(label IS NOT NULL AND {_IS_FINITE} AND exists(embedding, x -> x != 0)) IS TRUE"
)


def find_vector_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    lattice: LatticeHash = LatticeHash(),
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Vectors with the same label and dimension are linked if they collide under ``lattice`` and their cosine
    similarity is at least ``min_cosine``. There are no false positives; see ``LatticeHash`` for recall.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    element. Duplicate rows link to each other. A row with a null id is linked as usual but is never kept.
    Only ``vec_id``, ``embedding`` and ``label`` are read, and empty input returns no rows.
    """
    input_df = vectors.select("vec_id", "label", "embedding")
    valid_df = input_df.filter(_IS_USABLE)
    points = checkpoint_and_release_shuffles(_hash_distinct_vectors(valid_df, lattice))
    partial_links = _compare_candidates(points, min_cosine, lattice, tile_vectors)
    degrees = partial_links.groupBy("point").agg(F.sum("links").alias("links"))
    roots = connected_components(
        partial_links.select("point", "parent")
    ).withColumnRenamed("node", "point")

    linked = points.select(_vector_digest(), "point", "copies", "first_id").join(
        degrees, "point", "left"
    )
    linked = checkpoint_and_release_shuffles(
        linked.join(roots, "point", "left").withColumn(
            "root", coalesce("root", "point")
        )
    )
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("leader"))
    assigned = valid_df.select("vec_id", _vector_digest()).join(
        linked.join(checkpoint_and_release_shuffles(component_ids), "root"), "digest"
    )
    return assigned.unionByName(
        input_df.filter(~expr(_IS_USABLE)).select("vec_id"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(leader, vec_id), false) AS kept",
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding for use as a compact join key."""
    return struct(
        *(xxhash64(lit(seed), "label", "embedding") for seed in (0, 1))
    ).alias("digest")


def _hash_distinct_vectors(df: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Deduplicate vectors and add a unique ``point`` id, ``copies``, ``first_id`` and the ``cells`` for each table."""

    @arrow_udf("ARRAY<INT>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        cell_ids = np.empty(
            (len(embeddings), lattice.tables, lattice.probes + 1), np.int32
        )
        dimensions = embeddings.value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            matrix = (
                embeddings.filter(dimensions == dimension)
                .flatten()
                .to_numpy()
                .reshape(-1, dimension)
            )
            cell_ids[dimensions == dimension] = lattice.cells(unit_vectors(matrix))
        return pa.FixedSizeListArray.from_arrays(
            cell_ids.ravel(), math.prod(cell_ids.shape[1:])
        ).cast(pa.list_(pa.int32()))

    return (
        df.groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("cells", hash_embeddings("embedding"))
        .withColumn("point", monotonically_increasing_id())
    )


def _compare_candidates(
    points: DataFrame, min_cosine: float, lattice: LatticeHash, tile_vectors: int
) -> DataFrame:
    """Return a partial ``links`` count and a component ``parent`` for each linked ``point`` in each bundle of tiles."""
    candidate_cells = lookup_table(
        _find_candidate_cells(points, lattice)
        .withColumn("across", ceil(col("seekers") / tile_vectors))
        .withColumn("down", ceil(col("residents") / tile_vectors))
        .withColumn("cell", monotonically_increasing_id())
    )
    cells_per_table = lattice.probes + 1
    num_partitions = get_shuffle_partitions(points.sparkSession)
    shuffle_size = expr("seekers * down + residents * (across - 1)") * (
        col("dimension") + lattice.tables * cells_per_table
    )
    table_loads = dict(
        candidate_cells.groupBy("table").agg(F.sum(shuffle_size)).collect()
    )
    input_size = points.selectExpr(
        "coalesce(sum(size(embedding) + size(cells)), 0)"
    ).first()[0]

    def compare_batch(tables: Sequence[int]) -> DataFrame:
        num_tables_seen = tables[-1] + 1
        batch_load = sum(table_loads[table] for table in tables)
        num_bundles = max(4 * num_partitions, math.ceil(batch_load / BUNDLE_NUMBERS))
        payloads = points.select(
            "point",
            "embedding",
            F.slice("cells", 1, num_tables_seen * cells_per_table).alias("cells"),
            "copies",
        )
        probes = _explode_probes(points, lattice, tables).join(
            candidate_cells.filter(col("table").isin(*tables)), _CELL
        )
        assignments = payloads.join(
            lookup_table(checkpoint_and_release_shuffles(_seat(probes))), "point"
        )
        bundled = spread(
            assignments.withColumn(
                "bundle", pmod(xxhash64("cell", "tile"), lit(num_bundles))
            ),
            "bundle",
        )
        return bundled.groupBy("bundle").applyInArrow(
            lambda bundle: _link_bundle(bundle, min_cosine, num_tables_seen), _FOUND
        )

    batch_results = (
        checkpoint_and_release_shuffles(compare_batch(tables))
        for tables in _batch_tables_by_load(
            table_loads, max(input_size, num_partitions * TASK_NUMBERS)
        )
    )
    return reduce(
        DataFrame.unionByName,
        batch_results,
        create_empty_df(points.sparkSession, _FOUND),
    )


def _batch_tables_by_load(
    table_loads: Mapping[int, int], max_load: int
) -> Iterator[list[int]]:
    """Yield ordered batches of tables whose total load fits ``max_load``. An oversized table gets its own batch."""
    batch, batch_load = [], 0
    for table, load in sorted(table_loads.items()):
        if batch and batch_load + load > max_load:
            yield batch
            batch, batch_load = [], 0
        batch = [*batch, table]
        batch_load = batch_load + load
    if batch:
        yield batch


def _explode_probes(
    points: DataFrame, lattice: LatticeHash, tables: Sequence[int]
) -> DataFrame:
    """Return one row per ``point`` and probed cell in ``tables``. ``probe`` is 0 for the point's primary cell."""
    cells_per_table = lattice.probes + 1
    cell_ids = array_distinct(
        F.slice("cells", col("table") * cells_per_table + 1, cells_per_table)
    )
    return (
        points.withColumn("dimension", size("embedding"))
        .withColumn("table", explode(lit(list(tables))))
        .select("point", *_CELL[:-1], posexplode(cell_ids).alias("probe", "name"))
    )


def _find_candidate_cells(points: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Return the cells where a pair may collide for the first time, with ``seekers`` and ``residents`` counts.

    Near-duplicates share a cell in most tables, so among cells that produce the same pairs, only those in the
    earliest table are needed. If at most one member is indexed elsewhere, all members are compared pairwise.
    """
    point_hash = xxhash64("point")
    is_indexed = col("probe") == 0

    def find_shared_cells(tables: Sequence[int]) -> DataFrame:
        cells = (
            _explode_probes(points, lattice, tables)
            .groupBy(*_CELL)
            .agg(
                count("*").alias("seekers"),
                count_if(is_indexed).alias("residents"),
                bit_xor(point_hash).alias("members"),
                bit_xor(when(is_indexed, point_hash)).alias("hosts"),
            )
        )
        return checkpoint_and_release_shuffles(
            cells.filter("seekers > 1 AND residents > 0")
        )

    membership_key = "seekers, members, if(residents + 1 < seekers, hosts, NULL)"
    return (
        reduce(
            DataFrame.unionByName,
            map(find_shared_cells, batched(range(lattice.tables), COUNTED_TABLES)),
        )
        .withColumn(
            "earliest", expr(f"min(table) OVER (PARTITION BY {membership_key})")
        )
        .filter("earliest = table")
        .select(*_CELL, "seekers", "residents")
    )


def _seat(visits: DataFrame) -> DataFrame:
    """Assign queries to a column of their cell's tiles and indexed vectors to a row, so each pair shares one tile."""
    query_tiles = "sequence(own_column, own_column + (down - 1) * across, across)"
    indexed_tiles = (
        "if(probe = 0, sequence(own_row * across, (own_row + 1) * across - 1), array())"
    )
    return (
        visits.withColumn("own_column", expr("pmod(xxhash64(point), across)"))
        .withColumn("own_row", expr("pmod(xxhash64(point), down)"))
        .withColumn(
            "tile", expr(f"explode(array_union({query_tiles}, {indexed_tiles}))")
        )
        .withColumn("seeks", expr("tile % across = own_column"))
        .withColumn("resides", expr("probe = 0 AND tile div across = own_row"))
        .select("point", "table", "cell", "tile", "seeks", "resides")
    )


def _link_bundle(bundle: pa.Table, min_cosine: float, num_tables: int) -> pa.Table:
    batch = (
        bundle.sort_by([("cell", "ascending"), ("tile", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in batch.schema.names
        if name != "cells"
    }
    cells = batch["cells"].flatten().to_numpy().reshape(len(batch), num_tables, -1)
    points, point_index = np.unique(columns["point"], return_inverse=True)
    link_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))

    tile_boundaries = (
        np.flatnonzero(
            (np.diff(columns["cell"]) != 0) | (np.diff(columns["tile"]) != 0)
        )
        + 1
    )
    for tile_rows in np.split(np.arange(len(batch)), tile_boundaries):
        normalised = unit_vectors(np.stack(columns["embedding"][tile_rows]))
        is_query = columns["seeks"][tile_rows]
        is_indexed = columns["resides"][tile_rows]
        is_similar = normalised[is_query] @ normalised[is_indexed].T >= min_cosine
        queries, candidates = np.nonzero(
            is_similar & (tile_rows[is_query, None] != tile_rows[is_indexed])
        )
        if len(queries):
            table = columns["table"][tile_rows[0]]
            left, right = _deduplicate_candidate_pairs(
                tile_rows[is_query][queries],
                tile_rows[is_indexed][candidates],
                cells,
                table,
                point_index,
            )
            np.add.at(link_counts, point_index[left], columns["copies"][right])
            np.add.at(link_counts, point_index[right], columns["copies"][left])
            union_sets(roots, point_index[left], point_index[right])
    return pa.table(
        {"point": points, "links": link_counts, "parent": points[roots]}
    ).filter(link_counts > 0)


def _deduplicate_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    cells: np.ndarray,
    table: int,
    rank: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier table. For symmetric matches, keep the query with the lower ``rank``."""

    def probes_primary_cell(
        source: np.ndarray, target: np.ndarray, table_index: int
    ) -> np.ndarray:
        return (cells[source, table_index] == cells[target, table_index, :1]).any(
            axis=1
        )

    is_canonical = (rank[queries] < rank[candidates]) | ~probes_primary_cell(
        candidates, queries, table
    )
    queries = queries[is_canonical]
    candidates = candidates[is_canonical]
    for earlier_table in range(table):
        if not len(queries):
            break
        is_new = ~(
            probes_primary_cell(queries, candidates, earlier_table)
            | probes_primary_cell(candidates, queries, earlier_table)
        )
        queries = queries[is_new]
        candidates = candidates[is_new]
    return queries, candidates
