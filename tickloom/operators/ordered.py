"""Skew-resistant, order-dependent operators that never process all of a key's rows in one task.

A window partitioned only by pair or portfolio would send a hot key's entire history to a single task.
These operators split the sort order into *blocks* instead, identified by a column that is non-decreasing in
that order. Blocks are processed in parallel and exchange only a one-row summary each.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, TimestampType

from tickloom.session import checkpoint

BLOCK_ROWS = 1_000_000
MIN_QUANTILES = 32
SAMPLES_PER_QUANTILE = 32

# An aggregate function (F.sum, F.max or F.min) and the SQL expression it is applied to.
RunningAggregate = tuple[Callable[[str], Column], str]


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any ``extra_aggs`` over all of the key's rows."""
    return df.groupBy(*keys).agg(
        *_build_column_aggregates(df, keys, "min_by", order_by), *extra_aggs
    )


def last_by(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Each task shuffles only one row per key."""
    value_types = (field.dataType for field in df.schema if field.name not in keys)
    if all(
        isinstance(data_type, NumericType | TimestampType | BooleanType)
        for data_type in value_types
    ):
        return df.groupBy(*keys).agg(
            *_build_column_aggregates(df, keys, "max_by", order_by)
        )
    # Strings rule out hash aggregation, and a ranking window is faster than a sort-based aggregate.
    return top_per_key(df, keys, [desc(order_by)], 1, "_rank").drop("_rank")


def _build_column_aggregates(
    df: DataFrame, keys: Sequence[str], agg_name: str, order_by: str
) -> list[Column]:
    """Build one aggregate per non-key column rather than one over a struct, so that Spark can prune unused columns."""
    return [
        F.expr(f"{agg_name}({name}, {order_by}) AS {name}")
        for name in df.columns
        if name not in keys
    ]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``rank_column``. Keep ``n`` small so Spark limits before the shuffle."""
    return df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(f"{rank_column} <= {n}")


def assign_balanced_blocks(
    df: DataFrame, column: str, *tiebreakers: str, block_rows: int = BLOCK_ROWS
) -> Column:
    """Bucket an integer or timestamp column of unknown distribution into blocks of about ``block_rows`` or fewer.

    Boundaries are approximate quantiles, two per ``block_rows``, so outliers and bursts cannot skew the block
    sizes. A single value with too many rows is split further by ``tiebreakers``, the remaining sort columns.
    The boundaries are embedded as literals, so block assignment is deterministic across task retries.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        return (
            struct(
                column, assign_balanced_blocks(df, *tiebreakers, block_rows=block_rows)
            )
            if tiebreakers
            else col(column)
        )
    value_expr = (
        f"unix_micros({column})" if isinstance(data_type, TimestampType) else column
    )
    row_count, quantiles = df.select(
        F.count("*"), _approx_quantiles(value_expr, MIN_QUANTILES)
    ).first()
    num_buckets = max(MIN_QUANTILES, math.ceil(2 * row_count / block_rows))
    if num_buckets > MIN_QUANTILES:
        sample = df.sample(
            min(1.0, SAMPLES_PER_QUANTILE * num_buckets / row_count), seed=1
        )
        quantiles = sample.select(_approx_quantiles(value_expr, num_buckets)).first()[0]
    boundary_counts = Counter(quantiles or [0])
    skewed_values = [
        value
        for value, count in boundary_counts.items()
        if tiebreakers and (count - 1) * row_count / num_buckets > block_rows / 2
    ]
    block_id = _bucket_index(
        value_expr, sorted({*boundary_counts, *(value + 1 for value in skewed_values)})
    )
    if not skewed_values:
        return block_id
    is_skewed = F.expr(value_expr).isin(skewed_values)
    return struct(
        block_id,
        when(
            is_skewed,
            assign_balanced_blocks(
                df.filter(is_skewed), *tiebreakers, block_rows=block_rows
            ),
        ),
    )


def _approx_quantiles(value_expr: str, num_buckets: int) -> Column:
    probabilities = ", ".join(f"{i / num_buckets!r}D" for i in range(num_buckets + 1))
    return F.expr(
        f"percentile_approx({value_expr}, array({probabilities}), {SAMPLES_PER_QUANTILE * num_buckets})"
    )


def _bucket_index(value_expr: str, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or below ``value_expr``, using CASE for short lists and binary search otherwise."""
    if len(boundaries) <= 2 * MIN_QUANTILES:
        branches = " ".join(
            f"WHEN {value_expr} < {boundary}L THEN {i}"
            for i, boundary in enumerate(boundaries)
        )
        return F.expr(f"CASE {branches} ELSE {len(boundaries)} END")
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast(
        "ARRAY<BIGINT>"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= F.expr(value_expr), index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))]),
        lit(0),
        advance_index,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    exclusive: bool = False,
    reverse: bool = False,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add running sums, maxima or minima per key, equivalent to a single window partitioned by ``keys``.

    Each block is seeded with an extra row holding the aggregate of all preceding blocks. To forward-fill
    the latest value, take the running maximum of a struct whose leading fields are the sort columns.

    ``exclusive`` excludes the current row and ``reverse`` aggregates in descending order. ``start`` holds the keys
    and the aggregates' initial values, such as the state from the previous micro-batch.
    """
    direction = desc if reverse else asc
    df = df.withColumns(
        {
            "_block": block_id,
            **{name: F.expr(expr) for name, (_, expr) in aggregates.items()},
        }
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    block_totals = df.groupBy("_block", *keys).agg(
        *(agg.alias(name) for name, agg in agg_exprs.items())
    )
    if start is not None:
        block_totals = block_totals.unionByName(
            start.select(*keys, *aggregates), allowMissingColumns=True
        )
    block_order = desc_nulls_first("_block") if reverse else asc_nulls_first("_block")
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(block_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = block_totals.withColumns(
        {
            "_opener": lit(True),
            **{name: agg.over(prior_blocks_window) for name, agg in agg_exprs.items()},
        }
    )

    block_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(desc_nulls_last("_opener"), *map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg.over(block_window) for name, agg in agg_exprs.items()})
        .filter("_opener IS NULL")
        .drop("_block", "_opener")
    )


def as_of_join(
    df: DataFrame,
    feeds: Mapping[str, DataFrame],
    keys: Sequence[str],
    time_column: str,
    block_id: Column,
) -> DataFrame:
    """Join each row to the latest row of every feed with the same keys and a ``time_column`` at or before its own.

    Each feed is added as a struct column named after it, null if there is no such row. Timestamp ties
    within a feed are broken by the remaining columns in order, with nulls sorting first.
    """
    timeline = df.withColumn("_asks", lit(True))
    for name, feed in feeds.items():
        fields = [
            time_column,
            *(
                column
                for column in feed.columns
                if column != time_column and column not in keys
            ),
        ]
        feed_records = feed.select(*keys, time_column, struct(*fields).alias(name))
        timeline = timeline.unionByName(feed_records, allowMissingColumns=True)
    filled = with_running_aggregates(
        timeline,
        keys,
        [time_column, "_asks"],
        block_id,
        {name: (F.max, name) for name in feeds},
    )
    return filled.filter("_asks").drop("_asks")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number by ascending ``order_by``, nulls first. Return the result and its row count.

    Rows are range-partitioned and sorted, and each partition's numbers are offset by the sizes of those before it.
    The source partition ID breaks ties, so that large groups of identical rows are also spread across partitions.
    """
    ordered = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    partition_stats = sorted(
        ordered.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    )
    cumulative_counts = [0, *accumulate(size for _, _, size in partition_stats)]
    id_offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition, first_id, _), row_offset in zip(partition_stats, cumulative_counts):
        id_offsets[partition] = row_offset + 1 - first_id
    row_number = F.expr(
        f"_id + get(array({', '.join(f'{id_offset}L' for id_offset in id_offsets)}), _partition)"
    )
    return (
        ordered.withColumn(output_column, row_number).drop("_partition", "_id"),
        cumulative_counts[-1],
    )


def with_arrival(df: DataFrame, version: int) -> DataFrame:
    """Add ``arrival`` sequence numbers to a log batch, ordered by ``ts`` and ``pair`` and increasing across batches."""
    numbered, _ = number_rows(df, ["ts", "pair"], "arrival")
    return numbered.withColumn("arrival", col("arrival") + (version << 32))
