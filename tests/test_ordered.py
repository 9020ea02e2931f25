"""Tests for the block-wise ordered operators against sequential reference implementations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, spark_partition_id

from tests.rows import at, collect_sorted, frame
from tickloom.operators.ordered import (
    as_of_join,
    assign_balanced_blocks,
    last_by,
    number_rows,
    with_running_aggregates,
)


def make_skewed_rows(num_rows: int = 300) -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["warm", "", None]
    return [
        (n * n, rng.choice(keys), rng.choice([None, *range(-5, 20)]))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_match_sequential_scan_per_key(spark, exclusive, reverse):
    rows = make_skewed_rows()
    df = frame(spark, "n BIGINT, key STRING, value BIGINT", rows)
    aggregates = {
        "total": (F.sum, "value"),
        "high": (F.max, "value"),
        "low": (F.min, "value"),
    }
    initial_df = frame(
        spark,
        "key STRING, total BIGINT, high BIGINT, low BIGINT",
        [("warm", 7, 7, 7), ("gone", 1, 1, 1)],
    )
    block_id = assign_balanced_blocks(df, "n", block_rows=3)
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["n"],
        block_id,
        aggregates,
        exclusive=exclusive,
        reverse=reverse,
        start=initial_df,
    )

    values_by_key, expected = {"warm": [7]}, []
    for n, key, value in sorted(rows, reverse=reverse):
        preceding = values_by_key.get(key, [])
        values_by_key[key] = preceding if value is None else [*preceding, value]
        values = preceding if exclusive else values_by_key[key]
        expected.append(
            (n, *(agg_func(values) if values else None for agg_func in (sum, max, min)))
        )
    assert collect_sorted(actual_df, "n", *aggregates) == sorted(expected)


@pytest.mark.parametrize("count", [50_000, 400_000])
def test_blocks_are_bounded_and_ordered_with_outliers_and_skew(spark, count):
    value_expr = f"""CASE WHEN id < 2 THEN (2 * id - 1) * {2**62} WHEN id % 3 = 0 THEN id
                     WHEN id % 3 = 1 THEN id * 1000000 ELSE 77777777 END AS n"""
    df = spark.range(count).selectExpr("id", value_expr)
    blocks = df.groupBy(
        assign_balanced_blocks(df, "n", "id", block_rows=1_000).alias("block")
    )
    block_stats = (
        blocks.agg(F.count("*"), F.min(array("n", "id")), F.max(array("n", "id")))
        .orderBy("block")
        .collect()
    )
    assert max(size for _, size, _, _ in block_stats) < 2_000
    assert all(
        previous[3] < current[2]
        for previous, current in zip(block_stats, block_stats[1:])
    )


@pytest.mark.parametrize("values", [[], [5], [5, 5, 5], [1, 2]])
def test_block_assignment_handles_empty_constant_and_tiny_inputs(spark, values):
    df = frame(spark, "n BIGINT", [(value,) for value in values])
    counts_df = with_running_aggregates(
        df, [], ["n"], assign_balanced_blocks(df, "n"), {"count": (F.sum, "1L")}
    )
    assert collect_sorted(counts_df, "count") == [(i + 1,) for i in range(len(values))]


def test_as_of_join_matches_across_empty_blocks_and_breaks_ties_by_value(spark):
    left_df = frame(
        spark,
        "pair STRING, ts TIMESTAMP",
        [("A", at(0)), ("A", at(10)), ("A", at(9_999)), ("B", at(10))],
    )
    feed_rows = [
        ("A", at(10), None),
        ("A", at(10), 2),
        ("A", at(10), 1),
        ("A", at(10_000), 9),
        ("C", at(0), 5),
    ]
    feeds = {"known": frame(spark, "pair STRING, ts TIMESTAMP, value INT", feed_rows)}
    joined_df = as_of_join(
        left_df, feeds, ["pair"], "ts", expr("unix_seconds(ts) div 60")
    )
    assert collect_sorted(joined_df, "pair", "ts", "known.value") == [
        ("A", at(0), None),
        ("A", at(10), 2),
        ("A", at(9_999), 2),
        ("B", at(10), None),
    ]


def test_number_rows_orders_across_partitions_with_many_duplicates(spark):
    values = [None] * 5 + [42] * 700 + list(range(1_000))
    df = frame(spark, "value INT", [(value,) for value in values]).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df, row_count = number_rows(df, ["value"], "position")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert row_count == len(values)
    assert collect_sorted(numbered_df, "position", "value") == list(
        enumerate(values[:5] + sorted(values[5:]), 1)
    )
    assert (
        max(
            size
            for _, size in collect_sorted(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < 700
    )


@pytest.mark.parametrize(("kind", "value"), [("INT", 1), ("STRING", "x")])
def test_last_by_returns_entire_last_row_including_nulls(spark, kind, value):
    df = frame(
        spark,
        f"key STRING, n INT, value {kind}",
        [("a", 1, value), ("a", 2, None), (None, 1, value)],
    )
    assert collect_sorted(last_by(df, ["key"], "n")) == [
        (None, 1, value),
        ("a", 2, None),
    ]
