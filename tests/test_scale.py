"""Tests for physical query plans and the distribution of skewed keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from tests.rows import collect_sorted
from tickloom.operators import equity, ledger, positions, ticks
from tickloom.operators.runs import describe_candles
from tickloom.plans.catalog import all_queries

ROWS = 60_000


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "operator",
    [
        ticks.judge_sequences,
        ticks.with_lateness,
        ticks.replay_schedule,
        describe_candles,
        positions.track_positions,
        ledger.round_trips,
        equity.equity_curve,
    ],
)
def test_hot_key_is_split_across_partitions(spark, uncoalesced, operator):
    time_exprs = [
        f"timestamp_seconds(id * 60) AS {name}"
        for name in ("event_time", "window_start", "window_end")
    ]
    time_exprs += ["timestamp_millis(id) AS ts"]
    amount_exprs = (
        f"1D + id % 7 AS {name}"
        for name in (*ticks.AMOUNT_FIELDS, "close", "quantity", "fee", "total_cost")
    )
    hot_key_df = spark.range(ROWS).selectExpr(
        *(
            "id AS arrival",
            "id AS sequence",
            "string(id) AS trade_id",
            "'HOT' AS pair",
            "1L AS portfolio_id",
        ),
        *(
            "'BUY' AS side",
            "id % 5 = 0 AS wants_entry",
            "id % 5 = 3 AS wants_exit",
            *time_exprs,
            *amount_exprs,
        ),
    )
    result_df = operator(hot_key_df)
    # Hash every column so that column pruning cannot skip any of the work.
    hashed_df = result_df.select(
        spark_partition_id().alias("task"), xxhash64(*result_df.columns).alias("digest")
    )
    partition_sizes = [
        size
        for _, size, _ in collect_sorted(
            hashed_df.groupBy("task").agg(count("*"), F.max("digest"))
        )
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 3


def test_trades_with_same_timestamp_are_split_across_partitions(spark, uncoalesced):
    trades_df = spark.range(ROWS).selectExpr(
        *(
            "id AS arrival",
            "string(id) AS trade_id",
            "1L AS portfolio_id",
            "IF(id % 9 = 0, 'B', 'A') AS pair",
        ),
        f"timestamp_seconds(IF(id % 4 = 0, id, {ROWS // 2})) AS event_time",
        *(
            "IF(id % 7 < 4, 'BUY', 'SELL') AS side",
            "1D + id % 5 AS price",
            "2D AS quantity",
            "3D AS total_cost",
        ),
    )
    equity_df = equity.equity_curve(trades_df, block_rows=1_000)
    assert collect_sorted(equity_df) == collect_sorted(equity.equity_curve(trades_df))
    assert (
        max(
            size
            for _, size in collect_sorted(
                equity_df.groupBy(spark_partition_id()).agg(count("cash"))
            )
        )
        < ROWS / 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "entry_gates",
        "price_trend",
        "time_split",
        "freshness",
        "leaderboard",
        "daily_market_equity",
        "fill_quality",
        "trade_excursions",
    ],
)
def test_relational_queries_avoid_python_udfs_and_cartesian_products(
    spark, sample_dir, capsys, name
):
    plan = get_query_plan(all_queries()[name](spark, sample_dir), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )


def test_entry_gates_build_signal_context_once(spark, sample_dir, capsys):
    gates_plan, context_plan = (
        get_query_plan(all_queries()[q](spark, sample_dir), capsys)
        for q in ("entry_gates", "signal_context")
    )
    assert (
        gates_plan.count("signal_feed.parquet")
        == context_plan.count("signal_feed.parquet")
        > 0
    )


def test_ohlcv_scans_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, capsys
):
    plan = get_query_plan(all_queries()["ohlcv"](spark, sample_dir), capsys)
    expected_schema = "pair:string,price:double,event_time:timestamp,sequence:bigint"
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [expected_schema]
    assert "IsNotNull(event_time)" in plan


def test_candle_range_filter_is_pushed_down(spark, sample_dir, capsys):
    assert "GreaterThanOrEqual(window_start" in get_query_plan(
        all_queries()["candle_range"](spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "name", ["recent_trades", "warm_start_candles", "current_trades", "trade_audit"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(all_queries()[name](spark, sample_dir), capsys),
    )


@pytest.mark.parametrize(
    "name", ["dedup_sequence", "round_trips", "match_point_in_time"]
)
def test_recomputation_after_shuffle_file_loss_is_deterministic(spark, messy_dir, name):
    result_df = all_queries()[name](spark, messy_dir)
    expected = collect_sorted(result_df)
    # Simulate executor loss by unregistering its map outputs, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(result_df) == expected
