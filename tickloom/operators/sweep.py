"""Run a parameter sweep over threshold sets without cross joining signals and sets.

Sets with the same exit threshold share the same intervals between exits, and differ only in which signal first
meets their entry conditions in each interval. These sets are packed into bitmask *lanes*, one bit per set.
A signal's mask marks the sets it satisfies; clearing the bits seen earlier in the interval leaves the sets that buy.
Rows are exploded by set only in the final step, once they represent actual round trips.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, fields
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.functions.numbers import double, round_total
from tickloom.functions.times import HOUR, floor_time, shift_time
from tickloom.operators.decisions import build_entry_conditions, build_exit_condition
from tickloom.operators.ordered import assign_balanced_blocks, with_running_aggregates
from tickloom.operators.scoring import price_round_trips
from tickloom.session import checkpoint, spread
from tickloom.settings import TradingConfig, SignalThresholds

LANE_WIDTH = 63
THRESHOLD_COLUMNS = tuple(field.name for field in fields(SignalThresholds))

_THRESHOLD_BY_CONDITION = {
    "similar": "enter_similarity",
    "gainful": "min_outcome_pct",
    "viable": "min_viability_ratio",
}

# Threshold sets keyed by param_id, in bit order.
Lane = dict[int, SignalThresholds]


def build_grid_table(
    spark: SparkSession, grid: Sequence[SignalThresholds]
) -> DataFrame:
    """Return one row per threshold set, numbered by ``param_id``."""
    values_sql = ", ".join(
        f"({i}, {', '.join(map(double, astuple(thresholds)))})"
        for i, thresholds in enumerate(grid, 1)
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS grid(param_id, {', '.join(THRESHOLD_COLUMNS)})"
    )


def _array_sql(values: Iterable[object]) -> str:
    return f"array({', '.join(map(str, values))})"


def _build_entry_masks(
    lanes: Sequence[Lane], config: TradingConfig, tolerance: float
) -> tuple[dict[str, str], str]:
    """Build SQL for a signal's level on each entry condition, and for its ``lane`` bitmask given those levels.

    A level is the number of a condition's distinct thresholds that the signal meets. Meeting one implies meeting
    all less strict ones, so the count identifies which were met.
    """
    threshold_sets = [thresholds for lane in lanes for thresholds in lane.values()]
    level_exprs, mask_lookups = {}, []
    for condition_name, field_name in _THRESHOLD_BY_CONDITION.items():
        conditions = {
            getattr(thresholds, field_name): build_entry_conditions(
                thresholds, config, tolerance
            )[condition_name]
            for thresholds in threshold_sets
        }
        level_exprs[condition_name] = " + ".join(
            f"int({condition})" for condition in conditions.values()
        )
        passed_at_level = [
            sorted(conditions)[:level] for level in range(len(conditions) + 1)
        ]
        masks = (
            sum(
                1 << bit
                for bit, thresholds in enumerate(lane.values())
                if getattr(thresholds, field_name) in passed_values
            )
            for lane in lanes
            for passed_values in passed_at_level
        )
        mask_lookups.append(
            f"get({_array_sql(f'{mask}L' for mask in masks)}, lane * {len(passed_at_level)} + {condition_name})"
        )
    return level_exprs, " & ".join(mask_lookups)


def _group_lanes_by_exit_condition(
    grid: Sequence[SignalThresholds], tolerance: float
) -> dict[str, list[Lane]]:
    sets_by_exit = defaultdict(list)
    for param_id, thresholds in enumerate(grid, 1):
        sets_by_exit[build_exit_condition(thresholds, tolerance)].append(
            (param_id, thresholds)
        )
    return {
        condition: [dict(lane) for lane in batched(indexed_sets, LANE_WIDTH)]
        for condition, indexed_sets in sets_by_exit.items()
    }


def build_grid_round_trips(
    signals_df: DataFrame,
    grid: Sequence[SignalThresholds],
    config: TradingConfig = TradingConfig(),
    tolerance: float = 0.0,
    keys: Sequence[str] = ("pair",),
) -> DataFrame:
    """Return the threshold strategy's round trips for every set in the grid, tagged with ``param_id``."""
    next_exit_aggs, lanes, exit_cases = {}, [], []
    for i, (exit_condition, exit_lanes) in enumerate(
        _group_lanes_by_exit_condition(grid, tolerance).items()
    ):
        next_exit_aggs[f"exit_{i}"] = (
            F.min,
            f"IF({exit_condition}, struct(ts, price), NULL)",
        )
        lanes += exit_lanes
        exit_cases.append(f"WHEN lane < {len(lanes)} THEN exit_{i}")
    level_exprs, mask_sql = _build_entry_masks(lanes, config, tolerance)
    signals_df = checkpoint(signals_df)

    # Only the first signal with a given mask can buy, which bounds the rows between exits however far apart they are.
    candidates_df = (
        with_running_aggregates(
            signals_df,
            keys,
            ["ts"],
            assign_balanced_blocks(signals_df, "ts"),
            next_exit_aggs,
            reverse=True,
        )
        .withColumns({name: expr(sql) for name, sql in level_exprs.items()})
        .filter(" AND ".join(f"{name} > 0" for name in level_exprs))
        .withColumn("lane", expr(f"explode({_array_sql(range(len(lanes)))})"))
        .selectExpr(
            *keys,
            "lane",
            "ts",
            "price",
            f"{mask_sql} AS mask",
            f"CASE {' '.join(exit_cases)} END AS sale",
        )
        .filter("mask <> 0")
        .groupBy(
            *keys,
            "lane",
            "mask",
            expr("sale.ts AS sell_time"),
            expr("sale.price AS sell_price"),
        )
        .agg(expr("min(ts) AS buy_time"), expr("min_by(price, ts) AS buy_price"))
    )
    interval_keys = ["sell_time", *keys, "lane"]
    preceding_window = f"PARTITION BY {', '.join(interval_keys)} ORDER BY buy_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    entry_mask = expr(f"mask & ~coalesce(bit_or(mask) OVER ({preceding_window}), 0L)")
    entries_df = checkpoint(
        spread(candidates_df, *interval_keys)
        .withColumn("mask", entry_mask)
        .filter("mask <> 0")
    )

    param_ids_sql = _array_sql(_array_sql(lane.keys()) for lane in lanes)
    trip_cols = (*keys, "buy_time", "buy_price", "sell_time", "sell_price")
    exploded_df = entries_df.selectExpr(
        *trip_cols, "mask", f"posexplode(get({param_ids_sql}, lane)) AS (bit, param_id)"
    )
    return exploded_df.filter("getbit(mask, bit) = 1").select("param_id", *trip_cols)


def _aggregate_net_results(
    trips_df: DataFrame,
    params_df: DataFrame,
    keys: Sequence[str],
    config: TradingConfig,
) -> DataFrame:
    """Join aggregated ``net_pnl`` and ``buys`` onto ``params_df``, defaulting to 0 where there are no trades."""
    net_pnl = round_total("sum(returned - paid)").alias("net_pnl")
    totals_df = (
        price_round_trips(trips_df, config)
        .groupBy(*keys)
        .agg(net_pnl, expr("count(*) AS buys"))
    )
    return params_df.join(totals_df, list(keys), "left").fillna(0, ["net_pnl", "buys"])


def compute_net_results(
    signals_df: DataFrame,
    grid: Sequence[SignalThresholds],
    config: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Compute net PnL and buy count per threshold set, which is much cheaper than a full scorecard."""
    return _aggregate_net_results(
        build_grid_round_trips(signals_df, grid, config),
        build_grid_table(signals_df.sparkSession, grid),
        ["param_id"],
        config,
    )


def rank_results(results_df: DataFrame) -> DataFrame:
    """Add ``rank`` by descending net PnL, breaking ties by grid order. Expects one row per threshold set."""
    return results_df.selectExpr(
        "row_number() OVER (ORDER BY net_pnl DESC, param_id) AS rank", "*"
    )


def filter_top_and_bottom(
    ranked_df: DataFrame, top_n: int = 15, bottom_n: int = 5
) -> DataFrame:
    counted_df = ranked_df.selectExpr("*", "count(*) OVER () AS entrants")
    return counted_df.filter(f"rank <= {top_n} OR rank > entrants - {bottom_n}").drop(
        "entrants"
    )


def walk_forward(
    signals_df: DataFrame,
    grid: Sequence[SignalThresholds],
    block_hours: int = 6,
    config: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Evaluate each time block's best threshold set on the next block, alongside the best PnL of any set there."""
    signals_df = signals_df.withColumn(
        "block_start", floor_time("ts", block_hours * HOUR)
    )
    trips_df = build_grid_round_trips(
        signals_df, grid, config, keys=["block_start", "pair"]
    )
    block_params_df = (
        signals_df.select("block_start")
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {len(grid)})) param_id")
    )
    results_df = checkpoint(
        _aggregate_net_results(
            trips_df, block_params_df, ["block_start", "param_id"], config
        )
    )
    best_df = results_df.groupBy("block_start").agg(
        expr("min_by(param_id, struct(-net_pnl, param_id)) AS param_id"),
        expr("max(net_pnl) AS best_pnl"),
    )
    next_block = shift_time("block_start", block_hours * HOUR).alias("block_start")
    return (
        best_df.select(next_block, "param_id", expr("best_pnl AS train_pnl"))
        .join(results_df, ["block_start", "param_id"])
        .join(best_df.drop("param_id"), "block_start")
        .selectExpr(
            "block_start",
            "param_id",
            "train_pnl",
            "net_pnl AS test_pnl",
            "buys AS test_buys",
            "best_pnl",
        )
    )
