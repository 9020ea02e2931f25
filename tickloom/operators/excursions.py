"""Maximum adverse and favourable excursion (MAE/MFE) for each round trip.

A range join of trips to candles would produce one row per trip and minute held. Instead, candles are pre-aggregated
into *periods* of 1, 32, 1,024 minutes and so on, with 32 periods per *block*. Any time range decomposes into periods
from at most two blocks per level, so a trip of any length needs fewer than ten index lookups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, inline, lit

from tickloom.functions.times import MINUTE, ceil_time, period_number
from tickloom.operators.ordered import first_by
from tickloom.session import checkpoint

_BITS_PER_LEVEL = 5
_TOP_LEVEL = 4
_UNBOUNDED_PERIOD = 1 << 40


def trade_excursions(trips: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each round trip's MAE and MFE from the candles fully contained in its holding period.

    Open trips extend to the end of the pair's history. Price ties resolve to the earliest candle. Percentages are
    relative to the buy price and clamped at 0; they are null if there are no candles or no positive buy price.
    """
    trips = checkpoint(trips)
    periods_in_range = expr(
        "filter(periods, p -> p.period >= first AND p.period < last)"
    )
    matched_periods = (
        _build_block_lookups(trips)
        .join(_build_block_index(candles), ["pair", "level", "block"])
        .select("buy_id", inline(periods_in_range))
    )

    def excursion_pct_sql(price_expr: str, clamp_fn: str) -> str:
        return f"IF(buy_price > 0 AND candles > 0, {clamp_fn}(({price_expr} - buy_price) / buy_price * 100, 0D), NULL)"

    return trips.join(
        matched_periods.groupBy("buy_id").agg(*_build_extrema_aggregates()),
        "buy_id",
        "left",
    ).selectExpr(
        "buy_id",
        "portfolio_id",
        "pair",
        "is_open",
        "coalesce(candles, 0) AS candles_held",
        f"{excursion_pct_sql('worst.price', 'least')} AS adverse_pct",
        f"{excursion_pct_sql('-best.price', 'greatest')} AS favourable_pct",
        "worst.window_start AS worst_at",
        "best.window_start AS best_at",
    )


def _build_extrema_aggregates() -> list[Column]:
    """Build count and extrema aggregates. ``best`` negates the high so ``min`` picks the earliest tie for both extrema."""
    return [
        expr("sum(candles) AS candles"),
        expr("min(worst) AS worst"),
        expr("min(best) AS best"),
    ]


def _block_id_sql(period_expr: str) -> str:
    return f"IF(level = {_TOP_LEVEL}, 0L, shiftright({period_expr}, {_BITS_PER_LEVEL}))"


def _build_block_index(candles: DataFrame) -> DataFrame:
    """Build an index of ``periods``, with their candle counts and extrema, keyed by ``pair``, ``level`` and ``block``."""

    def group_into_blocks(periods: DataFrame) -> DataFrame:
        collect_periods = expr(
            "collect_list(struct(period, candles, worst, best)) AS periods"
        )
        return periods.groupBy(
            "pair", "level", expr(f"{_block_id_sql('period')} AS block")
        ).agg(collect_periods, *_build_extrema_aggregates())

    valid_candles = candles.filter("pair IS NOT NULL AND low > 0 AND high > 0")
    minute_periods = first_by(
        valid_candles, ["pair", "window_start"], "arrival"
    ).select(
        "pair",
        period_number("window_start", MINUTE).alias("period"),
        *map(expr, ("0 AS level", "1L AS candles")),
        expr("struct(low AS price, window_start) AS worst"),
        expr("struct(-high AS price, window_start) AS best"),
    )
    leaf_blocks = checkpoint(group_into_blocks(minute_periods))
    upper_levels = leaf_blocks.withColumn(
        "level", expr(f"explode(sequence(1, {_TOP_LEVEL}))")
    )
    period_groups = upper_levels.groupBy(
        "pair",
        "level",
        expr(f"shiftright(block, {_BITS_PER_LEVEL} * (level - 1)) AS period"),
    )
    return leaf_blocks.unionByName(
        group_into_blocks(period_groups.agg(*_build_extrema_aggregates()))
    ).select("pair", "level", "block", "periods")


def _build_block_lookups(trips: DataFrame) -> DataFrame:
    """Return the join keys of the blocks each trip partially covers, with the covered period range ``[first, last)``."""
    is_fully_covered = f"shiftleft(block, {_BITS_PER_LEVEL}) >= first AND shiftleft(block + 1, {_BITS_PER_LEVEL}) <= last"
    return (
        trips.withColumn("held_from", ceil_time("buy_time", MINUTE))
        .withColumn("start", period_number("held_from", MINUTE))
        .withColumn(
            "end", coalesce(period_number("sell_time", MINUTE), lit(_UNBOUNDED_PERIOD))
        )
        .withColumn("level", expr(f"explode(sequence(0, {_TOP_LEVEL}))"))
        .withColumn("first", expr(f"-shiftright(-start, {_BITS_PER_LEVEL} * level)"))
        .withColumn("last", expr(f"shiftright(end, {_BITS_PER_LEVEL} * level)"))
        .filter("first < last")
        .withColumn(
            "block",
            expr(
                f"explode(array_distinct(array({_block_id_sql('first')}, {_block_id_sql('last - 1')})))"
            ),
        )
        .filter(f"level = {_TOP_LEVEL} OR NOT ({is_fully_covered})")
        .select("buy_id", "pair", "level", "block", "first", "last")
    )
