"""Resample prices to one-minute intervals and compute short-term trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest

from tickloom.functions.numbers import double, round_scaled
from tickloom.functions.times import DAY, MINUTE, ceil_time, period_number, shift_time
from tickloom.operators.ordered import as_of_join, top_per_key
from tickloom.operators.ticks import filter_tradable_ticks
from tickloom.session import checkpoint, spread

TREND_MINUTES = 15
# Price changes within plus or minus this percentage are classified as flat.
FLAT_BAND_PCT = 0.05


class PriceClock:
    """A one-minute time grid from each pair's first tradable tick to the latest one across all pairs.

    ``since`` and ``until`` override these bounds for incremental jobs.
    """

    def __init__(
        self, ticks: DataFrame, since: Column | None = None, until: Column | None = None
    ):
        minute = ceil_time("event_time", MINUTE)
        minute = minute if since is None else greatest(minute, since)
        self._quotes = checkpoint(
            filter_tradable_ticks(ticks)
            .groupBy(minute.alias("ts"), "pair")
            .agg(expr("max(struct(event_time, sequence, price)) AS tick"))
            .selectExpr(
                "pair",
                "ts",
                "tick.price",
                "tick.event_time AS price_ts",
                "tick.sequence",
            )
        )
        self.until = (
            self._quotes.agg(F.max("price_ts")).scalar() if until is None else until
        )

    def minutes(self, *keys: str) -> DataFrame:
        """Generate one ``ts`` row per minute, either globally or per ``pair`` starting at that pair's first minute."""
        minutes_per_day = DAY // MINUTE
        days = (
            self._quotes.groupBy(*keys)
            .agg(F.min(period_number("ts", MINUTE)).alias("first"))
            .withColumn("until", self.until)
            .withColumn("last", period_number("until", MINUTE))
            .filter("first <= last")
            .withColumn(
                "day",
                expr(
                    f"explode(sequence(floor(first / {minutes_per_day}), floor(last / {minutes_per_day})))"
                ),
            )
        )
        minute_range = f"sequence(greatest(first, day * {minutes_per_day}), least(last, (day + 1) * {minutes_per_day} - 1))"
        minutes = spread(days, *keys, "day").selectExpr(
            *keys, f"explode({minute_range}) AS minute"
        )
        return minutes.selectExpr(*keys, f"timestamp_seconds(minute * {MINUTE}) AS ts")

    def sample(self, **feeds: DataFrame) -> DataFrame:
        """As-of join each pair and minute ``ts`` to the latest ``price``, its ``price_ts`` and each feed's latest row.

        Each feed must have at most one row per pair and minute, which bounds the size of a task's daily partition.
        """
        sources = {"quote": self._quotes.drop("sequence"), **feeds}
        sampled = as_of_join(
            self.minutes("pair"), sources, ["pair"], "ts", period_number("ts", DAY)
        )
        return sampled.select("pair", "ts", "quote.price", "quote.price_ts", *feeds)

    def recent_ticks(self) -> DataFrame:
        """Return the lookback ticks that the next batch's ``PriceClock`` needs to continue computing trends."""
        recent = top_per_key(
            self._quotes, ["pair"], [desc("ts")], TREND_MINUTES + 2, "recency"
        )
        return recent.selectExpr("pair", "price_ts AS event_time", "sequence", "price")


def price_trend(clock: PriceClock, interval_minutes: int = 1) -> DataFrame:
    """Compute each pair's price change, range and direction over trailing 15-minute windows with at least two samples."""
    trends = (
        clock.sample()
        .withColumn("age", expr(f"explode(sequence(0, {TREND_MINUTES}))"))
        .withColumn("ts", shift_time("ts", f"age * {MINUTE}"))
        .filter(
            expr(f"pmod(unix_seconds(ts), {interval_minutes * MINUTE}) = 0")
            & (col("ts") <= clock.until)
        )
        .groupBy("pair", "ts")
        .agg(
            expr("int(count(*)) AS samples"),
            expr("min_by(price, age) AS newest"),
            expr("max_by(price, age) AS oldest"),
            expr("max(price) AS high"),
            expr("min(price) AS low"),
        )
        .filter("samples >= 2")
    )
    change_pct = "(newest - oldest) / oldest * 100"
    flat_band = double(FLAT_BAND_PCT)
    price_columns = {
        "current_price": "newest",
        "price_15m_ago": "oldest",
        "high_15m": "high",
        "low_15m": "low",
    }
    return trends.select(
        "pair",
        "ts",
        "samples",
        *(
            round_scaled(source, 2).alias(name)
            for name, source in price_columns.items()
        ),
        round_scaled(change_pct, 3).alias("change_pct"),
        round_scaled("(high - low) / oldest * 100", 3).alias("volatility_pct"),
        expr(
            f"IF({change_pct} > {flat_band}, 'rising', IF({change_pct} < -{flat_band}, 'falling', 'flat')) AS direction"
        ),
    )
