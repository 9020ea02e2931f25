"""Evaluation of signals and comments against realized price changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.numbers import double
from tickloom.functions.times import MINUTE, floor_time
from tickloom.operators.candles import usable_candles
from tickloom.operators.commentary import with_sentiment
from tickloom.operators.decisions import get_latest_revisions
from tickloom.operators.runs import describe_candles, filter_complete_horizons
from tickloom.operators.trends import FLAT_BAND_PCT
from tickloom.settings import PatternConfig


def with_realized_change(
    events: DataFrame, candles: DataFrame, config: PatternConfig = PatternConfig()
) -> DataFrame:
    """Add ``realized``, the percent change over the horizon after the event's minute. Drop events without one."""
    complete_horizons = filter_complete_horizons(
        describe_candles(usable_candles(candles), config)
    )
    changes = complete_horizons.selectExpr(
        "pair", "ts AS minute", "change_pct AS realized"
    )
    return events.withColumn("minute", floor_time("ts", MINUTE)).join(
        changes, ["pair", "minute"]
    )


def signal_calibration(signals: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare forecasts with realized outcomes in similarity buckets of width 0.1."""
    forecasts = get_latest_revisions(signals).filter(
        "similarity > 0 AND avg_outcome IS NOT NULL"
    )
    by_band = with_realized_change(forecasts, candles).groupBy(
        expr("int(least(floor(similarity * 10), 9)) AS band")
    )
    return by_band.agg(
        expr("count(*) AS signals"),
        expr("avg(avg_outcome) AS mean_forecast"),
        expr("avg(realized) AS mean_realized"),
        expr("avg(abs(avg_outcome - realized)) AS mean_abs_error"),
        expr("avg(int((avg_outcome > 0) = (realized > 0))) AS hit_rate"),
    )


def sentiment_hit_rate(narratives: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute how often comments matched the realized price direction, per pair and sentiment."""
    flat_band = double(FLAT_BAND_PCT)
    true_label_sql = f"CASE WHEN realized > {flat_band} THEN 'Bullish' WHEN realized < -{flat_band} THEN 'Bearish' ELSE 'Neutral' END"
    by_sentiment = with_realized_change(
        get_latest_revisions(with_sentiment(narratives)), candles
    ).groupBy("pair", "sentiment")
    return by_sentiment.agg(
        expr("count(*) AS comments"),
        expr("avg(realized) AS mean_realized"),
        expr(f"avg(int(nullif(sentiment, 'Unknown') = {true_label_sql})) AS hit_rate"),
    )
