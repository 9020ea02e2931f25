"""LLM market commentary: prompt construction, model invocation and sentiment parsing."""

import logging
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, format_string, lit, pandas_udf, when

from tickloom.functions.parsing import parse_sentiment
from tickloom.functions.times import DAY, iso_time, period_number
from tickloom.operators.ordered import as_of_join, with_running_aggregates
from tickloom.operators.runs import OUTCOME_COLUMNS
from tickloom.session import spread

TEMPERATURE = 0.3
MAX_TOKENS = 200
COMMENT_INTERVAL_MINUTES = 5

TREND_COLUMNS = (
    "direction",
    "current_price",
    "price_15m_ago",
    "high_15m",
    "low_15m",
    "change_pct",
    "volatility_pct",
)

_TREND_TEMPLATE = (
    "Comment briefly on the market %s.\n"
    "Price now: %.2f\n"
    "Trend over 15 minutes: %s (%+.3f%%), low %.2f, high %.2f, volatility %.3f%%"
)
_MATCH_TEMPLATE = "Closest earlier pattern: %d%% similar, from %s to %s, mean price %.2f, volatility %.6f"
_RESPONSE_INSTRUCTIONS = (
    "Answer in three lines. Start the first with 'Sentiment:' and one word out of Bullish, Bearish or Neutral, "
    "the second with 'Observation:' and what the price is doing, "
    "and the third with 'Pattern:' and what history suggests."
)


class LanguageModel(Protocol):
    """A callable language model. It runs on the executors, so it must be picklable. Calls may raise exceptions."""

    def __call__(
        self, prompt: str, *, temperature: float, max_tokens: int
    ) -> str | None: ...


def trend_follower(prompt: str, *, temperature: float, max_tokens: int) -> str:
    """Stub language model that returns the sentiment matching the trend and raises ``ValueError`` if it is flat."""
    for direction, sentiment in (("rising", "Bullish"), ("falling", "Bearish")):
        if f"\nTrend over 15 minutes: {direction}" in prompt:
            return f"Sentiment: {sentiment}"
    raise ValueError("no view on a flat market")


def build_prompts(trends: DataFrame, match_sets: DataFrame) -> DataFrame:
    """Build a prompt for each trend row, using the match set of the pair's latest closed candle as of that time."""
    distances_sql = "slice(matches.distance, 1, 4) AS distances"
    top_matches = match_sets.selectExpr(
        "pair", "known_at AS ts", "get(matches, 0) AS best", distances_sql
    )
    similarities_sql = (
        "coalesce(transform(known.distances, d -> round(1 / (1 + d), 4)), array())"
    )
    prompt_inputs = as_of_join(
        trends, {"known": top_matches}, ["pair"], "ts", period_number("ts", DAY)
    ).selectExpr(
        "pair",
        "ts",
        *TREND_COLUMNS,
        "known.best AS top_match",
        f"get({similarities_sql}, 0) AS best_similarity",
        f"slice({similarities_sql}, 2, 3) AS other_similarities",
    )
    return prompt_inputs.withColumn("prompt", _prompt_text())


def _prompt_text() -> Column:
    trend_args = (
        "pair",
        "current_price",
        "direction",
        "change_pct",
        "low_15m",
        "high_15m",
        "volatility_pct",
    )
    match_args = (
        F.expr("int(round(best_similarity * 100))"),
        iso_time("top_match.window_start"),
        iso_time("top_match.window_end"),
        "top_match.mean_price",
        "top_match.volatility",
    )
    other_matches_sql = "array_join(transform(other_similarities, s -> concat(int(round(s * 100)), '%')), ', ')"
    return concat_ws(
        "\n",
        format_string(_TREND_TEMPLATE, *trend_args),
        when(
            F.expr("best_similarity IS NOT NULL"),
            format_string(_MATCH_TEMPLATE, *match_args),
        ),
        F.expr(f"'Next closest: ' || nullif({other_matches_sql}, '')"),
        lit(_RESPONSE_INSTRUCTIONS),
    )


def invoke_model(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the model's trimmed response as ``answer``, or null if the call failed or the response was blank.

    Responses are nondeterministic, so materialise the result before reusing it.
    """

    def call_model(prompt: str) -> str | None:
        try:
            return (
                model(prompt, temperature=TEMPERATURE, max_tokens=MAX_TOKENS) or ""
            ).strip() or None
        except Exception as error:
            logging.getLogger(__name__).info("model call failed: %s", error)
            return None

    @pandas_udf("string")
    def generate_responses(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return (batch.map(call_model) for batch in batches)

    return spread(prompts, "pair", "ts").withColumn(
        "answer", generate_responses.asNondeterministic()("prompt")
    )


def forward_fill_narratives(responses: DataFrame) -> DataFrame:
    """Add ``narrative`` and ``narrative_ts``, forward-filling the last successful response over failed calls."""
    latest_response_agg = {
        "standing": (F.max, "IF(answer IS NULL, NULL, struct(ts, answer))")
    }
    filled = with_running_aggregates(
        responses, ["pair"], ["ts"], period_number("ts", DAY), latest_response_agg
    )
    return filled.selectExpr(
        "*", "standing.answer AS narrative", "standing.ts AS narrative_ts"
    ).drop("standing")


def build_commentary_reports(responses: DataFrame) -> DataFrame:
    """Format stored responses for display with their trend and top match, rounded to the matcher's precision."""
    match_fields = {
        "window_start": "top_match.window_start",
        "window_end": "top_match.window_end",
        "distance": "round(top_match.distance, 4)",
        "similarity": "best_similarity",
        "volatility": "round(top_match.volatility, 6)",
        "mean_price": "round(top_match.mean_price, 2)",
        **{name: f"top_match.{name}" for name in OUTCOME_COLUMNS},
    }
    match_columns = (f"{expr} AS match_{name}" for name, expr in match_fields.items())
    return responses.selectExpr(
        "pair", "ts", "answer AS narrative", *TREND_COLUMNS, *match_columns
    )


def with_sentiment(narratives: DataFrame) -> DataFrame:
    return narratives.withColumn("sentiment", parse_sentiment("narrative"))


def get_latest_narratives(narratives: DataFrame) -> DataFrame:
    """Return each pair's latest comment, its sentiment and the number of comments received. Supports streaming."""
    latest = narratives.groupBy("pair").agg(
        F.expr("max(struct(ts, arrival, narrative)) AS latest"),
        F.expr("count(*) AS received"),
    )
    sentiment = parse_sentiment("latest.narrative").alias("sentiment")
    return latest.select("pair", "latest.ts", "latest.narrative", sentiment, "received")
