"""Strict parsers for raw feed text. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted number, timestamp and sentiment formats. Spark's casts alone also accept "NaN", "1d" or a bare date.
NUMBER_PATTERN = r"^ *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z?\z"
SENTIMENT_PATTERN = r"Sentiment:\p{IsWhite_Space}*(Bullish|Bearish|Neutral)"

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_number(text: str) -> Column:
    """Parse a finite decimal number. Only strings with an exponent or at least 300 bytes are checked for overflow."""
    number = f"try_cast({text} AS DOUBLE)"
    cannot_overflow = f"octet_length({text}) < 300 AND NOT contains({text}, 'e') AND NOT contains({text}, 'E')"
    is_finite = f"{cannot_overflow} OR abs({number}) < double('Infinity')"
    return expr(
        f"IF({text} RLIKE r'{NUMBER_PATTERN}' AND ({is_finite}), {number}, NULL)"
    )


def parse_time(text: str) -> Column:
    """Parse a valid ISO 8601 UTC timestamp, truncating to microsecond precision."""
    return expr(
        f"IF({text} RLIKE r'{TIME_PATTERN}', try_cast(replace({text}, 'Z') || 'Z' AS TIMESTAMP), NULL)"
    )


def parse_json(text: str, data_type: str) -> Column:
    """Parse a string containing exactly one JSON document of the given type.

    ``from_json`` ignores trailing content, so the input is parsed as the first element of a two-element array.
    To reject input that closes the array early, check that appending another element gives a length of three.
    The result is a single-row generator, so downstream filters do not parse the JSON again.
    """
    parsed = f"from_json(concat('[', {text}, ',null]'), 'ARRAY<{data_type}>', {_STRICT_JSON})"
    array_stays_open = f"NOT contains({text}, ']') OR json_array_length(concat('[', {text}, ',null,null]')) = 3"
    return expr(
        f"explode(transform(array({parsed}), p -> IF(size(p) = 2 AND ({array_stays_open}), p[0], NULL)))"
    )


def parse_sentiment(text: str) -> Column:
    """Extract the first sentiment label (Bullish, Bearish or Neutral) from model commentary, defaulting to Unknown."""
    first_match = f"regexp_substr({text}, r'{SENTIMENT_PATTERN}')"
    return expr(
        f"coalesce(regexp_extract({first_match}, r'{SENTIMENT_PATTERN}', 1), 'Unknown')"
    )
