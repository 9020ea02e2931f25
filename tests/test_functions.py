"""Tests for parsing, rounding and date/time expressions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime

from tests.rows import at, collect_sorted, frame
from tickloom.functions.numbers import round_scaled, round_total
from tickloom.functions.parsing import (
    parse_json,
    parse_number,
    parse_sentiment,
    parse_time,
)
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    iso_time,
    utc_day,
)


def evaluate_expression(spark, expression, inputs, data_type: str = "STRING") -> dict:
    return dict(
        collect_sorted(
            frame(spark, f"x {data_type}", [(value,) for value in inputs]).select(
                "x", expression.alias("y")
            )
        )
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1.0,
        "-0.5": -0.5,
        "+2.50": 2.5,
        " 1.5e-2  ": 0.015,
        "3E2": 300.0,
    }
    invalid_inputs = [
        None,
        "",
        "None",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x10",
        ".5",
        "5.",
        "1e999",
        "9" * 400,
        "1\n",
        "٣",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, parse_number("x"), cases) == cases


def test_parse_time_accepts_only_valid_utc_timestamps(spark):
    valid_cases = {
        "2024-03-12T00:00:07": at(7),
        "2024-03-12T00:00:07.5Z": at(7.5),
        "2024-03-12T00:00:07.123456999Z": at(7.123456),
    }
    invalid_inputs = [
        None,
        "",
        "2024-03-12",
        "2024-03-12 00:00:07",
        "2024-02-30T00:00:00Z",
        "2024-03-12T24:00:00Z",
    ]
    invalid_inputs += [
        "2024-03-12T00:00:60Z",
        "2024-03-12T00:00:07+01:00",
        "2024-03-12T00:00:07.Z",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, parse_time("x"), cases) == cases


def test_parse_json_requires_exactly_one_well_formed_document(spark):
    valid_cases = {
        '{"a": "x"}': {"a": "x"},
        ' {\n"b": {"a": "inner"}} ': {"a": None},
        r'{"a": "-"}': {"a": "-"},
    }
    invalid_inputs = [
        "",
        "null",
        "5",
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"},{}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
    ]
    cases = valid_cases | dict.fromkeys(
        [*invalid_inputs, '{"b": NaN}', '{"a": "x",}', '{"a": "x"}]']
    )
    assert (
        evaluate_expression(spark, parse_json("x", "STRUCT<a STRING>"), cases) == cases
    )


def test_parse_json_rejects_input_that_closes_wrapper_array(spark):
    struct_cases = {
        '{"a": "],null]"}': {"a": "],null]"},
        '{"a": "x"},null] junk': None,
        '{"a": "x"},5]': None,
    }
    assert (
        evaluate_expression(spark, parse_json("x", "STRUCT<a STRING>"), struct_cases)
        == struct_cases
    )
    array_cases = {
        "[[60,1,null]]": [[60, 1, None]],
        "[[60,1,2,1,2,3]],null] junk": None,
        "[[1]],null,null]": None,
    }
    assert (
        evaluate_expression(spark, parse_json("x", "ARRAY<ARRAY<DOUBLE>>"), array_cases)
        == array_cases
    )


def test_parse_sentiment_returns_first_valid_label(spark):
    cases = {
        "Sentiment: Bullish": "Bullish",
        "so... Sentiment: \n\tBearishness": "Bearish",
        "Sentiment: unsure. Sentiment:Neutral Sentiment: Bullish": "Neutral",
        "x" * 50_000 + "Sentiment: Bearish": "Bearish",
        **dict.fromkeys(
            [
                "Sentiment: [Bullish]",
                "**Sentiment:** Bullish",
                "sentiment: bullish",
                "",
                None,
            ],
            "Unknown",
        ),
    }
    assert evaluate_expression(spark, parse_sentiment("x"), cases) == cases


def test_time_functions_use_utc_across_dst_and_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 30, 1, UTC),
        datetime(2024, 3, 10, 2, 30, 0, 0, UTC),
    ]
    columns = (
        floor_time("t", HOUR),
        ceil_time("t", MINUTE),
        utc_day("t"),
        iso_time("t"),
        iso_time("t", fraction=True),
    )
    pre_epoch_row, dst_row = collect_sorted(
        frame(spark, "t TIMESTAMP", [(ts,) for ts in timestamps]).select(*columns)
    )
    assert pre_epoch_row[:3] == (
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        date(1969, 12, 31),
    )
    assert pre_epoch_row[3:] == ("1969-12-31T23:59:30Z", "1969-12-31T23:59:30.000001Z")
    assert dst_row[:4] == (
        datetime(2024, 3, 10, 2, tzinfo=UTC),
        timestamps[1],
        date(2024, 3, 10),
        "2024-03-10T02:30:00Z",
    )


def test_rounding(spark):
    scaled_cases = {0.125: 0.13, -0.125: -0.12, 1e300: 1e300, None: None}
    assert (
        evaluate_expression(spark, round_scaled("x", 2), scaled_cases, "DOUBLE")
        == scaled_cases
    )
    total_cases = {10.005 - 1e-12: 10.01, 10.005 + 1e-12: 10.01, 10.0049: 10.0}
    assert (
        evaluate_expression(spark, round_total("x"), total_cases, "DOUBLE")
        == total_cases
    )
