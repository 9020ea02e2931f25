"""Tests for ticks, quotes, trends and candles, with hand-computed expected values."""

from tests.rows import at, make_candle_rows, collect_sorted, frame
from tickloom.operators import candles, ticks
from tickloom.operators.live import advance_candles, get_closed_candles
from tickloom.operators.trends import PriceClock, price_trend
from tickloom.sources import schemas
from tickloom.sources.messages import decode_messages, encode_messages


def make_ticks_df(spark, *rows: dict):
    return frame(
        spark,
        schemas.HOT_TICKS,
        [{"arrival": i, "pair": "A"} | row for i, row in enumerate(rows)],
    )


def make_ticks_from_prices(spark, prices_by_second: dict):
    return make_ticks_df(
        spark,
        *(
            {"event_time": at(second), "price": price}
            for second, price in prices_by_second.items()
        ),
    )


def test_frames_are_normalized_for_selected_pairs_or_rejected_with_reason(spark):
    # All frames are synthetic, including the malformed ones.
    payloads = [
        '{"type": "ticker", "product_id": "A", "price": " 1"}',
        '{"type": "ticker", "product_id": "B"}',
    ]
    payloads += [
        '{"type": "subscriptions"}',
        '{"type": "ticker", "product_id": ""}',
        '{"type": "tick',
    ]
    frames_df = frame(spark, schemas.TICKER_MESSAGES, enumerate(payloads))
    assert collect_sorted(ticks.normalize_ticker(frames_df), "pair", "price") == [
        ("A", " 1"),
        ("B", None),
    ]
    assert collect_sorted(ticks.normalize_ticker(frames_df, ["B", "C"]), "pair") == [
        ("B",)
    ]
    rejected_rows = collect_sorted(
        ticks.get_rejected_frames(frames_df), "arrival", "reason"
    )
    assert rejected_rows == [(2, "not_ticker"), (3, "no_pair"), (4, "malformed")]


def test_stale_sequences_are_rejected_and_null_sequences_accepted(spark):
    ticks_df = make_ticks_df(
        spark, *({"sequence": sequence} for sequence in (-1, 1, 3, 3, 2, None, 4))
    )
    actual = [
        row[1:]
        for row in collect_sorted(
            ticks.judge_sequences(ticks_df), "arrival", "high_water", "accepted"
        )
    ]
    assert actual == [
        (-1, False),
        (-1, True),
        (1, True),
        (3, False),
        (3, False),
        (3, True),
        (3, True),
    ]


def test_quote_fields_are_tracked_separately(spark):
    ticks_df = make_ticks_df(
        spark, {"best_bid": 99.0, "best_ask": 101.0}, {"best_bid": 100.0}
    )
    assert collect_sorted(
        ticks.get_latest_quotes(ticks_df), "price", "best_bid", "best_ask", "spread"
    ) == [(None, 100.0, 101.0, 2.0)]


def test_candle_window_is_end_exclusive_and_counts_null_price_ticks(spark):
    ticks_df = make_ticks_from_prices(
        spark,
        {
            0: None,
            1: 100.0,
            10: 103.0,
            20: 99.0,
            59.999999: 101.0,
            60: 105.0,
            200: None,
        },
    )
    assert collect_sorted(
        candles.ohlcv(ticks_df), "window_start", *candles.PRICE_COLUMNS, "tick_count"
    ) == [
        (at(0), 100.0, 103.0, 99.0, 101.0, 5),
        (at(60), 105.0, 105.0, 105.0, 105.0, 1),
        (at(180), None, None, None, None, 1),
    ]


def test_candle_closes_exactly_five_seconds_after_window_end(spark):
    ticks_df = make_ticks_from_prices(
        spark, {10: 1.0, 64.999999: 2.0, 20: 3.0, 65: 4.0, 30: 5.0}
    )
    assert collect_sorted(
        get_closed_candles(advance_candles(ticks_df)),
        "window_start",
        "close",
        "tick_count",
    ) == [(at(0), 3.0, 2)]


def test_price_trend_over_four_samples(spark):
    trends_df = price_trend(
        PriceClock(
            make_ticks_from_prices(spark, {0: 100.0, 60: 102.0, 120: 99.0, 180: 101.0})
        )
    )
    assert collect_sorted(
        trends_df, "samples", "change_pct", "volatility_pct", "direction"
    ) == [
        (2, 2.0, 2.0, "rising"),
        (3, -1.0, 3.0, "falling"),
        (4, 1.0, 3.0, "rising"),
    ]


def test_price_is_forward_filled_across_multi_day_gap(spark):
    samples = collect_sorted(
        PriceClock(
            make_ticks_from_prices(spark, {30: 7.0, 3 * 86_400 + 1: 8.0})
        ).sample(),
        "ts",
        "price",
    )
    assert samples == [(at(minutes=minute), 7.0) for minute in range(1, 3 * 1_440 + 1)]


def test_history_entries_are_decoded_as_low_high_open_close(spark):
    pages_df = frame(
        spark,
        schemas.CANDLE_PAGES,
        [(1, "A", f"[[{int(at(0).timestamp())}, 99, 103, 100, 101, 7.5]]")],
    )
    assert collect_sorted(candles.decode_pages(pages_df)) == [
        ("A", at(0), at(60), 100.0, 103.0, 99.0, 101.0, 1)
    ]


def test_long_gap_is_split_into_paginated_requests(spark):
    candles_df = frame(
        spark, schemas.STORED_CANDLES, make_candle_rows([1, 1, 1], minutes=[0, 1, 603])
    )
    assert collect_sorted(
        candles.build_backfill_requests(candles_df),
        "request_start",
        "minutes",
        "gap_minutes",
    ) == [
        (at(minutes=2), 300, 601),
        (at(minutes=302), 300, 601),
        (at(minutes=602), 1, 601),
    ]


def test_latest_candles_span_multiple_days(spark):
    candles_df = frame(spark, schemas.STORED_CANDLES, make_candle_rows(range(3_000)))
    assert collect_sorted(
        candles.get_latest_candles(candles_df, 2_000), "recency", "close"
    ) == [(n, 3_000 - n) for n in range(1, 2_001)]


def test_chart_range_filters_by_end_time_duration_and_pair(spark):
    candles_df = frame(
        spark,
        schemas.STORED_CANDLES,
        make_candle_rows([1, 2, 3]) + make_candle_rows([4, 5, 6], "B-USD"),
    )
    assert collect_sorted(
        candles.chart_range(candles_df, at(180), 2, "B-USD"), "point", "time", "close"
    ) == [
        (1, "2024-03-12T00:01:00Z", 5.0),
        (2, "2024-03-12T00:02:00Z", 6.0),
    ]


def test_ticks_round_trip_through_message_serialization(spark):
    ticks_df = make_ticks_df(
        spark,
        {
            "pair": 'quote " and \\ 再',
            "price": 1e-7,
            "best_bid": 0.1 + 0.2,
            "volume_24h": 1.5e300,
            "event_time": at(0),
        },
        {"pair": None, "sequence": 2**63 - 1, "event_time": at(0.000001)},
    )
    messages_df = encode_messages(ticks.to_wire(ticks_df))
    assert collect_sorted(
        ticks.cast_ticks(decode_messages(messages_df, schemas.WIRE_TICKS))
    ) == collect_sorted(ticks_df)
    assert (
        '"price":null'
        in collect_sorted(messages_df.filter("key IS NULL"), "value")[0][0]
    )


def test_malformed_messages_are_skipped(spark):
    # The malformed messages are synthetic.
    messages_df = frame(
        spark,
        schemas.MESSAGES,
        [(1, "A", '{"pair": "A"}'), (2, "A", '{"pair": '), (3, "A", None)],
    )
    assert collect_sorted(
        decode_messages(messages_df, schemas.WIRE_TICKS), "arrival", "pair"
    ) == [(1, "A")]


def test_replay_offsets_scale_with_speed(spark):
    ticks_df = make_ticks_from_prices(spark, {120: 1.0, 0: 2.0})
    columns = ("replay_position", "offset_s", "progress_pct")
    assert collect_sorted(ticks.replay_schedule(ticks_df, speed=4), *columns) == [
        (1, 0.0, 50.0),
        (2, 30.0, 100.0),
    ]
    assert collect_sorted(ticks.replay_schedule(ticks_df, speed=0), "offset_s") == [
        (0.0,),
        (0.0,),
    ]
