"""Incremental stream results match a single batch pass over the log, despite restarts and crashes between writes."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, run_sql
from tests.feeds import write_file_batches
from tests.rows import at, collect_sorted, format_iso_timestamp, write
from tickloom.functions.parsing import parse_time
from tickloom.jobs.commentary import comment_on_market
from tickloom.jobs.consensus import trade_on_consensus
from tickloom.jobs.index import build_index
from tickloom.jobs.ledger import merge_orders
from tickloom.jobs.ticks import replay_archive
from tickloom.operators.matching import format_published_matches
from tickloom.plans import (
    candles_sql,
    decisions_sql,
    ledger_sql,
    matches_sql,
    monitoring_sql,
    ticks_sql,
)
from tickloom.sources import schemas, tables
from tickloom.sources.archive import TickArchive
from tickloom.sources.candle_store import CandleTable
from tickloom.sources.folders import Folder
from tickloom.sources.inputs import Source, table_path
from tickloom.sources.ledger_store import Ledger
from tickloom.sources.messages import MessageLog, decode_messages
from tickloom.sources.tables import AppendTable
from tickloom.streaming import candles, matches, monitors, orders, ticks
from tickloom.streaming.runner import await_queries


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def bumpy_run(spark, messy_dir, tmp_path, out, crash_at):
    """Run a stream once per batch of dirty input. The second run crashes before publishing ``crash_path``, then retries."""

    def run(start_stream, table: str, crash_path: str | None, *inputs: str) -> None:
        def run_once() -> None:
            await_queries(
                start_stream(
                    spark,
                    f"{tmp_path}/log",
                    *inputs,
                    out,
                    f"{tmp_path}/checkpoint",
                    every=None,
                )
            )

        for batch_number in write_file_batches(messy_dir, table, tmp_path / "log"):
            if batch_number == 2 and crash_path:
                with crash_at(crash_path):
                    run_once()
            run_once()

    return run


@pytest.fixture
def check(messy_dir):
    return lambda actual, sql: assert_same_table(actual, run_sql(messy_dir, sql))


def test_ingest_feeds_downstream_stream(spark, bumpy_run, check, out, tmp_path):
    bumpy_run(ticks.start_ingest, "ticker_messages", "counts")
    messages_df = MessageLog(spark, f"{out}/ticks").read()
    published_sql = ticks_sql.INGEST_TICKER_FEED
    check(decode_messages(messages_df, schemas.WIRE_TICKS), published_sql)
    check(
        ticks.published_counts_table(spark, out).read(),
        f"SELECT pair, count(*) published FROM ({published_sql}) GROUP BY 1",
    )
    assert (
        messages_df.select("key", "route").distinct().count()
        == messages_df.select("key").distinct().count()
    )

    await_queries(
        ticks.start_hot_ticks(
            spark,
            Source(f"{out}/ticks", "messages"),
            f"{out}/hot",
            f"{tmp_path}/next",
            None,
        )
    )
    check(
        ticks.read_hot_ticks(spark, f"{out}/hot"),
        f"SELECT arrival, pair, sequence FROM ({published_sql})",
    )


def test_hot_ticks(spark, bumpy_run, check, out):
    bumpy_run(ticks.start_hot_ticks, "wire_ticks", None)
    check(ticks.read_hot_ticks(spark, out), ticks_sql.STREAM_HOT_TICKS)


def test_dedup(spark, bumpy_run, check, out):
    bumpy_run(ticks.start_dedup, "wire_ticks", "marks")
    check(AppendTable(spark, out, schemas.WIRE_TICKS).read(), ticks_sql.STREAM_DEDUP)


def test_quotes(spark, bumpy_run, check, out):
    bumpy_run(ticks.start_quotes, "wire_ticks", "snapshot")
    check(ticks.quote_table(spark, out).read(), ticks_sql.STREAM_QUOTES)


@pytest.mark.parametrize("crash", ["open_candles", "streamed"])
def test_strict_candles(spark, bumpy_run, check, out, crash):
    bumpy_run(candles.start_candles, "wire_ticks", f"/{crash}/")
    check(CandleTable(spark, out).read(), candles_sql.STREAM_OHLCV)


def test_matches(spark, bumpy_run, check, out, messy_dir, tmp_path):
    history_path = table_path(messy_dir, "candles")
    index_path = f"{tmp_path}/index"
    with pytest.raises(FileNotFoundError, match="no pattern index"):
        matches.start_matches(
            spark,
            f"{tmp_path}/log",
            history_path,
            index_path,
            out,
            f"{tmp_path}/checkpoint",
        )
    build_index(spark, history_path, index_path)
    bumpy_run(matches.start_matches, "wire_ticks", "/buffer/", history_path, index_path)
    match_tables = matches.MatchTables(spark, out)
    check(
        format_published_matches(match_tables.match_sets.read()),
        matches_sql.STREAM_MATCHES,
    )
    check(
        match_tables.alerts.read(),
        f"SELECT * EXCLUDE (alert_number) FROM ({matches_sql.PATTERN_ALERTS})",
    )
    assert collect_sorted(match_tables.latest.read(), "pair", "ts") == collect_sorted(
        match_tables.match_sets.read().groupBy("pair").agg(F.max("ts"))
    )
    signals_sql = f"SELECT * EXCLUDE (feed, narrative) FROM ({matches_sql.PUBLISH_TRADER_FEEDS}) WHERE feed = 'signal'"
    check(match_tables.signal_feed.read(), signals_sql)
    rows_by_time = collect_sorted(
        match_tables.signal_feed.read(), "pair", "ts", "arrival"
    )
    assert rows_by_time == sorted(rows_by_time, key=lambda row: row[::2]) and len(
        {row[2] for row in rows_by_time}
    ) == len(rows_by_time)


def test_positions(spark, bumpy_run, check, out):
    bumpy_run(orders.start_positions, "signal_feed", "/positions/")
    orders_df = decode_messages(MessageLog(spark, out).read(), schemas.ORDER_REQUESTS)
    check(
        orders_df.withColumn("ts", parse_time("time")), decisions_sql.STREAM_POSITIONS
    )
    assert orders_df.select("order_id").distinct().count() == orders_df.count()


def test_clearing(spark, bumpy_run, check, out):
    bumpy_run(orders.start_clearing, "order_requests", "/executed_trades/")
    ledger = Ledger(spark, out)
    check(ledger.balances(), ledger_sql.STREAM_CLEARING)
    check(ledger.fills(), ledger_sql.EXECUTED_TRADES)
    check(ledger.trades(), ledger_sql.EXECUTED_TRADES)
    incomplete_sql = "SELECT * FROM order_requests WHERE order_id || pair || price || quantity IS NULL"
    check(orders.quarantined_orders_table(spark, out).read(), incomplete_sql)


def test_latest_narratives(spark, bumpy_run, check, out):
    bumpy_run(monitors.start_latest_narratives, "narratives", "changes")
    check(
        monitors.narrative_table(spark, out).read(),
        monitoring_sql.STREAM_LATEST_NARRATIVES,
    )


def test_signal_rate_is_idempotent_on_batch_replay(
    spark, check, out, messy_dir, tmp_path
):
    for batch_number in write_file_batches(messy_dir, "signal_feed", tmp_path / "log"):
        await_queries(
            monitors.start_signal_rate(
                spark, f"{tmp_path}/log", out, f"{tmp_path}/checkpoint", every=None
            )
        )
        # Simulate a crash after the batch is written but before it is committed to the checkpoint.
        for commit_file in (tmp_path / "checkpoint/progress/commits").glob(
            f"*{batch_number - 1}*"
        ):
            commit_file.unlink()
    check(monitors.RateTable(spark, out).read(), monitoring_sql.STREAM_SIGNAL_RATE)


def test_outages(spark, bumpy_run, check, out):
    bumpy_run(monitors.start_outages, "wire_ticks", "/out/")
    check(monitors.outage_table(spark, out).read(), monitoring_sql.STREAM_FEED_OUTAGES)


def test_archive_replay_produces_same_candles(spark, check, messy_dir, out, tmp_path):
    replay_archive(spark, table_path(messy_dir, "archived_ticks"), f"{tmp_path}/replay")
    await_queries(
        candles.start_candles(
            spark,
            Source(f"{tmp_path}/replay", "messages"),
            out,
            f"{tmp_path}/state",
            every=None,
        )
    )
    max_event_time_sql = "SELECT max(event_time) FROM archived_ticks WHERE pair <> ''"
    closed_sql = f"SELECT * FROM ({candles_sql.REPLAY_CANDLES}) WHERE window_end + INTERVAL 5 SECOND <= ({max_event_time_sql})"
    check(CandleTable(spark, out).read(), closed_sql)


def test_published_orders_can_be_cleared(spark, check, messy_dir, out, tmp_path):
    signals_path = table_path(messy_dir, "signal_feed")
    log_path = f"{tmp_path}/orders"
    await_queries(
        orders.start_positions(
            spark, signals_path, log_path, f"{tmp_path}/positions", every=None
        )
    )
    await_queries(
        orders.start_clearing(
            spark, Source(log_path, "messages"), out, f"{tmp_path}/clearing", every=None
        )
    )
    check(
        Ledger(spark, out).trades().withColumnRenamed("event_time", "ts"),
        decisions_sql.STREAM_POSITIONS,
    )


def test_matching_commentary_trading_and_clearing_end_to_end(spark, messy_dir, out):
    log_path = table_path(messy_dir, "wire_ticks")
    history_path = table_path(messy_dir, "candles")
    index_path = f"{out}/index"
    signals_path = f"{out}/matches/signal_feed"
    narratives_path = f"{out}/comments/narratives"
    build_index(spark, history_path, index_path)
    tier_queries = candles.start_tiers(
        spark, log_path, f"{out}/archive", f"{out}/candles", f"{out}/1", every=None
    )
    await_queries(
        *tier_queries,
        matches.start_matches(
            spark,
            log_path,
            history_path,
            index_path,
            f"{out}/matches",
            f"{out}/2",
            every=None,
        ),
    )
    comment_on_market(spark, log_path, history_path, index_path, f"{out}/comments")

    gate_status_path = table_path(messy_dir, "gate_status")
    orders_df = trade_on_consensus(
        spark,
        f"{out}/archive",
        signals_path,
        narratives_path,
        gate_status_path,
        f"{out}/trader",
    )
    orders_source = Source(f"{out}/trader/orders", "messages")
    await_queries(
        orders.start_clearing(
            spark, orders_source, f"{out}/books", f"{out}/3", every=None
        ),
        orders.start_positions(
            spark, signals_path, f"{out}/orders", f"{out}/4", every=None
        ),
        monitors.start_latest_narratives(
            spark, narratives_path, f"{out}/latest", f"{out}/5", every=None
        ),
    )
    assert collect_sorted(
        Ledger(spark, f"{out}/books").trades(), "trade_id", "side"
    ) == collect_sorted(orders_df, "order_id", "side")
    assert set(collect_sorted(orders_df, "side")) == {("BUY",), ("SELL",)}
    assert MessageLog(spark, f"{out}/orders").read().count() > 0
    assert ("Bullish",) in collect_sorted(
        monitors.narrative_table(spark, f"{out}/latest").read(), "sentiment"
    )


def test_merge_between_clearing_batches_preserves_all_orders(spark, out, tmp_path):
    def write_order(folder: str, name: str, order_id: str, quantity: float) -> str:
        row = (1, 1, order_id, "A-USD", "BUY", 10.0, quantity)
        return write(
            tmp_path / f"{folder}/{name}.parquet", schemas.ORDER_REQUESTS, [row]
        )

    write_order("log", "1", "first", 1.0)
    query = orders.start_clearing(
        spark, f"{tmp_path}/log", out, f"{tmp_path}/state", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        merge_orders(spark, write_order("batch", "1", "merged", 1.0), out)
        write_order("log", "2", "second", 1.0)
        while Ledger(spark, out).last_version() < 3:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    # Replaying the second batch must not overwrite a later correction.
    merge_orders(spark, write_order("batch", "2", "second", 5.0), out)
    for commit_file in (tmp_path / "state/progress/commits").glob("*1*"):
        commit_file.unlink()
    await_queries(
        orders.start_clearing(
            spark, f"{tmp_path}/log", out, f"{tmp_path}/state", every=None
        )
    )
    assert collect_sorted(Ledger(spark, out).trades(), "trade_id", "quantity") == [
        ("first", 1),
        ("merged", 1),
        ("second", 5),
    ]


def write_log_file(tmp_path, file_number: int, seconds: list[float]) -> str:
    rows = [
        (100 * file_number + i, "A", "1", "1", "1", "1", format_iso_timestamp(second))
        for i, second in enumerate(seconds)
    ]
    write(tmp_path / f"log/{file_number}.parquet", schemas.WIRE_TICKS, rows)
    return f"{tmp_path}/log"


def test_late_ticks_split_shorten_and_remove_outages(spark, out, tmp_path):
    steps = [
        ([0, 300], [(0, 300)]),
        ([120], [(0, 120), (120, 300)]),
        ([60, 170], [(170, 300)]),
        ([230, 240], []),
    ]
    for file_number, (seconds, expected_outages) in enumerate(steps):
        await_queries(
            monitors.start_outages(
                spark,
                write_log_file(tmp_path, file_number, seconds),
                out,
                f"{tmp_path}/state",
                every=None,
            )
        )
        actual_outages = collect_sorted(
            monitors.outage_table(spark, out).read().filter("pair = 'A'"),
            "silent_from",
            "silent_until",
        )
        assert actual_outages == [
            (at(start), at(end)) for start, end in expected_outages
        ]


def test_tiers_archive_late_tick_dropped_by_watermark(spark, out, tmp_path, crash_at):
    def run_once(log_path: str) -> None:
        await_queries(
            *candles.start_tiers(
                spark,
                log_path,
                f"{out}/archive",
                f"{out}/candles",
                f"{tmp_path}/state",
                every=None,
            )
        )

    for file_number, seconds in enumerate([[610, 650], [605, 670], [620, 800]]):
        log_path = write_log_file(tmp_path, file_number, seconds)
        if file_number == 1:
            with crash_at("/archive/"):
                run_once(log_path)
        run_once(log_path)
    closed_df = CandleTable(spark, f"{out}/candles").read()
    assert collect_sorted(closed_df, "window_start", "tick_count") == [
        (at(600), 3),
        (at(660), 1),
    ]
    assert (
        collect_sorted(TickArchive(spark, f"{out}/archive").read(), "dt")
        == [("2024-03-12",)] * 6
    )


def test_tiers_write_small_candle_batch_as_single_file(spark, messy_dir, out, tmp_path):
    log_path = table_path(messy_dir, "wire_ticks")
    await_queries(
        *candles.start_tiers(
            spark,
            log_path,
            f"{out}/archive",
            f"{out}/candles",
            f"{tmp_path}/state",
            every=None,
        )
    )
    streamed_table = CandleTable(spark, f"{out}/candles").streamed
    assert len(streamed_table.read().inputFiles()) == streamed_table.last_version()


def test_new_checkpoint_with_existing_output_is_rejected(spark, out, tmp_path):
    log_path = write_log_file(tmp_path, 0, [0])
    await_queries(
        ticks.start_dedup(spark, log_path, out, f"{tmp_path}/first", every=None)
    )
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        ticks.start_dedup(spark, log_path, out, f"{tmp_path}/second", every=None)


@pytest.mark.parametrize(
    "start", [ticks.start_quotes, monitors.start_outages, monitors.start_signal_rate]
)
def test_long_running_stream_keeps_file_listings_and_state_bounded(
    spark, out, tmp_path, monkeypatch, start
):
    monkeypatch.setattr(tables, "KEPT_SNAPSHOTS", 2)
    monkeypatch.setattr(monitors, "COMPACT_EVERY", 3)
    listings, original_names = [], Folder.names

    def names_spy(folder: Folder, prefix: str) -> list[str]:
        listings.append(original_names(folder, prefix))
        return listings[-1]

    monkeypatch.setattr(Folder, "names", names_spy)
    for file_number in range(7):
        event = {
            "arrival": file_number,
            "pair": "A",
            "time": format_iso_timestamp(100 * file_number),
            "ts": at(100 * file_number),
        }
        write(
            tmp_path / f"log/{file_number}.parquet",
            "arrival BIGINT, pair STRING, time STRING, ts TIMESTAMP",
            [event],
        )
    source = Source(f"{tmp_path}/log", options={"maxFilesPerTrigger": "1"})
    query = start(spark, source, out, f"{tmp_path}/state", every=None)
    await_queries(query)
    assert query.lastProgress.batchId == 6 and not query.lastProgress.stateOperators
    assert (
        max(map(len, listings)) <= 1
        and len(list(tmp_path.glob("state/*/snapshot=*"))) <= 2
    )


def test_hot_table_is_queryable_during_streaming_writes(spark, out, tmp_path):
    log_path = write_log_file(tmp_path, 0, [0, 30.001])
    query = ticks.start_hot_ticks(
        spark, log_path, out, f"{tmp_path}/state", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        initial_df = ticks.hot_tick_activity(spark, out)
        write_log_file(tmp_path, 1, [30, 90])
        while (
            latest_rows := collect_sorted(ticks.hot_tick_activity(spark, out))
        ) == collect_sorted(initial_df):
            assert query.isActive
    finally:
        query.stop()
    assert (collect_sorted(initial_df), latest_rows) == (
        [("A", 2, at(30.001), 1, 2)],
        [("A", 4, at(90), 1, 2)],
    )


def test_running_stream_picks_up_new_files(spark, out, tmp_path):
    query = ticks.start_quotes(
        spark,
        write_log_file(tmp_path, 0, [0]),
        out,
        f"{tmp_path}/state",
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_log_file(tmp_path, 1, [1, 2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(ticks.quote_table(spark, out).read(), "pair", "received") == [
        ("A", 3)
    ]
