"""Tests for batch job outputs, idempotency and crash recovery."""

import json
import logging
from pathlib import Path

import pytest

from tests.compare import assert_same_table, run_sql
from tests.feeds import write_file_batches
from tests.rows import at, make_candle_rows, collect_sorted, collect_dicts, write
from tickloom.functions.parsing import parse_time
from tickloom.jobs import backfill, ticks
from tickloom.jobs.backtest import backtest
from tickloom.jobs.commentary import (
    CommentaryTables,
    comment_on_market,
    latest_comments,
)
from tickloom.jobs.consensus import trade_on_consensus
from tickloom.jobs.index import build_index, refresh_index
from tickloom.jobs.warehouse import rebuild_warehouse
from tickloom.plans import candles_sql, decisions_sql, warehouse_sql
from tickloom.settings import PatternConfig, SignalThresholds
from tickloom.sources import schemas
from tickloom.sources.candle_store import CandleTable, PatternTable
from tickloom.sources.inputs import table_path
from tickloom.sources.tables import AppendTable, SnapshotTable


def read_exported_json(export_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(export_dir.glob("*/*.json"))
        for line in file.read_text().splitlines()
    ]


def test_backfill_import_is_idempotent_after_crash_and_rerun(
    spark, messy_dir, tmp_path, crash_at
):
    staging = f"{tmp_path}/staging"
    table = f"{tmp_path}/candles"
    inputs = table_path(messy_dir, "candles"), table_path(messy_dir, "candle_pages")
    with crash_at("/imported/"):
        backfill.copy_and_backfill_candles(spark, *inputs, staging, table)
    backfill.copy_and_backfill_candles(spark, *inputs, staging, table)
    assert backfill.import_backfill(spark, staging, table).isEmpty()
    assert_same_table(
        CandleTable(spark, table).read(),
        run_sql(messy_dir, candles_sql.IMPORT_BACKFILL),
    )


def test_empty_backfill_raises_and_stages_nothing(spark, tmp_path):
    pages = write(
        tmp_path / "pages.parquet",
        schemas.CANDLE_PAGES,
        [(1, "A", "[]"), (2, "A", "[[60, 1, 2]]")],
    )
    with pytest.raises(backfill.EmptyBackfillError):
        backfill.stage_backfill(spark, pages, f"{tmp_path}/staging")
    assert (
        SnapshotTable(spark, f"{tmp_path}/staging", schemas.CANDLES).last_version()
        is None
    )


def test_build_index_applies_options_and_keeps_existing_index_when_history_is_too_short(
    spark, tmp_path
):
    history = write(
        tmp_path / "c.parquet", schemas.STORED_CANDLES, make_candle_rows(range(1, 201))
    )
    index = f"{tmp_path}/i"
    assert collect_sorted(
        build_index(
            spark, history, index, max_candles=100, shape=PatternConfig(size=30)
        )
    ) == [("A-USD", 100, 11)]
    build_index(spark, history, index, max_candles=50)
    assert collect_sorted(
        PatternTable(spark, index).read(), "min(window_start)", "max(size(vector))"
    ) == [(at(minutes=100), 6)]


def test_incremental_index_refresh_matches_full_rebuild(spark, tmp_path):
    rising_prices = range(100, 300)
    # Backfilling B's gap with constant prices makes the windows that previously spanned it flat.
    gapped_candles = make_candle_rows(
        [100] * 30 + [200] * 100, "B-USD", [*range(30), *range(200, 300)]
    )
    write(
        tmp_path / "c/old/0.parquet",
        schemas.STORED_CANDLES,
        make_candle_rows(rising_prices, "UNTOUCHED-USD") + gapped_candles,
    )
    write(
        tmp_path / "c/old/1.parquet",
        schemas.STORED_CANDLES,
        make_candle_rows(rising_prices, minutes=range(0, 400, 2)),
    )
    history = f"{tmp_path}/c"
    index = f"{tmp_path}/index"
    new_candles_path = f"{tmp_path}/c/new"
    build_index(spark, history, index)
    backfill_rows = make_candle_rows([500], minutes=[201]) + make_candle_rows(
        [100] * 170, "B-USD", range(30, 200)
    )
    write(tmp_path / "c/new/0.parquet", schemas.STORED_CANDLES, backfill_rows)

    changes = set(
        collect_sorted(
            refresh_index(spark, history, index, new_candles_path), "pair", "change"
        )
    )
    assert changes == {
        ("A-USD", "added"),
        ("A-USD", "changed"),
        ("B-USD", "added"),
        ("B-USD", "removed"),
    }
    build_index(spark, history, f"{tmp_path}/rebuilt")
    assert collect_sorted(PatternTable(spark, index).read()) == collect_sorted(
        PatternTable(spark, f"{tmp_path}/rebuilt").read()
    )
    assert refresh_index(spark, history, index).isEmpty()


def test_vector_only_change_is_stored_but_not_reported(spark, tmp_path):
    history = f"{tmp_path}/c"
    index = f"{tmp_path}/index"
    write(
        tmp_path / "c/0.parquet",
        schemas.STORED_CANDLES,
        make_candle_rows(range(100, 220)),
    )
    build_index(spark, history, index)
    before = collect_sorted(PatternTable(spark, index).read(), "vector")
    write(
        tmp_path / "c/1.parquet",
        schemas.STORED_CANDLES,
        [make_candle_rows([500], minutes=[9])[0] | {"arrival": -1}],
    )
    assert refresh_index(spark, history, index).isEmpty()
    assert collect_sorted(PatternTable(spark, index).read(), "vector") != before


def test_replays_filter_by_date_and_pair_and_are_idempotent(spark, messy_dir, tmp_path):
    archive = f"{tmp_path}/archive"
    filters = {"date": "2024-03-13", "pairs": ["QGQHK-USD"]}
    ticks.load_archive(spark, table_path(messy_dir, "archived_ticks"), archive)
    predicate = "dt = '2024-03-13' AND pair = 'QGQHK-USD'"
    count = run_sql(
        messy_dir, f"SELECT count(event_time) FROM archived_ticks WHERE {predicate}"
    )[0][0].as_py()
    for _ in range(2):
        assert collect_sorted(
            ticks.replay_candles(spark, archive, f"{tmp_path}/c", **filters),
            "sum(tick_count)",
        ) == [(count,)]
        assert (
            ticks.replay_archive(spark, archive, f"{tmp_path}/log", **filters).count()
            == count
        )


def test_consensus_resumes_from_saved_positions_without_duplicate_orders(
    spark, messy_dir, tmp_path, crash_at
):
    inputs = [
        table_path(messy_dir, name)
        for name in ("archived_ticks", "signal_feed", "narratives", "gate_status")
    ]
    expected = run_sql(messy_dir, f"{decisions_sql.CONSENSUS_ORDERS} ORDER BY ts")
    trade_on_consensus(spark, *inputs, str(tmp_path), until=expected["ts"][0].as_py())
    with crash_at("/positions/"):
        trade_on_consensus(
            spark,
            *inputs,
            str(tmp_path),
            until=expected["ts"][len(expected) // 2].as_py(),
        )
    orders = trade_on_consensus(spark, *inputs, str(tmp_path))

    assert_same_table(orders.withColumn("ts", parse_time("time")), expected)
    trade_log = AppendTable(spark, f"{tmp_path}/trade_log", schemas.TRADE_LOG).read()
    assert_same_table(
        trade_log.filter("status = 'BLOCKED'"),
        run_sql(messy_dir, decisions_sql.BLOCKED_ENTRIES),
    )
    assert collect_sorted(
        trade_log.filter("status IS NULL"), "order_id"
    ) == collect_sorted(orders.select("order_id").distinct())


def test_resumed_consensus_prunes_earlier_date_partitions(spark, messy_dir, tmp_path):
    archive = f"{tmp_path}/archive"
    output = f"{tmp_path}/out"
    ticks.load_archive(spark, table_path(messy_dir, "archived_ticks"), archive)
    feeds = [
        table_path(messy_dir, name)
        for name in ("signal_feed", "narratives", "gate_status")
    ]
    trade_on_consensus(spark, archive, *feeds, output, until=at(86_400))
    for file in Path(archive).glob("dt=2024-03-12/*/*.parquet"):
        file.write_text("deliberately corrupt content, made up for this test")
    trade_on_consensus(spark, archive, *feeds, output)
    decisions_df = AppendTable(spark, f"{output}/decisions", schemas.DECISIONS).read()
    assert_same_table(decisions_df, run_sql(messy_dir, decisions_sql.ENTRY_GATES))


def test_incremental_commentary_matches_full_run(
    spark, messy_dir, tmp_path, crash_at, caplog
):
    history = table_path(messy_dir, "candles")
    index = f"{tmp_path}/index"
    output = f"{tmp_path}/out"
    build_index(spark, history, index)
    sorted_ticks = run_sql(
        messy_dir,
        "FROM wire_ticks WHERE time LIKE '2024-03-1_T%Z' ORDER BY time, arrival",
    ).to_pylist()
    renumbered_ticks = [tick | {"arrival": i} for i, tick in enumerate(sorted_ticks)]
    log = write(tmp_path / "wire_ticks.parquet", schemas.WIRE_TICKS, renumbered_ticks)
    expected = collect_sorted(
        comment_on_market(spark, log, history, index, f"{tmp_path}/at_once"),
        "pair",
        "ts",
        "change_pct",
    )

    for batch_number in write_file_batches(
        str(tmp_path), "wire_ticks", tmp_path / "log", pieces=2
    ):
        batch_path = f"{tmp_path}/log/{batch_number - 1}.parquet"
        if batch_number == 2:
            with crash_at("/narratives/"):
                comment_on_market(spark, batch_path, history, index, output)
        comments = comment_on_market(spark, batch_path, history, index, output)
    assert collect_sorted(comments, "pair", "ts", "change_pct") == expected
    published = collect_sorted(
        CommentaryTables(spark, output).narratives.read(), "pair", "ts", "narrative"
    )
    assert published == collect_sorted(
        comments.filter("answer IS NOT NULL"), "pair", "ts", "answer"
    )
    assert collect_sorted(latest_comments(spark, output)) == collect_sorted(
        latest_comments(spark, f"{tmp_path}/at_once")
    )
    assert (
        latest_comments(spark, output, "NEW-USD").isEmpty()
        and "no comment on NEW-USD yet" in caplog.text
    )


def test_commentary_stores_responses_counts_failures_and_skips_model_calls_on_rerun(
    spark, messy_dir, tmp_path, caplog
):
    # The stub echoes its prompt, but times out on falling markets and returns whitespace on flat ones.
    def stub_model(prompt: str, *, temperature: float, max_tokens: int) -> str:
        if "falling" in prompt:
            raise TimeoutError
        return " \n" if "flat" in prompt else f" {temperature} {max_tokens} {prompt}\n"

    history = table_path(messy_dir, "candles")
    index = f"{tmp_path}/index"
    output = f"{tmp_path}/out"
    build_index(spark, history, index)
    with caplog.at_level(logging.INFO, "tickloom"):
        for _ in range(2):
            comment_on_market(
                spark,
                table_path(messy_dir, "wire_ticks"),
                history,
                index,
                output,
                stub_model,
                10,
            )

    tables = CommentaryTables(spark, output)
    responses = collect_dicts(tables.answers.read().orderBy("ts"))
    successful = [row for row in responses if row["direction"] == "rising"]
    expected_log_prefixes = [
        f"{len(responses) - len(successful)} of {len(responses)}",
        "0 of 0",
    ]
    assert [
        message.partition(" model")[0] for message in caplog.messages
    ] == expected_log_prefixes
    assert dict(collect_sorted(tables.latest.read(), "pair", "answer")) == {
        row["pair"]: row["answer"] for row in successful
    }
    assert {row["top_match"] is None for row in successful} == {True, False}
    for row in successful:
        text, match = row["answer"], row["top_match"]
        assert text.startswith("0.3 200 ") and row["ts"].minute % 10 == 0
        expected_parts = [
            row["pair"],
            f"{row['current_price']:.2f}",
            f"{row['change_pct']:+.3f}%",
            "'Sentiment:'",
            "Neutral",
        ]
        if match:
            expected_parts += [
                f"{int(row['best_similarity'] * 100 + 0.5)}%",
                f"{match['window_end']:%Y-%m-%dT%H:%M:%SZ}",
            ]
        assert [part for part in expected_parts if part not in text] == []
        assert ("Closest" in text) == bool(match)


def test_backtest_exports_parameters_summary_and_per_pair_results(
    spark, sample_dir, tmp_path
):
    history = table_path(sample_dir, "candles")
    summary = backtest(
        spark,
        history,
        str(tmp_path),
        max_candles=1_200,
        thresholds=SignalThresholds(0.4, 0.3),
    )
    (report,), (split,) = read_exported_json(tmp_path / "report"), read_exported_json(
        tmp_path / "split"
    )
    assert [report["summary"]] == collect_dicts(summary)
    assert report["params"]["exit_similarity"] == 0.3
    assert (
        sum(pair["trips"] for pair in report["per_pair"].values())
        == report["summary"]["buys"]
        > 0
    )
    assert split["index_size"] > 0 and split["cutoff"].endswith(":00.000000Z")


def test_sweep_exports_all_parameter_sets_by_descending_pnl(
    spark, sample_dir, tmp_path
):
    backtest(spark, table_path(sample_dir, "candles"), str(tmp_path), sweep=True)
    results = read_exported_json(tmp_path / "sweep")
    assert len(results) == 528 and results == sorted(
        results, key=lambda row: (-row["net_pnl"], row["param_id"])
    )
    assert read_exported_json(tmp_path / "leaderboard") == results[:15] + results[-5:]


def test_warehouse_rebuild_resumes_from_incomplete_stages(
    spark, messy_dir, tmp_path, crash_at
):
    inputs = [
        table_path(messy_dir, name)
        for name in ("candle_pages", "wire_ticks", "order_requests")
    ]
    for crash_point in ("finished_stages/", "finished_stages/import", "/patterns/"):
        with crash_at(crash_point):
            rebuild_warehouse(spark, *inputs, str(tmp_path))
    expected = run_sql(messy_dir, warehouse_sql.REBUILD_WAREHOUSE)
    assert_same_table(rebuild_warehouse(spark, *inputs, str(tmp_path)), expected)
    files = set(tmp_path.rglob("*"))
    assert_same_table(rebuild_warehouse(spark, *inputs, str(tmp_path)), expected)
    assert set(tmp_path.rglob("*")) == files
