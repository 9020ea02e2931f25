import pytest

from tests.rows import at, make_candle_rows, collect_sorted, format_iso_timestamp, write
from tickloom.cli import COMMANDS, build_parser, main
from tickloom.operators.commentary import trend_follower
from tickloom.sources import schemas
from tickloom.sources.candle_store import PatternTable
from tickloom.sources.inputs import Source
from tickloom.sources.ledger_store import Ledger


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"tickloom {command}" in capsys.readouterr().out


def test_parser_converts_arguments_to_job_parameter_types():
    parse_args = build_parser().parse_args
    model = "tickloom.operators.commentary:trend_follower"
    args = parse_args(
        [
            "comment",
            "messages::hdfs://host/log",
            "candles",
            "index",
            "out",
            "--model",
            model,
        ]
    )
    assert (args.ticks, args.model) == (
        Source("hdfs://host/log", "messages"),
        trend_follower,
    )
    assert parse_args(
        ["reconcile", "a", "b", "--as-of", "2024-03-12T00:00:05"]
    ).as_of == at(5)
    assert parse_args(["kill-switch", "a", "--portfolios", "1", "2"]).portfolios == [
        1,
        2,
    ]
    assert [
        parse_args(["clear", "a", "b", "c", *flag]).every for flag in ([], ["--once"])
    ] == ["15 seconds", None]


def test_batch_job_applies_cli_options(spark, tmp_path, capsys):
    candles_path = write(
        tmp_path / "c.parquet", schemas.STORED_CANDLES, make_candle_rows(range(1, 31))
    )
    main(
        [
            "build-index",
            candles_path,
            f"{tmp_path}/index",
            "--size",
            "20",
            "--horizon",
            "5",
        ],
        spark,
    )
    assert PatternTable(spark, f"{tmp_path}/index").read().count() == 6
    assert "A-USD" in capsys.readouterr().out


def test_streaming_job_with_once_flag_processes_backlog_and_stops(spark, tmp_path):
    order = (
        1,
        7,
        "id",
        "A-USD",
        "BUY",
        10.0,
        2.0,
        0.3,
        "Bullish",
        format_iso_timestamp(0),
    )
    orders_path = write(tmp_path / "orders.parquet", schemas.ORDER_REQUESTS, [order])
    main(
        [
            "clear",
            orders_path,
            f"{tmp_path}/ledger",
            f"{tmp_path}/state",
            "--once",
            "--fee",
            "0",
            "--slippage",
            "0",
        ],
        spark,
    )
    assert collect_sorted(
        Ledger(spark, f"{tmp_path}/ledger").balances(), "currency", "amount"
    ) == [("A", 2.0), ("USD", 980.0)]


def test_runs_query_by_name(spark, sample_dir, tmp_path):
    main(
        ["query", "preview_candles", sample_dir, "--output", f"{tmp_path}/result"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10
    with pytest.raises(SystemExit, match="unknown query"):
        main(["query", "nonsense", sample_dir], spark)


@pytest.mark.parametrize(
    "command",
    [["import-backfill", "{0}/typo", "{0}/candles"], ["kill-switch", "{0}/typo"]],
)
def test_nonexistent_path_exits_with_error(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="no .* at .*typo"):
        main([arg.format(tmp_path) for arg in command], spark)
