"""Command-line interface: one subcommand per job, with arguments derived from the job function's signature."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs import (
    backfill,
    backtest,
    commentary,
    consensus,
    index,
    ledger,
    models,
    ticks,
    warehouse,
)
from tickloom.operators.commentary import LanguageModel
from tickloom.plans.catalog import all_queries
from tickloom.session import build_session
from tickloom.sources.inputs import Source
from tickloom.streaming import candles, live, matches, monitors, orders
from tickloom.streaming import ticks as tick_streams
from tickloom.streaming.runner import await_queries

MAX_DISPLAY_ROWS = 50


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of input tables, and show the result or write it as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return (
        result_df
        if output is None
        else result_df.write.parquet(output, compression="zstd")
    )


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "ingest": tick_streams.start_ingest,
    "hot-ticks": tick_streams.start_hot_ticks,
    "dedup": tick_streams.start_dedup,
    "quotes": tick_streams.start_quotes,
    "candles": candles.start_candles,
    "tiers": candles.start_tiers,
    "match": matches.start_matches,
    "positions": orders.start_positions,
    "clear": orders.start_clearing,
    "narratives": monitors.start_latest_narratives,
    "signal-rate": monitors.start_signal_rate,
    "outages": monitors.start_outages,
    "live": live.start_live_trading,
    "quarantine": ticks.quarantine_rejects,
    "load-archive": ticks.load_archive,
    "compact-archive": ticks.compact_archive,
    "replay": ticks.replay_archive,
    "replay-candles": ticks.replay_candles,
    "stage-backfill": backfill.stage_backfill,
    "import-backfill": backfill.import_backfill,
    "build-index": index.build_index,
    "refresh-index": index.refresh_index,
    "comment": commentary.comment_on_market,
    "latest-comments": commentary.latest_comments,
    "hot-activity": tick_streams.hot_tick_activity,
    "consensus": consensus.trade_on_consensus,
    "signals": backtest.compute_signals,
    "backtest": backtest.backtest,
    "seed-ledger": ledger.seed_ledger,
    "open-ledger": ledger.open_ledger,
    "merge-orders": ledger.merge_orders,
    "compact-ledger": ledger.compact_ledger,
    "snapshot-ledger": ledger.snapshot_ledger,
    "snapshot-journal": ledger.snapshot_journal,
    "load-states": ledger.load_states,
    "reconcile": ledger.reconcile_states,
    "kill-switch": ledger.kill_switch,
    "cluster-patterns": models.cluster_patterns,
    "train-outcome": models.train_outcome_model,
    "train-profit": models.train_profit_model,
    "train-sentiment": models.train_sentiment_model,
    "rebuild": warehouse.rebuild_warehouse,
}


def _parse_source(text: str) -> Source:
    """Parse a source given as ``FORMAT::PATH``, or as ``PATH`` for Parquet."""
    file_format, _, path = text.rpartition("::")
    return Source(path, file_format or "parquet")


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_CONVERTERS = {
    Source: _parse_source,
    datetime: _parse_datetime,
    LanguageModel: pkgutil.resolve_name,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    arg_type = (
        typing.get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
    )
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_argument(parser, field.name, field.type, getattr(default, field.name))
    elif default is inspect.Parameter.empty:
        parser.add_argument(name, type=_CONVERTERS.get(arg_type, arg_type))
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(arg_type) is Sequence:
        parser.add_argument(
            flag, type=typing.get_args(arg_type)[0], nargs="+", default=default
        )
    else:
        help_text = (
            None
            if default is None
            else f"default: {getattr(default, '__name__', default)}"
        )
        parser.add_argument(
            flag,
            type=_CONVERTERS.get(arg_type, arg_type),
            default=default,
            help=help_text,
        )
    if name == "every":
        parser.add_argument(
            "--once",
            dest=name,
            action="store_const",
            const=None,
            help="catch up, then stop",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_argument(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _resolve_argument(
    parameter: inspect.Parameter, parsed_args: dict[str, object]
) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return parsed_args[parameter.name]
    return type(parameter.default)(
        **{
            field.name: parsed_args[field.name]
            for field in dataclasses.fields(parameter.default)
        }
    )


def _handle_result(result: object) -> None:
    match result:
        case StreamingQuery():
            await_queries(result)
        case (StreamingQuery(), *_):
            await_queries(*result)
        case models.Evaluation(report=report):
            report.show(truncate=False)
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        case list():
            print(*result, sep="\n")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    parsed_args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    job = COMMANDS[parsed_args["command"]]
    try:
        job_kwargs = {
            parameter.name: _resolve_argument(parameter, parsed_args)
            for parameter in _get_job_parameters(job)
        }
    except ValueError as exc:
        parser.error(str(exc))
    try:
        _handle_result(job(spark or build_session(), **job_kwargs))
    except (FileNotFoundError, backfill.EmptyBackfillError) as exc:
        raise SystemExit(f"tickloom: {exc}") from exc
