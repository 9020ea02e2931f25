"""Rebuild every table from the raw inputs in one resumable run."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backfill import import_backfill, stage_backfill_if_available
from tickloom.jobs.index import build_index
from tickloom.jobs.ledger import seed_ledger, snapshot_ledger
from tickloom.session import run_concurrently
from tickloom.sources.archive import TickArchive
from tickloom.sources.candle_store import CandleTable, PatternTable
from tickloom.sources.folders import Folder
from tickloom.sources.inputs import Location
from tickloom.sources.ledger_store import Ledger
from tickloom.streaming.candles import start_tiers
from tickloom.streaming.orders import start_clearing
from tickloom.streaming.runner import await_queries
from tickloom.streaming.ticks import read_hot_ticks, start_hot_ticks


def _run_pending_stages(
    finished: Folder, stages: Mapping[str, Callable[[], object]]
) -> None:
    for name, run_stage in stages.items():
        if not (finished / name).exists():
            run_stage()
            finished.write_once(name, "")


def rebuild_warehouse(
    spark: SparkSession,
    pages: Location,
    ticks: Location,
    orders: Location,
    warehouse: str,
) -> DataFrame:
    """Run the pending stages of a full rebuild, and return the row count of every table.

    The history, hot table, archive and ledger pipelines are independent, so they run concurrently.
    """
    staging, candles, index = (
        f"{warehouse}/{name}" for name in ("staging", "candles", "patterns")
    )
    hot_ticks, archive, ledger = (
        f"{warehouse}/{name}" for name in ("hot_ticks", "archive", "ledger")
    )
    checkpoints = f"{warehouse}/checkpoints"
    imported_table = CandleTable(spark, candles).imported

    history_stages = {
        "stage_backfill": lambda: stage_backfill_if_available(spark, pages, staging),
        "import_backfill": lambda: import_backfill(
            spark, staging, candles, missing_ok=True
        ),
        "build_index": lambda: build_index(spark, imported_table.folder.path, index),
    }
    hot_stages = {
        "hot_ticks": lambda: await_queries(
            start_hot_ticks(
                spark, ticks, hot_ticks, f"{checkpoints}/hot_ticks", every=None
            )
        ),
    }
    archive_stages = {
        "tiers": lambda: await_queries(
            *start_tiers(
                spark, ticks, archive, candles, f"{checkpoints}/tiers", every=None
            )
        ),
    }
    ledger_stages = {
        "seed": lambda: seed_ledger(spark, orders, ledger),
        "clearing": lambda: await_queries(
            start_clearing(spark, orders, ledger, f"{checkpoints}/clearing", every=None)
        ),
        "snapshot": lambda: snapshot_ledger(
            spark, ledger, f"{warehouse}/balance_snapshot"
        ),
    }
    finished = Folder(spark, f"{warehouse}/finished_stages")
    pipelines = (history_stages, hot_stages, archive_stages, ledger_stages)
    run_concurrently(
        spark, *(partial(_run_pending_stages, finished, stages) for stages in pipelines)
    )

    tables = {
        "backfill_candles": imported_table.read(),
        "patterns": PatternTable(spark, index).read(),
        "hot_ticks": read_hot_ticks(spark, hot_ticks),
        "tick_archive": TickArchive(spark, archive).read(),
        "trades": Ledger(spark, ledger).trades(),
        "balances": Ledger(spark, ledger).balances(),
    }
    row_counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, row_counts)
