"""Ledger storage: trades, their balance entries and the log of executed fills."""

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.functions.times import seconds_between
from tickloom.operators.ledger import (
    build_seed_entries,
    sum_balances,
    build_trade_entries,
)
from tickloom.operators.ordered import last_by
from tickloom.session import checkpoint, run_concurrently
from tickloom.settings import TradingConfig
from tickloom.sources import schemas
from tickloom.sources.tables import AppendTable, KeyedTable, SnapshotTable


@dataclass(frozen=True)
class Batch:
    """Identifies a batch by writer and increasing batch number. Streams use their checkpoint location as ``writer``."""

    writer: str
    number: int

    @property
    def signature(self) -> str:
        return f"{hashlib.sha256(self.writer.rstrip('/').encode()).hexdigest()[:16]}-{self.number}"


class Ledger:
    """Keeps the seed, entry, fill and trade tables consistent.

    Each version's trades are written first, and its entries and fills are derived from the stored copy. A version
    is visible to readers only once all three tables have it. The next write completes any partial commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._seeds = AppendTable(spark, f"{path}/seeds", schemas.BALANCE_ENTRIES)
        self._entries = KeyedTable(
            spark, f"{path}/entries", schemas.BALANCE_ENTRIES, ["trade_id", "leg"]
        )
        self._fills = AppendTable(spark, f"{path}/executed_trades", schemas.FILLS)
        self._trades = KeyedTable(
            spark, f"{path}/trades", f"{schemas.TRADES}, origin STRING", ["trade_id"]
        )

    def create(self) -> "Ledger":
        for table in (self._seeds, self._entries, self._fills, self._trades):
            table.create()
        return self

    def seed(
        self, portfolios: DataFrame, config: TradingConfig = TradingConfig()
    ) -> None:
        """Add a starting cash entry for each ``portfolio_id`` that has not been seeded yet."""
        new_seeds = checkpoint(
            build_seed_entries(portfolios, config).join(
                self._seeds.read(), "portfolio_id", "left_anti"
            )
        )
        if not new_seeds.isEmpty():
            self._seeds.append(new_seeds)

    def record(
        self, trades: DataFrame, origin: str, batch: Batch | None = None
    ) -> None:
        """Upsert trades, one row per ``trade_id``. Each fully replaces any earlier version and its entries.

        Passing ``batch`` makes the write idempotent, even if other writers commit between replays.
        """
        self._complete_last_version()
        version, signature = (
            (None, uuid.uuid4().hex)
            if batch is None
            else (self.version_of(batch), batch.signature)
        )
        self._trades.upsert(
            trades.withColumn("origin", lit(origin)), version, signature=signature
        )
        self._complete_last_version()

    def version_of(self, batch: Batch) -> int:
        """Return the version containing this batch, or the next available version if there is none."""
        writer_hash = batch.signature.partition("-")[0]
        for version in range(self.last_version() or 0, 0, -1):
            stored_hash, _, stored_number = (
                self._trades.signature(version) or ""
            ).partition("-")
            if stored_hash == writer_hash and int(stored_number) == batch.number:
                return version
            if stored_hash == writer_hash and int(stored_number) < batch.number:
                break
        return self._trades.next_version()

    def _complete_last_version(self) -> None:
        version = self.last_version()
        if version is not None and version > self._committed():
            trades = self._trades.read_batch(version)
            run_concurrently(
                trades.sparkSession,
                lambda: self._entries.upsert(
                    build_trade_entries(trades), version, delete_when="NOT complete"
                ),
                lambda: self._fills.append(trades, version),
            )

    def last_version(self) -> int | None:
        return self._trades.last_version()

    def trades(self, through: int | None = None) -> DataFrame:
        return self._trades.read(self._committed(through))

    def fills(self) -> DataFrame:
        return last_by(
            self._fills.read(self._committed(), numbered=True), ["trade_id"], "batch"
        ).drop("batch")

    def entries(self, through: int | None = None) -> DataFrame:
        return self._seeds.read().unionByName(
            self._entries.read(self._committed(through))
        )

    def balances(self) -> DataFrame:
        return sum_balances(self.entries())

    def compact(self) -> None:
        self._entries.compact()
        self._trades.compact()

    def _committed(self, through: int | None = None) -> int:
        versions = [
            self._entries.last_version(),
            self._fills.last_version(),
            *([] if through is None else [through]),
        ]
        return -1 if None in versions else min(versions)


class BalanceSnapshot:
    """Ledger snapshot for reconciliation: one JSON object per portfolio with its balances and latest buy prices."""

    _SCHEMA = "portfolio_id BIGINT, taken_at TIMESTAMP, balances MAP<STRING, DOUBLE>, latest_buys MAP<STRING, DOUBLE>"

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, self._SCHEMA, "json")

    def replace(self, balances: DataFrame, buys: DataFrame, taken_at: datetime) -> bool:
        """Publish a new snapshot, unless it would be empty."""
        entries = balances.selectExpr(
            "portfolio_id", "struct(currency, amount) AS balance"
        ).unionByName(
            buys.selectExpr("portfolio_id", "struct(pair, price) AS buy"),
            allowMissingColumns=True,
        )
        portfolios = entries.groupBy("portfolio_id").agg(
            expr("map_from_entries(sort_array(collect_list(balance))) AS balances"),
            expr("map_from_entries(sort_array(collect_list(buy))) AS latest_buys"),
        )
        return self._table.replace(
            portfolios.withColumn("taken_at", lit(taken_at)), unless_empty=True
        )

    def last_version(self) -> int | None:
        return self._table.last_version()

    def age_s(self, as_of: datetime, version: int | None = None) -> float | None:
        ages = (
            self._table.read(version)
            .withColumn("now", lit(as_of))
            .select(seconds_between("taken_at", "now"))
        )
        return next((age for (age,) in ages.take(1)), None)

    def balances(self, version: int | None = None) -> DataFrame:
        return self._table.read(version).selectExpr(
            "portfolio_id", "explode(balances) AS (currency, amount)"
        )

    def latest_buys(self, version: int | None = None) -> DataFrame:
        return self._table.read(version).selectExpr(
            "portfolio_id", "explode(latest_buys) AS (pair, price)"
        )
