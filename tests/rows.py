"""Helpers for building small test tables and collecting results."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2024, 3, 12, tzinfo=UTC)


def at(seconds: float = 0, minutes: float = 0) -> datetime:
    return START + timedelta(seconds=seconds, minutes=minutes)


def format_iso_timestamp(seconds: float) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows))


def write(path: Path, schema: str, rows: Iterable[tuple | dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(table(schema, rows), staging_path)
    return str(staging_path.rename(path))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.selectExpr(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_candle_rows(
    closes: Sequence[float], pair: str = "A-USD", minutes: Iterable[int] | None = None
) -> list[dict]:
    """Build stored candle rows from close prices, at consecutive minutes unless ``minutes`` is given."""
    return [
        {
            "arrival": minute,
            "pair": pair,
            "window_start": at(60 * minute),
            "window_end": at(60 * minute + 60),
        }
        | {"close": float(close), "tick_count": 1}
        for minute, close in zip(
            map(int, range(len(closes)) if minutes is None else minutes), closes
        )
    ]
