"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.inputs import table_path
from tickloom.sources.schemas import INPUT_TABLES

# Vectors are float32, so rounding can differ between engines that sum in a different order.
FLOAT_VECTOR_COLUMNS = {"vector", "distance", "similarity"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return conn


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as conn:
        return pa.table(conn.sql(sql))


def close(actual, expected, tolerance: float = 1e-9) -> bool:
    """Check equality with a relative or absolute tolerance for floats, recursing into lists, tuples and dicts."""
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return close(sorted(actual.items()), sorted(expected.items()), tolerance)
    return actual == expected


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same rows on the columns of ``expected``, ignoring row order."""
    actual = actual_df.select(expected.column_names).toArrow()
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(
        pa.schema(f.with_nullable(True) for f in actual.schema)
    )
    expected = expected.sort_by(sort_keys)
    for name in expected.column_names:
        if actual[name].equals(expected[name]):
            continue
        tolerance = 1e-6 if name in FLOAT_VECTOR_COLUMNS else 1e-9
        for i, (a, e) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert close(
                a, e, tolerance
            ), f"{name} is {a}, not {e}, in {actual.slice(i, 1).to_pylist()}"
