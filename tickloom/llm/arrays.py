"""Row-level array expressions that need neither a shuffle nor a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def indexes(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling (Hillis-Steele).

    This is O(n log n), whereas appending to an accumulator array would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(items: Column) -> Column:
        levels = indexes(length(F.bin(size(items))))
        return aggregate(
            transform(levels, lambda level: F.pow(2, level).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def run_starts(count: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Return the indexes in ``0 .. count - 1`` that start a run: 0 and every ``i`` where ``is_run_start(i)`` is true."""
    return F.filter(indexes(count), lambda i: (i == 0) | is_run_start(i))


def runs(count: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Split ``0 .. count - 1`` into runs at ``run_starts``, returned as structs of ``first`` and ``size``."""

    def build_runs(starts: Column) -> Column:
        def build_run(start: Column, i: Column) -> Column:
            return struct(
                start.alias("first"),
                (coalesce(get(starts, i + 1), count) - start).alias("size"),
            )

        return transform(starts, build_run)

    return let(run_starts(count, is_run_start), build_runs)
