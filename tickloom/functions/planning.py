"""Helpers for controlling how Spark optimizes and evaluates expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so predicate pushdown does not cause it to be evaluated twice."""
    return explode(array(column))
