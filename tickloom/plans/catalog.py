"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    candles,
    decisions,
    evaluation,
    ledger,
    matches,
    models,
    monitoring,
    patterns,
    ticks,
    warehouse,
)

QUERY_MODULES = (
    ticks,
    candles,
    patterns,
    matches,
    decisions,
    ledger,
    evaluation,
    models,
    monitoring,
    warehouse,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
