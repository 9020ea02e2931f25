"""Nearest-neighbour search over a pair's patterns, and the signals and alerts derived from the matches.

A *match set* is a query row with a ``matches`` array: at most k patterns, nearest first, each with its
squared ``distance``. Ties are broken by pattern start time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, format_string, lit
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tickloom.functions import vectors
from tickloom.functions.numbers import double, snap_to_zero
from tickloom.functions.times import DAY, iso_time, period_number
from tickloom.operators.ordered import with_running_aggregates
from tickloom.operators.runs import OUTCOME_COLUMNS
from tickloom.operators.shape_cells import (
    CELL_ROWS,
    ONLY_CELL,
    CellIndex,
    with_shape_coordinates,
)
from tickloom.operators.shape_kernels import search_cell
from tickloom.session import checkpoint

BATCH_ROWS = 50_000
PATTERN_METRIC_COLUMNS = ("volatility", "mean_price", *OUTCOME_COLUMNS)
SIGNAL_METRIC_COLUMNS = ("outcome_pct", "outcome_max_pct")

_QUERY_KEY = ["pair", "ts"]


def profitable(patterns: DataFrame, min_gain_pct: float) -> DataFrame:
    """Return the patterns whose outcome exceeds ``min_gain_pct``. A value of exactly 0 disables the filter."""
    return (
        patterns.filter(f"outcome_pct > {double(min_gain_pct)}")
        if min_gain_pct
        else patterns
    )


class PatternIndex:
    """A reusable index for ``k``-nearest-neighbour searches over stored or checkpointed patterns.

    ``checkpointed`` can be disabled if the index will be persisted with ``stored``.
    """

    def __init__(
        self,
        patterns: DataFrame,
        k: int,
        facts: Sequence[str] = PATTERN_METRIC_COLUMNS,
        cell_rows: int = CELL_ROWS,
        batch_rows: int = BATCH_ROWS,
        checkpointed: bool = True,
    ):
        self._fields = ["window_start", "window_end", *facts]
        self._cells = CellIndex(
            patterns.select("pair", "vector", *self._fields), cell_rows, k, checkpointed
        )
        self._k, self._batch_rows = k, batch_rows
        self.size = self._cells.size
        fields = (
            StructField(name, patterns.schema[name].dataType) for name in self._fields
        )
        self._matches_type = ArrayType(
            StructType([StructField("distance", DoubleType()), *fields])
        )

    def stored(self) -> "PatternIndex":
        """Persist the index for repeated small searches, so that each reads only the cells it probes."""
        self._cells.store()
        return self

    def search(
        self, queries: DataFrame, point_in_time: bool = False, reach: float = 1.0
    ) -> DataFrame:
        """Return one match set per query. Queries must be unique by ``pair`` and ``ts``, and stored or checkpointed.

        A query first searches its home cell to get an upper bound on its k-th distance, then probes only
        the cells that could contain a closer match. The search is exact by default; a ``reach`` below 1 scales
        the bound by that factor, which prunes more cells at the cost of some recall.
        With ``point_in_time``, a query matches only patterns that ended before its ``ts``.
        """
        dimensions = queries.agg(F.max(array_size("vector"))).first()[0]
        query_columns = queries.drop("vector").columns
        empty_matches = array().cast(self._matches_type).alias("matches")
        if not dimensions or not self.size:
            return queries.select(*query_columns, empty_matches)
        if dimensions != self._cells.dimensions:
            raise ValueError(
                f"queries have {dimensions} values per vector but the index has {self._cells.dimensions}"
            )

        def probe_cells(
            probes: DataFrame, passthrough_columns: Sequence[str]
        ) -> DataFrame:
            schema = StructType(
                [
                    *probes.select(passthrough_columns).schema,
                    StructField("matches", self._matches_type),
                ]
            )
            search_fn = partial(search_cell, k=self._k, point_in_time=point_in_time)
            return self._cells.visit(
                probes, "ts", self._batch_rows, search_fn, schema.toNullable()
            )

        # The axes are larger than the vector, so recompute them later instead of shuffling them.
        assigned = self._cells.home(with_shape_coordinates(queries)).drop(
            "axes", "path"
        )
        home_matches = checkpoint(probe_cells(assigned, assigned.columns))
        # Match sets for single-cell pairs are already final, so they can skip the shuffle that merges other cells' matches.
        final = home_matches.filter(f"cell = {ONLY_CELL}")
        provisional = home_matches.filter(f"cell <> {ONLY_CELL}")
        radius = f"coalesce(get(matches, {self._k - 1}).distance, double('Infinity')) AS radius"
        bounded = with_shape_coordinates(
            provisional.selectExpr(*_QUERY_KEY, "vector", "cell AS home", radius)
        )
        neighbour_probes = (
            self._cells.within(bounded, f"radius * {double(reach)}")
            .filter("cell <> home")
            .drop("home")
        )
        neighbour_matches = probe_cells(neighbour_probes, _QUERY_KEY).filter(
            "size(matches) > 0"
        )
        candidates = neighbour_matches.groupBy(_QUERY_KEY).agg(
            F.expr("flatten(collect_list(matches)) AS rivals")
        )
        top_k = F.expr(
            f"nvl2(rivals, slice(sort_array(concat(matches, rivals)), 1, {self._k}), matches) AS matches"
        )
        merged = provisional.join(candidates, _QUERY_KEY, "left").select(
            *query_columns, top_k
        )
        unmatched = self._cells.homeless(queries).select(*query_columns, empty_matches)
        return merged.unionByName(final.select(merged.columns)).unionByName(unmatched)


def explode_ranked_matches(match_sets: DataFrame) -> DataFrame:
    """Explode match sets into one row per query and ``rank``, adding ``similarity`` alongside the distance."""
    matches = match_sets.selectExpr(
        *_QUERY_KEY, "posexplode(matches) AS (place, found)"
    )
    ranked = matches.selectExpr(*_QUERY_KEY, "place + 1 AS rank", "found.*")
    return ranked.withColumn("similarity", vectors.similarity("distance"))


def format_published_matches(match_sets: DataFrame) -> DataFrame:
    """Return the output of ``explode_ranked_matches``, rounded to the precision the live matcher publishes."""
    decimal_places = {"distance": 4, "similarity": 4, "volatility": 6, "mean_price": 2}
    rounded = (f"round({name}, {n}) AS {name}" for name, n in decimal_places.items())
    return explode_ranked_matches(match_sets).selectExpr(
        *_QUERY_KEY, "rank", "window_start", "window_end", *rounded, *OUTCOME_COLUMNS
    )


def summarize_matches(match_sets: DataFrame) -> DataFrame:
    """Reduce each match set to a signal: the best similarity and the mean outcomes, all 0 if there are no matches."""
    mean_exprs = {
        name: f"coalesce(try_divide(aggregate(matches.{outcome}, 0D, (a, b) -> a + b), size(matches)), 0D)"
        for name, outcome in (
            ("avg_outcome", "outcome_pct"),
            ("avg_max_outcome", "outcome_max_pct"),
        )
    }
    best_similarity = coalesce(vectors.similarity("get(matches, 0).distance"), lit(0.0))
    return (
        match_sets.withColumns(
            {
                "similarity": best_similarity,
                **{name: F.expr(expr) for name, expr in mean_exprs.items()},
            }
        )
        .withColumns({name: snap_to_zero(name, 1e-9) for name in mean_exprs})
        .drop("matches")
    )


def format_published_signals(match_sets: DataFrame) -> DataFrame:
    """Format signals for the trading jobs: rounded, and timestamped at the end of their candle."""
    rounded_means = (
        f"round({name}, 9) AS {name}" for name in ("avg_outcome", "avg_max_outcome")
    )
    signals = summarize_matches(match_sets)
    return signals.selectExpr(
        "pair",
        "known_at AS ts",
        "price",
        "round(similarity, 4) AS similarity",
        *rounded_means,
    )


def build_alerts(match_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Build an alert for every query whose best published match has a similarity of at least ``min_similarity``."""
    message = format_string(
        "%d%% match with the pattern from %s to %s",
        F.expr("int(round(similarity * 100))"),
        iso_time("window_start"),
        iso_time("window_end"),
    )
    top_matches = format_published_matches(match_sets).filter(
        f"rank = 1 AND similarity >= {double(min_similarity)}"
    )
    return top_matches.select(
        *_QUERY_KEY,
        "similarity",
        "window_start",
        "window_end",
        "outcome_pct",
        message.alias("message"),
    )


def number_alerts(alerts: DataFrame) -> DataFrame:
    """Add ``alert_number``, a 1-based sequence number per pair, ordered by ``ts``."""
    numbered = with_running_aggregates(
        alerts,
        ["pair"],
        ["ts"],
        period_number("ts", DAY),
        {"alert_number": (F.sum, "1L")},
    )
    return numbered.select(
        *_QUERY_KEY,
        "alert_number",
        *(name for name in alerts.columns if name not in _QUERY_KEY),
    )
