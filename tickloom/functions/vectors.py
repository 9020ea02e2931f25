"""Arithmetic on short vectors, unrolled into scalar expressions so Spark can use code generation.

Higher-order functions such as ``zip_with`` would be interpreted row by row.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickloom.functions.numbers import double

# Below this standard deviation, a series is treated as constant and its z-scores are all zero.
MIN_STDDEV = 1e-10


def mean(terms: Sequence[str]) -> Column:
    return expr(f"({' + '.join(terms)}) / {len(terms)}D")


def variance(terms: Sequence[str], mean_expr: str) -> Column:
    """Compute the population variance of ``terms``, given their mean."""
    sum_of_squares = " + ".join(f"pow({term} - {mean_expr}, 2)" for term in terms)
    return expr(f"({sum_of_squares}) / {len(terms)}D")


def zscores(terms: Sequence[str], mean_expr: str, stddev_expr: str) -> Column:
    """Return the z-scores of ``terms`` as an array of 32-bit floats."""
    scores = ", ".join(
        f"float(try_divide({term} - {mean_expr}, {stddev_expr}))" for term in terms
    )
    return expr(
        f"IF({stddev_expr} < {double(MIN_STDDEV)}, array_repeat(0F, {len(terms)}), array({scores}))"
    )


def dot_product(vector: str, weights: Iterable[float]) -> Column:
    return expr(
        " + ".join(
            f"get({vector}, {i}) * {double(weight)}" for i, weight in enumerate(weights)
        )
    )


def similarity(distance: str) -> Column:
    """Convert a squared distance to a similarity score: 1 for identical vectors, approaching 0 as distance grows."""
    return expr(f"1D / (1D + {distance})")
