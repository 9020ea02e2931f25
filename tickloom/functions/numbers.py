"""Rounding rules for prices, percentages and monetary totals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double(value: float) -> str:
    """Format ``value`` as an exact SQL DOUBLE literal; a bare ``0.1`` would be parsed as DECIMAL."""
    return f"{float(value)!r}D"


def round_scaled(value: str, places: int) -> Column:
    """Round using ``floor(value * 10^places + 0.5) / 10^places``, which is consistent across engines."""
    scale = double(10**places)
    return expr(
        f"IF(abs({value}) * {scale} < 1e18D, floor(({value}) * {scale} + 0.5D) / {scale}, {value})"
    )


def round_total(value: str, places: int = 2) -> Column:
    """Round a sum half-up, first removing floating-point error that depends on summation order."""
    return expr(f"round(round({value}, 9), {places})")


def snap_to_zero(value: str, tolerance: float = 1e-6) -> Column:
    """Replace near-zero values with zero, removing the floating-point residue left when amounts cancel out."""
    return expr(f"IF(abs({value}) < {double(tolerance)}, 0D, {value})")
