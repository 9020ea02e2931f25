"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, lit, timestamp_micros

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def floor_time(ts: str, seconds: int | str) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned period."""
    return expr(
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), ({seconds}) * {MICROS_PER_SECOND}L))"
    )


def ceil_time(ts: str, seconds: int) -> Column:
    """Return the first epoch-aligned period boundary at or after ``ts``."""
    return expr(
        f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {seconds * MICROS_PER_SECOND}L))"
    )


def shift_time(ts: str, seconds: int | str) -> Column:
    return expr(
        f"timestamp_micros(unix_micros({ts}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def seconds_between(start_ts: str, end_ts: str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return expr(
        f"(unix_micros({end_ts}) - unix_micros({start_ts})) / {MICROS_PER_SECOND}D"
    )


def period_number(ts: str, seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return expr(f"floor(unix_seconds({ts}) / {seconds}D)")


def utc_day(ts: str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def iso_time(ts: str, fraction: bool = False) -> Column:
    """Format ``ts`` as ISO 8601, e.g. ``2024-03-13T23:58:07Z``, including microseconds if ``fraction`` is true."""
    utc_ntz = (
        f"timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    micros_suffix = (
        f"concat('.', lpad(string(pmod(unix_micros({ts}), {MICROS_PER_SECOND})), 6, '0'))"
        if fraction
        else "''"
    )
    return expr(f"concat(replace(string({utc_ntz}), ' ', 'T'), {micros_suffix}, 'Z')")


def collect_time_literal(df: DataFrame, ts: str) -> Column:
    """Eagerly collect a timestamp from a single-row DataFrame and return it as a literal for predicate pushdown."""
    micros = df.selectExpr(f"unix_micros({ts})").first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))
