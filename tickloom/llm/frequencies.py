"""Frequency thresholds for selecting the top rows of a table that is too large to sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2


def frequency_cutoff(df: DataFrame, count_col: str, max_rows: int) -> int:
    """Return a threshold on ``count_col`` that at most ``max_rows`` rows exceed, or 0 if all rows fit.

    Counts must be positive. Uses a log-scale histogram of at most 505 bins to avoid a global sort.
    """
    histogram = df.groupBy(floor(log2(count_col) * 8)).agg(
        F.max(count_col).alias("top"), count("*").alias("size")
    )
    cumulative_rows = 0
    for bin_max, bin_rows in sorted(
        histogram.select("top", "size").collect(), reverse=True
    ):
        cumulative_rows += bin_rows
        if cumulative_rows > max_rows:
            return bin_max
    return 0
