"""Query for a full warehouse rebuild."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import warehouse
from tickloom.session import new_working_dir
from tickloom.sources.inputs import table_path


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw inputs, and return the row count of each table."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("candle_pages", "wire_ticks", "order_requests")
    )
    return warehouse.rebuild_warehouse(
        spark, *input_paths, new_working_dir(spark, "warehouse")
    )
