"""Storage for candles and the pattern index built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.sources import schemas
from tickloom.sources.tables import AppendTable, KeyedTable, create_empty_df

# Imported candles sort after all streamed ones, so deduplication keeps the streamed candle when a minute has both.
IMPORTED_ARRIVAL = 2**63 - 1


def read_candle_files(
    spark: SparkSession, path: str, file_glob: str = "*", skip_corrupt: bool = False
) -> DataFrame:
    """Recursively read candles from the Parquet files under ``path`` whose names match ``file_glob``.

    Columns are resolved by name and missing ones are null. Empty files are always skipped, corrupt ones only
    if ``skip_corrupt`` is set. This also works on a ``CandleTable`` directory.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": file_glob,
        "ignoreCorruptFiles": skip_corrupt,
    }
    return (
        spark.read.schema(schemas.STORED_CANDLES).options(**options).parquet(str(path))
    )


def cluster_by_pair(df: DataFrame) -> DataFrame:
    """Cluster rows by pair and sort them by time for writing. Spark splits skewed partitions."""
    return df.hint("rebalance", "pair").sortWithinPartitions("pair", "window_start")


class CandleTable:
    """Streamed and imported candles, stored in sibling directories to avoid write conflicts."""

    def __init__(self, spark: SparkSession, path: str):
        self.streamed = AppendTable(spark, f"{path}/streamed", schemas.STORED_CANDLES)
        self.imported = AppendTable(spark, f"{path}/imported", schemas.STORED_CANDLES)

    def append(self, df: DataFrame, version: int) -> None:
        """Append closed candles. If the ``arrival`` column is missing, it defaults to ``version``."""
        if "arrival" not in df.columns:
            df = df.withColumn("arrival", expr(f"{version}L"))
        # A stateful stream's DataFrame belongs to a session with AQE disabled, which would write one file per
        # state partition. The union rebinds it to the table's own session.
        rebound_df = create_empty_df(
            self.streamed.spark, schemas.STORED_CANDLES
        ).unionByName(df, allowMissingColumns=True)
        self.streamed.append(cluster_by_pair(rebound_df), version)

    def import_missing(self, staged_df: DataFrame) -> DataFrame:
        """Insert and return the staged candles whose ``(pair, window_start)`` key is not yet in the table."""
        version = self.imported.next_version()
        missing_df = staged_df.join(self.read(), ["pair", "window_start"], "left_anti")
        self.imported.append(
            cluster_by_pair(missing_df.withColumn("arrival", lit(IMPORTED_ARRIVAL))),
            version,
        )
        return self.imported.read_batch(version).drop("arrival")

    def read(self) -> DataFrame:
        streamed_df = self.streamed.read().withColumn("imported", lit(False))
        return streamed_df.unionByName(
            self.imported.read().withColumn("imported", lit(True))
        )


class PatternTable(KeyedTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.PATTERNS, ["pair", "window_start"])

    def require(self, description: str = "pattern index") -> DataFrame:
        return super().require(description)
