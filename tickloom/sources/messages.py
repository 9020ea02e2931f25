"""JSON messages keyed by pair, used to pass ticks and orders between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, from_json, struct, to_json
from pyspark.sql.types import StructType

from tickloom.sources import schemas
from tickloom.sources.tables import AppendTable

NUM_ROUTES = 3


def encode_messages(
    df: DataFrame, num_routes: int = NUM_ROUTES, headers: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row as a message routed by a hash of its pair. The body excludes ``arrival`` and ``headers``."""
    body = struct(*(name for name in df.columns if name not in ("arrival", *headers)))
    return df.select(
        "arrival",
        *headers,
        expr("pair AS key"),
        to_json(body, {"ignoreNullFields": "false"}).alias("value"),
        expr(f"int(pmod(xxhash64(pair), {num_routes})) AS route"),
    )


def decode_messages(
    messages: DataFrame, schema: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Parse messages into rows of ``schema``, dropping malformed records."""
    fields = [name for name in StructType.fromDDL(schema).names if name != "arrival"]
    body = from_json(
        "value",
        f"{schema}, unreadable STRING",
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    return (
        messages.select("arrival", *headers, explode(array(body)).alias("body"))
        .filter("body IS NOT NULL AND body.unreadable IS NULL")
        .select("arrival", *headers, *(f"body.{name}" for name in fields))
    )


class MessageLog(AppendTable):
    """A message log partitioned by route. Routing needs no shuffle, so a high-volume pair does not cause skew."""

    def __init__(self, spark: SparkSession, path: str, num_routes: int = NUM_ROUTES):
        super().__init__(spark, path, schemas.MESSAGES, split_by=["route"])
        self.routes = num_routes

    def publish(self, df: DataFrame, version: int | None = None) -> bool:
        return self.append(encode_messages(df, self.routes), version)
