"""Batch and streaming readers for input tables and logs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import schemas
from tickloom.sources.folders import Folder
from tickloom.sources.messages import decode_messages


@dataclass(frozen=True)
class Source:
    """Path, format and reader options of an input. Jobs also accept a plain path, which is read as Parquet.

    ``format`` is one of Spark's file formats, or ``"messages"`` for a message log written by another job.
    Jobs that depend on arrival order expect the files of a stream to land in that order.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


Location = Source | str


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the standard input tables from ``data_dir``."""
    return read_source(
        spark, table_path(data_dir, table_name), schemas.INPUT_TABLES[table_name]
    )


def read_source(spark: SparkSession, location: Location, schema: str) -> DataFrame:
    source = _as_source(location)
    return _load(spark.read, source, source.path, schema)


def stream_source(spark: SparkSession, location: Location, schema: str) -> DataFrame:
    source = _as_source(location)
    path = source.path
    if Folder(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so express a single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return _load(
        spark.readStream.option("recursiveFileLookup", "true"), source, path, schema
    )


def _as_source(location: Location) -> Source:
    return location if isinstance(location, Source) else Source(str(location))


def _load(reader, source: Source, path: str, schema: str) -> DataFrame:
    if source.format == "messages":
        return decode_messages(
            reader.load(path, "parquet", schemas.MESSAGES, **source.options), schema
        )
    return reader.load(path, source.format, schema, **source.options)
