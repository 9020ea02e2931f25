"""The tick archive: zstd-compressed Parquet, partitioned by date.

Within ``dt=<day>``, ``part=<n>-added`` holds the ticks appended by version n, and ``part=<n>-merged`` holds
all of the partition's ticks up to version n. Readers load the latest merged part plus any later appends,
so compaction commits with one rename per partition and can run concurrently with the stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tickloom.session import checkpoint, lookup_table
from tickloom.sources import schemas
from tickloom.sources.folders import Folder
from tickloom.sources.tables import create_empty_df

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Upper bound on the size of one tick, assuming no compression.
MAX_TICK_BYTES = 56
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TickArchive:
    def __init__(
        self, spark: SparkSession, path: str, file_bytes: int = TARGET_FILE_BYTES
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_bytes = file_bytes

    def last_version(self) -> int | None:
        return max(
            (
                _parse_part_version(part)
                for day in self._days()
                for part in self._parts(day)
            ),
            default=None,
        )

    def append(
        self,
        ticks_df: DataFrame,
        version: int | None = None,
        max_rows_per_file: int | None = None,
    ) -> None:
        """Append ticks, which must have a ``dt`` column. Partitions that already have this version are skipped."""
        version = (self.last_version() or 0) + 1 if version is None else version
        ticks_df = ticks_df.select(StructType.fromDDL(schemas.ARCHIVED_TICKS).names)
        staging = self._write_draft(
            ticks_df, max_rows_per_file or self.file_bytes // MAX_TICK_BYTES
        )
        for day in staging.names("dt="):
            versions = [_parse_part_version(part) for part in self._parts(day)]
            if version not in versions:
                if any(existing_version > version for existing_version in versions):
                    raise ValueError(
                        f"{day} already has ticks from later than version {version}"
                    )
                (staging / day).publish_as(
                    self.folder / f"{day}/part={version:012d}-added"
                )

    def read(
        self, date: str | None = None, pairs: Sequence[str] | None = None
    ) -> DataFrame:
        """Read archived ticks. If ``date`` is given, only that partition is listed and scanned."""
        return select_ticks(
            self._scan({day: self._live_parts(day) for day in self._days(date)}),
            date,
            pairs,
        )

    def compact(self, date: str | None = None) -> list[str]:
        """Compact partitions that have more files than their size requires, and return their directory names."""
        active = {day: self._live_parts(day) for day in self._days(date)}
        active = {
            day: parts
            for day, parts in active.items()
            if parts and parts[-1].endswith("-added")
        }
        plan_df = checkpoint(self._wanted_files(self._scan(active)))
        files_per_day = {
            f"dt={row.day or NULL_DATE_PARTITION}": row.files
            for row in plan_df.collect()
        }
        if not files_per_day:
            return []
        ticks_df = self._scan({day: active[day] for day in files_per_day})
        # Hashing the source file and row index distinguishes duplicate rows and is deterministic across task retries.
        ticks_df = ticks_df.withColumn(
            "place", expr("xxhash64(_metadata.file_path, _metadata.row_index)")
        )
        joined_df = ticks_df.join(lookup_table(plan_df), expr("dt <=> day"))
        merged_df = joined_df.repartitionById(
            sum(files_per_day.values()), expr("int(first_file + pmod(place, files))")
        )
        staging = self._write_draft(merged_df.drop(*plan_df.columns, "place"))
        for day in staging.names("dt="):
            (staging / day).publish_as(
                self.folder
                / f"{day}/part={_parse_part_version(active[day][-1]):012d}-merged"
            )
        return sorted(files_per_day)

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, for a retention job to expire."""
        stale_paths = []
        for day in self._days():
            parts = self._parts(day)
            stale_paths += [
                f"{self.folder.path}/{day}/{part}"
                for part in parts[: _find_first_active_part_index(parts)]
            ]
        return stale_paths

    def _days(self, date: str | None = None) -> list[str]:
        return self.folder.names("dt=") if date is None else [f"dt={date}"]

    def _parts(self, day: str) -> list[str]:
        return (self.folder / day).names("part=")

    def _live_parts(self, day: str) -> list[str]:
        parts = self._parts(day)
        return parts[_find_first_active_part_index(parts) :]

    def _scan(self, parts_by_day: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{day}/{part}"
            for day, parts in parts_by_day.items()
            for part in parts
        ]
        if not paths:
            return create_empty_df(self.spark, schemas.ARCHIVED_TICKS)
        reader = self.spark.read.schema(
            f"{schemas.ARCHIVED_TICKS}, part STRING"
        ).option("basePath", self.folder.path)
        return reader.parquet(*paths).drop("part")

    def _wanted_files(self, ticks_df: DataFrame) -> DataFrame:
        """Return the target file count and first output file index for each fragmented partition."""
        if not ticks_df.inputFiles():
            return create_empty_df(
                self.spark, "day STRING, files BIGINT, first_file BIGINT"
            )
        return (
            ticks_df.selectExpr(
                "dt AS day", "_metadata.file_path", "_metadata.file_size"
            )
            .distinct()
            .groupBy("day")
            .agg(
                expr("count(*) AS present"),
                expr(f"ceil(sum(file_size) / {self.file_bytes}) AS files"),
            )
            .filter("present > files")
            .selectExpr(
                "day", "files", "sum(files) OVER (ORDER BY day) - files AS first_file"
            )
        )

    def _write_draft(self, ticks_df: DataFrame, max_rows_per_file: int = 0) -> Folder:
        staging = self.folder.draft()
        writer = ticks_df.sortWithinPartitions("dt", "pair").write.option(
            "maxRecordsPerFile", max_rows_per_file
        )
        writer.parquet(staging.path, partitionBy="dt", compression="zstd")
        return staging


def read_archive(
    spark: SparkSession,
    path: str,
    date: str | None = None,
    pairs: Sequence[str] | None = None,
) -> DataFrame:
    """Read archived ticks from a ``TickArchive`` or a plain Parquet table."""
    folder = Folder(spark, path)
    if any((folder / day).names("part=") for day in folder.names("dt=")):
        return TickArchive(spark, path).read(date, pairs)
    return select_ticks(
        spark.read.schema(schemas.ARCHIVED_TICKS).parquet(folder.path), date, pairs
    )


def select_ticks(
    ticks_df: DataFrame, date: str | None, pairs: Sequence[str] | None
) -> DataFrame:
    if date is not None:
        ticks_df = ticks_df.filter(col("dt") == date)
    return ticks_df if pairs is None else ticks_df.filter(col("pair").isin(list(pairs)))


def _parse_part_version(part: str) -> int:
    return int(part.removeprefix("part=").partition("-")[0])


def _find_first_active_part_index(parts: list[str]) -> int:
    return max(
        (i for i, part in enumerate(parts) if part.endswith("-merged")), default=0
    )
