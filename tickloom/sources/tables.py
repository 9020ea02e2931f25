"""Versioned tables stored as directories of immutable partitions, one per write.

A write with an explicit ``version`` is a no-op if that version exists, so micro-batch replays and reruns are
idempotent. Other writes use the next available version. Nothing is overwritten, so readers are isolated from
writes and ``read(through=...)`` provides time travel. Each table supports one writer at a time.

Running streams access partitions by version without listing the directory, so cost does not grow with history.
"""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickloom.operators.ordered import last_by
from tickloom.sources.folders import Folder

KEPT_SNAPSHOTS = 100
# A keyed table compacted at least once per this many versions can be read without a directory listing.
COMPACT_EVERY = 20

_SIGNED = "_signed-"
_FORMAT_OPTIONS = {
    # Prices, timestamps and IDs have high cardinality, so dictionary encoding them only slows down writes.
    "parquet": {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#pair": "true",
    },
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) WHERE false"
    )


class Table:
    """Base class for versioned tables."""

    kinds: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        split_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format
        self.split_by = list(split_by)
        self._newest: int | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def create(self) -> None:
        """Create the empty table and write its schema file, if not already present."""
        self.folder.write_once("_schema.ddl", self.schema)

    def has(self, version: int) -> bool:
        return any(self._part(kind, version).exists() for kind in self.kinds)

    def last_version(self) -> int | None:
        if (
            self._newest is None
            or not self.has(self._newest)
            or self.has(self._newest + 1)
        ):
            self._newest = max(
                (version for kind in self.kinds for version in self._versions(kind)),
                default=None,
            )
        return self._newest

    def signature(self, version: int) -> str | None:
        """Return the writer's signature (idempotency key) for a version, or None if it has none."""
        marker_files = (
            name
            for kind in self.kinds
            for name in self._part(kind, version).names(_SIGNED)
        )
        return next((name.removeprefix(_SIGNED) for name in marker_files), None)

    def next_version(self) -> int:
        return (self.last_version() or 0) + 1

    def _part(self, kind: str, version: int) -> Folder:
        return self.folder / f"{kind}={version}"

    def _versions(self, kind: str, through: int | None = None) -> list[int]:
        versions = (
            int(name.partition("=")[2]) for name in self.folder.names(f"{kind}=")
        )
        return sorted(
            version for version in versions if through is None or version <= through
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        unless_empty: bool = False,
        signature: str | None = None,
    ) -> bool:
        """Write a version unless it exists. Raise if ``signature`` is given and differs from the existing version's."""
        version = self.next_version() if version is None else version
        target_dir = self._part(kind, version)
        if target_dir.exists():
            if signature is not None and self.signature(version) != signature:
                raise OSError(f"{target_dir.path} was written by another job")
            return False
        staging_dir = self.folder.draft()
        df.write.save(
            staging_dir.path,
            self.file_format,
            partitionBy=self.split_by,
            **_FORMAT_OPTIONS[self.file_format],
        )
        if (
            unless_empty
            and self.spark.read.load(
                staging_dir.path, self.file_format, self.schema
            ).isEmpty()
        ):
            return False
        if signature is not None:
            staging_dir.write_once(f"{_SIGNED}{signature}", "")
        staging_dir.publish_as(target_dir)
        if self._newest is not None:
            self._newest = max(self._newest, version)
        return True

    def _read(
        self, kind: str, versions: Sequence[int], schema: str | None = None
    ) -> DataFrame:
        """Read the given versions, with each row's version in a partition column named after ``kind``."""
        schema = f"{schema or self.schema}, {kind} BIGINT"
        if not versions:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.folder.path}/{kind}={version}" for version in versions]
        options = {"basePath": self.folder.path, **_FORMAT_OPTIONS[self.file_format]}
        return self.spark.read.load(paths, self.file_format, schema, **options)


class AppendTable(Table):
    """An append-only table. Any Spark job can read or stream its directory directly."""

    kinds = ("batch",)

    def append(
        self, df: DataFrame, version: int | None = None, signature: str | None = None
    ) -> bool:
        return self._write(
            df.select(self.columns), "batch", version, signature=signature
        )

    def read(
        self,
        through: int | None = None,
        after: int | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read all rows or a range of versions. With ``numbered``, include each row's version as ``batch``."""
        versions = [
            version
            for version in self._versions("batch", through)
            if after is None or version > after
        ]
        df = self._read("batch", versions)
        return df if numbered else df.drop("batch")

    def read_batch(self, version: int) -> DataFrame:
        return self._read("batch", [version]).drop("batch")


class SnapshotTable(Table):
    """A table where each write is a full snapshot."""

    kinds = ("snapshot",)

    def replace(
        self, df: DataFrame, version: int | None = None, unless_empty: bool = False
    ) -> bool:
        """Publish a new snapshot and return whether it was written."""
        return self._write(df.select(self.columns), "snapshot", version, unless_empty)

    def read(self, through: int | None = None) -> DataFrame:
        versions = (
            [through]
            if through is not None and self.has(through)
            else self._versions("snapshot", through)
        )
        return self._read("snapshot", versions[-1:]).drop("snapshot")

    def require(self, description: str) -> DataFrame:
        """Read the table, raising if it has no versions so that a wrong path is not mistaken for an empty table."""
        if self.last_version() is None:
            raise FileNotFoundError(f"no {description} at {self.folder.path}")
        return self.read()


class StateTable(SnapshotTable):
    """A snapshot table for streaming state, replaced in every micro-batch.

    Only the last ``KEPT_SNAPSHOTS`` snapshots written by this instance are retained. Snapshots from
    earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._own: deque[int] = deque()

    def replace(
        self, df: DataFrame, version: int | None = None, unless_empty: bool = False
    ) -> bool:
        version = self.next_version() if version is None else version
        if not super().replace(df, version, unless_empty):
            return False
        self._own.append(version)
        if len(self._own) > KEPT_SNAPSHOTS:
            self._part("snapshot", self._own.popleft()).remove()
        return True


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key. Upserts write deltas that readers apply to the base snapshot."""

    kinds = ("snapshot", "changes")

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_when: str = "false",
        signature: str | None = None,
    ) -> bool:
        """Insert, replace or delete whole rows. Keys in ``df`` must be unique and non-null."""
        if self.last_version() is None or (
            version is not None and self._part("snapshot", version).exists()
        ):
            inserts = df.filter(f"NOT ({delete_when})").select(self.columns)
            return self._write(inserts, "snapshot", version, signature=signature)
        changes = df.select(*self.columns, expr(delete_when).alias("deleted"))
        return self._write(changes, "changes", version, signature=signature)

    def _current_parts(self, through: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions after it."""
        for version in (
            range(through, through - COMPACT_EVERY - 1, -1)
            if through is not None
            else ()
        ):
            if self._part("snapshot", version).exists():
                return [version], list(range(version + 1, through + 1))
            if not self._part("changes", version).exists():
                break
        base = self._versions("snapshot", through)[-1:]
        return base, [
            version
            for version in self._versions("changes", through)
            if not base or version > base[0]
        ]

    def read(self, through: int | None = None) -> DataFrame:
        base, change_versions = self._current_parts(through)
        snapshot = self._read("snapshot", base).drop("snapshot")
        changes = self._read_changes(change_versions)
        if len(change_versions) > 1:
            changes = last_by(changes, self.keys, "changes")
        unchanged = snapshot.join(changes, self.keys, "left_anti")
        return changes.filter("NOT deleted").select(self.columns).unionByName(unchanged)

    def read_batch(self, version: int) -> DataFrame:
        """Return the rows inserted or replaced by a single upsert."""
        if not self._part("changes", version).exists():
            return self._read("snapshot", [version]).drop("snapshot")
        return self._read_changes([version]).filter("NOT deleted").select(self.columns)

    def _read_changes(self, versions: Sequence[int]) -> DataFrame:
        return self._read("changes", versions, f"{self.schema}, deleted BOOLEAN")

    def compact(self) -> bool:
        """Merge accumulated changes into a snapshot to speed up reads. Safe to run concurrently with the writer."""
        version = self.last_version()
        return version is not None and self.replace(self.read(version), version)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write a report as the latest JSON Lines snapshot under ``path`` and return the stored copy."""
    table = SnapshotTable(df.sparkSession, path, df.schema.toNullable().toDDL(), "json")
    table.replace(df)
    return table.read()
