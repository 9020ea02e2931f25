"""Directory operations on whichever Hadoop file system Spark is configured for.

Outputs are written to a hidden staging directory and committed by rename, so readers never see partial writes.
As with streaming checkpoints, this requires a file system with atomic directory renames.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Fetch the listing as one string, "{uri,uri}": a Py4J call per entry would take seconds on a long-lived table.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        scheme = listing.partition(":")[0]
        names = (uri.rpartition("/")[2] for uri in listing.split(f",{scheme}:") if uri)
        return sorted(name for name in names if name.startswith(prefix))

    def draft(self) -> "Folder":
        """Return a unique staging path inside this directory that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: "Folder") -> None:
        """Commit staged output by renaming it to ``target``."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"cannot publish {target.path}; is another job writing to the same table?"
            )

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories written by this process."""
        self._files.delete(self._location, True)

    def write_once(self, name: str, text: str) -> None:
        """Create a small text file if it does not already exist."""
        if (self / name).exists():
            return
        staging_file = self.draft()
        stream = self._files.create(staging_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.publish_as(self / name)
