"""Utilities for folders and marker files on any Hadoop-compatible file system."""

import re
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from wickline.session import setting


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self.name = self.uri.rpartition("/")[2]

    def __truediv__(self, name: object) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching the glob ``pattern``, relative to this folder."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        entries = self._fs.globStatus(self._make_path(f"{escaped_uri}/{pattern}")) or ()
        return [
            entry.getPath().toString().removeprefix(f"{self.uri}/") for entry in entries
        ]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        entries = self._fs.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def holds_data(self) -> bool:
        """Return whether the folder contains a non-hidden entry that Spark would read."""
        if not self.exists():
            return False
        entries = self._fs.listStatus(self._path)
        return any(
            not entry.getPath().getName().startswith(("_", ".")) for entry in entries
        )

    def holds_uncommitted_files(self) -> bool:
        """Return whether a writer failed before job commit and left a ``_temporary`` folder here.

        The next Hadoop commit to this folder also publishes the failed job's completed task files. A writer
        that deduplicates against existing rows must trigger that commit first with an empty append.
        """
        return (self / "_temporary").exists()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create or overwrite an empty marker file, creating parent folders as needed."""
        self._fs.create(self._path, True).close()


class ManagedFolder(Location):
    """A folder or file with a unique random name. This package only deletes paths of this type."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent._spark, f"{parent.uri}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def enable_timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps with min/max statistics, which Spark's default encoding lacks."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
