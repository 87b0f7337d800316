"""Directory operations on any file system supported by Spark (HDFS, object stores, local disk).

PySpark has no file system API, so this is the only module that calls into the JVM.
"""

from __future__ import annotations

import json
import uuid
from functools import cached_property, lru_cache

from pyspark.sql import SparkSession


class Folder:
    """A path with the few metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_temporary = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the sorted full paths."""
        statuses = self._file_system.globStatus(self._path(".")) or []
        return sorted(status.getPath().toString() for status in statuses)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder does not exist."""
        return [path.rpartition("/")[2] for path in (self / pattern).matches()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, if any."""
        statuses = self._file_system.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._path(f"pending-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion on application exit."""
        path = self._path(".")
        if self._file_system.exists(path):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(path)
        self._file_system.deleteOnExit(path)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete this temporary folder before application exit. Only the instance that created it may do so."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not created as a temporary folder")
        self._file_system.delete(self._path("."), True)
        self._is_temporary = False

    def _path(self, name: str):
        return _get_hadoop_path_and_conf(self.spark)[0](f"{self.path}/{name}")

    @cached_property
    def _file_system(self):
        return self._path(".").getFileSystem(_get_hadoop_path_and_conf(self.spark)[1])


class Journal:
    """A small state store with atomic commits, backed by numbered JSON files. The latest holds the current state."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._last_read = 0

    def latest(self) -> dict | None:
        """Return the current state, or None if the journal is empty."""
        name = self.folder.last_name("*.json")
        self._last_read = int(name.removesuffix(".json")) if name else 0
        return json.loads(self.folder.read_text(name)) if name else None

    def add(self, state: dict) -> None:
        """Commit the next version. Fails if another writer has committed since this instance last read or wrote."""
        self.folder.publish_text(
            f"{self._last_read + 1:012d}.json", json.dumps(state, indent=1)
        )
        self._last_read += 1


@lru_cache(maxsize=4)
def _get_hadoop_path_and_conf(spark: SparkSession):
    """Return the Hadoop ``Path`` class and the Hadoop configuration that Spark uses to open files."""
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )
