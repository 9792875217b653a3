"""Basic file operations through the Hadoop FileSystem API."""

import time
from collections.abc import Iterator

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def is_mounted(self) -> bool:
        """Return whether the path uses the local ``file`` scheme."""
        return self._files.getUri().getScheme() == "file"

    def is_complete(self) -> bool:
        """Return whether the directory contains a completion marker."""
        return (self / _COMPLETE).exists()

    def mark_complete(self) -> None:
        (self / _COMPLETE).write_text("")

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def matches(self) -> Iterator[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return (
            entry.getPath().toString()
            for entry in self._files.globStatus(self._path) or []
        )

    def touch(self) -> bool:
        """Set a modification time later than any previous call's; return whether it took effect."""
        time.sleep(0.001)
        now_ms = time.time_ns() // 1_000_000
        self._files.setTimes(self._path, now_ms, -1)
        return self._files.getFileStatus(self._path).getModificationTime() == now_ms

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small file atomically by renaming a temporary file into place."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self._spark, f"{parent}/_{name}.draft")
        stream = self._files.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A directory created and owned by this process. Only owned directories may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory, marker first, so a partial delete never looks complete."""
        self._files.delete((self / _COMPLETE)._path, False)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
