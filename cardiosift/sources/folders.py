"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The Arrow-compatible URI, resolved through any mount table. The directory must exist."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self._files.resolvePath(self._at()).toUri().toASCIIString(),
        ).rstrip("/")

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme, independent of the default file system and working directory."""
        return self._files.makeQualified(self._at()).toString()

    def create(self) -> None:
        self._files.mkdirs(self._at())

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """What the folder holds, in ascending order; nothing if it doesn't exist."""
        if not self._files.exists(self._at()):
            return []
        # Fetch the listing as one string, since each extra JVM call would cost as much as the whole transfer.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at())
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._files.globStatus(self._at(pattern)) or ())

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        self._files.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._at(f"{name}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"Could not put {self.path}/{name} in place.")

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
