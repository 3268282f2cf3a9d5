"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the directory, or a path within it, exists."""
        return self._fs.exists(self._at(relative_path))

    def size(self, relative_path: str = "") -> int:
        """Return the total size in bytes of a file or directory."""
        return self._fs.getContentSummary(self._at(relative_path)).getLength()

    def subfolders(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the subdirectories that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        paths = [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, relative_path: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(relative_path) or not self._fs.rename(
            temp_path, self._at(relative_path)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{relative_path}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
