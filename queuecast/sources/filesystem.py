"""Folder listings and marker files on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder identified by a path or URI. Used for metadata operations only, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_of(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._child(""))

    def size_of(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._child(name)).getLen()

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the relative paths that match ``pattern``, in descending order. All are fetched in one call."""
        matches = self._fs.globStatus(
            self._path_of(f"{escape_glob(self.uri)}/{pattern}")
        )
        if not matches:
            return iter(())
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(self._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return iter(
            sorted(
                (path[len(self.uri) + 1 :] for path in joined_paths.split("\0")),
                reverse=True,
            )
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._draft_beside(name)
        self._create(temp_path, text)
        if self.exists(name) or not self._fs.rename(
            self._child(temp_path), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def claim(self, name: str, file_name: str, text: str = "") -> bool:
        """Try to atomically create the subfolder ``name`` with one small file, and return whether it succeeded.

        Among concurrent callers with distinct file names, exactly one succeeds. A file rename may overwrite its
        target, but a folder rename never replaces a non-empty folder.
        """
        temp_dir = self._draft_beside(name)
        self._create(f"{temp_dir}/{file_name}", text)
        if not self.exists(name):
            self._fs.rename(self._child(temp_dir), self._child(name))
        return self.exists(f"{name}/{file_name}")

    def move(self, name: str, target_dir: str) -> None:
        """Move an entry into an existing subfolder."""
        if not self._fs.rename(
            self._child(name), self._child(f"{target_dir}/{name.rpartition('/')[2]}")
        ):
            raise OSError(f"{self.uri}/{name} could not be moved into {target_dir}")

    def _draft_beside(self, name: str) -> str:
        return f"{name.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"

    def _create(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
