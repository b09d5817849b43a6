"""File and directory operations on the session's configured Hadoop file system."""

from __future__ import annotations

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "/_SUCCESS"


class Folder:
    """A fully qualified path on a Hadoop file system. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._jvm = spark._jvm
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def url(self) -> str:
        """The fully qualified URI, which resolves to the same location in every session and executor."""
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetch all paths as one string, because a Py4J round trip costs far more than listing an entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        with closing(self._files.create(self._path, False)) as file:
            file.write(text.encode())

    def add_folder(self, name: str) -> None:
        """Create an empty subdirectory, including any missing parents."""
        self._files.mkdirs(self._path.suffix(f"/{name}"))

    def is_finished(self) -> bool:
        """Return whether the directory contains a ``_SUCCESS`` marker."""
        return self._files.exists(self._path.suffix(_SUCCESS_MARKER))

    def mark_finished(self) -> None:
        """Create the ``_SUCCESS`` marker, which Spark omits under some configurations."""
        self._files.createNewFile(self._path.suffix(_SUCCESS_MARKER))
