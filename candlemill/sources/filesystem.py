"""Directory listing and control file I/O for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, filterfalse
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def location(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def require(self) -> Self:
        """Return ``self``, or raise ``FileNotFoundError`` if the path does not exist."""
        if not self._system.exists(self._hadoop_path(self.path)):
            raise FileNotFoundError(f"no such folder: {self.path}")
        return self

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._hadoop_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._system.getContentSummary(self._hadoop_path(self.path)).getLength()

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists in this directory."""
        return self._system.exists(self._hadoop_path(self.path, name))

    def names(self, prefix: str, changed_after: float | None = None) -> list[str]:
        """List the entry names that start with ``prefix``.

        If ``changed_after`` (epoch seconds) is given, include only entries modified after it.
        """
        path = self._hadoop_path(self.path)
        if not self._system.exists(path):
            return []
        statuses = self._system.listStatus(path, self._hadoop.GlobFilter(f"{prefix}*"))
        if changed_after is not None:
            recent = (
                s for s in statuses if s.getModificationTime() > 1000 * changed_after
            )
            return [status.getPath().getName() for status in recent]
        # Fetch all paths as a single string to avoid several Py4J calls per entry.
        paths = self._jvm.scala.Predef.genericWrapArray(
            self._hadoop.FileUtil.stat2Paths(statuses)
        )
        return [
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.contains(name):
            return ""
        stream = self._system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._hadoop_path(self.path, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def name_files(self, pattern: str, stem: str) -> None:
        """Rename each glob match to the first unused ``stem[-N].parquet`` in its directory."""
        for status in (
            self._system.globStatus(self._hadoop_path(self.path, pattern)) or ()
        ):
            source = status.getPath()
            names = (f"{stem}-{index}" if index else stem for index in count())
            targets = (
                self._hadoop_path(source.getParent(), f"{name}.parquet")
                for name in names
            )
            if not self._system.rename(
                source, next(filterfalse(self._system.exists, targets))
            ):
                raise OSError(f"could not rename {source.toString()}")

    @contextmanager
    def temporary_entry(self, prefix: str) -> Iterator[str]:
        """Yield a unique name and delete any file or directory with that name on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._hadoop_path(self.path, name), True)
