"""File utilities that use the same file system Spark resolves for a path."""

from __future__ import annotations

import re
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper for a location's Hadoop file system, supporting any scheme and credentials configured in Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._path(directory)):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def size_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def new_folder(self, parent: str, prefix: str = "") -> UniqueFolder:
        return UniqueFolder(self, f"{parent}/{prefix}{uuid4().hex}")


class UniqueFolder:
    """A directory with a unique random name. These are the only paths this library ever deletes."""

    def __init__(self, files: HadoopFiles, path: str):
        self._files = files
        self.path = path

    def names(self) -> list[str]:
        return self._files.names(self.path)

    def discard(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)


class ArrowFileSystems:
    """Cache of Arrow file systems that Python tasks use to access paths from ``HadoopFiles.qualified``."""

    def __init__(self) -> None:
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified path to its file system and the path within that file system."""
        scheme, authority, uri_path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
        ).groups("")
        uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if uri not in self._opened:
            self._opened[uri] = fs.FileSystem.from_uri(uri)
        filesystem, base_path = self._opened[uri]
        return filesystem, base_path.rstrip("/") + uri_path
