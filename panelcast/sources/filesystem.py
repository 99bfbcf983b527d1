"""File system operations that Spark's readers and writers do not provide."""

import os
import re

from pyarrow import fs
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path. Also works on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


class FileSystem:
    """Wrapper around a path's Hadoop file system, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getLen()

    def names_starting(self, prefix: str) -> list[str]:
        """Return the names of the files and folders whose path starts with ``prefix``."""
        statuses = self._files.globStatus(self._path(escape_glob(prefix) + "*")) or []
        return [status.getPath().getName() for status in statuses]

    def rename(self, source: str, target: str) -> None:
        # Check the target first, because Hadoop would move the source into an existing target folder.
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")
