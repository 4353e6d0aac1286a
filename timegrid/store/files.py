"""File operations used by store tables, implemented on Spark's Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

# File systems with an atomic directory rename, where only one of two concurrent writers can succeed.
ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "swebhdfs", "viewfs", "webhdfs")


class Folder:
    """A directory on a Hadoop file system. All methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def locate(self, relative_path: str) -> str:
        """Resolve a path against the root. A path that already has a scheme is returned unchanged."""
        return self._path(relative_path).toString()

    def qualified(self) -> str:
        """Return the fully qualified path of this directory, including its scheme."""
        return self._system.makeQualified(self._path_class(self.root)).toString()

    def exists(self, relative_path: str) -> bool:
        """Return True if the file or directory exists."""
        return self._system.exists(self._path(relative_path))

    def names_in(self, relative_path: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(relative_path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def changed_before(self, relative_path: str, cutoff: datetime) -> list[str]:
        """Return the names of a directory's entries that were last modified at or before ``cutoff``."""
        statuses = (
            self._system.listStatus(self._path(relative_path))
            if self.exists(relative_path)
            else []
        )
        cutoff_ms = cutoff.timestamp() * 1000
        return [
            status.getPath().getName()
            for status in statuses
            if status.getModificationTime() <= cutoff_ms
        ]

    def require_atomic_rename(self) -> None:
        """Raise on a file system, such as an object store, where ``claim`` could succeed for two concurrent writers."""
        scheme = self._system.getUri().getScheme()
        if scheme not in ATOMIC_RENAME_SCHEMES:
            raise OSError(
                f"A table cannot be changed safely on {scheme}://, which has no atomic folder rename."
            )

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(relative_path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def claim(self, relative_path: str, text: str) -> bool:
        """Atomically create a text file and its parent directory. Return False if another writer created it first.

        The directory is written under a temporary name and then renamed. On POSIX file systems and HDFS, a rename never
        overwrites a non-empty directory: it either fails or moves the temporary directory inside the existing one.
        """
        self.require_atomic_rename()
        target_dir, file_name = posixpath.split(relative_path)
        temp_name = f".draft-{uuid.uuid4().hex}"
        temp_dir = posixpath.join(posixpath.dirname(target_dir), temp_name)
        stream = self._system.create(self._path(f"{temp_dir}/{file_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

        renamed = self._system.rename(self._path(temp_dir), self._path(target_dir))
        if not self.exists(relative_path):
            raise OSError(f"Could not create {self.locate(relative_path)}.")
        leftover_dir = f"{target_dir}/{temp_name}" if renamed else temp_dir
        if not self.exists(leftover_dir):
            return True
        self._system.delete(self._path(leftover_dir), True)
        return False

    def _path(self, relative_path: str):
        return self._path_class(self.root, relative_path)
