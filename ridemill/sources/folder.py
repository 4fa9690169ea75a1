"""Metadata and small-file operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. Names are relative to it; nothing is ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._filesystem = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._filesystem.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._filesystem.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        matches = self._filesystem.globStatus(self._path(pattern)) or ()
        return [status.getPath().getName() for status in matches]

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._filesystem.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Encode ``text`` as UTF-8 and write it with ``publish_bytes``."""
        return self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Write a small file under a temporary name, then rename it to avoid partial reads.

        Returns False if ``name`` already exists.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._filesystem.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry unless the target exists, and return whether it was renamed.

        Concurrent renames to the same target are safe only on file systems whose rename never
        overwrites, such as HDFS. Local disks and most object stores do not guarantee this.
        """
        target = self._path(new_name)
        if self._filesystem.exists(target):
            return False
        self._filesystem.mkdirs(target.getParent())
        return self._filesystem.rename(self._path(name), target)
