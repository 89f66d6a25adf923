"""File utilities for any Hadoop-compatible file system that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        """Resolve ``name`` against this directory. Absolute paths are left unchanged."""
        return self._child(name).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def names(self, name: str) -> list[str]:
        """List the entries of a subdirectory, excluding hidden ones."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(self / new_name)


class OwnedDirectory(HadoopDirectory):
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._root)

    def discard(self) -> None:
        self._fs.delete(self._root, True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
