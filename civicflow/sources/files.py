"""File operations through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}" if name else self.root

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the entry exists and is a file."""
        return self._fs.isFile(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [
            _name(status, pattern)
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def size(self, name: str = "") -> int:
        """Return the recursive size of an entry in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make(self, name: str = "") -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename a completed entry to its final name, failing if the target exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_name) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(
                f"cannot move {self.path(name)} to {self.path(new_name)}"
            )

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))


class Workspace(Folder):
    """A directory where this run creates uniquely named entries and can delete only those."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._made: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned by this workspace."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def note_made(self, *names: str) -> None:
        """Register the names that this workspace's entries have, or will have, after a move."""
        self._made.update(names)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging name that Parquet readers ignore, and delete any leftovers on exit."""
        name = self.new_name("_draft-")
        try:
            yield name
        finally:
            self.discard(name)

    def discard(self, name: str) -> None:
        """Delete an entry owned by this workspace, or a path under one. Ignore any other path."""
        parts = name.split("/")
        path_prefixes = ("/".join(parts[: depth + 1]) for depth in range(len(parts)))
        if ".." not in parts and not self._made.isdisjoint(path_prefixes):
            self._fs.delete(self._at(name), True)
            self._made.discard(name)

    def temporary(self, prefix: str) -> str:
        """Create a directory that is deleted when the Spark application exits; return its path."""
        name = self.new_name(prefix)
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return self.path(name)


def _name(status: JavaObject, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
