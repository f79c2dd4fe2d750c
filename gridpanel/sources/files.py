"""Path utilities and small state files for any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system, such as local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: Location | str) -> Location:
        """Resolve a path against the session's default file system."""
        if isinstance(path, Location):
            return path
        unqualified = cls(spark, str(path))
        return cls(
            spark, unqualified._system.makeQualified(unqualified._path).toString()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """List this directory's entry names on the driver. Use only for small directories."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def modified(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def resolved(self) -> Location:
        """Resolve this path through any mount table to its backing file system. It must exist."""
        return Location(self.spark, self._system.resolvePath(self._path).toString())

    def make(self) -> Location:
        self._system.mkdirs(self._path)
        return self

    def unique_child(self, prefix: str) -> Location:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def temporary_child(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.unique_child(prefix).make()
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def scoped_child(self, prefix: str) -> Iterator[Location]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        child = self.unique_child(prefix).make()
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file. The target must not exist."""
        target.parent.make()
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a JSON file by renaming a temporary file, so partial writes are never visible."""
        temp_file = self.parent.unique_child("_draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Journal:
    """A log of small, versioned JSON files whose latest entry is the current state.

    The log is append-only, so a crash leaves either the old state or the new one.
    """

    folder: Location

    def last(self) -> tuple[int, Any]:
        """Return the latest entry's version and value, or ``(0, None)`` if the log is empty."""
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._entry(n).exists(),
        )
        return version, self._entry(version).read_json() if version else None

    def add(self, version: int, value: Any) -> None:
        """Write the next entry; raise ``FileExistsError`` if another writer committed it first."""
        self._entry(version).create_json(value)

    def append(self, value: Any) -> None:
        """Append an entry with the next version number."""
        self.add(self.last()[0] + 1, value)

    def modified(self) -> int:
        """Return the latest entry's modification time in epoch milliseconds."""
        return self._entry(self.last()[0]).modified()

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
