"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class AtomicDirectory:
    """A directory with atomic writes: each entry is staged under a hidden name and then renamed.

    Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
    An instance only deletes entries that it created.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._files.mkdirs(self._to_path(self.path))

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of an entry, or of the directory itself if no name is given."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def draft(self) -> str:
        """Return a unique staging name that readers of the directory ignore."""
        name = f"_draft-{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged entry to its final name, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise OSError(
                f"Cannot publish {self.path_of(name)}; is another job writing there?"
            )
        self._created.discard(staging_name)
        self._created.add(name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._created:
            self._files.delete(self._entry(name), True)
            self._created.discard(name)

    def write_bytes(self, name: str, content: bytes) -> None:
        staging_name = self.draft()
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def settled(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the persisted value, computing and writing it only on first use."""
        if not self.exists(name):
            self.write_json(name, compute_value())
        return self.read_json(name)

    def _entry(self, name: str) -> Any:
        return self._to_path(self.path_of(name))
