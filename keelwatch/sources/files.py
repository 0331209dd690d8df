"""Directory listings and small marker files on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> Location:
        """Return the fully qualified location, with scheme and absolute path."""
        file_system, path = self._resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        file_system, pattern = self._resolve()
        return [
            match.getPath().toString()
            for match in file_system.globStatus(pattern) or []
        ]

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this directory."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str | None:
        """Return the file's contents, or None if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write `text` to the file, creating or overwriting it."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = ManagedFolder(self)
        try:
            yield temp_dir.location
        finally:
            temp_dir.remove(temp_dir.location)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder:
    """A uniquely named directory owned by this run. The library never deletes outside of one."""

    def __init__(self, parent: Location):
        self.location = (parent / f"keelwatch-{uuid.uuid4().hex}").absolute()

    def holds(self, other: Location) -> bool:
        """Return whether `other` is this directory or a path under it."""
        return f"{other.absolute().path}/".startswith(f"{self.location.path}/")

    def remove(self, target: Location) -> None:
        """Recursively delete `target`, which must be this directory or a path under it."""
        if not self.holds(target):
            raise ValueError(f"{target.path} was not made by this run")
        file_system, path = target._resolve()
        file_system.delete(path, True)
