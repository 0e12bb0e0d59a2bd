"""File operations on any file system Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    size: int
    changed_at: int
    is_folder: bool

    @classmethod
    def of(cls, status: Any) -> FileEntry:
        path = status.getPath().toString()
        return cls(
            path, status.getLen(), status.getModificationTime(), status.isDirectory()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def hidden(self) -> bool:
        """Whether Spark's file readers skip this entry."""
        return self.name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def has_entries(self, directory: str) -> bool:
        return (
            self.exists(directory)
            and self._files.listStatusIterator(self._path(directory)).hasNext()
        )

    def entry(self, path: str) -> FileEntry:
        return FileEntry.of(self._files.getFileStatus(self._path(path)))

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory. A file returns its own entry, and a missing path an empty list."""
        statuses = self._files.listStatus(self._path(path)) if self.exists(path) else []
        return [FileEntry.of(status) for status in statuses]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, path: str, num_bytes: int) -> bytes:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file via a staging file. Never overwrites an existing file."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, path)

    def create_folder(
        self, path: str, write_fn: Callable[[str], None]
    ) -> Callable[[], object]:
        """Atomically create a directory with the output of ``write_fn``. Never overwrites.

        Returns a callback that deletes the new directory.
        """
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        self.move(staging_path, path)
        return lambda: self._files.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named directory under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)
