"""Directory operations built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from functools import cached_property
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
"""Writer options that skip the `_SUCCESS` marker, for directories that are only read after the write returns."""

_RENAME_LOCK = Lock()


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's readers skip the file as hidden."""
    parts = relative_path.split("/")
    return any(
        part[0] == "."
        or (part[0] == "_" and "=" not in part)
        or part.endswith("._COPYING_")
        for part in parts
    )


class StoragePath:
    """A file or directory on shared storage, with an interface similar to `pathlib.Path`."""

    def __init__(self, file_system: JavaObject, path_class: type, text: str) -> None:
        self._fs = file_system
        self._path_class = path_class
        self._text = text

    @staticmethod
    def of(spark: SparkSession, path: str) -> StoragePath:
        """Resolve `path` on the file system for its URI scheme, falling back to the session default."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return StoragePath(
            file_system, path_class, file_system.makeQualified(hadoop_path).toString()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._fs, self._path_class, f"{self._text}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._path_class(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self._fs, self._path_class, self._text.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> dict[str, int]:
        """List files recursively, including hidden ones, as a mapping of relative path to size in bytes."""
        file_sizes = {}
        for status in self._fs.listStatus(self._path):
            name = status.getPath().getName()
            if status.isDirectory():
                file_sizes |= {
                    f"{name}/{file}": size
                    for file, size in (self / name).files().items()
                }
            else:
                file_sizes[name] = status.getLen()
        return file_sizes

    def matches(self) -> list[StoragePath]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._fs.globStatus(self._path) or ()
        return [
            StoragePath(self._fs, self._path_class, status.getPath().toString())
            for status in statuses
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = StoragePath(
            self._fs, self._path_class, f"{self._text}.{uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: StoragePath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def move_files(self, target: StoragePath) -> None:
        """Recursively move this directory's files into `target`, preserving their relative paths.

        A subdirectory missing from `target` is moved with a single rename. Nothing is overwritten. A destination file
        of the same size is treated as already moved, since an object store rename can be interrupted between the
        copy and the delete.
        """
        target.make_folder()
        for name in self.names():
            try:
                (self / name)._move(target / name)
            except (OSError, Py4JJavaError):
                # A missing source means another process is completing the same move.
                if (self / name).exists():
                    raise

    def _move(self, destination: StoragePath) -> None:
        status = self._status()
        with _RENAME_LOCK:
            if not destination.exists():
                self.rename(destination)
                # If another process created the destination concurrently, the rename nested this directory inside it.
                if not (status.isDirectory() and (destination / self.name).exists()):
                    return
                (destination / self.name).rename(self)
        if status.isDirectory():
            self.move_files(destination)
        elif status.getLen() != destination._status().getLen():
            raise FileExistsError(f"{destination} exists and is not a copy of {self}")

    def _status(self) -> JavaObject:
        return self._fs.getFileStatus(self._path)


class OwnedFolder(StoragePath):
    """A newly created, uniquely named directory. This is the only path type that supports deletion."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(
            parent._fs, parent._path_class, f"{parent}/{prefix}-{uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
