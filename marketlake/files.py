"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class OwnedDirectory:
    """A directory created by this run, with a `release` callback for cleanup."""

    path: str
    release: Callable[[], None]


class FileSystemClient:
    """Client for the file system containing `location`. Intended for marker files and directories, not data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_new_folder(self, parent: str, prefix: str) -> OwnedDirectory:
        """Create an empty, uniquely named directory in `parent`. Releasing it deletes only that directory."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(directory)

        def release() -> None:
            self._system.delete(self._path(directory), True)
            self._system.cancelDeleteOnExit(self._path(directory))

        return OwnedDirectory(directory, release)

    def make_scratch_folder(self, parent: str) -> OwnedDirectory:
        """Create a temporary directory in `parent` that is deleted on application exit, unless released earlier."""
        directory = self.make_new_folder(parent, "scratch-")
        self._system.deleteOnExit(self._path(directory.path))
        return directory

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        return sorted(status.getPath().toString() for status in self._glob(pattern))

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._glob(pattern))

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode("utf-8")

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot create {target}: is another job writing it?")

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
