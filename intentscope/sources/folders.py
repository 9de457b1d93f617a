"""File system operations not exposed by Spark's readers and writers. None of them deletes files."""

from __future__ import annotations

import copy
import re

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = path.rstrip("/")
        self._path = self._to_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        child._path = self._to_path(child.path)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of entries named ``<prefix><number>``."""
        names = (name for name in self.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matches = self._fs.globStatus(self._to_path(f"{escaped_path}/{pattern}"))
        return sorted(entry.getPath().toString() for entry in matches or ())

    def read(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
