"""Executor-side file I/O on shared storage, for cases Spark's built-in data sources cannot handle.

Spark ignores file names that start with an underscore and does not allow custom output file names.
"""

from __future__ import annotations

import io
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from intentscope.session import task_count
from intentscope.sources.folders import StoragePath

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileEntry(NamedTuple):
    """A file with its size and modification time, or a directory, which has neither."""

    path: str
    size: int | None = None
    micros: int | None = None

    @property
    def is_folder(self) -> bool:
        return self.size is None


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI. Raise `FileExistsError` if it is not empty."""
    directory = StoragePath(spark, path)
    if directory.names():
        raise FileExistsError(path)
    directory.make_folder()
    return directory.uri()


def repartition_files(files_df: DataFrame, count: int | None = None) -> DataFrame:
    """Repartition a file listing evenly; based on its size alone it would get a single task.

    Pass the row ``count``, if known, to avoid creating more partitions than rows.
    """
    spark = files_df.sparkSession
    num_tasks = max(
        task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return files_df.repartition(
        num_tasks if count is None else max(1, min(count, num_tasks))
    )


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task that is stable across retries."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:07d}{suffix}"


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` once it is complete.

    A failed task leaves at most a hidden temporary file, and a retry rewrites the same content.
    """
    fs, path = _resolve(uri)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


def exists(uri: str) -> bool:
    fs, path = _resolve(uri)
    return fs.get_file_info(path).type != FileType.NotFound


def read_lines_in_range(uri: str, start: int, end: int) -> tuple[int, bytes]:
    """Return the offset and content of the complete lines that start within a byte range."""
    with io.BufferedReader(open_file(uri)) as file:
        if start:
            file.seek(start - 1)
            file.readline(end - start + 1)
        offset = file.tell()
        lines = file.read(end - offset)
        if lines and not lines.endswith(b"\n"):
            lines += file.readline()
    return offset, lines


def entries(
    root: str, folder: str = "", suffix: str | tuple[str, ...] = ""
) -> Iterator[FileEntry]:
    """List the subdirectories of ``folder`` and its files ending in ``suffix``, non-recursively.

    Paths are relative to ``root``. Yields nothing if ``folder`` is not a directory.
    """
    prefix = f"{folder}/" if folder else ""
    fs, path = _resolve(f"{root}/{folder}".rstrip("/"))
    if fs.get_file_info(path).type == FileType.Directory:
        is_local = isinstance(fs, LocalFileSystem)
        listing = (
            _list_local_entries(path, suffix)
            if is_local
            else _list_remote_entries(fs, path, suffix)
        )
        yield from (entry._replace(path=prefix + entry.path) for entry in listing)


def _list_local_entries(
    path: str, suffix: str | tuple[str, ...]
) -> Iterator[FileEntry]:
    """List a local directory lazily; Arrow would load the entire listing into memory."""
    with os.scandir(path) as listing:
        for entry in listing:
            if entry.is_dir():
                yield FileEntry(entry.name)
            elif entry.name.endswith(suffix):
                with suppress(FileNotFoundError):
                    yield FileEntry(
                        entry.name,
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns // 1_000,
                    )


def _list_remote_entries(
    fs: FileSystem, path: str, suffix: str | tuple[str, ...]
) -> Iterator[FileEntry]:
    for entry in fs.get_file_info(FileSelector(path)):
        if entry.type == FileType.Directory:
            yield FileEntry(entry.base_name)
        elif entry.base_name.endswith(suffix):
            yield FileEntry(entry.base_name, entry.size, entry.mtime_ns // 1_000)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
