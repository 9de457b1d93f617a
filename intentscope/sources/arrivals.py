"""A streaming source for new files in a root's subdirectories, regardless of name or age.

Spark's built-in file source ignores names that start with ``_`` or ``.``. This source records each
trigger's new files in a numbered manifest (a *delivery*) in a write-ahead log before reporting them
to Spark. The offset is the manifest count, so a batch replayed after a restart gets the same files
even if more have arrived. The stream contains paths, not contents: tasks open the files later.

As with Spark's source, files must appear atomically via rename, and directories are listed on the
driver. The reader keeps 16 bytes per known file and at most one manifest's worth of paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from intentscope.sources.folders import StoragePath
from intentscope.sources.task_files import (
    FileEntry,
    entries,
    exists,
    open_file,
    published,
)
from intentscope.sources.trees import ENTRY_SCHEMA, entry_batch, entries_to_files

_DIGEST_BYTES = 16


def stream_new_files(
    spark: SparkSession, root: str, suffix: str, log: str, files_per_batch: int
) -> DataFrame:
    """Stream each ``<root>/<folder>/<name><suffix>`` file once, with the schema of `list_tree`.

    ``log`` must outlive the query's checkpoint, and only one query may use it at a time.
    """
    uri = StoragePath(spark, root).uri()
    spark.dataSource.register(FileArrivalSource)
    reader = spark.readStream.format(FileArrivalSource.name()).options(
        root=uri,
        suffix=suffix,
        log=StoragePath(spark, log).uri(),
        files_per_batch=files_per_batch,
    )
    return entries_to_files(reader.load(), uri)


class FileArrivalSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "intentscope_arrivals"

    def schema(self) -> str:
        return ENTRY_SCHEMA

    def streamReader(self, schema: object) -> FileArrivalReader:
        root, suffix, log = (self.options[name] for name in ("root", "suffix", "log"))
        return FileArrivalReader(
            root, suffix, log, int(self.options["files_per_batch"])
        )


class FileArrivalReader(DataSourceStreamReader):
    def __init__(self, root: str, suffix: str, log: str, files_per_batch: int) -> None:
        self.root = root
        self.suffix = suffix
        self.log = log
        self.files_per_batch = files_per_batch
        self._deliveries = 0
        self._known = _hash_paths([])
        self._backlog: Iterator[FileEntry] = iter(())

    def initialOffset(self) -> dict:
        return {"deliveries": 0}

    def latestOffset(self) -> dict:
        """Log a new manifest if files are pending. A backlog is listed once, not per batch."""
        self._read_log()
        if not (new_files := list(islice(self._backlog, self.files_per_batch))):
            self._backlog = self._unknown_files()
            new_files = list(islice(self._backlog, self.files_per_batch))
        if new_files:
            with published(self._delivery(self._deliveries)) as file:
                pq.write_table(pa.table(entry_batch(new_files)), file)
            self._read_log()
        return {"deliveries": self._deliveries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["deliveries"] < start["deliveries"]:
            raise ValueError(
                f"{self.log} lacks deliveries that the checkpoint has seen"
            )
        return [
            InputPartition(offset)
            for offset in range(start["deliveries"], end["deliveries"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with open_file(self._delivery(partition.value)) as file:
            yield from pq.ParquetFile(file).iter_batches()

    def _delivery(self, offset: int) -> str:
        return f"{self.log}/delivery-{offset:09d}.parquet"

    def _read_log(self) -> None:
        """Index the file paths in unread manifests. After a restart, this replays the whole log."""
        digest_batches = []
        while exists(self._delivery(self._deliveries)):
            for batch in self.read(InputPartition(self._deliveries)):
                digest_batches.append(_hash_paths(batch["path"].to_pylist()))
            self._deliveries += 1
        if digest_batches:
            new_digests = np.sort(np.concatenate(digest_batches))
            self._known = np.insert(
                self._known, self._known.searchsorted(new_digests), new_digests
            )

    def _unknown_files(self) -> Iterator[FileEntry]:
        subdirs = (
            entry.path
            for entry in entries(self.root, "", self.suffix)
            if entry.is_folder
        )
        listing = (
            entry
            for subdir in subdirs
            for entry in entries(self.root, subdir, self.suffix)
        )
        files = (entry for entry in listing if not entry.is_folder)
        for batch in batched(files, self.files_per_batch):
            digests = _hash_paths(entry.path for entry in batch)
            is_new = self._known.searchsorted(digests) == self._known.searchsorted(
                digests, "right"
            )
            yield from compress(batch, is_new)


def _hash_paths(paths: Iterable[str]) -> np.ndarray:
    digests = [
        hashlib.blake2b(path.encode(), digest_size=_DIGEST_BYTES).digest()
        for path in paths
    ]
    return np.array(digests, f"S{_DIGEST_BYTES}")
