"""A write-ahead journal that lets running tasks persist paid model calls incrementally.

Spark commits a write only after its last task finishes, which can take days for model calls. Each
task therefore commits its own small Parquet files, called *pages*. Before sending a batch of calls,
it claims them in a page that also holds everything received since the previous page. Each page
also records the task's progress, so a retried task can resume from there.

A call is complete once its receipt is committed to a page. If a task fails, its claimed but
incomplete calls are resent: those that were in flight, plus at most one more batch.

A long run produces too many small files to list and open. Each task therefore writes its pages to
a sequence of directories and compacts each full directory into a single *segment* file, which
readers then use instead.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intentscope.session import materialize
from intentscope.sources.folders import StoragePath
from intentscope.sources.task_files import entries, open_file, published

Call = Mapping[str, Any]

# Flush a page early at roughly this size so an unbounded response cannot exhaust memory.
_PAGE_BYTES = 32 << 20
_ROW_BYTES = 300
# Compact a directory once it has this many pages or their total size reaches `_PAGE_BYTES`.
_PAGES_PER_SEGMENT = 256
_MAX_BROADCAST_ROWS = 1_000_000


class JournalRecord(NamedTuple):
    """A call's response line, or its receipt if ``seq`` is None. ``ts`` is in microseconds."""

    request_id: Any
    seq: int | None
    ts: int
    line: str | None
    http_status: int | None


@dataclass(frozen=True)
class CallJournal:
    """The journal under ``uri``. ``schema`` is `JournalRecord` plus ``question`` and ``kind``."""

    uri: str
    schema: StructType

    def page_schema(self) -> StructType:
        """Return the schema with an added ``sender`` column holding the task attempt ID."""
        return StructType(list(self.schema)).add("sender", "long")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``question``, ``line`` and ``receipt`` rows of each request's last completed call.

        Every other attempt is reduced to a single row of kind ``interrupted``.
        """
        names = {
            name
            for name in StoragePath(spark, self.uri).names()
            if name.startswith("task-")
        }
        paths = (
            f"{self.uri}/{name}"
            for name in sorted(names)
            if f"{name}.parquet" not in names
        )
        journal_df = spark.read.schema(self.page_schema()).parquet(
            *paths, recursiveFileLookup=True
        )
        claims_df = (
            journal_df.where("kind != 'line'")
            .groupBy("request_id")
            .agg(
                expr("collect_set(sender) AS senders"),
                expr("max(if(kind = 'receipt', sender, NULL)) AS last"),
            )
        )
        stale_df = materialize(
            claims_df.selectExpr(
                "request_id", "explode(array_except(senders, array(last))) AS sender"
            )
        )
        lookup_df = (
            broadcast(stale_df) if stale_df.count() <= _MAX_BROADCAST_ROWS else stale_df
        )
        interrupted_df = stale_df.withColumn("kind", lit("interrupted"))
        completed_df = journal_df.join(lookup_df, stale_df.columns, "left_anti")
        return completed_df.unionByName(interrupted_df, allowMissingColumns=True).drop(
            "sender"
        )


class TaskJournal:
    """Journal writer for the current task. Finished calls are committed within ``commit_sec``."""

    def __init__(
        self, journal: CallJournal, calls_per_commit: int, commit_sec: float
    ) -> None:
        context = TaskContext.get()
        self._uri = journal.uri
        self._task = f"task-{context.partitionId():05d}"
        self._sender = context.taskAttemptId()
        self._schema = to_arrow_schema(journal.page_schema())
        self._calls_per_commit = calls_per_commit
        self._commit_sec = commit_sec
        self._volume = 0
        self._volume_bytes = 0
        self._pages = []
        self._rows = []
        self._bytes = 0
        self._due = float("inf")
        self._claimed, self._unsettled = self._progress()

    def claim(self, calls: Iterable[Call]) -> Iterator[Call]:
        """Claim and yield pending calls. ``calls`` must be in the same order on every attempt."""
        claimed_count = self._claimed
        incomplete_ids = set(self._unsettled)
        pending_calls = (
            (position, call)
            for position, call in enumerate(calls, 1)
            if position > claimed_count or str(call["request_id"]) in incomplete_ids
        )
        for batch in batched(pending_calls, self._calls_per_commit):
            for position, call in batch:
                self._claimed = max(self._claimed, position)
                self._unsettled.add(str(call["request_id"]))
                self._add(
                    "question", request_id=call["request_id"], question=call["question"]
                )
            self.commit()
            yield from (call for _, call in batch)

    def record(self, record: JournalRecord) -> None:
        self._add("receipt" if record.seq is None else "line", **record._asdict())
        self._bytes += len(record.line or "")
        if record.seq is None:
            self._unsettled.discard(str(record.request_id))
            self._due = min(self._due, time.monotonic() + self._commit_sec)

    def commit_if_due(self) -> None:
        if self._bytes >= _PAGE_BYTES or time.monotonic() >= self._due:
            self.commit()

    def commit(self) -> None:
        if not self._rows:
            return
        progress = {"progress": json.dumps([self._claimed, sorted(self._unsettled)])}
        page = pa.Table.from_pylist(self._rows, self._schema.with_metadata(progress))
        segment_dir = f"{self._uri}/{self._task}-{self._sender:012d}-{self._volume:09d}"
        with published(f"{segment_dir}/{len(self._pages):09d}.parquet") as file:
            pq.write_table(page, file)
        self._rows, self._bytes, self._due = [], 0, float("inf")
        self._pages.append(page)
        self._volume_bytes += page.nbytes
        if len(self._pages) >= _PAGES_PER_SEGMENT or self._volume_bytes >= _PAGE_BYTES:
            with published(f"{segment_dir}.parquet") as file:
                pq.write_table(pa.concat_tables(self._pages), file)
            self._volume, self._volume_bytes, self._pages = self._volume + 1, 0, []

    def _add(self, kind: str, **fields: Any) -> None:
        self._rows.append({"kind": kind, "sender": self._sender, **fields})
        self._bytes += _ROW_BYTES

    def _progress(self) -> tuple[int, set[str]]:
        """Return the claimed call count and incomplete request IDs from earlier task attempts."""
        listing = (
            entry
            for entry in entries(self._uri)
            if entry.path.startswith(f"{self._task}-")
        )
        pages_newest_first = (
            page
            for subdir in sorted(
                (entry.path for entry in listing if entry.is_folder), reverse=True
            )
            for page in sorted(entries(self._uri, subdir, ".parquet"), reverse=True)
        )
        last_page = next(pages_newest_first, None)
        if last_page is None:
            return 0, set()
        with open_file(f"{self._uri}/{last_page.path}") as file:
            claimed_count, incomplete_ids = json.loads(
                pq.read_schema(file).metadata[b"progress"]
            )
        return claimed_count, set(incomplete_ids)
