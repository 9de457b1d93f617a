"""An append-only Parquet table with atomically committed, numbered batches.

Each batch is written to a hidden staging directory and then renamed to ``batch=<n>``. Readers never
see a partial batch, an interrupted job leaves earlier batches intact, and writing an existing batch
ID is a no-op. This requires a single writer and a file system with atomic directory renames, such
as HDFS.

A stream appends roughly one batch per minute. To keep reads cheap, each complete *span* of batches
is also compacted once into a few larger files, which readers then use instead. Compaction drops
rows that were superseded within the span.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from intentscope.sources.folders import StoragePath
from intentscope.sources.partitions import create_empty_df


class BatchTable:
    """A table of batches. With a ``key``, appends are upserts that supersede earlier batches' rows.

    ``sort_by`` sorts the rows in each file so filters on those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        batches_per_span: int = 100,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.partition_by = partition_by
        self.key = key
        self.sort_by = sort_by
        self.batches_per_span = batches_per_span
        self._spans = self.root / "_merged/spans"
        self._empty = create_empty_df(spark, f"{schema}, batch bigint")
        self.columns = self._empty.columns[:-1]

    def batches(self) -> list[int]:
        return self.root.numbers("batch=")

    def has(self, batch: int) -> bool:
        return (self.root / f"batch={batch}").exists()

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Write ``df`` as ``batch`` unless it already exists. Defaults to the next batch ID."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        self._write_once(df.select(*self.columns), self.root / f"batch={batch}")
        span, offset = divmod(batch, self.batches_per_span)
        if offset == self.batches_per_span - 1:
            span_batches = (n for n in self.batches() if batch - offset <= n <= batch)
            latest_df = self._newest(self._scan(span_batches))
            compacted_df = latest_df.repartitionByRange(
                *self.partition_by, *self.sort_by, "batch"
            )
            self._write_once(compacted_df, self._spans / f"span={span}")
        return batch

    def history(self) -> DataFrame:
        """Return committed rows with their ``batch``, including superseded rows until compacted."""
        spans = set(self._spans.numbers("span="))
        recent_df = self._scan(
            n for n in self.batches() if n // self.batches_per_span not in spans
        )
        if not spans:
            return recent_df
        compacted_df = self.spark.read.schema(self._empty.schema).parquet(
            self._spans.path
        )
        return recent_df.unionByName(compacted_df.drop("span"))

    def read(self, scope: Column | None = None) -> DataFrame:
        """Return the current rows.

        The ``scope`` predicate is pushed down to the scan and must match all or none of a key's
        rows.
        """
        df = self.history() if scope is None else self.history().filter(scope)
        return self._newest(df).select(*self.columns)

    def read_batch(self, *batches: int) -> DataFrame:
        return self._scan(filter(self.has, batches)).select(*self.columns)

    def read_before(self, batch: int) -> DataFrame:
        """Return rows from batches before ``batch``, whether or not it has been committed."""
        return self.history().filter(col("batch") < batch).select(*self.columns)

    def read_last_batch(self) -> DataFrame:
        """Return the latest batch, for tables where each batch is a full snapshot."""
        return self._scan(self.batches()[-1:]).select(*self.columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        values = struct(*(name for name in df.columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(max_by(values, "batch").alias("newest"))
        return latest_df.select(*self.key, "newest.*")

    def _scan(self, batches: Iterable[int]) -> DataFrame:
        paths = [f"{self.root.path}/batch={batch}" for batch in batches]
        if not paths:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.root.path
        )
        return reader.parquet(*paths)

    def _write_once(self, df: DataFrame, target_dir: StoragePath) -> None:
        if target_dir.exists():
            return
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        staging_dir = self.root / f"_staging/{uuid.uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
        staging_dir.move_to(target_dir)
