"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from intentscope.functions.values import exprs
from intentscope.sources.batch_table import BatchTable

_ID_RANGE_BITS = 20
_MAX_ID_RANGES = 50_000
_MAX_GAPS = 50


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their tables and checkpoint in ``job_dir``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir.rstrip("/")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is the trigger interval (e.g. ``"1 minute"``). If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self.apply).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, blocking until done."""
        self.start(stream_df).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. An interrupted batch is replayed with the same rows and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's results so far."""

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> BatchTable:
        """Define a job table, sorted by ``request_id`` (if present) for `build_request_id_filter`."""
        sort_by = ["request_id"] if "request_id" in schema else []
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, key, sort_by
        )


def build_request_id_filter(df: DataFrame) -> Column:
    """Build a ``request_id`` range predicate that matches at least the requests in ``df``.

    IDs increase over time, so a batch covers only a few ranges even with late data, and Parquet
    statistics let a scan skip the largest gaps between them. Random IDs give no data skipping.
    """
    bounds_df = df.groupBy(shiftright("request_id", _ID_RANGE_BITS)).agg(
        *exprs("min(request_id) AS low", "max(request_id) AS high")
    )
    id_ranges = sorted(bounds_df.take(_MAX_ID_RANGES + 1))
    if not id_ranges or len(id_ranges) > _MAX_ID_RANGES:
        return lit(bool(id_ranges))
    gaps = [(prev.high, curr.low) for prev, curr in pairwise(id_ranges)]
    largest_gaps = nlargest(_MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    endpoints = sorted([id_ranges[0].low, *chain(*largest_gaps), id_ranges[-1].high])
    predicates = (
        f"request_id BETWEEN {low} AND {high}" for low, high in batched(endpoints, 2)
    )
    return expr(" OR ".join(predicates))
