"""Per-task queues of model calls, stored in send order.

The concurrency limit allows only a few sender tasks, and prompts make each call large. The whole
cluster therefore sorts and compresses calls in small chunks, and each sender reads only its queue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from intentscope.session import task_count, new_scratch_path
from intentscope.sources.call_journal import Call
from intentscope.sources.folders import StoragePath
from intentscope.sources.task_files import entries, open_file

CALLS_PER_CHUNK = 25_000
_CALLS_PER_READ = 1_000


@dataclass(frozen=True)
class CallQueues:
    """Call queues stored under ``uri``. A retried task reads the same calls in the same order."""

    uri: str

    @classmethod
    def write(
        cls,
        calls_df: DataFrame,
        num_queues: int,
        calls_per_chunk: int = CALLS_PER_CHUNK,
    ) -> CallQueues:
        """Hash-partition ``calls_df`` evenly into ``num_queues`` queues in the shared directory."""
        spark = calls_df.sparkSession
        num_partitions = max(task_count(spark), -(-calls_df.count() // calls_per_chunk))
        partitioned_df = calls_df.repartition(num_partitions, "request_id").withColumn(
            "queue", pmod(xxhash64("request_id"), num_queues)
        )
        output_dir = StoragePath(spark, new_scratch_path(spark, "calls"))
        sorted_df = partitioned_df.sortWithinPartitions(
            "queue", "question", "request_id"
        )
        sorted_df.write.partitionBy("queue").parquet(output_dir.path)
        return cls(output_dir.uri())

    def read(self, queue_id: int) -> Iterator[Call]:
        for chunk in sorted(entries(self.uri, f"queue={queue_id}", ".parquet")):
            with open_file(f"{self.uri}/{chunk.path}") as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _CALLS_PER_READ, use_threads=False
                ):
                    yield from batch.to_pylist()
