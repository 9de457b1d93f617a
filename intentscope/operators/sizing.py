"""Size-based repartitioning that scales the task count with the input to bound per-task memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from intentscope.session import task_count

# Target on-disk bytes per task. Response lines expand at least tenfold in memory.
TASK_BYTES = 8 << 20
# Approximate fraction of a log that remains after reducing its lines to metrics and an answer.
SUMMARY_SHARE = 1 / 4
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def repartition_by_size(
    df: DataFrame, *keys: Column | str, share: float = 1
) -> DataFrame:
    """Repartition by ``keys``, with one partition per `TASK_BYTES` of source file data.

    This replaces the shuffle of a downstream aggregation or join on the same keys. Without it,
    Spark partially aggregates each input split, holding nearly the whole split in memory when keys
    are mostly unique. Inputs that need at most one task per core are returned unchanged.
    ``share`` estimates the fraction of the input remaining in ``df`` and scales the partition count.
    """
    num_tasks = math.ceil(share * _input_size_bytes(df) / TASK_BYTES)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > task_count(df.sparkSession)
        else df
    )


def _input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    file_sources = (
        source for source in sources if source.nodeName() == "LogicalRelation"
    )
    sizes = (int(str(source.stats().sizeInBytes())) for source in file_sources)
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
