"""Helpers that measure a job's work in row counts rather than wall-clock time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader


@contextmanager
def rows_opened() -> Iterator[dict[Path, int]]:
    """Record the path and row count of each Parquet file passed to Spark's reader."""
    row_counts = {}
    original_read = DataFrameReader.parquet

    def read_and_record(reader, *paths, **options):
        files = (file for path in paths for file in Path(path).rglob("*.parquet"))
        row_counts.update({file: pq.read_metadata(file).num_rows for file in files})
        return original_read(reader, *paths, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_and_record)
        yield row_counts


def get_shuffle_row_counts(
    collected_df: DataFrame, column: str | None = None
) -> list[int]:
    """Return the number of rows each shuffle wrote when this DataFrame instance was collected.

    If ``column`` is given, include only shuffles whose schema contains it.
    """

    def walk(node):
        if node.nodeName() == "Exchange" and column in (
            None,
            *node.schema().fieldNames(),
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for n in range(node.children().size()):
            yield from walk(node.children().apply(n))

    return list(walk(collected_df._jdf.queryExecution().executedPlan().executedPlan()))
