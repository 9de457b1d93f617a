"""Distributed listing, reading and writing of text file trees, including files Spark ignores."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    timestamp_micros,
)
from pyspark.sql.types import StructType

from intentscope.functions.values import literal
from intentscope.session import materialize, task_count, new_scratch_path
from intentscope.sources import task_files
from intentscope.sources.folders import StoragePath

SPLIT_BYTES = 16 << 20
ENTRY_SCHEMA = "path string, size bigint, micros bigint"

_ENTRY_TYPE = pa.struct({"path": pa.string(), "size": pa.int64(), "micros": pa.int64()})
_BATCH_BYTES = 16 << 20
_BATCH_ENTRIES = 10_000


def list_tree(
    spark: SparkSession,
    root: str,
    suffix: str | tuple[str, ...],
    subdirs: Sequence[str] | None = None,
    levels: int | None = None,
) -> DataFrame:
    """List ``path``, ``uri``, ``size`` and ``modified_at`` for files ending in ``suffix``.

    The tree is traversed breadth-first from ``root`` or the given ``subdirs``, to a maximum depth
    of ``levels`` if set. The directories found at each level are repartitioned across all tasks,
    which avoids skew when one top-level directory holds everything. Each level is materialized so
    the listing is stable across reads. Paths are relative to ``root``.
    """
    root_uri = StoragePath(spark, root).uri()

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dir_paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        entries = chain.from_iterable(
            task_files.entries(root_uri, path, suffix) for path in dir_paths
        )
        yield from map(entry_batch, batched(entries, _BATCH_ENTRIES))

    start_dirs = [""] if subdirs is None else sorted(set(subdirs) - {""})
    frontier_df = spark.range(0, 1, 1, 1).select(
        explode(literal(start_dirs, "array<string>"))
    )
    level_dfs, dir_count = [], len(start_dirs)
    while dir_count or not level_dfs:
        dirs_df = task_files.repartition_files(frontier_df.toDF("path"), dir_count)
        level_dfs.append(
            materialize(dirs_df.mapInArrow(list_directories, ENTRY_SCHEMA))
        )
        frontier_df = level_dfs[-1].filter("size IS NULL").select("path")
        dir_count = 0 if len(level_dfs) == levels else frontier_df.count()
    return entries_to_files(reduce(DataFrame.union, level_dfs), root_uri)


def entry_batch(found: Sequence[task_files.FileEntry]) -> pa.RecordBatch:
    """Convert entries to an Arrow record batch matching `ENTRY_SCHEMA`."""
    return pa.RecordBatch.from_struct_array(pa.array(found, _ENTRY_TYPE))


def entries_to_files(found: DataFrame, root_uri: str) -> DataFrame:
    """Convert `ENTRY_SCHEMA` rows to the `list_tree` output schema, dropping directories."""
    return found.filter("size IS NOT NULL").select(
        "path",
        concat(lit(f"{root_uri}/"), "path").alias("uri"),
        "size",
        timestamp_micros("micros").alias("modified_at"),
    )


def split_byte_ranges(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into byte ranges from ``start`` to ``end``. An empty file gets one range."""
    start_offsets = expr(
        f"explode(sequence(0L, greatest(size - 1, 0L), {split_bytes}L))"
    )
    return files_df.withColumn("start", start_offsets).withColumn(
        "end", col("start") + split_bytes
    )


def read_ranges(ranges_df: DataFrame, item_count: Column) -> DataFrame:
    """Add each range's ``content`` and, as ``before``, the number of preceding items in its file.

    ``item_count`` counts the lines or records in ``content``. To number them without shuffling the
    content, all ranges except each file's last are counted first and only the counts are shuffled.
    """
    ranges_df = materialize(ranges_df)
    counts_df = _with_content(ranges_df.filter("end < size")).select(
        "uri", "start", item_count.alias("items")
    )
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    item_offset = coalesce(F.sum("items").over(preceding_window), lit(0)).alias(
        "before"
    )
    joined_df = ranges_df.join(counts_df, ["uri", "start"], "left")
    return _with_content(joined_df.select(*ranges_df.columns, item_offset))


def _with_content(ranges_df: DataFrame) -> DataFrame:
    """Add a ``content`` column with the lines that start within each byte range."""

    def read_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, byte_range in enumerate(
                batch.select(["uri", "start", "end"]).to_pylist(), 1
            ):
                _, lines = task_files.read_lines_in_range(**byte_range)
                contents.append(lines.decode(errors="replace"))
                buffered_bytes += len(lines)
                if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                    rows = batch.slice(rows_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.string()))
                    contents, buffered_bytes = [], 0

    schema = StructType(list(ranges_df.schema)).add("content", "string")
    return task_files.repartition_files(ranges_df).mapInArrow(read_content, schema)


def write_tree(df: DataFrame, root: str, sort_cols: Sequence[str]) -> None:
    """Write or overwrite each ``path`` under ``root`` with its rows' ``text``, in sorted order.

    Rows are sorted and staged as segments in parallel. Only the concatenation of a file's segments
    runs in a single task, which streams them instead of holding them in memory.
    """
    spark = df.sparkSession
    root_uri = StoragePath(spark, root).uri()
    staging_uri = task_files.create_empty_dir(
        spark, new_scratch_path(spark, "stretches")
    )
    segment_schema = "path string, part string, start bigint, size bigint"

    def stage_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        part_name = task_files.part_file_name(0, ".txt")
        segments = []
        with task_files.published(f"{staging_uri}/{part_name}") as file:
            for path, file_rows in groupby(rows, itemgetter(0)):
                start, size = file.tell(), sum(
                    file.write(text.encode()) for _, text in file_rows
                )
                segments.append(
                    {"path": path, "part": part_name, "start": start, "size": size}
                )
        if segments:
            yield pa.RecordBatch.from_pylist(segments)

    def concat_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with task_files.published(f"{root_uri}/{row['path']}") as target:
                    for segment in row["stretches"]:
                        with task_files.open_file(
                            f"{staging_uri}/{segment['part']}"
                        ) as part_file:
                            source = part_file.get_stream(
                                segment["start"], segment["size"]
                            )
                            shutil.copyfileobj(source, target)
            yield batch.select(["path"])

    sorted_df = df.repartitionByRange("path", *sort_cols).sortWithinPartitions(
        "path", *sort_cols
    )
    segments_df = materialize(
        sorted_df.select("path", "text").mapInArrow(stage_segments, segment_schema)
    )
    files_df = (
        segments_df.repartition(task_count(spark), "path")
        .groupBy("path")
        .agg(expr("sort_array(collect_list(struct(part, start, size))) AS stretches"))
    )
    files_df.mapInArrow(concat_segments, "path string").write.format("noop").mode(
        "append"
    ).save()
