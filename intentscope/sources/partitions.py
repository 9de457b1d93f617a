"""Atomic partition overwrite for tables where a rerun replaces only some partitions.

Spark's built-in overwrite deletes each partition before moving in its replacement, one at a time,
and cannot truncate a partition. An interruption would lose results or mix two runs. This module
instead writes in three steps, all under the ``root`` that holds the tables:

1. Stage: write the new partitions of all tables to ``_staging``, which readers ignore.
2. Commit: rename the staged directory to ``_pending``. `read_partitions` now returns the new rows.
3. Publish: move the partitions into place and archive the overwritten ones in ``_replaced``.

After an interruption, readers see all old rows or all new rows, and the next write finishes step 3.
This requires a single writer per root and a file system with atomic directory renames, like HDFS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, to_csv
from pyspark.sql.pandas.types import to_arrow_schema

from intentscope.session import parallel_for_each
from intentscope.sources.folders import StoragePath
from intentscope.sources.task_files import part_file_name, published

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters Spark escapes in partition paths, and its partition name for null or empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(from_json(lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class OverwriteTransaction:
    """Context manager that atomically commits all staged tables on exit unless the block raises."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = StoragePath(spark, root)
        self._staged = self._root / f"_staging/{uuid.uuid4().hex}"
        self._pending = self._root / "_pending"

    def __enter__(self) -> Self:
        if self._pending.exists():
            self._move_into_place()
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None and self._staged.exists():
            self._staged.move_to(self._pending)
            self._move_into_place()

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        file_format: str = "parquet",
        replacing: DataFrame | None = None,
    ) -> None:
        """Stage an overwrite of only the partitions that appear in ``df`` or ``replacing``.

        ``table`` is a subdirectory of the root, or empty for the root itself. Each task writes one
        file per partition. An existing partition overwritten with no rows gets an empty file
        (header-only for CSV). Different tables may be staged concurrently.
        """
        writer = df.write.format(file_format).options(**_format_options(file_format))
        writer.partitionBy(*partition_cols).save((self._staged / f"new/{table}").path)
        self._stage_emptied(table, df, partition_cols, file_format, replacing)

    def stage_small_csv(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        replacing: DataFrame | None = None,
    ) -> None:
        """Like `stage`, for many small CSV files. Each file's rows must be contiguous in one task.

        On a local or mounted file system, Hadoop may spawn processes to set each file's
        permissions, and the driver then commits the files serially. Staging needs neither, so on
        those file systems the tasks write the files directly.
        """
        staging_dir = self._staged / f"new/{table}"
        if staging_dir.uri().startswith("file:"):
            staging_dir.make_folder()
            _write_partitioned_csv(df, partition_col, staging_dir.uri())
            self._stage_emptied(table, df, [partition_col], "csv", replacing)
        else:
            self.stage(table, df, [partition_col], "csv", replacing)

    def _stage_emptied(
        self,
        table: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        file_format: str,
        replacing: DataFrame | None,
    ) -> None:
        table_dir = self._root / table
        staging_dir = self._staged / f"new/{table}"
        if replacing is None or not table_dir.exists():
            return
        empty_file = _empty_file_bytes(df.drop(*partition_cols), file_format)

        def stage_empty_partition(values: Row) -> None:
            partition = "/".join(map(_partition_dir_name, partition_cols, values))
            if (
                not (staging_dir / partition).exists()
                and (table_dir / partition).exists()
            ):
                (staging_dir / f"{partition}/part-empty.{file_format}").write(
                    empty_file
                )

        parallel_for_each(
            stage_empty_partition,
            replacing.select(*partition_cols).fillna("").distinct().toLocalIterator(),
        )

    def _move_into_place(self) -> None:
        """Publish pending partitions. Resumable at any step: progress is inferred from storage."""

        def swap_directory(subdir: str) -> None:
            target = self._root / subdir
            if target.exists():
                target.move_to(self._pending / f"old/{subdir}")
            (self._pending / f"new/{subdir}").move_to(target)

        parallel_for_each(swap_directory, self._whole_folders(""))
        archive_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._pending.move_to(self._root / f"_replaced/{archive_name}")

    def _whole_folders(self, subdir: str) -> Iterator[str]:
        """Yield the directories to move: the topmost pending ones that are new or hold data files."""
        if not (self._root / subdir).exists():
            yield subdir
            return
        names = (self._pending / f"new/{subdir}").names()
        if any(name.startswith("part-") for name in names):
            yield subdir
            return
        for name in names:
            if not name.startswith(("_", ".")):
                yield from self._whole_folders(f"{subdir}{name}/")


def read_partitions(
    spark: SparkSession,
    root: str,
    schema: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    table: str = "",
) -> DataFrame:
    """Read a table as of the last committed `OverwriteTransaction`. A missing table reads as empty.

    The explicit schema keeps partition values as strings, so run ``0.90`` is not read as ``0.9``.
    Spark writes null and empty values to the same partition, which reads back as an empty string.
    """
    root_dir = StoragePath(spark, root)
    empty_df = create_empty_df(spark, schema)
    table_dir = root_dir / table
    pending_dir = root_dir / f"_pending/new/{table}"

    def list_partitions(base: StoragePath) -> set[str]:
        paths = base.matching("/".join(f"{name}=*" for name in partition_cols))
        return {"/".join(path.split("/")[-len(partition_cols) :]) for path in paths}

    def scan(base: StoragePath, partitions: set[str]) -> DataFrame:
        if not partitions or not base.exists():
            return empty_df
        reader = spark.read.format(file_format).options(
            **_format_options(file_format), basePath=base.path
        )
        df = reader.schema(schema).load(
            [f"{base.path}/{subdir}" for subdir in sorted(partitions)]
        )
        return df.select(*empty_df.columns).fillna("", list(partition_cols))

    if not (pending := list_partitions(pending_dir)):
        return scan(table_dir, {""})
    return scan(table_dir, list_partitions(table_dir) - pending).union(
        scan(pending_dir, pending)
    )


def _write_partitioned_csv(df: DataFrame, partition_col: str, uri: str) -> None:
    columns = df.drop(partition_col).columns
    lines = df.select(
        coalesce(col(partition_col).cast("string"), lit("")).alias("value"),
        to_csv(struct(*map(lit, columns)), CSV_OPTIONS).alias("header"),
        to_csv(struct(*(f"`{name}`" for name in columns)), CSV_OPTIONS).alias("record"),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (value, header), partition_rows in groupby(rows, itemgetter(0, 1)):
            with published(
                f"{uri}/{_partition_dir_name(partition_col, value)}/{part_file_name(0, '.csv')}"
            ) as file:
                for line in chain([header], map(itemgetter(2), partition_rows)):
                    file.write(f"{line}\n".encode())
        return iter(())

    lines.mapInArrow(write_batches, "none int").write.format("noop").mode(
        "append"
    ).save()


def _partition_dir_name(column: str, value: str) -> str:
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or _DEFAULT_PARTITION_NAME}"


def _format_options(file_format: str) -> dict[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}


def _empty_file_bytes(df: DataFrame, file_format: str) -> bytes:
    if file_format == "csv":
        return f"{','.join(df.columns)}\n".encode()
    sink = pa.BufferOutputStream()
    pq.ParquetWriter(sink, to_arrow_schema(df.schema.toNullable())).close()
    return sink.getvalue().to_pybytes()
