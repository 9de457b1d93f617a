"""Streaming log sources: a directory that a client keeps writing to, or a replay of a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from intentscope.sources.tables import SCHEMAS, Tables

_MAX_ROWS_PER_FILE = 250_000


def read_log_stream(
    spark: SparkSession, table_name: str, source_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(source_dir)


def replay_table(
    tables: Tables, table_name: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first split into ``staging_dir``.
    """
    df = tables[table_name]
    source_path = tables.path(table_name)
    min_files = 2 * num_batches
    if len(df.inputFiles()) < min_files:
        source_path = f"{staging_dir}/{table_name}"
        rows_per_file = min(math.ceil(df.count() / min_files), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_path)
        df = tables.spark.read.schema(df.schema).parquet(source_path)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / num_batches))
    return read_log_stream(tables.spark, table_name, source_path, files_per_batch)
