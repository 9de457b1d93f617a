"""Spark session helpers and the shared directory for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_FILE_THREADS = 32

# These settings do not affect results; the library works with any session.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit provides it.

    Local sessions default to one shuffle partition per core.
    """
    builder = SparkSession.builder.appName("intentscope")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", task_count(spark))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors see, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if not (configured_dir or current_dir or _is_local(spark)):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    path = (
        configured_dir or current_dir or tempfile.mkdtemp(prefix="intentscope-")
    ).rstrip("/")
    if current_dir is None or urlparse(path).path not in current_dir:
        sc.setCheckpointDir(path)
    return path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, columnar: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared directory for reuse or to truncate its lineage.

    ``columnar`` writes Parquet instead of a checkpoint. This has a higher startup cost, but pays
    off for large tables whose readers benefit from predicate pushdown or column pruning.
    """
    spark = df.sparkSession
    if columnar:
        return write_and_read(df, new_scratch_path(spark, "table"))
    get_shared_dir(spark)
    return df.checkpoint()


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce them into too few tasks.
    """
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Returns results in input order. If a step fails, its error is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def parallel_for_each[Item](
    operation: Callable[[Item], Any], items: Iterable[Item]
) -> None:
    """Run a file system operation on each item with bounded concurrency."""
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        for batch in batched(items, 100 * _FILE_THREADS):
            list(pool.map(operation, batch))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
