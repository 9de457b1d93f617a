"""Hash-bucketed Parquet tables for many, mostly small, runs that can be overwritten individually.

A partition per run would cost more to create, commit and list than its rows cost to write. Instead,
runs are hashed into `NUM_BUCKETS` partitions and sorted within each file. A rerun rewrites only the
buckets that contain its runs, preserving the other rows in those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from intentscope.session import materialize
from intentscope.sources.folders import StoragePath
from intentscope.sources.partitions import OverwriteTransaction, read_partitions

# Part of the storage format: changing this would map existing runs to different buckets.
NUM_BUCKETS = 64
_BUCKET_COLUMN = "run_bucket"


@dataclass(frozen=True)
class BucketedRunTable:
    """The bucketed table ``name`` under ``root``. ``columns`` maps column names to data types.

    ``key`` lists string columns and must include ``run_label``. Rows with the same key are
    overwritten together. Null key values are stored as empty strings.
    """

    spark: SparkSession
    root: str
    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ("run_label",)

    def stage(
        self,
        transaction: OverwriteTransaction,
        df: DataFrame,
        replacing: DataFrame | None = None,
    ) -> None:
        """Stage an overwrite of the keys in ``df``, and of those in ``replacing`` even if empty."""
        cast_cols = (
            col(name).try_cast(dtype).alias(name)
            for name, dtype in self.columns.items()
        )
        bucketed, replaced_keys = self._filed(df.select(*cast_cols)), None
        if self._has_buckets():
            bucketed = materialize(bucketed, columnar=True)
            keys = bucketed.select(*self.key)
            keys = (
                keys if replacing is None else keys.union(replacing.select(*self.key))
            )
            replaced_keys = materialize(self._filed(keys).distinct())
            affected_buckets = [
                bucket
                for (bucket,) in replaced_keys.select(_BUCKET_COLUMN)
                .distinct()
                .collect()
            ]
            existing = self._stored().filter(col(_BUCKET_COLUMN).isin(affected_buckets))
            bucketed = bucketed.unionByName(
                existing.join(replaced_keys, list(self.key), "left_anti")
            )
        # Rebalance so that small buckets produce one file and large ones are split across tasks.
        ordered = bucketed.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN, *self.key
        )
        transaction.stage(self.name, ordered, [_BUCKET_COLUMN], replacing=replaced_keys)

    def read(self) -> DataFrame:
        return self._stored().drop(_BUCKET_COLUMN)

    def _filed(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64("run_label"), NUM_BUCKETS).cast("string")
        return df.fillna("", list(self.key)).withColumn(_BUCKET_COLUMN, bucket)

    def _stored(self) -> DataFrame:
        column_types = {**self.columns, _BUCKET_COLUMN: "string"}
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        return read_partitions(
            self.spark, self.root, schema, [_BUCKET_COLUMN], table=self.name
        )

    def _has_buckets(self) -> bool:
        table_dir = StoragePath(self.spark, self.root) / self.name
        partition_cols = {
            name.partition("=")[0] for name in table_dir.names() if "=" in name
        }
        if partition_cols - {_BUCKET_COLUMN}:
            raise ValueError(
                f"{table_dir.path} has a folder for each run; write to a new place"
            )
        return bool(partition_cols)
