"""A Parquet table bucketed by key range, where updates read only the affected buckets.

Buckets use range partitioning because a day's keys cluster in a few runs or among the latest
request IDs; hash partitioning would spread them across the whole table. Every key whose hash is
divisible by ``keys_per_bucket`` starts a new bucket. This keeps bucket sizes stable as the table
grows, regardless of key distribution and without counting rows.

Updates are copy-on-write: the rewritten buckets and a manifest of all bucket locations are
committed as ``version=<n>`` in a single rename. An interrupted update leaves the previous version
intact, and readers never see superseded rows. This requires a single writer and a file system with
atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, get, lit, pmod, struct, when, xxhash64

from intentscope.functions.values import literal
from intentscope.sources.folders import StoragePath
from intentscope.sources.partitions import create_empty_df

KEYS_PER_BUCKET = 250_000

# Maps each bucket's lower bound to its directory, or None if empty. The first lower bound is ().
_Buckets = dict[tuple, str | None]


class BucketTable:
    """A range-bucketed table.

    ``key`` columns must be strings or integers and may be null. A key may have multiple rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        keys_per_bucket: int = KEYS_PER_BUCKET,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.keys_per_bucket = keys_per_bucket
        self.root = StoragePath(spark, path)
        self._empty = create_empty_df(spark, schema)

    def versions(self) -> list[int]:
        return self.root.numbers("version=")

    def read(self) -> DataFrame:
        return self._scan(self._buckets(self.versions()).values())

    def read_written(self, version: int) -> DataFrame:
        """Return all rows in the buckets written by ``version``."""
        dirs = self._buckets([version]).values()
        return self._scan(
            path for path in dirs if path and path.startswith(f"version={version}/")
        )

    def update(
        self,
        keys: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Replace the existing rows for ``keys`` with the result of applying ``merge`` to them.

        ``keys`` is evaluated multiple times. This is a no-op if ``version`` already exists.
        """
        versions = self.versions()
        if version in versions:
            return
        version = max(versions, default=-1) + 1 if version is None else version
        buckets, keys = self._buckets(versions), keys.select(
            struct(*self.key).alias("wanted")
        )
        if affected := self._touched(list(buckets), keys):
            existing_df = self._scan(map(buckets.get, affected))
            condition = struct(*self.key) == col("wanted")
            matched_df, unmatched_df = (
                existing_df.join(keys.distinct(), condition, how)
                for how in ("semi", "anti")
            )
            updated_df = (
                merge(matched_df).select(self._empty.columns).union(unmatched_df)
            )
        else:
            updated_df = self._empty
        self._publish(updated_df, buckets, affected, version)

    def unused_folders(self) -> list[str]:
        """Return bucket directories superseded by later versions, for a retention job to delete."""
        versions = self.versions()
        all_dirs = (
            f"version={version}/bucket={bucket}"
            for version in versions
            for bucket in (self.root / f"version={version}").numbers("bucket=")
        )
        active_dirs = set(self._buckets(versions).values())
        return [
            f"{self.root.path}/{path}" for path in all_dirs if path not in active_dirs
        ]

    def _touched(self, bounds: list[tuple], keys: DataFrame) -> set[tuple]:
        """Return the lower bounds of buckets containing ``keys`` and of new buckets they start."""
        key = col("wanted")
        is_boundary = pmod(xxhash64(key), lit(self.keys_per_bucket)) == 0
        buckets_df = keys.select(self._bucket_of(key, bounds), when(is_boundary, key))
        rows = buckets_df.distinct().collect()
        return {bounds[bucket] for bucket, _ in rows} | {
            tuple(bound) for _, bound in rows if bound
        }

    def _publish(
        self, df: DataFrame, buckets: _Buckets, affected: set[tuple], version: int
    ) -> None:
        bounds = sorted(
            {*buckets, *affected}, key=lambda key: [(v is not None, v) for v in key]
        )
        staging_dir = self.root / f"_staging/{uuid.uuid4().hex}"
        bucketed_df = df.withColumn(
            "bucket", self._bucket_of(struct(*self.key), bounds)
        )
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            staging_dir.path
        )
        written = {
            bounds[n]: f"version={version}/bucket={n}"
            for n in staging_dir.numbers("bucket=")
        }
        if not written.keys() <= affected:
            raise ValueError("an update must give rows only for the keys that it names")
        manifest = buckets | dict.fromkeys(affected) | written
        (staging_dir / "buckets.json").write(
            json.dumps([(b, manifest[b]) for b in bounds]).encode()
        )
        staging_dir.move_to(self.root / f"version={version}")

    def _bucket_of(self, key: Column, bounds: list[tuple]) -> Column:
        """Return the bucket index for ``key`` using binary search over the lower bounds."""
        splits = [dict(zip(self.key, bound)) for bound in bounds[1:]]
        splits_col = literal(
            splits, f"array<{self._empty.select(self.key).schema.simpleString()}>"
        )
        steps = literal(
            [1 << bit for bit in range(len(splits).bit_length())][::-1], "array<int>"
        )

        def advance_index(acc: Column, step: Column) -> Column:
            return when(get(splits_col, acc + step - 1) <= key, acc + step).otherwise(
                acc
            )

        return aggregate(steps, lit(0), advance_index)

    def _buckets(self, versions: list[int]) -> _Buckets:
        """Load the bucket manifest of the last version in ``versions``."""
        if not versions:
            return {(): None}
        manifest = json.loads(
            (self.root / f"version={versions[-1]}/buckets.json").read()
        )
        return {tuple(bound): path for bound, path in manifest}

    def _scan(self, dirs: Iterable[str | None]) -> DataFrame:
        paths = sorted(f"{self.root.path}/{path}" for path in dirs if path)
        return (
            self.spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )
