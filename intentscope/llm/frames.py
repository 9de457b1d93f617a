"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, expr, lit, pmod, xxhash64

from intentscope.llm.text import sanitize_text
from intentscope.operators.bloom import BloomFilter
from intentscope.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# One bucket per bit of a long.
_SALT_BUCKETS = 64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns of the same names.

    The struct is emitted by a generator, so the optimizer cannot inline it into downstream filters.
    """
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, explode(array(struct_expr)))
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join a (key, value) lookup table, returning the result and the name of its value column.

    Uses a shuffle hash join to avoid sorting the wide rows of ``df``.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    lookup = lookup.toDF(key_col, value_col).hint("shuffle_hash")
    return (
        df.withColumn(key_col, key).join(lookup, key_col, how).drop(key_col),
        value_col,
    )


def with_sparse_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Apply `with_lookup` when few rows match, shuffling only those that pass a Bloom filter.

    A left join scans ``df`` a second time for the remaining rows.
    """
    lookup = store(lookup.toDF("key", "value"))
    bloom = BloomFilter(lookup.select("key"))
    joined_df, value_col = with_lookup(bloom.likely(df, key), key, lookup, how)
    if how == "left":
        joined_df = joined_df.union(
            bloom.ruled_out(df, key).withColumn(value_col, lit(None))
        )
    return joined_df, value_col


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its upstream shuffle files.

    Otherwise, the shuffle files of every step would be retained until the whole job ends.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, columnar=True)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class GroupedAggregates:
    """Per-key aggregates that can be joined back to the rows: a skew-tolerant window aggregation.

    Rows are partially aggregated before the shuffle. Each key also records which of 64 salts,
    hashed from ``salt_cols``, its rows use, so the join splits hot keys with little replication of
    rare ones. Both join sides are plain shuffles, which adaptive query execution can split further.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        salt_cols: Sequence[str],
        having: Column | None = None,
        **aggregates: Column,
    ) -> None:
        self._key = key
        self._rows = df.withColumn("salt", pmod(F.hash(*salt_cols), lit(_SALT_BUCKETS)))
        summary = self._rows.groupBy(key).agg(
            expr("bit_or(shiftleft(1L, salt)) AS salts"),
            (lit(True) if having is None else having).alias("wanted"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        self.summary = store(summary.filter("wanted").drop("wanted"))

    def join(self, how: str = "inner", summary: DataFrame | None = None) -> DataFrame:
        """Join the rows to their key's aggregates, or to a ``summary`` derived from them."""
        salts = expr(
            f"filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> bit_get(salts, salt) = 1)"
        )
        summary = self.summary if summary is None else summary
        salted_summary = (
            summary.withColumn("salt", explode(salts))
            .drop("salts")
            .hint("shuffle_hash")
        )
        return self._rows.join(salted_summary, [self._key, "salt"], how).drop("salt")


def fetch_texts(
    docs: DataFrame, requested_df: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of ``requested_df``, with ``text`` joined on ``text_hash``.

    Only those rows are broadcast, and only their texts are shuffled.
    """
    texts = docs.select(
        xxhash64(sanitize_text()).alias("text_hash"), sanitize_text().alias("text")
    )
    matched_df = texts.join(
        broadcast(requested_df.orderBy(*order_by).limit(limit)), "text_hash"
    )
    return matched_df.dropDuplicates(requested_df.columns)
