"""Generic DataFrame operations that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    struct,
)

from intentscope.functions.values import exprs, literal
from intentscope.session import materialize


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not recompute them.

    The optimizer inlines a column's expression into every predicate it pushes down. It cannot do
    that through a generator, so the columns are produced by a single-row generator.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(computed)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt: Column,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner or left join that spreads each key's rows across partitions by ``salt``.

    The lookup is first joined to the distinct (key, salt) pairs in the data, so its rows for rare
    keys are not replicated. ``keys_from`` can supply a superset of ``df`` that is cheaper to read.
    Disable ``may_broadcast`` for keys such as text, which are far larger in memory than on disk.
    """

    def with_join_hint(side: DataFrame) -> DataFrame:
        return side if may_broadcast else side.hint("merge")

    key_source = df if keys_from is None else keys_from
    salted_keys = key_source.select(join_key, salt.alias("salt")).distinct()
    salted_lookup = with_join_hint(salted_keys.join(with_join_hint(lookup), join_key))
    return (
        df.withColumn("salt", salt)
        .join(salted_lookup, [join_key, "salt"], how)
        .drop("salt")
    )


def sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding partition id ``slice`` and increasing row id ``slot``.

    Row ids are consecutive within a partition. The result is materialized, so both ids stay stable
    after executor loss.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS slot",
        )
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global ``row_number()``, collecting only one summary row per partition."""
    partitioned = sort_into_partitions(df, order_by)
    offsets, preceding_rows = {}, 0
    for partition_id, size, first_row_id in sorted(
        _partition_sizes(partitioned).collect()
    ):
        offsets[partition_id] = preceding_rows + 1 - first_row_id
        preceding_rows += size
    offset_array = literal(
        [offsets.get(i) for i in range(max(offsets, default=0) + 1)], "array<bigint>"
    )
    return partitioned.select(
        *df.columns, (col("slot") + offset_array[col("slice")]).alias(output_col)
    )


def number_rows_by(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a per-group ``row_number()``, windowing over per-partition counts to avoid skew."""
    partitioned = sort_into_partitions(df, [*by, *order_by]).withColumn(
        "group", struct(*by)
    )
    offset_sql = (
        "sum(size) OVER (PARTITION BY group ORDER BY slice) - size + 1 - start AS shift"
    )
    offsets = _partition_sizes(partitioned, "group").selectExpr(
        "group", "slice", offset_sql
    )
    joined = partitioned.join(offsets, ["group", "slice"])
    return joined.select(*df.columns, expr("slot + shift").alias(output_col))


def _partition_sizes(partitioned: DataFrame, *by: str) -> DataFrame:
    return partitioned.groupBy(*by, "slice").agg(
        *exprs("count(*) AS size", "min(slot) AS start")
    )


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    bucket_bits: int,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` per group, by integer ``order_col``.

    To avoid skew, rows are summed within buckets of ``2 ** bucket_bits`` positions, and the window
    over the whole group sees only one total per bucket. ``df`` is read twice.
    """
    bucket_keys = ["group", "stretch"]
    bucketed = df.withColumns(
        {"group": struct(*by), "stretch": shiftright(order_col, bucket_bits)}
    )
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias("own"))
    offset_sql = "sum(own) OVER (PARTITION BY group ORDER BY stretch) - own AS earlier"
    bucket_cumsum = F.sum(value_col).over(
        Window.partitionBy(*bucket_keys).orderBy(order_col)
    )
    joined = bucketed.join(
        bucket_totals.selectExpr(*bucket_keys, offset_sql), bucket_keys
    )
    return joined.select(
        *df.columns, (col("earlier") + bucket_cumsum).alias(output_col)
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of integer ``value_col``, one row per group and ``percent``.

    Uses the nearest-rank method: the value at rank ``ceil(percent * n / 100)``. Spark's exact
    percentile collects each group into one buffer. Here a histogram first locates the bucket of
    65,536 values containing each rank, and only that bucket's distinct values are sorted.
    ``df`` is read twice.
    """
    bucketed = df.select(
        struct(*by).alias("group"), shiftright(value_col, 16).alias("bucket"), value_col
    )
    histogram = bucketed.groupBy("group", "bucket").agg(count("*").alias("size"))
    target_buckets = (
        histogram.selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY group) AS total",
            "sum(size) OVER (PARTITION BY group ORDER BY bucket) - size AS below",
        )
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("rank", expr("(percent * total + 99) div 100 - below"))
        .filter("rank BETWEEN 1 AND size")
    )
    value_counts = bucketed.groupBy("group", "bucket", value_col).agg(
        count("*").alias("copies")
    )
    bucket_window = Window.partitionBy("group", "bucket", "percent").orderBy(value_col)
    return (
        value_counts.join(target_buckets, ["group", "bucket"])
        .withColumn("reached", F.sum("copies").over(bucket_window))
        .filter("rank > reached - copies AND rank <= reached")
        .select("group.*", "percent", value_col)
    )
