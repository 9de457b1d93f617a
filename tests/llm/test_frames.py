"""Test the shared DataFrame helpers."""

from pyspark.sql.functions import count, expr, spark_partition_id

from intentscope.llm.frames import GroupedAggregates, store
from tests.builders import collect_sorted


def test_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).withColumn(
        "k", expr("if(id % 3 = 0, -1, id div 3)")
    )
    joined_df = GroupedAggregates(skewed_df, "k", ["id"], n=count("*")).join()
    assert collect_sorted(joined_df.groupBy("n").count()) == [
        (2, 20_000),
        (10_000, 10_000),
    ]
    partition_counts = collect_sorted(
        joined_df.filter("k = -1").groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_counts) < (3_000,)


def test_store_writes_to_checkpoint_dir_and_preserves_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    (file,) = store(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert spark.conf.get(config_key) == original_value
