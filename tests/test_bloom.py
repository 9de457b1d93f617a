"""Test the Bloom filter and its use in filtering response lines by request."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from intentscope.operators.bloom import BloomFilter
from intentscope.operators.events import filter_lines_by_requests
from tests.builders import make_df, collect_sorted
from tests.measure import get_shuffle_row_counts


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_no_false_negatives_and_low_false_positive_rate(spark, key_type):
    df = spark.range(200_000).selectExpr(
        "id % 10 = 0 AS member", f"{key_type}(id) AS hash"
    )
    bloom = BloomFilter(df.filter("member").select("hash"))
    passed_counts = dict(
        collect_sorted(bloom.likely(df, col("hash")).groupBy("member").count())
    )
    rejected_counts = dict(
        collect_sorted(bloom.ruled_out(df, col("hash")).groupBy("member").count())
    )
    assert passed_counts[True] == 20_000 and passed_counts[False] < 180_000 / 150
    assert rejected_counts == {False: 180_000 - passed_counts[False]}
    assert bloom.size_bytes < 2.1 * 20_000


def test_saturated_filter_respects_max_bytes_without_false_negatives(spark):
    keys_df = spark.range(50_000)
    bloom = BloomFilter(keys_df, max_bytes=20_000)
    assert bloom.size_bytes <= 20_000
    assert bloom.likely(keys_df, col("id")).count() == 50_000


def test_handles_nulls_narrower_types_and_empty_key_set(spark):
    df = make_df(spark, "key int", [(None,), (-1,), (2,)])
    keys_df = make_df(spark, "key bigint", [(None,), (-1,), (-1,)])
    assert collect_sorted(BloomFilter(keys_df).likely(df, col("key"))) == [
        (None,),
        (-1,),
    ]
    assert collect_sorted(BloomFilter(keys_df.limit(0)).likely(df, col("key"))) == []


@pytest.mark.parametrize("every", [20, 200])
def test_shuffle_size_scales_with_matching_lines(spark, every):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # 20,000 responses of ten lines each, plus an unmatched hot key with a third of the rows.
    lines_df = session.range(300_000).selectExpr(
        "if(id < 200000, id div 10, 10001) AS request_id",
        "if(id < 200000, id % 10, id) AS seq",
    )
    requests_df = session.range(0, 20_000, every).selectExpr(
        "id AS request_id", "-id AS call_id"
    )
    filtered_df = filter_lines_by_requests(lines_df, requests_df, broadcast_limit=0)
    actual = collect_sorted(filtered_df)
    assert actual == collect_sorted(lines_df.join(requests_df, "request_id"))
    assert len(actual) <= max(get_shuffle_row_counts(filtered_df)) < 1.05 * len(actual)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_deduplicates_matching_lines_in_single_shuffle(spark, folder, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_cases = [(8, seq) for seq in (-5000, -1, 4095, 4096, 1 << 40)] + [
        (600, 5000),
        (601, 5000),
    ]
    line_keys = [(n, seq) for n in range(10, 500) for seq in range(4)]
    line_keys += edge_cases + [(2, seq) for seq in range(10_000)]
    log_rows = [(n, seq, None if seq == 1 else f"line {seq}") for n, seq in line_keys]
    make_df(
        session, "request_id bigint, seq bigint, line string", log_rows * 2
    ).write.parquet(folder)
    requests_df = session.range(0, 700, 2).selectExpr(
        "id AS request_id", "-id AS call_id"
    )

    filtered_df = filter_lines_by_requests(
        session.read.parquet(folder), requests_df, broadcast_limit, True
    )
    assert collect_sorted(filtered_df) == sorted(
        (*row, -row[0]) for row in log_rows if row[0] % 2 == 0
    )
    assert len(get_shuffle_row_counts(filtered_df, "line")) == 1


def test_block_lookup_scans_only_long_responses_and_blocks_span_partitions(
    spark, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.range(200_000).selectExpr("7L AS request_id", "id AS seq").write.parquet(
        folder
    )
    requests_df = session.range(10).toDF("request_id")
    filtered_df = filter_lines_by_requests(
        session.read.parquet(folder), requests_df, broadcast_limit=0
    )
    assert (
        "GreaterThan(seq,4095)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    partition_sizes = [
        n for _, n in collect_sorted(filtered_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 200_000 / 3
