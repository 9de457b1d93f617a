"""Tests that large logs are partitioned into many small tasks. All responses are synthetic."""

import re

import pytest

from intentscope.operators import events, inference, outcomes, responders
from intentscope.session import task_count
from tests import builders
from tests.builders import (
    request,
    response,
    collect_sorted,
    finish_with_intent,
    table,
    usage,
)

IDS = range(40)
LINES = [usage(), usage(), finish_with_intent("A")]


@pytest.fixture
def lines(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed log with duplicate lines and responses that span blocks.

    ``TASK_BYTES`` is lowered so that the log is treated as large.
    """
    rows = [line for n in IDS for line in response(n, *LINES, step=3_000)]
    table(spark, "response_lines", rows * 2).coalesce(1).write.parquet(
        str(tmp_path / "log")
    )
    (parquet_file,) = tmp_path.glob("log/*.parquet")
    task_bytes = parquet_file.stat().st_size // (5 * task_count(spark))
    monkeypatch.setattr("intentscope.operators.sizing.TASK_BYTES", task_bytes)
    return spark.read.parquet(str(parquet_file))


@pytest.fixture
def requests(spark):
    return table(spark, "requests", [request(n) for n in IDS])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df):
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(df)
        )
    ]


def test_pricing_scales_shuffle_partitions_with_log_size(spark, requests, lines):
    priced_df = outcomes.priced_outcomes(requests, lines)
    assert min(get_shuffle_partition_counts(priced_df)[:2]) > task_count(spark)
    actual = collect_sorted(priced_df, "request_id", "status", "prompt_tokens")
    assert actual == [(n, "finished", 200) for n in IDS]


def test_replay_does_not_broadcast_calls(requests, lines):
    replayed_df = responders.LogReplay.of_requests(requests, lines)(requests)
    assert not re.search(
        "BroadcastHashJoin .*LeftOuter", get_executed_plan(replayed_df)
    )
    assert collect_sorted(replayed_df.filter("seq IS NULL"), "request_id") == [
        (n,) for n in IDS
    ]


def test_event_deduplication_avoids_map_side_aggregation(spark, lines):
    events_df = events.extract_events(lines)
    (num_partitions,) = get_shuffle_partition_counts(events_df)
    assert num_partitions >= 5 * task_count(spark)
    assert "Aggregate" not in get_executed_plan(events_df).partition("Exchange")[2]
    expected = [(n, seq) for n in IDS for seq in (0, 3_000, 6_000)]
    assert collect_sorted(events_df, "request_id", "seq") == expected


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_filtered_lines_are_deduplicated_in_small_tasks(spark, lines, broadcast_limit):
    request_ids_df = spark.range(0, 40, 2).toDF("request_id")
    filtered_df = events.filter_lines_by_requests(
        lines, request_ids_df, broadcast_limit, drop_copies=True
    )
    assert get_shuffle_partition_counts(filtered_df)[0] >= 5 * task_count(spark)
    expected = sorted((n, line) for n in IDS[::2] for line in LINES)
    assert collect_sorted(filtered_df, "request_id", "line") == expected


def test_stored_lines_are_aggregated_in_small_tasks(spark, requests, lines, folder):
    replay = responders.LogReplay.of_requests(requests, lines)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("intentscope.operators.sizing.TASK_BYTES", 10_000)
        patch.setattr("intentscope.operators.sizing.task_count", lambda spark: 0)
        inference_log = inference.run_inference(
            requests, builders.ROUTES, replay, folder
        )
        summary_df = inference.inference_summary(inference_log)
    assert re.search(
        r"hashpartitioning\(request_id#\d+L, block#.*BY_NUM",
        get_executed_plan(summary_df),
    )
    expected = ("answered", 3, sum(map(len, LINES)), LINES[-1])
    assert collect_sorted(summary_df) == [(n, *expected) for n in IDS]
