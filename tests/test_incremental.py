"""Tests that merge and micro-batch cost scales with incoming data rather than stored data."""

import shutil
from itertools import batched
from pathlib import Path
from random import Random

import pytest

from intentscope.plans.current_results import CurrentResults
from intentscope.sources.bucket_table import BucketTable
from intentscope.sources.folders import StoragePath
from intentscope.streaming.outcomes import OutcomeTracker
from tests.builders import at, finish, make_df, collect_sorted, table, usage
from tests.measure import rows_opened

SCHEMA = "name string, number bigint, value int"


@pytest.fixture(scope="module")
def small(spark):
    """Return a session tuned for running many small jobs in sequence."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    return session


def put(bucket_table, rows, deleted_keys=(), version=None):
    keys = make_df(
        bucket_table.spark, SCHEMA, [*rows, *((*key, 0) for key in deleted_keys)]
    )
    bucket_table.update(
        keys, lambda _: make_df(bucket_table.spark, SCHEMA, rows), version
    )


def test_upserts_and_deletes_match_dict_semantics(small, folder):
    rng, expected = Random(0), {}
    names = [None, "", "a", "Z", "￿", "😀"]
    numbers = [None, -(2**63), 2**63 - 1, *range(7)]
    keys = [(name, number) for name in names for number in numbers]
    bucket_table = BucketTable(
        small, folder, SCHEMA, ["name", "number"], keys_per_bucket=4
    )
    for value, size in enumerate([0, 12, 30, 2, 0, 40, 6]):
        sampled_keys = rng.sample(keys, size)
        upserted_keys, deleted_keys = (
            sampled_keys[size // 3 :],
            sampled_keys[: size // 3],
        )
        put(bucket_table, [(*key, value) for key in upserted_keys], deleted_keys)
        expected = {
            key: old_value
            for key, old_value in expected.items()
            if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, value)
        actual = collect_sorted(bucket_table.read())
        assert (
            len(actual) == len(expected)
            and {row[:2]: row[2] for row in actual} == expected
        )
    for unused_dir in bucket_table.unused_folders():
        shutil.rmtree(unused_dir)
    assert collect_sorted(bucket_table.read()) == actual
    assert (
        len(bucket_table.read().inputFiles())
        == len(list(Path(folder).rglob("*.parquet")))
        > 5
    )


def test_update_is_atomic_and_idempotent(small, folder, monkeypatch):
    bucket_table = BucketTable(
        small, folder, SCHEMA, ["name", "number"], keys_per_bucket=1
    )
    initial_rows = [("a", 1, 1), ("b", 1, 1)]
    put(bucket_table, initial_rows, version=0)
    put(bucket_table, [("a", 1, 2)], version=0)
    with pytest.raises(ValueError, match="only for the keys"):
        bucket_table.update(
            make_df(small, SCHEMA, initial_rows[:1]),
            lambda _: make_df(small, SCHEMA, initial_rows),
        )

    def fail_move(source, target):
        raise OSError("stopped")

    monkeypatch.setattr(StoragePath, "move_to", fail_move)
    with pytest.raises(OSError, match="stopped"):
        put(bucket_table, [("a", 1, 3), ("c", 1, 3)])
    assert collect_sorted(bucket_table.read()) == initial_rows


def test_merge_reads_only_affected_buckets(small, folder):
    def make_attempts(run_label, example_ids, day):
        return small.range(example_ids.start, example_ids.stop, 1, 1).selectExpr(
            f"'{run_label}' AS run_label",
            "'m' AS model",
            "id AS example_id",
            "id AS request_id",
            f"timestamp_seconds({day} * 86400) AS sent_at",
            "'finished' AS status",
            f"'day {day}' AS predict_intent",
            f"date_from_unix_date({day}) AS day",
        )

    current = CurrentResults(small, folder, keys_per_bucket=500)
    rows_read = []
    current.merge(
        make_attempts("over", range(8_000), 0).union(
            make_attempts("going", range(8_000), 0)
        )
    )
    for day in range(1, 5):
        with rows_opened() as rows_by_file:
            current.merge(make_attempts("going", range(4_000, 4_010), day))
        rows_read.append(sum(rows_by_file.values()))
    assert len(set(rows_read)) == 1 and 10 <= rows_read[0] < 16_000 / 8
    totals = current.read().groupBy("predict_intent", "attempts").count()
    assert collect_sorted(totals) == [("day 0", 1, 15_990), ("day 4", 5, 10)]


def deliver(tracker, batch_id, *lines):
    """Apply ``(request_id, seq, seconds, line)`` tuples as a batch; count existing rows read."""
    rows = [
        dict(request_id=request_id, seq=seq, ts=at(seconds), line=line)
        for request_id, seq, seconds, line in lines
    ]
    existing_files = set(Path(tracker.folder).rglob("*.parquet"))
    with rows_opened() as rows_by_file:
        tracker.apply(
            table(tracker.spark, "response_lines", rows).coalesce(1), batch_id
        )
    return sum(rows_by_file[file] for file in existing_files & set(rows_by_file))


def test_keep_alive_batches_each_read_one_state_row(small, folder):
    tracker = OutcomeTracker(small, folder)
    pings = [(1, n, 30 * n, "event: ping") for n in range(300)]
    rows_read = [
        deliver(tracker, batch_id, *lines)
        for batch_id, lines in enumerate(batched(pings, 6))
    ]
    assert rows_read == [0] + [1] * 49
    assert collect_sorted(tracker.result(), "request_id", "status") == [
        (1, "unfinished")
    ]


def test_long_response_rereads_usage_events_only_for_block_with_late_data(
    small, folder
):
    tracker = OutcomeTracker(small, folder)

    def make_usage_lines(block):
        return [(1, 4096 * block + n, 50 * block + n, usage()) for n in range(50)]

    rows_read = [
        deliver(tracker, block, *make_usage_lines(block)) for block in range(4)
    ]
    assert rows_read == [0, 2, 3, 4], "the stretch and one row per earlier block"
    assert collect_sorted(tracker.result(), "prompt_tokens") == [(200 * 100,)]
    assert (
        deliver(tracker, 4, make_usage_lines(1)[0], (1, 4096 + 60, 99, finish("cut")))
        == 5 + 50
    )
    assert collect_sorted(tracker.result(), "answer", "prompt_tokens") == [
        ("cut", 100 * 100)
    ]


def test_late_data_can_extend_or_replace_first_session_window(small, folder):
    tracker = OutcomeTracker(small, folder)
    for batch_id, (lines, expected_sessions, expected_outcome) in enumerate(
        [
            ([(1, 5, 300, usage()), (1, 9, 420, finish())], 2, ("unfinished", 100)),
            ([(1, 7, 360, None)], 1, ("finished", 100)),
            ([(1, 0, 239.999999, "")], 2, ("unfinished", 0)),
            ([(1, 1, 240, ""), (1, 5, 300, usage())], 1, ("finished", 100)),
        ]
    ):
        deliver(tracker, batch_id, *lines)
        assert tracker.state.read().filter("block IS NULL").count() == expected_sessions
        assert collect_sorted(tracker.result(), "status", "prompt_tokens") == [
            expected_outcome
        ]


def test_batch_updates_only_affected_requests(small, folder):
    tracker = OutcomeTracker(small, folder, requests_per_bucket=50)
    deliver(tracker, 0, *((n, 0, 0, usage()) for n in range(1_000)))
    assert deliver(tracker, 1, (1, 1, 1, ""), (998, 1, 1, "")) < 2_000 / 4
    assert collect_sorted(tracker.outcomes.read_batch(1), "request_id") == [
        (1,),
        (998,),
    ]
    assert collect_sorted(tracker.result().groupBy("prompt_tokens").count()) == [
        (100, 1_000)
    ]
