"""Tests for streaming jobs: recovery from mid-batch failures and handling of late data."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from intentscope.queries import streams
from intentscope.sources.batch_table import BatchTable
from intentscope.sources.dataset import stream_dataset_files
from intentscope.sources.tables import Tables
from intentscope.streaming.dataset import DatasetLoader
from intentscope.streaming.deadlines import DeadlineMonitor, build_deadline_stream
from intentscope.streaming.error_rate import ErrorRateMonitor
from intentscope.streaming.ingest import EventIngest
from intentscope.streaming.job import build_request_id_filter
from intentscope.streaming.leaderboard import LiveLeaderboard
from intentscope.streaming.monitors import MONITORS
from intentscope.streaming.outcomes import OutcomeTracker
from intentscope.streaming.replay import read_log_stream, replay_table
from intentscope.streaming.spend import SpendMonitor
from tests.awkward import make_edge_case_tables
from tests.builders import (
    TAXONOMY,
    at,
    finish,
    make_df,
    request,
    response,
    collect_sorted,
    finish_with_intent,
    table,
    usage,
    write_files,
    write_tables,
)
from tests.compare import assert_same_table, run_sql


@dataclass
class StreamJobCase:
    """A job factory taking ``(tables, folder)``, its source tables and its expected-result SQL."""

    make: Callable
    follows: list[str]
    statement: str


def _job_factory(job_cls):
    return lambda tables, folder: job_cls(tables.spark, folder)


def _job_factory_with_requests(job_cls):
    return lambda tables, folder: job_cls(
        tables.spark, folder, lambda: tables["requests"]
    )


def _make_dataset_loader(tables, folder):
    return DatasetLoader(tables.spark, folder, tables.taxonomy())


REQUESTS, LINES = ["requests"], ["response_lines"]
CASES = {
    "outcomes": StreamJobCase(
        _job_factory(OutcomeTracker), LINES, streams.STREAM_OUTCOMES_SQL
    ),
    "ingest": StreamJobCase(
        _job_factory(EventIngest), LINES, streams.STREAM_EVENT_INGEST_SQL
    ),
    "spend": StreamJobCase(
        _job_factory_with_requests(SpendMonitor),
        LINES,
        streams.STREAM_SPEND_WINDOWS_SQL,
    ),
    "leaderboard": StreamJobCase(
        _job_factory_with_requests(LiveLeaderboard),
        LINES,
        streams.STREAM_LEADERBOARD_SQL,
    ),
    "deadlines": StreamJobCase(
        _job_factory(DeadlineMonitor),
        REQUESTS + LINES,
        streams.STREAM_DEADLINE_MISSES_SQL,
    ),
    "error rate": StreamJobCase(
        _job_factory(ErrorRateMonitor), REQUESTS, streams.STREAM_ERROR_RATE_SQL
    ),
    "dataset": StreamJobCase(
        _make_dataset_loader, ["dataset_files"], streams.STREAM_DATASET_FILES_SQL
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)),
    )


@pytest.fixture(scope="module")
def after_restarts(tables, tmp_path_factory):
    """Run each job, failing and restarting it after every write of its second batch.

    Returns a future of ``(restart count, result)`` for each job name.
    """
    root = tmp_path_factory.mktemp("streams")
    original_append = BatchTable.append

    def append_then_fail(self, rows, batch=None):
        existing_batches = self.batches()
        batch_id = original_append(self, rows, batch)
        if batch_id == 1 and batch_id not in existing_batches:
            raise RuntimeError("stopped on purpose")
        return batch_id

    def run_with_restarts(name):
        case, folder = CASES[name], str(root / name)
        sources = [
            replay_table(tables, table_name, folder) for table_name in case.follows
        ]
        stream = sources[0] if len(sources) == 1 else build_deadline_stream(*sources)
        for restart_count in count():
            job = case.make(tables, folder)
            try:
                job.catch_up(stream)
                return restart_count, job.result().toArrow()
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error) and restart_count < 4

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(CASES)) as pool:
        patch.setattr(BatchTable, "append", append_then_fail)
        return {name: pool.submit(run_with_restarts, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_restart_causes_no_data_loss_or_duplicates(tables, after_restarts, name):
    restart_count, result = after_restarts[name].result()
    assert restart_count > 0
    assert_same_table(result, run_sql(tables.folder, CASES[name].statement))


class LandingDirectory:
    """A streaming source directory that a client appends log files to."""

    def __init__(self, spark, name, root):
        self.spark = spark
        self.name = name
        self.path = str(root / name)
        os.mkdir(self.path)
        self.stream = read_log_stream(spark, name, self.path)

    def add(self, *rows):
        table(self.spark, self.name, list(rows)).write.mode("append").parquet(self.path)


def line(seq, seconds, text):
    return {"request_id": 1, "seq": seq, "ts": at(seconds), "line": text}


def test_late_line_clears_inactivity_timeout(spark, folder, tmp_path):
    lines_dir = LandingDirectory(spark, "response_lines", tmp_path)
    job = OutcomeTracker(spark, folder)
    for new_lines, expected_status in [
        ([line(0, 0, None), line(2, 120, finish())], "unfinished"),
        ([line(1, 60, "")], "finished"),
    ]:
        lines_dir.add(*new_lines)
        job.catch_up(lines_dir.stream)
        assert collect_sorted(job.result(), "status") == [(expected_status,)]


def test_gap_detection_scans_only_requests_in_batch(spark, folder, monkeypatch):
    job = OutcomeTracker(spark, folder)
    original_merge = OutcomeTracker._merge
    scanned_ids = []

    def merge_spy(tracker, stored_df, activity_df, batch):
        scanned_ids.append(collect_sorted(stored_df.select("request_id").distinct()))
        return original_merge(tracker, stored_df, activity_df, batch)

    monkeypatch.setattr(OutcomeTracker, "_merge", merge_spy)
    for batch_id, request_ids in enumerate([(1, 2, 3), (1, 3)]):
        job.apply(
            table(spark, "response_lines", [response(n, "")[0] for n in request_ids]),
            batch_id,
        )
    assert scanned_ids[-1] == [(1,), (3,)]


def test_finish_event_with_lower_seq_replaces_scored_prediction(
    spark, folder, tmp_path
):
    lines_dir = LandingDirectory(spark, "response_lines", tmp_path)
    job = LiveLeaderboard(spark, folder, lambda: table(spark, "requests", [request(1)]))
    for new_line, expected_f1 in [
        (line(5, 0, finish_with_intent("B")), 0),
        (line(4, 0, finish_with_intent("A")), 1),
    ]:
        lines_dir.add(new_line)
        job.catch_up(lines_dir.stream)
        assert collect_sorted(job.result(), "n", "f1") == [(1, expected_f1)]


@pytest.mark.parametrize(
    ("name", "count", "before"),
    [("leaderboard", "n", [("m1", 1)]), ("spend", "calls", [(None, 1), ("m1", 1)])],
)
def test_counts_request_logged_after_its_response_lines(
    spark, folder, tmp_path, name, count, before
):
    log_tables = Tables(spark, str(tmp_path))

    def append_rows(table_name, rows):
        table(spark, table_name, rows).write.mode("append").parquet(
            log_tables.path(table_name)
        )

    append_rows("requests", [request(1)])
    append_rows(
        "response_lines",
        [row for n in (1, 2) for row in response(n, usage(), finish_with_intent("A"))],
    )
    job, stream = MONITORS[name](log_tables, folder)
    job.catch_up(stream)
    assert collect_sorted(job.result(), "model", count) == before
    append_rows("requests", [request(2)])
    assert collect_sorted(job.result(), "model", count) == [("m1", 2)]
    job.catch_up(stream)
    job_without_requests = type(job)(
        spark, folder, lambda: table(spark, "requests", [])
    )
    assert collect_sorted(job_without_requests.result(), "model", count) == [("m1", 2)]


def test_late_arriving_finish_within_deadline_retracts_miss(spark, folder, tmp_path):
    requests_dir = LandingDirectory(spark, "requests", tmp_path)
    lines_dir = LandingDirectory(spark, "response_lines", tmp_path)
    job = DeadlineMonitor(spark, folder)
    stream = build_deadline_stream(requests_dir.stream, lines_dir.stream)
    requests_dir.add(request(1))
    job.catch_up(stream)
    assert [job.overdue(at(now)).count() for now in (60, 61)] == [0, 1]
    lines_dir.add(line(0, 60, finish()))
    job.catch_up(stream)
    assert job.result().count() == 0


def test_ingests_new_files_regardless_of_modification_time(spark, folder, tmp_path):
    job = DatasetLoader(spark, folder, TAXONOMY)
    root = write_files(
        tmp_path / "landing",
        {"1/new.csv": 'h\nA,"x\ny"\nA,z', "1/deeper/ignored.csv": "h\nA,x"},
    )
    job.catch_up(stream_dataset_files(spark, root))
    write_files(tmp_path / "landing", {"2/old.csv": "h\nA,x"})
    os.utime(f"{root}/2/old.csv", (1, 1))
    job.catch_up(stream_dataset_files(spark, root))
    assert collect_sorted(
        job.result(), "intent_type", "code", "n_examples", "n_files"
    ) == [("A", "1", 3, 2)]


def test_outlier_id_does_not_widen_request_id_filter(spark):
    def make_ids_df(*request_ids):
        return make_df(
            spark, "request_id bigint", [(request_id,) for request_id in request_ids]
        )

    id_filter = build_request_id_filter(make_ids_df(-3, 10**9, 10**9 + 2))
    assert collect_sorted(make_ids_df(-3, 10**7, 10**9 + 1).filter(id_filter)) == [
        (-3,),
        (10**9 + 1,),
    ]
    assert make_ids_df(1).filter(build_request_id_filter(make_ids_df())).count() == 0
    sparse_ids_df = make_ids_df(*(n * n * 10**7 for n in range(200)))
    assert sparse_ids_df.filter(build_request_id_filter(sparse_ids_df)).count() == 200
