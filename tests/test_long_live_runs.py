"""Scalability tests for live runs with many calls, using fake models."""

import threading
from pathlib import Path

from pyspark import TaskContext

from intentscope.operators.inference import run_inference
from intentscope.operators.responders import LiveModel, run_concurrent_calls
from intentscope.session import task_count
from intentscope.sources.call_journal import CallJournal
from tests.builders import ROUTES, request, collect_sorted, table


def test_concurrent_calls_reuse_threads():
    threads = set()

    def call_model(call):
        threads.add(threading.current_thread())
        yield "line"

    calls = ({"request_id": request_id, "timeout_sec": 30} for request_id in range(200))
    assert len(list(run_concurrent_calls(call_model, calls, slots=3))) == 400
    assert len(threads) <= 3


def test_concurrent_calls_are_distributed_across_tasks(spark, folder):
    requests = table(spark, "requests", [request(n) for n in range(200)])
    model = LiveModel(
        lambda call: [str(TaskContext.get().partitionId())], max_concurrency=16
    )
    lines = collect_sorted(
        run_inference(requests, ROUTES, model, folder).lines, "request_id", "line"
    )
    assert [request_id for request_id, _ in lines] == list(range(200))
    assert len({partition_id for _, partition_id in lines}) == min(8, task_count(spark))


def test_long_journal_is_compacted_into_few_files(spark, folder):
    requests = table(spark, "requests", [request(n) for n in range(520)])
    model = LiveModel(lambda call: ["line"], max_concurrency=1, calls_per_commit=1)
    log = run_inference(requests, ROUTES, model, folder)
    assert collect_sorted(log.lines, "request_id", "line") == [
        (n, "line") for n in range(520)
    ]
    schema = spark.read.parquet(f"{folder}/batch=0").schema
    journal = CallJournal(Path(folder, "_journals/0").as_uri(), schema)
    assert 0 < len(journal.read(spark).inputFiles()) < 20
