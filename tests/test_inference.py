"""Tests for batch inference using fake models."""

import io
import json
import os
import threading
import time
import urllib.error
from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from intentscope.operators.inference import inference_summary, run_inference
from intentscope.operators.outcomes import request_outcomes
from intentscope.operators.responders import (
    HttpWorkflow,
    LiveModel,
    run_concurrent_calls,
)
from tests.builders import ROUTES, finish, request, collect_sorted, table
from tests.fakes import RecordingModel


def calls(n, timeout_sec=30):
    return (
        {"request_id": request_id, "timeout_sec": timeout_sec}
        for request_id in range(n)
    )


def unreliable(call):
    if call["text"] == "refuse":
        raise urllib.error.HTTPError(
            "http://model.invalid", 429, "slow down", None, None
        )
    if call["text"] == "drop":
        raise ConnectionError("no route")
    if call["text"] != "silent":
        yield "event: ping"
        if call["text"] == "break":
            raise ConnectionResetError
        yield finish(call["prompt"])


def test_failures_are_recorded_and_reruns_do_not_resend(spark, folder, tmp_path):
    texts = ["fine", "refuse", "drop", "break", "silent", "x" * 201]
    request_rows = [request(2**60 + n, text=text) for n, text in enumerate(texts)]
    request_rows += [
        request(2**61, model="nobody"),
        request(2**62, stage="gen_dataset", generate_count="2"),
    ]
    model = RecordingModel(tmp_path, unreliable)
    for _ in range(2):
        responder = LiveModel(model, 3, calls_per_commit=4)
        log = run_inference(
            table(spark, "requests", request_rows), ROUTES, responder, folder
        )
        actual = [
            row[1:]
            for row in collect_sorted(
                inference_summary(log), "request_id", "status", "n_lines"
            )
        ]
        assert actual == [
            ("answered", 2),
            ("transport_error", 0),
            ("transport_error", 0),
            ("answered", 1),
            ("answered", 0),
            ("rejected", 0),
            ("unrouted", 0),
            ("answered", 2),
        ]
    assert collect_sorted(
        log.requests.filter("text IN ('drop', 'refuse')"), "http_status", "error"
    ) == [
        (None, "ConnectionError: no route"),
        (429, "HTTPError: HTTP Error 429: slow down"),
    ]
    recorded_calls = sorted(model.calls(), key=lambda call: call["request_id"])
    assert [call["request_id"] for call in recorded_calls] == [
        *range(2**60, 2**60 + 5),
        2**62,
    ]
    assert [call["timeout_sec"] for call in recorded_calls] == [60] * 5 + [90]
    assert (
        recorded_calls[0]["prompt"],
        recorded_calls[0]["temperature"],
        recorded_calls[0]["top_p"],
    ) == ("Classify: fine", 0.9, None)
    assert not any(
        "A" in call.values() or "groundtruth_intent" in call for call in recorded_calls
    )


def test_resend_failed_replaces_only_unfinished_responses(spark, folder, tmp_path):
    requests = table(
        spark,
        "requests",
        [request(n, text=text) for n, text in enumerate(["fine", "drop", "break"])],
    )
    run_inference(requests, ROUTES, LiveModel(unreliable, 2), folder)
    recovered_model = RecordingModel(tmp_path, lambda call: [finish("again")])
    log = run_inference(
        requests, ROUTES, LiveModel(recovered_model, 2), folder, resend_failed=True
    )
    assert sorted(call["text"] for call in recovered_model.calls()) == ["break", "drop"]
    answers = collect_sorted(
        request_outcomes(log.requests, log.lines), "request_id", "answer"
    )
    assert answers == [(0, "Classify: fine"), (1, "again"), (2, "again")]
    assert log.lines.count() == 4


def test_response_is_reused_only_for_same_prompt_and_params(spark, folder, tmp_path):
    model = RecordingModel(
        tmp_path, lambda call: [finish("{prompt} {temperature}".format(**call))]
    )
    modified_route = replace(ROUTES[1], template="Sort: {{#text#}}")
    for overrides, route, expected_answer, expected_call_count in [
        ({}, ROUTES[1], "Classify: hello 0.9", 1),
        ({"groundtruth_intent": "B"}, ROUTES[1], "Classify: hello 0.9", 1),
        ({"text": "x" * 201}, ROUTES[1], None, 1),
        ({"text": "bye"}, ROUTES[1], "Classify: bye 0.9", 2),
        ({"text": "bye"}, modified_route, "Sort: bye 0.9", 3),
        (
            {"text": "bye"},
            replace(modified_route, params={"temperature": 0.1}),
            "Sort: bye 0.1",
            4,
        ),
    ]:
        requests = table(spark, "requests", [request(1, **overrides)])
        log = run_inference(requests, [route], LiveModel(model, 1), folder)
        assert collect_sorted(request_outcomes(log.requests, log.lines), "answer") == [
            (expected_answer,)
        ]
        assert collect_sorted(inference_summary(log), "n_lines") == [
            (expected_answer is not None,)
        ]
        assert len(model.calls()) == expected_call_count


def make_crashing_model(call_log, crash_on_calls):
    """Return a model that logs calls to a file and kills the worker midway through given calls."""

    def fake_model(call):
        with call_log.open("a") as file:
            file.write(f"{call['request_id']:09d}\n")
            file.flush()
            call_number = file.tell() // 10
        yield "event: ping"
        if call_number in crash_on_calls:
            os._exit(1)
        yield finish(str(call["request_id"]))

    return fake_model


def assert_complete_with_bounded_retries(log, call_log, num_requests, most_repeats):
    expected = [(n, seq) for n in range(num_requests) for seq in (0, 1)]
    assert collect_sorted(log.lines, "request_id", "seq") == expected
    call_counts = Counter(map(int, call_log.read_text().split()))
    assert num_requests < call_counts.total() <= num_requests + most_repeats
    interrupted_counts = dict(collect_sorted(log.requests, "request_id", "interrupted"))
    assert all(call_counts[n] - 1 <= interrupted_counts[n] for n in range(num_requests))
    assert sum(interrupted_counts.values()) <= most_repeats


def test_retries_after_crash_are_bounded_and_counted(spark, folder, tmp_path):
    requests = table(spark, "requests", [request(n) for n in range(900)])
    call_log = tmp_path / "calls"
    model = LiveModel(
        make_crashing_model(call_log, {700}), max_concurrency=16, calls_per_commit=30
    )
    with pytest.raises(Exception, match="Python worker"):
        run_inference(requests, ROUTES, model, folder)
    log = run_inference(requests, ROUTES, model, folder)
    assert_complete_with_bounded_retries(log, call_log, 900, most_repeats=16 + 2 * 30)


class TaskRetryingModel(LiveModel):
    """Simulate a cluster's task retries, which a local session does not perform."""

    def send(self, calls, journal):
        for _ in range(2):
            with pytest.raises(Exception, match="Python worker"):
                super().send(calls, journal)
        super().send(calls, journal)


def test_retried_task_resumes_from_last_commit(spark, folder, tmp_path):
    requests = table(spark, "requests", [request(n) for n in range(300)])
    call_log = tmp_path / "calls"
    model = TaskRetryingModel(
        make_crashing_model(call_log, {105, 110}),
        max_concurrency=4,
        calls_per_commit=10,
    )
    log = run_inference(requests, ROUTES, model, folder)
    assert_complete_with_bounded_retries(log, call_log, 300, most_repeats=2 * (4 + 10))


def test_hung_call_does_not_block_other_calls_or_commits(spark, folder):
    def count_committed_calls():
        journal_files = Path(folder).glob("_journals/*/*/*.parquet")
        return sum(
            pq.read_table(file)["kind"].to_pylist().count("receipt")
            for file in journal_files
        )

    def fake_model(call):
        while call["request_id"] == 0 and count_committed_calls() < 199:
            time.sleep(0.2)
        yield finish()

    requests = table(spark, "requests", [request(n) for n in range(200)])
    model = LiveModel(
        fake_model, max_concurrency=16, calls_per_commit=7, commit_sec=0.1
    )
    log = run_inference(requests, ROUTES, model, folder)
    assert collect_sorted(log.requests.groupBy("error", "interrupted").count()) == [
        (None, 0, 200)
    ]


def test_missing_token_fails_job_and_persists_nothing(spark, folder):
    requests = table(spark, "requests", [request(1)])
    client = HttpWorkflow("http://model.invalid/chat", "UNSET_TOKEN")
    with pytest.raises(Exception, match="set UNSET_TOKEN"):
        run_inference(requests, ROUTES, LiveModel(client, 1), folder)
    log = run_inference(requests, ROUTES, LiveModel(unreliable, 1), folder)
    assert collect_sorted(log.requests, "http_status") == [(200,)]


def test_active_stream_does_not_time_out_and_stops_at_finish_event():
    lines = [
        "",
        'data: {"event": "workflow_finished", "x": NaN}',
        *["ping"] * 6,
        finish(),
    ]

    def fake_model(call):
        for line in [*lines, "never read"]:
            time.sleep(0.25)
            yield line

    *received, receipt = run_concurrent_calls(
        fake_model, calls(1, timeout_sec=1), slots=1
    )
    assert ([row.line for row in received], receipt.line) == (lines, None)


def test_concurrency_reaches_but_does_not_exceed_limit():
    barrier = threading.Barrier(3, timeout=10)
    in_flight = []
    in_flight_counts = []

    def fake_model(call):
        in_flight.append(call)
        barrier.wait()
        in_flight_counts.append(len(in_flight))
        yield "line"
        in_flight.remove(call)

    rows = list(run_concurrent_calls(fake_model, calls(12), slots=3))
    assert (len(rows), max(in_flight_counts)) == (24, 3)


def test_hung_calls_and_unbounded_streams_time_out():
    release = threading.Event()

    def fake_model(call):
        if call["request_id"] == 0:
            release.wait()
        for _ in count() if call["request_id"] == 1 else [0]:
            time.sleep(0.01)
            yield "line"

    rows = list(
        run_concurrent_calls(
            fake_model, calls(3, timeout_sec=0.5), slots=2, max_response_sec=1
        )
    )
    release.set()
    receipts = {
        row.request_id: (row.http_status, row.line) for row in rows if row.seq is None
    }
    assert receipts == {0: (None, "timed out"), 1: (200, "never ended"), 2: (200, None)}


def test_http_client_posts_inputs_and_streams_lines(monkeypatch):
    # The token and URL are dummy values; no network request is made.
    monkeypatch.setenv("TEST_TOKEN", "made-up")
    captured_requests = []

    def open_url(http_request, timeout):
        captured_requests.append((http_request, timeout))
        return io.BytesIO("data: 字\r\n\nlast".encode())

    call = {
        "request_id": 7,
        "question": "q",
        "stage": "s",
        "generate_count": None,
        "intent_type": None,
        "text": "t",
        "model": "m",
    }
    client = HttpWorkflow("http://model.invalid/chat", "TEST_TOKEN", open_url=open_url)
    assert list(client(call | {"timeout_sec": 60})) == ["data: 字", "", "last"]
    ((http_request, timeout),) = captured_requests
    assert json.loads(http_request.data)["inputs"] == {
        "stage": "s",
        "text": "t",
        "model": "m",
    }
    assert (http_request.get_header("Authorization"), timeout) == ("Bearer made-up", 60)
