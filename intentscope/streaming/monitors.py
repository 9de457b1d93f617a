"""Registry of the jobs that monitor the request and response logs, with their input streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from intentscope.sources.tables import Tables
from intentscope.streaming.deadlines import DeadlineMonitor, build_deadline_stream
from intentscope.streaming.error_rate import ErrorRateMonitor
from intentscope.streaming.ingest import EventIngest
from intentscope.streaming.job import StreamJob
from intentscope.streaming.late_requests import with_request_trigger
from intentscope.streaming.leaderboard import LiveLeaderboard
from intentscope.streaming.outcomes import OutcomeTracker
from intentscope.streaming.replay import read_log_stream
from intentscope.streaming.spend import SpendMonitor


def _lines(logs: Tables) -> DataFrame:
    return read_log_stream(logs.spark, "response_lines", logs.path("response_lines"))


def _stream_requests(logs: Tables) -> DataFrame:
    return read_log_stream(logs.spark, "requests", logs.path("requests"))


# Each factory takes the log tables and the job directory, and returns the job and its input stream.
MONITORS: dict[str, Callable[[Tables, str], tuple[StreamJob, DataFrame]]] = {
    "outcomes": lambda logs, job_dir: (
        OutcomeTracker(logs.spark, job_dir),
        _lines(logs),
    ),
    "events": lambda logs, job_dir: (EventIngest(logs.spark, job_dir), _lines(logs)),
    "error-rate": lambda logs, job_dir: (
        ErrorRateMonitor(logs.spark, job_dir),
        _stream_requests(logs),
    ),
    "spend": lambda logs, job_dir: (
        SpendMonitor(logs.spark, job_dir, lambda: logs["requests"]),
        with_request_trigger(_lines(logs), _stream_requests(logs)),
    ),
    "leaderboard": lambda logs, job_dir: (
        LiveLeaderboard(logs.spark, job_dir, lambda: logs["requests"]),
        with_request_trigger(_lines(logs), _stream_requests(logs)),
    ),
    "deadlines": lambda logs, job_dir: (
        DeadlineMonitor(logs.spark, job_dir),
        build_deadline_stream(_stream_requests(logs), _lines(logs)),
    ),
}
