"""Responders for `run_inference` that call a live model or replay a recorded log."""

from __future__ import annotations

import json
import os
import queue
import threading
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from intentscope.operators.events import DATA_PREFIX, TERMINAL, filter_lines_by_requests
from intentscope.operators.requests import (
    INPUT_LIMITS,
    evaluation_key,
    is_connected,
    is_evaluation_in,
)
from intentscope.session import task_count
from intentscope.sources.call_journal import (
    Call,
    CallJournal,
    JournalRecord,
    TaskJournal,
)
from intentscope.sources.call_queues import CallQueues

MAX_RESPONSE_SEC = 3_600
CALLS_PER_COMMIT = 250
COMMIT_SEC = 60
# Calls are I/O-bound, so one core handles this many at once. Higher concurrency is spread across
# the cluster's cores, since Python would otherwise be the bottleneck for a fast model.
_SLOTS_PER_CORE = 8
# Enough slots that a single hung call cannot block a task.
_MIN_SLOTS_PER_TASK = 2
_POLL_INTERVAL_SEC = 0.5


@dataclass(frozen=True)
class LogReplay:
    """Replays logged responses by joining them to the calls, without invoking a model.

    Use it to reprocess already billed responses after a downstream change. A call missing from the
    log is treated as a connection failure. ``recorded`` maps each ``request_id`` to its
    ``logged_id``, ``sent_at`` and ``http_status``.
    """

    recorded: DataFrame
    lines: DataFrame

    @classmethod
    def of_requests(cls, requests: DataFrame, lines: DataFrame) -> LogReplay:
        """Replay logged requests under their original ids."""
        return cls(
            requests.selectExpr(
                "request_id", "request_id AS logged_id", "sent_at", "http_status"
            ),
            lines,
        )

    @classmethod
    def of_evaluations(
        cls, requests: DataFrame, lines: DataFrame, run_label: str
    ) -> LogReplay:
        """Replay the latest logged attempt for each planned request of a run."""
        attempts = requests.filter(is_evaluation_in(run_label))
        latest = attempts.groupBy(evaluation_key().alias("planned_id")).agg(
            expr(
                "max(struct(sent_at, request_id AS logged_id, http_status)) AS attempt"
            )
        )
        return cls(latest.selectExpr("planned_id AS request_id", "attempt.*"), lines)

    def __call__(self, calls: DataFrame) -> DataFrame:
        # Force a sort-merge join: both sides have a row per call, even if they look small on disk.
        joined = calls.select("request_id").join(
            self.recorded.hint("merge"), "request_id", "left"
        )
        connected = joined.filter(is_connected()).selectExpr(
            "logged_id AS request_id", "request_id AS call_id"
        )
        replayed = filter_lines_by_requests(
            self.lines, connected, drop_copies=True
        ).selectExpr("call_id AS request_id", "seq", "ts", "coalesce(line, '') AS line")
        receipts = joined.selectExpr("request_id", "sent_at AS ts", "http_status")
        return replayed.unionByName(receipts, allowMissingColumns=True)


@dataclass(frozen=True)
class LiveModel:
    """Sends calls through ``ask``, with at most ``max_concurrency`` in flight across the cluster.

    ``ask`` takes a call as a dict and yields its response lines. If it raises before the first
    line, the call is a connection failure, and the exception's ``status`` is recorded. A response
    is read up to its terminal event. If ``ask`` raises before that, or is idle for the call's
    ``timeout_sec``, the partial response is kept. Other calls are unaffected. A timed-out call
    releases its slot immediately, so ``ask`` should also set its own read timeout.

    ``max_response_sec`` only guards against a response that streams indefinitely. If ``ask`` has a
    ``check_setup`` method, each task calls it first, and any error it raises fails the job.

    Each task sends calls until its queue is empty. It commits results every ``calls_per_commit``
    calls, and ``commit_sec`` after a call completes. After an interruption, the in-flight calls are
    resent, plus at most ``calls_per_commit`` per task. Tasks with fewer than eight slots commit
    proportionally more often, so spreading calls across more tasks does not increase resends.
    """

    ask: Callable[[Call], Iterable[str]]
    max_concurrency: int = 16
    calls_per_commit: int = CALLS_PER_COMMIT
    max_response_sec: float = MAX_RESPONSE_SEC
    commit_sec: float = COMMIT_SEC

    def send(self, calls: DataFrame, journal: CallJournal) -> None:
        is_distributed = self.max_concurrency > _SLOTS_PER_CORE
        max_tasks = self.max_concurrency // _MIN_SLOTS_PER_TASK if is_distributed else 1
        num_tasks = min(max_tasks, task_count(calls.sparkSession))
        slots, extra_slots = divmod(self.max_concurrency, num_tasks)
        queues = CallQueues.write(calls, num_tasks)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for task_id in batch["id"].to_pylist():
                    self._work_off(
                        queues.read(task_id), slots + (task_id < extra_slots), journal
                    )
            return iter(())

        send_job = calls.sparkSession.range(0, num_tasks, 1, num_tasks).mapInArrow(
            process_partition, "none int"
        )
        send_job.write.format("noop").mode("append").save()

    def _work_off(
        self, calls: Iterator[Call], slots: int, journal: CallJournal
    ) -> None:
        if hasattr(self.ask, "check_setup"):
            self.ask.check_setup()
        commit_scale = min(1, slots / min(self.max_concurrency, _SLOTS_PER_CORE))
        task_journal = TaskJournal(
            journal, max(1, int(commit_scale * self.calls_per_commit)), self.commit_sec
        )
        pending = task_journal.claim(calls)
        for record in run_concurrent_calls(
            self.ask, pending, slots, self.max_response_sec, task_journal.commit_if_due
        ):
            task_journal.record(record)
        task_journal.commit()


class _InFlightCall:
    """An in-flight call whose response lines a worker thread puts on a shared queue."""

    def __init__(self, call: Call, max_response_sec: float) -> None:
        self.call = call
        self.sent_at = _now_micros()
        self.http_status: int | None = None
        self._cut_off = time.monotonic() + max_response_sec
        self._renew_deadline()

    def receipt(self) -> JournalRecord:
        return JournalRecord(
            self.call["request_id"], None, self.sent_at, self.error, self.http_status
        )

    def _renew_deadline(self) -> None:
        """Set ``deadline`` and ``error`` from the earlier of the idle and overall timeouts."""
        idle_timeout = (time.monotonic() + self.call["timeout_sec"], "timed out")
        self.deadline, self.error = min(idle_timeout, (self._cut_off, "never ended"))

    def listen(
        self, ask: Callable[[Call], Iterable[str]], result_queue: queue.SimpleQueue
    ) -> None:
        try:
            for seq, line in enumerate(ask(self.call)):
                if time.monotonic() > self.deadline:
                    return
                self._renew_deadline()
                self.http_status, line = 200, line or ""
                result_queue.put(
                    (
                        self,
                        JournalRecord(
                            self.call["request_id"], seq, _now_micros(), line, None
                        ),
                    )
                )
                if _is_terminal(line):
                    break
            self.http_status, self.error = 200, None
        except BaseException as error:
            self.error = f"{type(error).__name__}: {error}"
            status = getattr(error, "status", None)
            if self.http_status is None and isinstance(status, int) and status >= 400:
                self.http_status = status
        finally:
            result_queue.put((self, None))


class _WorkerPool:
    """A pool that reuses threads, since starting one costs more than a fast call.

    The pool grows on demand, so a thread stuck in a timed-out call never delays another call.
    """

    def __init__(self, ask: Callable[[Call], Iterable[str]]) -> None:
        self._ask = ask
        self._waiting: queue.SimpleQueue = queue.SimpleQueue()
        self._inbox: queue.SimpleQueue = queue.SimpleQueue()
        self._threads = self._busy = 0

    def begin(self, active_call: _InFlightCall) -> _InFlightCall:
        self._busy += 1
        if self._busy > self._threads:
            threading.Thread(target=self._serve, daemon=True).start()
            self._threads += 1
        self._waiting.put(active_call)
        return active_call

    def hear(self, timeout: float) -> tuple[_InFlightCall, JournalRecord | None]:
        """Return the next (call, record) pair. The record is None when the call has ended.

        Raises `queue.Empty` if nothing arrives within ``timeout`` seconds.
        """
        active_call, record = self._inbox.get(timeout=timeout)
        self._busy -= record is None
        return active_call, record

    def close(self) -> None:
        for _ in range(self._threads):
            self._waiting.put(None)

    def _serve(self) -> None:
        while active_call := self._waiting.get():
            active_call.listen(self._ask, self._inbox)


def run_concurrent_calls(
    ask: Callable[[Call], Iterable[str]],
    calls: Iterator[Call],
    slots: int,
    max_response_sec: float = MAX_RESPONSE_SEC,
    on_poll: Callable[[], None] = lambda: None,
) -> Iterator[JournalRecord]:
    """Run up to ``slots`` calls concurrently and yield their lines and receipts as they arrive.

    ``on_poll`` is called after each record, and twice a second while all calls are idle.
    """
    active_calls: set[_InFlightCall] = set()
    with closing(_WorkerPool(ask)) as pool:
        while True:
            on_poll()
            for call in islice(calls, slots - len(active_calls)):
                active_calls.add(pool.begin(_InFlightCall(call, max_response_sec)))
            if not active_calls:
                return
            next_to_expire = min(active_calls, key=attrgetter("deadline"))
            timeout = min(
                max(0.0, next_to_expire.deadline - time.monotonic()), _POLL_INTERVAL_SEC
            )
            try:
                active_call, record = pool.hear(timeout)
            except queue.Empty:
                if time.monotonic() < next_to_expire.deadline:
                    continue
                active_call, record = next_to_expire, None
            if active_call not in active_calls:
                continue
            if record is None:
                active_calls.remove(active_call)
            yield record or active_call.receipt()


@dataclass(frozen=True)
class HttpWorkflow:
    """An ``ask`` for `LiveModel` that posts a call's inputs to a hosted, streaming chat workflow.

    The bearer token is read on the executors from the environment variable named by
    ``token_variable``, so it is never serialized into a task or a query plan.
    """

    url: str
    token_variable: str
    user: str = "intentscope"
    open_url: Callable[..., Any] = urllib.request.urlopen

    def check_setup(self) -> None:
        if not os.environ.get(self.token_variable):
            raise RuntimeError(
                f"set {self.token_variable} to the token on every executor"
            )
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"not a web address: {self.url}")

    def __call__(self, call: Call) -> Iterator[str]:
        body = {
            "query": call["text"] or call["intent_type"] or "",
            "inputs": {
                name: call[name] for name in INPUT_LIMITS if call[name] is not None
            },
            "response_mode": "streaming",
            "user": self.user,
        }
        headers = {
            "Authorization": f"Bearer {os.environ[self.token_variable]}",
            "Content-Type": "application/json",
            "Idempotency-Key": f"{call['request_id']}-{call['question']}",
        }
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with self.open_url(request, timeout=call["timeout_sec"]) as response:
            for line in response:
                yield line.decode("utf-8", "replace").rstrip("\r\n")


def _is_terminal(line: str) -> bool:
    """Return whether a line is a terminal event.

    Constants such as NaN are invalid JSON, and ``parse_constant=int`` makes them fail to parse.
    """
    try:
        event = json.loads(line.removeprefix(DATA_PREFIX), parse_constant=int)
    except (ValueError, RecursionError):
        return False
    is_event = line.startswith(DATA_PREFIX) and isinstance(event, dict)
    return is_event and event.get("event") == TERMINAL.event


def _now_micros() -> int:
    return time.time_ns() // 1_000
