"""Detect requests that miss their deadline, using the live request and response logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from intentscope.config import CLASSIFICATION_TIMEOUT_SEC, GENERATION_TIMEOUT_SEC
from intentscope.functions.values import time_bucket, exprs
from intentscope.operators import events as ev
from intentscope.operators.requests import is_connected, timeout_sec
from intentscope.streaming.job import StreamJob, build_request_id_filter

_REQUEST_SCHEMA = (
    "run_label string, model string, sent_at timestamp, deadline timestamp"
)
_REQUEST_COLUMNS = ("request_id", "run_label", "model", "sent_at", "deadline")
_MIN_TIMEOUT_SEC = min(CLASSIFICATION_TIMEOUT_SEC, GENERATION_TIMEOUT_SEC)


def build_deadline_stream(requests_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union connected requests with candidate terminal lines as input for `DeadlineMonitor`."""
    deadline = timestamp_micros(unix_micros("sent_at") + timeout_sec() * 1_000_000)
    connected_df = (
        requests_df.filter(is_connected())
        .withColumn("deadline", deadline)
        .select(*_REQUEST_COLUMNS)
    )
    return connected_df.unionByName(
        lines_df.filter(ev.may_be_kind(ev.TERMINAL)), allowMissingColumns=True
    )


class DeadlineMonitor(StreamJob):
    """Flags requests that have no terminal event between their send time and their deadline.

    The check uses event time, not arrival time: an on-time event prevents the alert if it arrives
    before its request, and retracts it if it arrives late. Only a request's first and last terminal
    events per time bucket are stored. No timeout is shorter than a bucket, so if any event in a
    bucket is on time, one of those two is.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._facts = self.table(
            "facts",
            f"request_id bigint, {_REQUEST_SCHEMA}, first_ts timestamp, last_ts timestamp",
        )
        self._verdicts = self.table(
            "misses",
            f"request_id bigint, {_REQUEST_SCHEMA}, missed boolean",
            key=["request_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_by_bucket = ev.filter_events_by_kind(batch_df, ev.TERMINAL).groupBy(
            "request_id", time_bucket("ts", _MIN_TIMEOUT_SEC).alias("period")
        )
        event_bounds_df = events_by_bucket.agg(
            *exprs("min(ts) AS first_ts", "max(ts) AS last_ts")
        )
        requests_df = batch_df.filter("sent_at IS NOT NULL")
        self._facts.append(
            requests_df.unionByName(event_bounds_df, allowMissingColumns=True), batch_id
        )

        new_facts_df = self._facts.read_batch(batch_id)
        id_filter = build_request_id_filter(new_facts_df)
        new_requests_df = new_facts_df.filter("sent_at IS NOT NULL").selectExpr(
            *_REQUEST_COLUMNS, "false AS raised"
        )
        open_alerts_df = (
            self._verdicts.read(id_filter)
            .filter("missed")
            .withColumnRenamed("missed", "raised")
        )
        completions_df = (
            self._facts.read(id_filter)
            .filter("first_ts IS NOT NULL")
            .select("request_id", "first_ts", "last_ts")
        )
        is_on_time = "first_ts BETWEEN sent_at AND deadline OR last_ts BETWEEN sent_at AND deadline"
        status_df = (
            new_requests_df.unionByName(open_alerts_df)
            .join(completions_df, "request_id", "left")
            .groupBy(*_REQUEST_COLUMNS)
            .agg(
                *exprs(
                    f"count_if({is_on_time}) = 0 AS missed", "bool_or(raised) AS raised"
                )
            )
        )
        self._verdicts.append(status_df.filter("missed != raised"), batch_id)

    def result(self) -> DataFrame:
        """Return requests with no on-time terminal event, assuming both logs are complete."""
        missed_df = self._verdicts.read().filter("missed")
        return missed_df.select("request_id", "run_label", "model", "deadline")

    def overdue(self, now: datetime) -> DataFrame:
        """Filter `result` to deadlines before ``now``, for logs that are still growing."""
        return self.result().filter(col("deadline") < lit(now))
