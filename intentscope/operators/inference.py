"""Batch inference: send a DataFrame of requests to a model and persist the responses.

Model calls are billed and non-deterministic, and Spark recomputes a DataFrame for every action.
Responses are therefore written once, and all downstream steps read the stored copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, isnotnull, isnull, lit, when

from intentscope.config import SAMPLING_PARAMETERS, Route
from intentscope.functions.values import exprs
from intentscope.operators.events import seq_block
from intentscope.operators.outcomes import FINISHED, TRANSPORT_ERROR, request_outcomes
from intentscope.operators.requests import (
    INPUT_LIMITS,
    is_connected,
    render_prompts,
    route_requests,
    stable_key,
    timeout_sec,
    validate_requests,
)
from intentscope.operators.sizing import SUMMARY_SHARE, repartition_by_size
from intentscope.sources.batch_table import BatchTable
from intentscope.sources.call_journal import CallJournal
from intentscope.sources.folders import StoragePath

RESPONSE_SCHEMA = "seq bigint, ts timestamp, line string, http_status int"
_CACHE_KEY = ["request_id", "question"]
_ADDED_COLUMNS = (
    "sent_at",
    "http_status",
    "error",
    "withheld",
    "question",
    "interrupted",
)


@runtime_checkable
class JournalingResponder(Protocol):
    """A responder for billed calls that journals rows incrementally instead of returning them."""

    def send(self, calls: DataFrame, journal: CallJournal) -> None: ...


Responder = Callable[[DataFrame], DataFrame] | JournalingResponder
"""Maps a DataFrame of calls to rows of ``request_id`` and the `RESPONSE_SCHEMA` columns.

A call has its ``request_id``, the five inputs, ``served_model``, ``prompt``, the sampling
parameters, their hash ``question`` and ``timeout_sec``, but never the ground-truth label. For each
call the responder emits one *receipt* (status row) and one row per line received. A receipt has a
null ``seq``, the send time, an ``http_status`` that is null if the connection failed, and the error
message in ``line``, if known. See `intentscope.operators.responders`.
"""


@dataclass(frozen=True)
class ResponseLog:
    """The output of inference, in the format that all log operators accept.

    ``requests`` holds every request, with ``sent_at``, ``http_status``, ``error`` and ``withheld``,
    which is ``rejected`` or ``unrouted`` if it was not sent. ``question`` is a hash of the full
    request payload. ``interrupted`` counts job interruptions and lost tasks, each of which may have
    caused an extra call. ``lines`` holds the response lines, valid only for connected requests.
    """

    requests: DataFrame
    lines: DataFrame


def run_inference(
    requests: DataFrame,
    routes: Sequence[Route],
    responder: Responder,
    store_path: str,
    resend_failed: bool = False,
) -> ResponseLog:
    """Send the valid, routed requests that have no cached response in ``store_path``.

    A cached response is reused only if its payload hash matches. A request is resent if an input,
    the prompt, the serving model or a parameter has changed or, with ``resend_failed``, if it did
    not finish. The new response replaces the old one.

    The tasks of a `JournalingResponder` commit completed calls to a journal incrementally and
    independently. After an interruption or a lost task, only uncommitted calls are retried. They
    keep their request ids, which a service can use for deduplication.
    """
    id_type = dict(requests.dtypes)["request_id"]
    store = BatchTable(
        requests.sparkSession,
        store_path,
        f"request_id {id_type}, {RESPONSE_SCHEMA}, question string, kind string",
        partition_by=["kind"],
    )
    planned = requests.drop(*_ADDED_COLUMNS)
    payload_cols = [*INPUT_LIMITS, "served_model", "prompt", *SAMPLING_PARAMETERS]
    skip_reason = when(~col("valid"), "rejected").when(isnull("rule_ord"), "unrouted")
    prepared = render_prompts(
        route_requests(validate_requests(planned), routes), routes
    )
    prepared = prepared.withColumns(
        {"withheld": skip_reason, "question": stable_key(*payload_cols)}
    )
    calls = prepared.filter("withheld IS NULL").select(
        *_CACHE_KEY, *payload_cols, timeout_sec().alias("timeout_sec")
    )
    _compact_journal(store)
    if store.batches():
        calls = calls.join(
            _completed_requests(store, resend_failed), _CACHE_KEY, "left_anti"
        )
    if isinstance(responder, JournalingResponder):
        responder.send(calls, _next_journal(store))
        _compact_journal(store)
    else:
        responses = responder(calls).withColumn(
            "kind", expr("nvl2(seq, 'line', 'receipt')")
        )
        cache_keys = calls.select(*_CACHE_KEY, lit("question").alias("kind"))
        store.append(responses.unionByName(cache_keys, allowMissingColumns=True))
    stored_log = _load_response_log(store)
    keyed_requests = prepared.select(*planned.columns, "withheld", "question")
    receipts = repartition_by_size(
        stored_log.requests, *_CACHE_KEY, share=SUMMARY_SHARE
    )
    return ResponseLog(
        keyed_requests.join(receipts, _CACHE_KEY, "left"), stored_log.lines
    )


def inference_summary(log: ResponseLog) -> DataFrame:
    """Return each request's status, response line and character counts, and last line."""
    lines = repartition_by_size(
        log.lines.select("*", seq_block()), "request_id", "block"
    )
    blocks = lines.groupBy("request_id", "block").agg(
        *exprs(
            "count(*) AS n", "sum(length(line)) AS chars", "max_by(line, seq) AS line"
        )
    )
    blocks = repartition_by_size(blocks, "request_id", share=SUMMARY_SHARE)
    response_stats = blocks.groupBy("request_id").agg(
        *exprs(
            "sum(n) AS n_lines",
            "sum(chars) AS n_chars",
            "max_by(line, block) AS last_line",
        )
    )
    has_response = is_connected() & isnotnull("n_lines")
    connection_status = when(is_connected(), "answered").otherwise(TRANSPORT_ERROR)
    return log.requests.join(response_stats, "request_id", "left").select(
        "request_id",
        coalesce("withheld", connection_status).alias("status"),
        when(has_response, col("n_lines")).otherwise(0).alias("n_lines"),
        when(has_response, col("n_chars")).otherwise(0).alias("n_chars"),
        when(has_response, col("last_line")).alias("last_line"),
    )


def _next_journal(store: BatchTable) -> CallJournal:
    """Return the next batch's journal, keyed by batch number so it is stored exactly once."""
    journal_path = store.root / f"_journals/{len(store.batches())}"
    return CallJournal(journal_path.uri(), store.read_batch().schema)


def _compact_journal(store: BatchTable) -> None:
    """Compact the journal files of a completed or interrupted run into one batch."""
    journal = _next_journal(store)
    if StoragePath(store.spark, journal.uri).exists():
        store.append(
            repartition_by_size(journal.read(store.spark), "request_id", "seq")
        )


def _completed_requests(store: BatchTable, resend_failed: bool) -> DataFrame:
    """Return the cache keys of requests that must not be resent unless their payload changes."""
    stored_log = _load_response_log(store)
    if not resend_failed:
        return stored_log.requests.select(_CACHE_KEY)
    outcomes = request_outcomes(stored_log.requests, stored_log.lines)
    return outcomes.filter(col("status") == FINISHED).select(_CACHE_KEY)


def _load_response_log(store: BatchTable) -> ResponseLog:
    """Load the payload hash, receipt and response lines of each request's latest attempt."""
    history = store.history()
    lines = history.filter("kind = 'line'")
    receipt_sql = "struct(batch, ts AS sent_at, http_status, line AS error)"
    attempts = (
        history.filter("kind != 'line'")
        .groupBy("request_id")
        .agg(
            *exprs(
                "max_by(question, nvl2(question, batch, NULL)) AS question",
                f"sort_array(collect_list(if(kind = 'receipt', {receipt_sql}, NULL)), false) AS receipts",
                "count_if(kind = 'interrupted') AS interrupted",
            )
        )
    )
    if len(store.batches()) > 1:
        older_batches_sql = "explode(slice(receipts.batch, 2, size(receipts))) AS batch"
        superseded = attempts.selectExpr("request_id", older_batches_sql)
        if not superseded.isEmpty():
            lines = lines.join(superseded, ["request_id", "batch"], "left_anti")
    latest = attempts.withColumn("receipt", get("receipts", 0))
    return ResponseLog(
        latest.select(*_CACHE_KEY, "receipt.*", "interrupted").drop("batch"),
        lines.select("request_id", "seq", "ts", "line"),
    )
