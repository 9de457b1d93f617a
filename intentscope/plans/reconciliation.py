"""Reconcile the provider's bill with the lower cost of the retained results.

Cost summaries count a request's model calls up to its finish. The provider bills every call,
including those of refused, unlogged and retried requests, and those after the client stops reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct

from intentscope.functions.money import MONEY_TYPE, token_cost
from intentscope.functions.values import exprs
from intentscope.operators import events as ev
from intentscope.operators.outcomes import (
    FINISHED,
    TRANSPORT_ERROR,
    UNFINISHED,
    milestones,
)
from intentscope.operators.requests import is_connected, is_generation
from intentscope.session import materialize
from intentscope.sources.bucket_table import KEYS_PER_BUCKET, BucketTable

# Spend categories and their SQL conditions. A call is assigned the first matching category.
CATEGORIES = {
    "unlogged": "connected IS NULL",
    TRANSPORT_ERROR: "NOT connected",
    "after_finish": "seq > finish",
    "generation": "writes_sentences",
    "superseded": "superseded",
    UNFINISHED: "finish IS NULL",
    FINISHED: "true",
}

_SCHEMA = f"""
    request_id bigint, seq bigint, ts timestamp, run_label string, model string, category string,
    tokens bigint, cost_usd {MONEY_TYPE}"""
_GROUP_KEYS = ["run_label", "model", "category"]


def ledger_entries(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per model call in a log, with its ``category``, ``tokens`` and ``cost_usd``.

    The log is parsed once, and the calls of an oversized response are joined in blocks.
    """
    events = materialize(milestones(lines).drop("answer"), columnar=True)
    calls = events.filter("NOT terminal")
    finish_seqs = (
        events.filter("terminal")
        .groupBy("request_id")
        .agg(F.min("seq").alias("finish"))
    )
    attributes = _request_attributes(requests).join(finish_seqs, "request_id", "left")
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in CATEGORIES.items()
    )
    return ev.join_by_block(calls, attributes, calls, "left").selectExpr(
        "request_id",
        "seq",
        "ts",
        "run_label",
        "model",
        f"CASE {cases} END AS category",
        "prompt_tokens + completion_tokens AS tokens",
        f"CAST({token_cost('prompt')} + {token_cost('completion')} AS {MONEY_TYPE}) AS cost_usd",
    )


class SpendLedger:
    """The `ledger_entries` of all logs ingested so far, one row per ``request_id`` and ``seq``."""

    def __init__(
        self, spark: SparkSession, path: str, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> None:
        self.table = BucketTable(
            spark, path, _SCHEMA, ["request_id", "seq"], keys_per_bucket
        )

    def book(self, requests: DataFrame, lines: DataFrame) -> None:
        """Upsert new and changed calls into the ledger.

        A retry or a late-arriving line or request can change the category of an existing call.
        Only buckets with changes are rewritten. Calls no longer in the log keep their entries,
        and an interrupted update leaves the ledger unchanged.
        """
        entries = ledger_entries(requests, lines)
        existing = self.table.read()
        existing_rows = existing.select(struct("*").alias("booked"))
        is_unchanged = struct(*existing.columns) == col("booked")
        updates = materialize(
            entries.join(existing_rows, is_unchanged, "left_anti"), columnar=True
        )
        self.table.update(updates, lambda _: updates)

    def totals(self) -> DataFrame:
        """Return total calls, requests, tokens and cost per run, model and category."""
        per_request = (
            self.table.read()
            .groupBy(*_GROUP_KEYS, "request_id")
            .agg(
                *exprs(
                    "count(*) AS calls",
                    "sum(tokens) AS tokens",
                    "sum(cost_usd) AS cost_usd",
                )
            )
        )
        return per_request.groupBy(*_GROUP_KEYS).agg(
            *exprs("sum(calls) AS calls", "count(*) AS n_requests"),
            *exprs("sum(tokens) AS tokens", "double(sum(cost_usd)) AS cost_usd"),
        )


def _request_attributes(requests: DataFrame) -> DataFrame:
    """Return the request attributes used to categorize calls.

    A classification is ``superseded`` if a later one has the same run, model and example. The
    latest requests are joined back on ``request_id``, so heavily retried examples cause no skew.
    """
    is_candidate = ~is_generation() & isnotnull("model") & isnotnull("example_id")
    latest = (
        requests.filter(is_candidate)
        .groupBy("run_label", "model", "example_id")
        .agg(expr("max(struct(sent_at, request_id)).request_id AS request_id"))
    )
    latest_ids = latest.selectExpr("request_id", "true AS wins")
    return requests.join(latest_ids, "request_id", "left").select(
        "request_id",
        "run_label",
        "model",
        is_connected().alias("connected"),
        is_generation().alias("writes_sentences"),
        (is_candidate & isnull("wins")).alias("superseded"),
    )
