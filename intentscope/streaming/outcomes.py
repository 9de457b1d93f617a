"""Track the outcome and cost of each response in a streaming log, with an inactivity timeout.

Only lines before a response's first inactivity gap count, and a late-arriving line can close an
apparent gap. Each request therefore has a small state that any later batch can be merged into:

* one row per *session*, a time range with no inactivity gap. New lines extend or merge sessions.
* one row per *block* of 4,096 sequence numbers that contains milestones (terminal or usage events),
  with the totals of the milestones in the first session.

A batch reads the state of the requests it affects. It rereads stored milestones only when a block
receives a new one, or when the end of the first session moves across the block's milestones. The
cost of a batch therefore does not grow with the age of a response.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnull, struct, when

from intentscope.config import CLASSIFICATION_TIMEOUT_SEC
from intentscope.functions.money import MONEY_TYPE, TOKEN_TYPES, token_cost
from intentscope.functions.values import time_bucket, exprs
from intentscope.operators import events as ev
from intentscope.operators.outcomes import FINISHED, UNFINISHED
from intentscope.session import materialize, run_concurrently
from intentscope.sources.batch_table import BatchTable
from intentscope.sources.bucket_table import BucketTable
from intentscope.streaming.job import StreamJob, build_request_id_filter

# Each batch rewrites the buckets it affects, so they are smaller than those of a daily job.
REQUESTS_PER_BUCKET = 50_000

_TOKENS, _COSTS = (
    [f"{token_type}_{suffix}" for token_type in TOKEN_TYPES]
    for suffix in ("tokens", "cost_usd")
)
_SUM_COLUMN_TYPES = dict.fromkeys(_TOKENS, "bigint") | dict.fromkeys(_COSTS, MONEY_TYPE)
# Shared by individual milestones and block totals. Only terminal events have an answer.
_METRICS_SCHEMA = ", ".join(
    ["answer string", *map(" ".join, _SUM_COLUMN_TYPES.items()), "latency_sec double"]
)
_TIME_RANGE_SCHEMA = "request_id bigint, first_ts timestamp, last_ts timestamp"
_TIME_RANGE_AGGS = ("min(first_ts) AS first_ts", "max(last_ts) AS last_ts")
_BLOCK_KEY = ["request_id", "block"]


class OutcomeTracker(StreamJob):
    """Consumes response lines and maintains one row per request in ``outcomes``.

    An inactivity gap is more than ``timeout_sec`` between consecutive lines of a response.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_sec: int = CLASSIFICATION_TIMEOUT_SEC,
        requests_per_bucket: int = REQUESTS_PER_BUCKET,
    ) -> None:
        super().__init__(spark, folder)
        self.patience_sec = timeout_sec
        output_metrics_schema = _METRICS_SCHEMA.replace(MONEY_TYPE, "double")
        self.outcomes = self.table(
            "outcomes",
            f"request_id bigint, first_ts timestamp, status string, {output_metrics_schema}",
            key=["request_id"],
        )
        # These batches are read by ID and never all at once, so they need no compaction.
        self.signs = BatchTable(
            spark,
            f"{self.folder}/signs",
            f"{_TIME_RANGE_SCHEMA}, milestone struct<seq bigint, ts timestamp, {_METRICS_SCHEMA}>",
            sort_by=["request_id"],
            batches_per_span=sys.maxsize,
        )
        self.state = BucketTable(
            spark,
            f"{self.folder}/state",
            f"""{_TIME_RANGE_SCHEMA}, last_batch bigint, heard_until timestamp,
                block bigint, batches array<bigint>, totals struct<{_METRICS_SCHEMA}>""",
            ["request_id"],
            requests_per_bucket,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.signs.append(self._signs_of_life(batch_df), batch_id)
        activity_df = self.signs.read_batch(batch_id)
        self.state.update(
            activity_df,
            lambda state_df: self._recount(
                self._merge(state_df, activity_df, batch_id)
            ),
            batch_id,
        )
        updated_df = self.state.read_written(batch_id).filter(
            col("last_batch") == batch_id
        )
        self.outcomes.append(_aggregate_outcomes(updated_df), batch_id)

    def result(self) -> DataFrame:
        return self.outcomes.read()

    def _signs_of_life(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per candidate milestone, and one per time bucket for all other lines."""
        kinds = (ev.TERMINAL, ev.USAGE)
        period = time_bucket("ts", self.patience_sec)
        candidate = when(ev.may_be_kind(*kinds), struct("seq", "ts", "line")).alias(
            "candidate"
        )
        time_ranges_df = lines_df.groupBy("request_id", period, candidate).agg(
            *exprs("min(ts) AS first_ts", "max(ts) AS last_ts")
        )
        decoded_df = ev.with_usage(
            ev.decode_lines(time_ranges_df.select("*", "candidate.*"))
        )
        answer = when(ev.is_kind(ev.TERMINAL), expr("coalesce(answer, '')")).alias(
            "answer"
        )
        costs = (
            expr(token_cost(token_type))
            .cast(MONEY_TYPE)
            .alias(f"{token_type}_cost_usd")
            for token_type in TOKEN_TYPES
        )
        milestone = struct("seq", "ts", answer, *_TOKENS, *costs, "latency_sec")
        return decoded_df.withColumn("milestone", when(ev.is_kind(*kinds), milestone))

    def _merge(
        self, state_df: DataFrame, activity_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge a batch into the sessions and blocks, flagging possibly outdated totals as ``stale``.

        A time bucket of ``patience_sec`` cannot contain an inactivity gap, so activity is
        pre-aggregated. A request's window then sees one row per time bucket, regardless of line count.
        """
        # Every activity row contributes to a session (null block), and a milestone also to its block.
        target_blocks = f"array(NULL, shiftright(milestone.seq, {ev.BLOCK_BITS}))"
        period = when(isnull("block"), time_bucket("first_ts", self.patience_sec))
        incoming_df = (
            activity_df.selectExpr(
                "*", f"explode_outer(nvl2(milestone, {target_blocks}, NULL)) AS block"
            )
            .groupBy(*_BLOCK_KEY, period.alias("period"))
            .agg(
                *exprs(
                    *_TIME_RANGE_AGGS,
                    f"nvl2(block, array({batch_id}L), NULL) AS batches",
                )
            )
        )
        ordered_window = "PARTITION BY request_id, block ORDER BY first_ts, last_ts"
        preceding_window = (
            f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        gap_micros = f"unix_micros(first_ts) - unix_micros(max(last_ts) OVER ({preceding_window}))"
        merged_df = (
            state_df.unionByName(incoming_df, allowMissingColumns=True)
            .repartition("request_id")
            .selectExpr(
                "*",
                f"block IS NULL AND {gap_micros} > {self.patience_sec}e6 AS after_silence",
            )
            .selectExpr(
                "*", f"count_if(after_silence) OVER ({ordered_window}) AS stretch"
            )
            .groupBy(*_BLOCK_KEY, "stretch")
            .agg(
                *exprs(*_TIME_RANGE_AGGS, "flatten(collect_list(batches)) AS batches"),
                *exprs(
                    "any_value(totals, true) AS totals",
                    "max(heard_until) AS counted_until",
                ),
            )
        )
        first_session_end = (
            "min(if(block IS NULL, last_ts, NULL)) OVER (PARTITION BY request_id)"
        )
        cutoff_crossed_block = """heard_until != counted_until
            AND last_ts > least(heard_until, counted_until)
            AND first_ts <= greatest(heard_until, counted_until)"""
        return merged_df.withColumn("heard_until", expr(first_session_end)).selectExpr(
            "* EXCEPT (stretch, counted_until)",
            f"{batch_id}L AS last_batch",
            f"block IS NOT NULL AND (array_contains(batches, {batch_id}) OR {cutoff_crossed_block}) AS stale",
        )

    def _recount(self, merged_df: DataFrame) -> DataFrame:
        """Recompute the totals of stale blocks from the batches that contain their milestones."""
        merged_df = materialize(merged_df)
        stale_df = merged_df.filter("stale").drop("totals")
        batch_id_rows, request_filter = run_concurrently(
            self.spark,
            stale_df.select(explode("batches")).distinct().collect,
            lambda: build_request_id_filter(stale_df),
        )
        if not batch_id_rows:
            return merged_df
        activity_df = self.signs.read_batch(
            *(batch_id for (batch_id,) in batch_id_rows)
        ).filter(request_filter)
        events_df = activity_df.filter("milestone IS NOT NULL").select(
            "*", "milestone.seq"
        )
        blocks_df = events_df.groupBy("request_id", ev.seq_block()).agg(
            expr("sort_array(collect_set(milestone)) AS milestones")
        )
        recomputed_df = _with_totals(
            stale_df.join(blocks_df.hint("shuffle_hash"), _BLOCK_KEY)
        )
        return merged_df.filter("NOT stale").union(
            recomputed_df.select(merged_df.columns)
        )


def _with_totals(blocks_df: DataFrame) -> DataFrame:
    """Add ``totals`` for the first terminal event and the calls before it, up to ``heard_until``."""
    sum_exprs = (
        f"aggregate(calls, CAST(0 AS {data_type}), (s, c) -> CAST(s + c.{name} AS {data_type}))"
        for name, data_type in _SUM_COLUMN_TYPES.items()
    )
    totals = ", ".join(["finish.answer", *sum_exprs, "last_call.latency_sec"])
    return blocks_df.selectExpr(
        "*",
        "filter(milestones, m -> m.ts <= heard_until) AS heard",
        "get(filter(heard, m -> m.answer IS NOT NULL), 0) AS finish",
        "filter(heard, m -> finish IS NULL OR m.seq < finish.seq) AS calls",
        "try_element_at(calls, -1) AS last_call",
        f"CAST(({totals}) AS struct<{_METRICS_SCHEMA}>) AS totals",
    )


def _aggregate_outcomes(state_df: DataFrame) -> DataFrame:
    """Aggregate each request's blocks up to and including the first with a terminal event."""
    last_block = (
        "min(nvl2(answer, block, NULL)) OVER (PARTITION BY request_id) AS last_block"
    )
    blocks_df = state_df.select(*_BLOCK_KEY, "first_ts", "totals.*").selectExpr(
        "*", last_block
    )
    return (
        blocks_df.filter("(block > last_block) IS NOT TRUE")
        .groupBy("request_id")
        .agg(
            *exprs("min(first_ts) AS first_ts", "max(answer) AS answer"),
            expr(f"nvl2(max(answer), '{FINISHED}', '{UNFINISHED}') AS status"),
            *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in _TOKENS)),
            *exprs(*(f"coalesce(double(sum({name})), 0) AS {name}" for name in _COSTS)),
            expr(
                "coalesce(max_by(latency_sec, nvl2(latency_sec, block, NULL)), 0) AS latency_sec"
            ),
        )
    )
