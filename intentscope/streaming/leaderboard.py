"""Incrementally update each run's leaderboard from the live response log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from intentscope.functions.labels import normalize_label
from intentscope.functions.values import exprs
from intentscope.operators.answers import with_predictions
from intentscope.operators.events import TERMINAL, first_terminal_events, may_be_kind
from intentscope.operators.outcomes import FINISHED
from intentscope.operators.requests import is_connected, is_generation
from intentscope.operators.scores import SCORES, leaderboard
from intentscope.streaming.job import StreamJob
from intentscope.streaming.late_requests import RequestLookup

_CELL_KEY = ["run_label", "model", "truth", "prediction"]
_CELL_SCHEMA = ", ".join(f"{name} string" for name in _CELL_KEY)


class LiveLeaderboard(StreamJob):
    """Scores each completed classification once, using its terminal event with the lowest ``seq``.

    Each batch adds its new predictions to the stored confusion matrix, and retracts a prediction
    when an earlier terminal event arrives. The leaderboard is rebuilt from those counts, not from
    the log. ``requests`` loads the request log for each batch. A completion stays pending until its
    request is logged.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, requests: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, job_dir)
        score_schema = ", ".join(f"{name} double" for name in SCORES)
        self._editions = self.table(
            "leaderboard",
            f"run_label string, model string, place int, n bigint, {score_schema}",
        )
        self._cells = self.table("cells", f"{_CELL_SCHEMA}, n bigint")
        completion_schema = (
            f"request_id bigint, seq bigint, {_CELL_SCHEMA}, logged boolean"
        )
        self._finishes = RequestLookup(
            self.table("finishes", completion_schema),
            lambda: _select_ground_truth(requests()),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(may_be_kind(TERMINAL))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup = self._finishes
        id_filter = self._finishes.scope(batch_df, batch_id)
        incoming_df = with_predictions(
            first_terminal_events(batch_df).withColumn("status", lit(FINISHED))
        )
        incoming_df = incoming_df.withColumn(
            "prediction", normalize_label("predict_intent")
        )
        candidates_df = incoming_df.unionByName(
            lookup.waiting(batch_id - 1), allowMissingColumns=True
        )
        lookup.table.append(
            lookup.look_up(_get_earliest_finishes(candidates_df), id_filter), batch_id
        )

        scored_df = _get_earliest_finishes(
            lookup.table.read_before(batch_id).filter(id_filter & col("logged"))
        )
        deltas_df = (
            lookup.table.read_batch(batch_id)
            .join(
                scored_df.toDF("request_id", "scored_seq", "withdrawn"),
                "request_id",
                "left",
            )
            .filter("scored_seq IS NULL OR seq < scored_seq")
            .selectExpr(
                *_CELL_KEY[:-1],
                "stack(2, prediction, 1L, withdrawn, -1L) AS (prediction, n)",
            )
        )
        self._cells.append(self._cells_with(deltas_df, batch_id - 1), batch_id)
        self._editions.append(leaderboard(self._cells.read_batch(batch_id)), batch_id)

    def result(self) -> DataFrame:
        """Return the latest leaderboard, adding pending completions whose requests are now logged."""
        batch_id = max(self._editions.batches(), default=-1)
        matched_df = self._finishes.look_up(self._finishes.waiting(batch_id)).filter(
            "logged"
        )
        if matched_df.isEmpty():
            return self._editions.read_batch(batch_id)
        return leaderboard(
            self._cells_with(matched_df.selectExpr(*_CELL_KEY, "1L AS n"), batch_id)
        )

    def _cells_with(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        counts_df = deltas_df.dropna().unionByName(self._cells.read_batch(batch_id))
        return counts_df.groupBy(*_CELL_KEY).agg(F.sum("n").alias("n")).filter("n > 0")


def _select_ground_truth(requests_df: DataFrame) -> DataFrame:
    """Select each request's run, model and ``truth``, which is null if it should not be scored."""
    is_scorable = is_connected() & ~is_generation() & isnotnull("groundtruth_intent")
    truth = when(is_scorable, normalize_label("groundtruth_intent"))
    return requests_df.select("request_id", "run_label", "model", truth.alias("truth"))


def _get_earliest_finishes(completions_df: DataFrame) -> DataFrame:
    return completions_df.groupBy("request_id").agg(
        *exprs("min(seq) AS seq", "min_by(prediction, seq) AS prediction")
    )
