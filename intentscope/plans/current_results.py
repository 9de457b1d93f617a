"""A table of the latest result per run, model and example, updated incrementally by day."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.functions.values import exprs, utc_date
from intentscope.operators.answers import with_predictions
from intentscope.operators.outcomes import request_outcomes
from intentscope.operators.requests import is_generation
from intentscope.sources.bucket_table import KEYS_PER_BUCKET, BucketTable

_KEY = ["run_label", "model", "example_id"]
_RESULT = "struct(sent_at, request_id, status, predict_intent)"
_SCHEMA = """
    run_label string, model string, example_id bigint, request_id bigint, sent_at timestamp,
    status string, predict_intent string, daily_attempts array<struct<day:date, n:bigint>>"""


def extract_attempt_results(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the status, prediction and UTC ``day`` of each classification attempt."""
    classifications = requests.filter(~is_generation()).dropna(
        subset=["model", "example_id"]
    )
    return with_predictions(request_outcomes(classifications, lines)).select(
        *_KEY,
        "request_id",
        "sent_at",
        "status",
        "predict_intent",
        utc_date("sent_at").alias("day"),
    )


class CurrentResults:
    """Stores the latest attempt for each key, even if that attempt failed.

    Attempts are counted per day, so days can be reprocessed or merged out of order without double
    counting. A merge commits atomically, and reads and writes only the buckets of affected keys,
    so completed runs add no overhead.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> None:
        self.table = BucketTable(spark, path, _SCHEMA, _KEY, keys_per_bucket)

    def merge(self, attempts: DataFrame) -> None:
        """Upsert complete days of `extract_attempt_results`. The input is read multiple times."""
        daily_results = attempts.groupBy(*_KEY, "day").agg(
            *exprs(f"max({_RESULT}) AS result", "count(*) AS n")
        )
        updates = daily_results.groupBy(*_KEY).agg(
            *exprs("max(result) AS new", "collect_list(struct(day, n)) AS new_days")
        )
        self.table.update(attempts, lambda existing: _merge_results(updates, existing))

    def read(self) -> DataFrame:
        attempts_expr = (
            "aggregate(daily_attempts, 0L, (total, d) -> total + d.n) AS attempts"
        )
        return self.table.read().selectExpr("* EXCEPT (daily_attempts)", attempts_expr)


def _merge_results(updates: DataFrame, existing: DataFrame) -> DataFrame:
    old_results = existing.selectExpr(
        *_KEY, f"{_RESULT} AS old", "daily_attempts AS old_days"
    )
    other_days = "filter(coalesce(old_days, array()), d -> NOT array_contains(new_days.day, d.day))"
    merged = updates.join(old_results, _KEY, "left").selectExpr(
        *_KEY,
        "if((old.sent_at, old.request_id) > (new.sent_at, new.request_id), old, new) AS result",
        f"sort_array(concat({other_days}, new_days)) AS daily_attempts",
    )
    return merged.select("*", "result.*")
