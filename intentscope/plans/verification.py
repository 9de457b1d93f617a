"""Classification job: every listed model classifies every example."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from intentscope.config import ModelList, Route
from intentscope.operators.answers import with_predictions
from intentscope.operators.costs import COST_METRICS, cost_summary
from intentscope.operators.examples import clean_examples
from intentscope.operators.inference import Responder, run_inference
from intentscope.operators.outcomes import priced_outcomes
from intentscope.operators.requests import evaluation_requests, is_connected
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.session import materialize
from intentscope.sources.folders import StoragePath
from intentscope.sources.results import ResultStore


def verify_models(
    examples: DataFrame,
    run_label: str,
    models: ModelList,
    routes: Sequence[Route],
    responder: Responder,
    output: str,
    attempt: int = 1,
    resend_failed: bool = False,
) -> DataFrame:
    """Classify ``examples`` and store predictions, costs and cost summaries in a `ResultStore`.

    Returns one row per model: ``attempted``, ``results`` and the cost metrics. A rerun overwrites
    the stored rows of this run label and these models. It reuses responses from the same
    ``attempt`` and sends only new or changed requests; a higher ``attempt`` resends all requests.
    ``resend_failed`` is passed to `run_inference`.
    """
    requests = evaluation_requests(clean_examples(examples), models, run_label)
    responses_path = f"{_run_folder(output, run_label)}/{attempt}/responses"
    log = run_inference(requests, routes, responder, responses_path, resend_failed)
    outcomes = with_predictions(priced_outcomes(log.requests, log.lines))
    outcomes = materialize(
        outcomes.drop("answer", "body", "running_cost_usd"), columnar=True
    )
    results = outcomes.filter(is_connected())
    summary = materialize(cost_summary(outcomes))

    store = ResultStore(examples.sparkSession, output)
    ResultVersions(store.spark, output, run_label).begin()
    store.write_results(results, summary)
    return summary.select(
        *RUN_AND_MODEL, "attempted", col("connected").alias("results"), *COST_METRICS
    )


class ResultVersions:
    """Tracks versions of a run's results, with one numbered folder per write.

    Downstream stages write completion markers to the latest version, so new results invalidate them.
    """

    def __init__(self, spark: SparkSession, output: str, run_label: str) -> None:
        self._root = StoragePath(spark, f"{_run_folder(output, run_label)}/editions")

    def begin(self) -> None:
        (self._root / str(self._latest() + 1)).make_folder()

    def mark(self, name: str) -> StoragePath:
        return self._root / f"{self._latest()}/{name}"

    def _latest(self) -> int:
        return max(map(int, self._root.names()), default=0)


def _run_folder(output: str, run_label: str) -> str:
    """Return the folder that holds the state needed to resume a run."""
    return f"{output.rstrip('/')}/attempts/run-{quote(run_label, safe='')}"
