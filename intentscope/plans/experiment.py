"""End-to-end experiment: classify the dataset, then report on the stored results."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from intentscope.config import ModelList, Route, Taxonomy
from intentscope.operators.inference import Responder
from intentscope.operators.scores import RUN_AND_MODEL, SCORES, leaderboard
from intentscope.plans.reports import HEADLINE_COST_METRICS, StoreReports
from intentscope.plans.verification import ResultVersions, verify_models
from intentscope.session import run_concurrently
from intentscope.sources.results import ResultStore


def run_experiment(
    examples: DataFrame,
    run_label: str,
    models: ModelList,
    taxonomy: Taxonomy,
    routes: Sequence[Route],
    responder: Responder,
    output: str,
    attempt: int = 1,
    resend_failed: bool = False,
) -> DataFrame:
    """Write `verify_models` results to ``output``, and both reports to ``output/reports``.

    Returns the scores and headline cost metrics of each model with results. Classification is
    skipped if the stored results come from the same ``attempt``, examples, models and routes,
    unless ``resend_failed`` is set. A report is skipped if it is up to date with those results.
    """
    spark = examples.sparkSession
    versions = ResultVersions(spark, output, run_label)
    fingerprint = _fingerprint(
        examples, attempt, models.order, taxonomy.codes, list(routes)
    )

    def run_stage(name: str, action: Callable[[], object], force: bool = False) -> None:
        if force or not versions.mark(f"{name}-{fingerprint}").exists():
            action()
            versions.mark(f"{name}-{fingerprint}").make_folder()

    def classify() -> None:
        verify_models(
            examples,
            run_label,
            models,
            routes,
            responder,
            output,
            attempt,
            resend_failed,
        )

    run_stage("classification", classify, force=resend_failed)
    store = ResultStore(spark, output)
    reports = StoreReports(store, models, taxonomy, f"{output}/reports", [run_label])
    run_concurrently(
        spark,
        lambda: run_stage("cost_report", reports.cost_report),
        lambda: run_stage("intent_report", reports.intent_report),
    )

    by_model = reports.metrics.groupBy(*RUN_AND_MODEL, "attempted")
    costs = by_model.pivot("metric", list(HEADLINE_COST_METRICS)).max("value")
    return (
        leaderboard(reports.cells)
        .join(costs, list(RUN_AND_MODEL))
        .selectExpr(
            "model",
            "place",
            "attempted",
            "n AS results",
            *SCORES,
            *HEADLINE_COST_METRICS,
        )
    )


def _fingerprint(examples: DataFrame, *settings: object) -> str:
    (digest,) = examples.agg(
        bit_xor(xxhash64("example_id", "intent_type", "text"))
    ).first()
    return hashlib.sha256(repr((digest, *settings)).encode()).hexdigest()
