"""Run sentence generation and classification in a single job against live models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, when

from intentscope.config import SENTENCES_PER_REQUEST, ModelList, Route, Taxonomy
from intentscope.operators.answers import with_examples, with_predictions
from intentscope.operators.examples import clean_examples
from intentscope.operators.inference import Responder, run_inference
from intentscope.operators.outcomes import priced_outcomes
from intentscope.operators.requests import (
    evaluation_requests,
    generation_requests,
    is_generation,
)


def live_run(
    examples: DataFrame,
    run_label: str,
    models: ModelList,
    taxonomy: Taxonomy,
    routes: Sequence[Route],
    responder: Responder,
    responses_path: str,
    count: int = SENTENCES_PER_REQUEST,
) -> DataFrame:
    """Generate sentences for every intent, and classify the existing examples with every model.

    Both request types are submitted as one table, so they share the responder's concurrency limit
    but keep their own timeouts. Each response is stored once under ``responses_path``. Returns
    one row per request, with its cost and either its ``predict_intent`` or its ``n_sentences``.
    """
    run = examples.sparkSession.range(1).select(lit(run_label).alias("run_label"))
    requests = evaluation_requests(
        clean_examples(examples), models, run_label
    ).unionByName(generation_requests(run, taxonomy, count), allowMissingColumns=True)
    log = run_inference(requests, routes, responder, responses_path)
    outcomes = with_predictions(priced_outcomes(log.requests, log.lines)).drop(
        "fenced", "body"
    )
    parsed = with_examples(
        outcomes.withColumn("answer", when(is_generation(), col("answer")))
    )
    return parsed.select(
        "request_id",
        "stage",
        "model",
        "example_id",
        "intent_type",
        coalesce("withheld", "status").alias("status"),
        when(~is_generation(), col("predict_intent")).alias("predict_intent"),
        when(is_generation(), array_size("examples")).alias("n_sentences"),
        "prompt_tokens",
        "completion_tokens",
        expr("double(prompt_cost_usd + completion_cost_usd) AS cost_usd"),
    )
