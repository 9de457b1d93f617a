"""Extend the dataset with model-generated example sentences for every intent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from intentscope.config import SENTENCES_PER_REQUEST, Route, Taxonomy
from intentscope.operators.answers import generation_summary, with_examples
from intentscope.operators.inference import Responder, run_inference
from intentscope.operators.outcomes import request_outcomes
from intentscope.operators.requests import generation_requests, stable_key
from intentscope.session import materialize
from intentscope.sources.batch_table import BatchTable
from intentscope.sources.dataset import write_dataset
from intentscope.sources.folders import StoragePath


def generate_dataset(
    spark: SparkSession,
    run_label: str,
    taxonomy: Taxonomy,
    routes: Sequence[Route],
    responder: Responder,
    dataset: str,
    count: int = SENTENCES_PER_REQUEST,
    resend_failed: bool = False,
) -> DataFrame:
    """Request ``count`` sentences per intent and append them to the ``dataset`` folder.

    A new ``run_label`` sends new requests. An existing one resumes that run's unfinished work.
    """
    run = spark.range(1).select(lit(run_label).alias("run_label"))
    requests = generation_requests(run, taxonomy, count)
    return run_generation_requests(
        requests, taxonomy, routes, responder, dataset, resend_failed
    )


def run_generation_requests(
    requests: DataFrame,
    taxonomy: Taxonomy,
    routes: Sequence[Route],
    responder: Responder,
    dataset: str,
    resend_failed: bool = False,
) -> DataFrame:
    """Run generation requests, append their examples to ``dataset`` and summarize each request.

    Responses and a ledger of the extracted answers are stored in the dataset's hidden
    ``_generation`` folder. Each answer is recorded once and each ledger batch is exported once,
    so restarting at any point causes no duplicate requests or appends.
    """
    state_dir = f"{dataset.rstrip('/')}/_generation"
    log = run_inference(
        requests,
        routes,
        responder,
        f"{state_dir}/responses",
        resend_failed=resend_failed,
    )
    outcomes = materialize(
        with_examples(request_outcomes(log.requests, log.lines)).select(
            "request_id", "question", "run_label", "intent_type", "status", "examples"
        )
    )
    ledger = BatchTable(
        requests.sparkSession,
        f"{state_dir}/ledger",
        "answer_id string, examples array<struct<intent_type:string, text:string>>",
    )
    valid_answers = outcomes.filter("array_size(examples) > 0").select(
        stable_key("request_id", "question").alias("answer_id"), "examples"
    )
    ledger.append(
        valid_answers.join(ledger.read().select("answer_id"), "answer_id", "left_anti")
    )
    export_markers = StoragePath(requests.sparkSession, f"{state_dir}/exported")
    for batch in sorted(set(ledger.batches()) - set(map(int, export_markers.names()))):
        sentences = ledger.read_batch(batch).select(inline("examples"))
        write_dataset(sentences, taxonomy, dataset, batch_id=f"generated-{batch:06d}")
        (export_markers / str(batch)).make_folder()
    return generation_summary(outcomes, taxonomy)
