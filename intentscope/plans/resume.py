"""Find an interrupted client's pending requests from its request and response logs.

Both functions return request tables that can be passed directly to `run_inference`. Write them to
storage first so that they do not change as the logs grow.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from intentscope.config import SENTENCES_PER_REQUEST, ModelList, Taxonomy
from intentscope.functions.values import exprs
from intentscope.operators.events import filter_lines_by_requests
from intentscope.operators.examples import clean_examples
from intentscope.operators.outcomes import FINISHED, request_outcomes
from intentscope.operators.requests import (
    INPUT_LIMITS,
    evaluation_requests,
    generation_requests,
    is_evaluation_in,
    is_generation,
)


def pending_evaluations(
    examples: DataFrame,
    run_label: str,
    models: ModelList,
    requests: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Return a run's planned requests that were never sent or whose last attempt did not finish.

    Adds ``attempts``, ``last_status`` and ``too_long``, which flags requests a retry cannot fix.
    """
    run_requests = requests.filter(is_evaluation_in(run_label))
    lines = filter_lines_by_requests(lines, run_requests.select("request_id"))
    attempt_stats = (
        request_outcomes(run_requests, lines)
        .groupBy("example_id", "model")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "max_by(status, struct(sent_at, request_id)) AS last_status",
            )
        )
    )
    planned = evaluation_requests(clean_examples(examples), models, run_label)
    return (
        planned.join(attempt_stats, ["example_id", "model"], "left")
        .fillna({"attempts": 0, "last_status": "never_sent"})
        .filter(col("last_status") != FINISHED)
        .withColumn("too_long", length("text") > INPUT_LIMITS["text"])
    )


def pending_generations(
    taxonomy: Taxonomy,
    requests: DataFrame,
    lines: DataFrame,
    count: int = SENTENCES_PER_REQUEST,
) -> DataFrame:
    """Return requests for the intents with no finished request in each logged generation run.

    Adds ``attempts``. Any finished request completes its intent, regardless of the response.
    """
    generations = requests.filter(is_generation())
    lines = filter_lines_by_requests(lines, generations.select("request_id"))
    attempt_stats = (
        request_outcomes(generations, lines)
        .groupBy("run_label", "intent_type")
        .agg(
            *exprs("count(*) AS attempts", f"bool_or(status = '{FINISHED}') AS settled")
        )
    )
    planned = generation_requests(
        generations.select("run_label").distinct(), taxonomy, count
    )
    return (
        planned.join(attempt_stats, ["run_label", "intent_type"], "left")
        .filter("settled IS NOT TRUE")
        .drop("settled")
        .fillna({"attempts": 0})
    )
