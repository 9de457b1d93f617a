"""Manual review sheets that pair each misclassification with a correct model's reasoning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from intentscope.functions.strict_json import STRING, parse_first_object
from intentscope.operators.answers import unwrap_answers
from intentscope.operators.events import filter_lines_by_requests
from intentscope.operators.frames import top_k_per_group, with_computed_once
from intentscope.operators.outcomes import request_outcomes
from intentscope.operators.requests import is_connected, is_generation
from intentscope.operators.scores import normalize_labels
from intentscope.session import materialize
from intentscope.sources.run_table import RunTable

SHEET_COLUMNS = {
    "request_id": "bigint",
    "run_label": "string",
    "model": "string",
    "example_id": "bigint",
    "text": "string",
    "truth": "string",
    "prediction": "string",
    "reason": "string",
    "n_models": "bigint",
    "n_agreeing": "bigint",
    "n_correct": "bigint",
    "right_model": "string",
    "right_reason": "string",
}


def find_misclassifications(outcomes: DataFrame) -> DataFrame:
    """Return the `SHEET_COLUMNS` of every classification that predicted the wrong intent.

    Only the latest valid answer per run, model and example is used. Of those, ``n_models`` counts
    all, ``n_agreeing`` those with the same prediction and ``n_correct`` the correct ones.
    ``right_model`` and ``right_reason`` come from the first correct model, by name, with a reason.
    """
    parsed_json = parse_first_object(col("body"), {"intent": STRING, "reason": STRING})
    bodies = unwrap_answers(
        outcomes.dropna(subset=["model", "example_id", "groundtruth_intent"])
    )
    parsed = with_computed_once(bodies, stated=parsed_json).filter(
        "stated.intent IS NOT NULL"
    )
    answers = parsed.selectExpr("*", "stated.intent AS predict_intent", "stated.reason")
    order_by = [desc("sent_at"), desc("request_id")]
    latest = top_k_per_group(
        normalize_labels(answers), ["run_label", "model", "example_id"], order_by, 1
    )
    # Each window partition has one row per model, regardless of how often an example was retried.
    example_window = "PARTITION BY run_label, example_id"
    correct_reason_expr = (
        "if(correct AND reason IS NOT NULL, struct(model, reason), NULL)"
    )
    comparison = latest.selectExpr(
        "*",
        f"count(*) OVER ({example_window}) AS n_models",
        f"count(*) OVER ({example_window}, prediction) AS n_agreeing",
        f"count_if(correct) OVER ({example_window}) AS n_correct",
        f"min({correct_reason_expr}) OVER ({example_window}) AS best",
    )
    reference_columns = {
        "right_model": col("best.model"),
        "right_reason": col("best.reason"),
    }
    return (
        comparison.filter("NOT correct")
        .withColumns(reference_columns)
        .select(*SHEET_COLUMNS)
    )


def review_sheets(spark: SparkSession, output: str) -> RunTable:
    """The CSV files ``<output>/sheets/run_label=<run>/*.csv``. No example is split between two."""
    return RunTable(
        spark,
        output,
        "sheets",
        SHEET_COLUMNS,
        "csv",
        ["run_label"],
        ["example_id", "model"],
    )


def review_errors(
    requests: DataFrame,
    lines: DataFrame,
    output: str,
    run_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return the `find_misclassifications` output for all logged runs or the given ones.

    Overwrites the `review_sheets` of only these runs, even if they have no errors left.
    """
    classifications = requests.filter(~is_generation())
    if run_labels is not None:
        classifications = classifications.filter(
            col("run_label").isin(list(run_labels))
        )
        lines = filter_lines_by_requests(lines, classifications.select("request_id"))
    outcomes = request_outcomes(classifications.filter(is_connected()), lines)
    misclassified = materialize(find_misclassifications(outcomes), columnar=True)
    review_sheets(requests.sparkSession, output).write(
        misclassified, replacing=classifications
    )
    return misclassified
