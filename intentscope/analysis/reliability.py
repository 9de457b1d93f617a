"""Audit routing, answer formats and log integrity to validate the reported metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, when

from intentscope.config import Route, Taxonomy
from intentscope.functions.labels import normalize_label
from intentscope.functions.strict_json import is_json
from intentscope.functions.values import exprs
from intentscope.operators import events as ev
from intentscope.operators.answers import with_predictions
from intentscope.operators.outcomes import FINISHED, TRANSPORT_ERROR
from intentscope.operators.requests import is_connected, route_requests
from intentscope.operators.scores import RUN_AND_MODEL, normalize_labels


def routing_audit(requests: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Flag model substitutions and temperature mismatches per run, model and routing rule.

    A run label that is a plain number is interpreted as the expected temperature.
    """
    grouped_requests = route_requests(requests, routes).groupBy(
        *RUN_AND_MODEL, "rule_ord", "served_model", "temperature"
    )
    expected_temperature_sql = (
        r"if(run_label RLIKE r'\A[0-9]+(\.[0-9]+)?\z', double(run_label), NULL)"
    )
    return grouped_requests.agg(count("*").alias("n_requests")).selectExpr(
        "*",
        "served_model IS NOT NULL AND served_model IS DISTINCT FROM model AS substituted",
        f"coalesce({expected_temperature_sql} != temperature, false) AS wrong_temperature",
    )


def failure_adjusted_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute the reported accuracy and a ``strict_accuracy`` that counts failures as errors.

    Reported accuracy excludes calls that never connected, and counts an unusable answer as correct
    when the true label is the fallback label. Strict accuracy counts both as incorrect.
    """
    labelled = normalize_labels(
        with_predictions(outcomes.filter("groundtruth_intent IS NOT NULL"))
    )
    is_connected_sql = f"status != '{TRANSPORT_ERROR}'"
    counts = labelled.groupBy(*RUN_AND_MODEL).agg(
        *exprs(
            "count(*) AS attempted",
            f"count_if({is_connected_sql}) AS predicted",
            f"count_if({is_connected_sql} AND correct) AS correct",
            f"count_if({is_connected_sql} AND correct AND NOT answer_ok) AS correct_by_default",
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct, predicted) AS accuracy",
        "(correct - correct_by_default) / attempted AS strict_accuracy",
    )


def answer_format_breakdown(outcomes: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count classification requests by run, model and outcome category."""
    is_known_label = taxonomy.has(normalize_label("predict_intent"))
    category = (
        when(col("status") != FINISHED, col("status"))
        .when(col("answer_ok"), when(is_known_label, "ok").otherwise("unknown_label"))
        .when(col("body") == "", "empty")
        .when(is_json(col("body")), "no_intent")
        .otherwise("not_json")
    )
    counts = (
        with_predictions(outcomes)
        .groupBy(*RUN_AND_MODEL, category.alias("category"))
        .agg(*exprs("count(*) AS n", "count_if(fenced) AS fenced"))
    )
    return counts.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY run_label, model) AS share"
    )


def log_integrity_audit(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Find responses with duplicate, missing or malformed lines, or events after the terminal one.

    Responses with no matching request and connected requests with no lines are also returned.
    """
    responses = _summarize_response_defects(lines)
    logged_requests = requests.select("request_id", is_connected().alias("connected"))
    return (
        responses.join(logged_requests, "request_id", "full")
        .filter("connected OR n_lines > 0")
        .selectExpr(
            "request_id",
            "connected IS NOT NULL AS logged",
            *(f"coalesce({name}, 0) AS {name}" for name in responses.columns[1:]),
        )
        .filter(
            "greatest(copies, lost, malformed, after_finish) > 0 OR n_lines = 0 OR NOT logged"
        )
    )


def _summarize_response_defects(lines: DataFrame) -> DataFrame:
    seq = col("seq")
    distinct_lines = ev.decode_lines(lines.groupBy("request_id", "seq", "line").count())
    blocks = distinct_lines.groupBy("request_id", ev.seq_block()).agg(
        *exprs(
            "count(*) AS n_lines", "sum(count - 1) AS copies", "max(seq) AS last_seq"
        ),
        count_if(ev.is_data_line() & ~col("is_event")).alias("malformed"),
        F.min(when(ev.is_kind(ev.TERMINAL), seq)).alias("finish"),
        collect_list(when(ev.is_kind(ev.TERMINAL, ev.USAGE), seq)).alias("milestones"),
    )
    block_counts = blocks.selectExpr(
        "* EXCEPT (milestones)",
        "size(milestones) AS all_milestones",
        "size(filter(milestones, seq -> seq > finish)) AS late_milestones",
    )
    finish_block_sql = (
        "min_by(block, finish) OVER (PARTITION BY request_id) AS finish_block"
    )
    return (
        block_counts.selectExpr("*", finish_block_sql)
        .groupBy("request_id")
        .agg(
            *exprs(
                "sum(n_lines) AS n_lines",
                "sum(copies) AS copies",
                "max(last_seq) + 1 - sum(n_lines) AS lost",
                "sum(malformed) AS malformed",
                "sum(if(block > finish_block, all_milestones, late_milestones)) AS after_finish",
            )
        )
    )
