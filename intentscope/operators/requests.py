"""Plan, validate, route and render model requests. None of these operations shuffle."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    md5,
    to_json,
    when,
)

from intentscope.config import (
    CLASSIFICATION_TIMEOUT_SEC,
    GENERATION_STAGE,
    GENERATION_TIMEOUT_SEC,
    SAMPLING_PARAMETERS,
    SENTENCES_PER_REQUEST,
    VERIFICATION_STAGE,
    ModelList,
    Route,
    Taxonomy,
)
from intentscope.functions.values import literal

# Request input columns, mapped to the maximum length in characters that the model service accepts.
INPUT_LIMITS = {
    "stage": 48,
    "generate_count": 48,
    "intent_type": 48,
    "text": 200,
    "model": 48,
}

_PLACEHOLDER_PATTERN = re.compile(r"\{\{#(text|generate_count|intent_type)#\}\}")


def is_generation() -> Column:
    """Return whether a request is for sentence generation. All others are for classification."""
    return expr(f"stage <=> '{GENERATION_STAGE}'")


def is_evaluation_in(run_label: str) -> Column:
    """Return whether a logged request is an attempt at one of a run's `evaluation_requests`."""
    return (col("stage") == VERIFICATION_STAGE) & (col("run_label") == run_label)


def is_connected() -> Column:
    """Return whether the service accepted a request. Never null."""
    return expr("http_status IS NOT NULL AND http_status < 400")


def timeout_sec() -> Column:
    return when(is_generation(), GENERATION_TIMEOUT_SEC).otherwise(
        CLASSIFICATION_TIMEOUT_SEC
    )


def stable_key(*key_parts: Column | str) -> Column:
    """Hash the given columns into a deterministic key, so requests match across restarts."""
    columns = (col(part) if isinstance(part, str) else part for part in key_parts)
    return md5(to_json(array(*(column.cast("string") for column in columns))))


def evaluation_key() -> Column:
    """Return the ``request_id`` that `evaluation_requests` assigns to a run, model and example."""
    return stable_key("run_label", "model", "example_id")


def generation_requests(
    runs: DataFrame, taxonomy: Taxonomy, count: int = SENTENCES_PER_REQUEST
) -> DataFrame:
    """Build one request for ``count`` sentences per intent and ``run_label`` in ``runs``."""
    return runs.select("run_label", inline(taxonomy.entries())).select(
        stable_key("run_label", "code").alias("request_id"),
        "run_label",
        "code",
        col("intent").alias("intent_type"),
        lit(GENERATION_STAGE).alias("stage"),
        lit(str(count)).alias("generate_count"),
    )


def evaluation_requests(
    examples: DataFrame,
    models: ModelList,
    run_label: str,
    stage: str = VERIFICATION_STAGE,
) -> DataFrame:
    """Build one classification request per cleaned example and listed model.

    The label is kept in ``groundtruth_intent``, which is not a model input and is never sent.
    """
    pairs = examples.select(
        lit(run_label).alias("run_label"),
        "example_id",
        inline(models.entries()),
        lit(stage).alias("stage"),
        "text",
        col("intent_type").alias("groundtruth_intent"),
    )
    return pairs.select(evaluation_key().alias("request_id"), "*")


def with_all_inputs(requests: DataFrame) -> DataFrame:
    """Add any missing input columns as nulls."""
    missing_cols = [name for name in INPUT_LIMITS if name not in requests.columns]
    return requests.selectExpr(
        "*", *(f"CAST(NULL AS string) AS {name}" for name in missing_cols)
    )


def validate_requests(
    requests: DataFrame, limits: Mapping[str, int] = INPUT_LIMITS
) -> DataFrame:
    """Add ``violations`` of the service's input limits, and ``valid``, true if there are none."""
    checks = ["if(coalesce(stage, '') = '', 'stage_missing', NULL)"]
    checks += [
        f"if(length({name}) > {limit}, '{name}_too_long', NULL)"
        for name, limit in limits.items()
    ]
    return with_all_inputs(requests).selectExpr(
        "*",
        f"coalesce({', '.join(checks)}) IS NULL AS valid",
        f"array_compact(array({', '.join(checks)})) AS violations",
    )


def route_requests(requests: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add the first matching rule's ``rule_ord``, serving model, template name and parameters.

    All are null for a request that no rule matches.
    """
    rules = sorted(routes, key=lambda rule: rule.rule_ord)
    param_schema = ", ".join(f"{name}:double" for name in SAMPLING_PARAMETERS)
    targets = literal(
        [
            {
                "rule_ord": rule.rule_ord,
                "served_model": rule.served_model,
                "template_name": rule.template_name,
                **rule.params,
            }
            for rule in rules
        ],
        f"array<struct<rule_ord:bigint, served_model:string, template_name:string, {param_schema}>>",
    )
    match_index = _first_match(
        [(rule.matches(), lit(i)) for i, rule in enumerate(rules)], "int"
    )
    routed = with_all_inputs(requests).withColumn("route", get(targets, match_index))
    return routed.select("*", "route.*").drop("route")


def render_prompts(routed: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add a ``prompt`` to each routed request by filling the placeholders in its rule's template.

    Each template is split on its placeholders once and concatenated with the request's values,
    so a value that looks like a placeholder is not substituted again.
    """
    rule_ords_by_template: dict[str, list[int]] = {}
    for rule in routes:
        rule_ords_by_template.setdefault(rule.template, []).append(rule.rule_ord)
    prompt_cases = [
        (col("rule_ord").isin(ords), _render_template(template))
        for template, ords in rule_ords_by_template.items()
    ]
    return routed.withColumn("prompt", _first_match(prompt_cases, "string"))


def _render_template(template: str) -> Column:
    segments = _PLACEHOLDER_PATTERN.split(template)
    return concat_ws("", *(col(x) if i % 2 else lit(x) for i, x in enumerate(segments)))


def _first_match(cases: Sequence[tuple[Column, Column]], data_type: str) -> Column:
    case_expr = when(lit(False), lit(None).cast(data_type))
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr
