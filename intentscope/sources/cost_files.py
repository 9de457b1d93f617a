"""Parse cost files: one ten-field line per call, a marker line, then ``metric,value`` lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    shiftright,
    size,
    split,
    struct,
    when,
)

from intentscope.functions.money import MONEY_TYPE, TOKEN_TYPES
from intentscope.functions.text import ANY_LINE_BREAK, strip, to_number
from intentscope.functions.values import exprs
from intentscope.operators.frames import with_computed_once
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.sources.text_files import (
    list_run_files,
    read_tree_lines,
    split_files,
    with_running_count,
)
from intentscope.sources.trees import SPLIT_BYTES

FILE_NAME = "cost.csv"
# Reported totals are rounded to six decimal places, so they may differ this much from the line sum.
COST_TOLERANCE_USD = "0.000001"

# The marker written at the start of the summary, and the looser pattern accepted on read.
MARKER_LINE = "===== aggregate ====="
_MARKER = r"(?is)\A=.*aggregate"
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
# The field count of a call line, and the indices of its token counts, costs and latency.
_CALL_FIELDS = 10
_TOKEN_FIELDS = (1, 5)
_COST_FIELDS = (4, 8)
_LATENCY_FIELD = 9
_AUDITED_METRICS = ("total_prompt_tokens", "total_completion_tokens", "total_cost_usd")


def read_lines_from_table(files: DataFrame) -> DataFrame:
    return split_files(files, ANY_LINE_BREAK)


def read_lines_from_tree(
    spark: SparkSession,
    root: str,
    run_labels: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    files = list_run_files(spark, root, [FILE_NAME], run_labels, models)
    return read_tree_lines(files, ANY_LINE_BREAK, split_bytes)


def cost_metrics(lines: DataFrame) -> DataFrame:
    """Return ``pos``, ``metric`` and ``value`` for each numeric line after a file's first marker.

    Call lines, which make up most of a file, are filtered out before the shuffle.
    """
    candidates = lines.filter(
        "contains(line, '=') OR substring_index(line, ',', 2) = line"
    )
    summary = _parse_markers_and_metrics(candidates).filter(
        "marker_no IS NOT NULL OR value IS NOT NULL"
    )
    return (
        summary.selectExpr(
            "*", "min(marker_no) OVER (PARTITION BY run_label, model) AS opened"
        )
        .filter("marker_no IS NULL AND line_no > opened")
        .selectExpr(*RUN_AND_MODEL, "line_no AS pos", "metric", "value")
    )


def audit_cost_files(lines: DataFrame) -> DataFrame:
    """Reconcile each file's call line totals with the totals reported in its summary.

    ``verdict`` is ``no_summary`` if a reported total is missing, otherwise ``mismatch`` or ``ok``.
    """
    in_summary = "coalesce(first_line >= min(marker_no) OVER (PARTITION BY run_label, model), false)"
    sections = _aggregate_sections(lines).withColumn("in_summary", expr(in_summary))
    file_totals = sections.groupBy(*RUN_AND_MODEL).agg(
        *exprs(
            "coalesce(sum(calls) FILTER (WHERE NOT in_summary), 0) AS calls",
            "coalesce(sum(tokens) FILTER (WHERE NOT in_summary), 0) AS line_tokens",
            f"CAST(coalesce(sum(cost) FILTER (WHERE NOT in_summary), 0) AS {MONEY_TYPE}) AS line_cost",
            *(
                f"max(if(in_summary, {name}, NULL)).value AS {name}"
                for name in _AUDITED_METRICS
            ),
        )
    )
    costs_match = f"abs(line_cost - try_cast(total_cost_usd AS {MONEY_TYPE})) <= {COST_TOLERANCE_USD}"
    stated_tokens = expr("total_prompt_tokens + total_completion_tokens")
    return file_totals.withColumn("stated_tokens", stated_tokens).selectExpr(
        *RUN_AND_MODEL,
        "calls",
        "line_tokens",
        "double(line_cost) AS line_cost_usd",
        "stated_tokens",
        "total_cost_usd AS stated_cost_usd",
        f"""CASE WHEN stated_tokens IS NULL OR total_cost_usd IS NULL THEN 'no_summary'
                 WHEN stated_tokens = line_tokens AND {costs_match} THEN 'ok'
                 ELSE 'mismatch' END AS verdict""",
    )


def parse_call_records(lines: DataFrame) -> DataFrame:
    """Parse tokens, costs and latency of calls before a file's marker, numbered by ``row_no``."""
    markers = _parse_markers_and_metrics(lines.filter("contains(line, '=')")).groupBy(
        *RUN_AND_MODEL
    )
    first_markers = markers.agg(F.min("marker_no").alias("opened"))
    fields = col("fields")
    metric_cols = [to_number(strip(fields[_LATENCY_FIELD])).alias("latency_sec")]
    for token_type, token_field, cost_field in zip(
        TOKEN_TYPES, _TOKEN_FIELDS, _COST_FIELDS
    ):
        metric_cols.append(
            fields[token_field].try_cast("bigint").alias(f"{token_type}_tokens")
        )
        metric_cols.append(
            to_number(fields[cost_field]).alias(f"{token_type}_cost_usd")
        )
    calls = (
        with_computed_once(lines, fields=split(strip("line"), ","))
        .filter(_parse_call_totals(fields).isNotNull())
        .select(*RUN_AND_MODEL, "line_no", *metric_cols)
    )
    numbered = with_running_count(calls, lit(True), "row_no")
    joined = numbered.join(first_markers, list(RUN_AND_MODEL), "left")
    return joined.filter("opened IS NULL OR line_no < opened").drop("opened", "line_no")


def _parse_markers_and_metrics(lines: DataFrame) -> DataFrame:
    """Add ``marker_no`` to marker lines, and ``metric`` and ``value`` to candidate metric lines."""
    line = strip("line")
    key_value = split(line, ",", 2)
    return with_computed_once(
        lines,
        marker_no=when(line.rlike(_MARKER), col("line_no")),
        metric=strip(get(key_value, 0)),
        value=to_number(strip(get(key_value, 1))),
    )


def _aggregate_sections(lines: DataFrame) -> DataFrame:
    """Aggregate file sections that fall entirely before or entirely after the first marker.

    Each file is split into blocks of lines, and each block at its own first marker, so that no
    task has to process a whole file.
    """
    parsed = (
        _parse_markers_and_metrics(lines)
        .withColumn("fields", split(strip("line"), ","))
        .select(
            *RUN_AND_MODEL,
            shiftright("line_no", 16).alias("block"),
            "line_no",
            "marker_no",
            _parse_call_totals(col("fields")).alias("call"),
            expr("if(marker_no IS NULL AND value IS NOT NULL, metric, NULL) AS metric"),
            "value",
        )
    )
    past_marker = "line_no >= min(marker_no) OVER (PARTITION BY run_label, model, block) AS past_marker"
    return (
        parsed.selectExpr("*", past_marker)
        .groupBy(*RUN_AND_MODEL, "block", "past_marker")
        .agg(
            *exprs(
                "min(line_no) AS first_line",
                "min(marker_no) AS marker_no",
                "count(call) AS calls",
                "sum(call.tokens) AS tokens",
                "sum(call.cost) AS cost",
                *(
                    f"max(if(metric = '{name}', struct(line_no, value), NULL)) AS {name}"
                    for name in _AUDITED_METRICS
                ),
            )
        )
    )


def _parse_call_totals(fields: Column) -> Column:
    """Return the total ``tokens`` and ``cost`` of a call line, or null for any other line."""
    is_call = size(fields) == _CALL_FIELDS
    tokens = lit(0)
    cost = lit(0)
    for token_field, cost_field in zip(_TOKEN_FIELDS, _COST_FIELDS):
        count = get(fields, token_field)
        amount = get(fields, cost_field)
        is_call &= count.rlike(_INTEGER_PATTERN) & to_number(amount).isNotNull()
        tokens += count.try_cast("bigint")
        cost += amount.try_cast(MONEY_TYPE)
    return when(is_call, struct(tokens.alias("tokens"), cost.alias("cost")))
