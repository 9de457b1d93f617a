"""Cost summaries and model cost comparison tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from intentscope.config import ModelList
from intentscope.functions.money import MONEY_TYPE
from intentscope.functions.values import exprs
from intentscope.operators.outcomes import FINISHED, TRANSPORT_ERROR
from intentscope.operators.scores import RUN_AND_MODEL

# Cost metrics in report order, each with its SQL formula and decimal places (None for counts).
_METRIC_FORMULAS = {
    "total_prompt_cost_usd": ("prompt_cost", 6),
    "total_completion_cost_usd": ("completion_cost", 6),
    "total_cost_usd": ("prompt_cost + completion_cost", 6),
    "avg_prompt_cost_usd": ("prompt_cost / attempted", 6),
    "avg_completion_cost_usd": ("completion_cost / attempted", 6),
    "avg_cost_usd": ("(prompt_cost + completion_cost) / attempted", 6),
    "avg_latency_sec": ("latency / attempted", 3),
    "success_rate": ("CAST(finished AS decimal(20,0)) / attempted", 4),
    "fail_count": ("attempted - finished", None),
    "total_prompt_tokens": ("prompt_tokens", None),
    "total_completion_tokens": ("completion_tokens", None),
    "avg_prompt_tokens": ("CAST(prompt_tokens AS decimal(20,0)) / attempted", 2),
    "avg_completion_tokens": (
        "CAST(completion_tokens AS decimal(20,0)) / attempted",
        2,
    ),
}
COST_METRICS = tuple(_METRIC_FORMULAS)
CHARTED_COST_METRICS = (
    "success_rate",
    "avg_latency_sec",
    "total_prompt_cost_usd",
    "total_completion_cost_usd",
    "total_cost_usd",
    "avg_prompt_tokens",
    "avg_completion_tokens",
)


def cost_summary(
    priced_outcomes: DataFrame, by: Sequence[str] = RUN_AND_MODEL
) -> DataFrame:
    """Aggregate priced outcomes into ``attempted``, ``connected`` and `COST_METRICS` per group.

    Averages are over all attempted requests, including those that never connected. Sums are exact
    and each result is rounded once, half up.
    """
    totals = priced_outcomes.groupBy(*by).agg(
        *exprs(
            "count(*) AS attempted",
            f"count_if(status != '{TRANSPORT_ERROR}') AS connected",
            f"count_if(status = '{FINISHED}') AS finished",
            f"CAST(coalesce(sum(prompt_cost_usd), 0) AS {MONEY_TYPE}) AS prompt_cost",
            f"CAST(coalesce(sum(completion_cost_usd), 0) AS {MONEY_TYPE}) AS completion_cost",
            "coalesce(sum(try_cast(latency_sec AS decimal(36,18))), 0) AS latency",
            "coalesce(sum(prompt_tokens), 0) AS prompt_tokens",
            "coalesce(sum(completion_tokens), 0) AS completion_tokens",
        )
    )
    metrics = (
        (
            f"double(round({formula}, {scale})) AS {name}"
            if scale
            else f"{formula} AS {name}"
        )
        for name, (formula, scale) in _METRIC_FORMULAS.items()
    )
    return totals.selectExpr(*by, "attempted", "connected", *metrics)


def cost_comparison(metrics: DataFrame, models: ModelList) -> DataFrame:
    """Pivot ``(pos, metric, value)`` rows into one row per run and listed model.

    Duplicate metrics use the last value by ``pos``. Missing metrics are null, and unknown metrics
    are ignored.
    """
    last_values = (
        f"max_by(value, if(metric = '{name}', pos, NULL)) AS {name}"
        for name in COST_METRICS
    )
    return (
        models.restrict(metrics)
        .groupBy(*RUN_AND_MODEL, "model_ord")
        .agg(*exprs(*last_values))
    )


def metric_series(report: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot a report into ``(metric, value)`` rows for charting, dropping null values."""
    values = [col(name).cast("double") for name in metrics]
    return report.unpivot(list(RUN_AND_MODEL), values, "metric", "value").filter(
        "value IS NOT NULL"
    )
