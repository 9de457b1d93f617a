"""Model latency and response time analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

from intentscope.functions.values import exprs
from intentscope.operators import events as ev
from intentscope.operators.frames import exact_percentiles
from intentscope.operators.outcomes import milestones, aggregate_responses
from intentscope.operators.requests import is_connected
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.session import materialize


def response_timing(
    requests: DataFrame, lines: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarize end-to-end response times of finished requests per run and model.

    Returns exact response time percentiles, the mean time to the first message, and the mean
    overhead beyond the model-reported latency.
    """

    def micros_since_sent_sql(ts_col: str) -> str:
        return f"unix_micros({ts_col}) - unix_micros(sent_at)"

    responses = aggregate_responses(milestones(lines))
    first_messages = (
        ev.filter_events_by_kind(lines, ev.MESSAGE)
        .groupBy("request_id")
        .agg(*exprs("min(seq) AS message_seq", "min_by(ts, seq) AS message_ts"))
    )
    timings = materialize(
        requests.filter(is_connected())
        .join(responses.filter("finish_seq IS NOT NULL"), "request_id")
        .join(first_messages, "request_id", "left")
        .selectExpr(
            f"struct({', '.join(RUN_AND_MODEL)}) AS sender",
            f"{micros_since_sent_sql('finish_ts')} AS wait",
            f"if(message_seq < finish_seq, {micros_since_sent_sql('message_ts')}, NULL) AS first_words",
            "latency_sec",
        )
    )
    means = timings.groupBy("sender").agg(
        *exprs(
            "count(*) AS n",
            "avg(first_words) / 1e6 AS avg_first_message_sec",
            "avg(wait / 1e6 - latency_sec) AS avg_overhead_sec",
        )
    )
    percentiles = (
        exact_percentiles(timings, ["sender"], "wait", percents)
        .groupBy("sender")
        .agg(
            *exprs(
                *(
                    f"max(if(percent = {p}, wait, NULL)) / 1e6 AS p{p}_sec"
                    for p in percents
                )
            )
        )
    )
    return means.join(percentiles, "sender").select(
        "sender.*",
        "n",
        *percentiles.columns[1:],
        "avg_first_message_sec",
        "avg_overhead_sec",
    )


def approx_latency_quantiles(
    cost_rows: DataFrame,
    percents: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of latency and completion tokens per run and model.

    The rank error is at most ``n / accuracy``. Calls without usage data are excluded.
    """
    probabilities = [percent / 100 for percent in percents]
    percentile_arrays = (
        cost_rows.filter("latency_sec > 0")
        .groupBy(*RUN_AND_MODEL)
        .agg(
            count("*").alias("n"),
            lit(list(percents)).alias("percent"),
            percentile_approx("latency_sec", probabilities, accuracy).alias(
                "latency_sec"
            ),
            percentile_approx("completion_tokens", probabilities, accuracy).alias(
                "completion_tokens"
            ),
        )
    )
    quantiles = inline(arrays_zip("percent", "latency_sec", "completion_tokens"))
    return percentile_arrays.select(*RUN_AND_MODEL, "n", quantiles).select(
        *RUN_AND_MODEL, "percent", "n", "latency_sec", "completion_tokens"
    )


def latency_regression(cost_rows: DataFrame) -> DataFrame:
    """Fit each model's base latency and time per completion token by least squares.

    Constant columns are detected by comparing min and max, which avoids floating-point error.
    """
    calls = cost_rows.selectExpr(
        "model", "latency_sec AS y", "completion_tokens AS x"
    ).filter("x > 0 AND y > 0")
    return calls.groupBy("model").agg(
        *exprs(
            "count(*) AS n",
            "if(min(x) < max(x), regr_intercept(y, x), NULL) AS base_sec",
            "if(min(x) < max(x), regr_slope(y, x), NULL) AS sec_per_token",
            "if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2",
        )
    )
