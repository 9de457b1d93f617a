"""Cost breakdowns, price history and run cost forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, least, length, struct

from intentscope.config import ModelList
from intentscope.functions.money import TOKEN_TYPES, usd_per_million
from intentscope.functions.values import exprs, utc_date
from intentscope.operators.events import join_by_block, usage_events
from intentscope.operators.frames import sort_into_partitions
from intentscope.operators.outcomes import PRICE_FACTORS
from intentscope.operators.requests import INPUT_LIMITS
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.session import materialize

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def with_costs(
    predictions: DataFrame, cost_rows: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each prediction to its cost row, adding ``tokens``, ``cost_usd`` and ``latency_sec``.

    Both tables have one row per call, so a sort-merge join is forced. Otherwise Spark would choose
    a broadcast from the size of a few compressed columns and collect millions of rows on the driver.
    """
    costs = cost_rows.selectExpr(
        "result_id",
        "prompt_tokens",
        "prompt_tokens + completion_tokens AS tokens",
        "prompt_cost_usd + completion_cost_usd AS cost_usd",
        "latency_sec",
    )
    return predictions.join(costs.hint("merge"), "result_id", how)


def cost_accuracy_frontier(predictions_with_costs: DataFrame) -> DataFrame:
    """Compute accuracy, cost and latency per model; ``efficient`` marks a run's Pareto frontier."""
    model_stats = predictions_with_costs.groupBy(*RUN_AND_MODEL).agg(
        *exprs(
            "count(*) AS n",
            "count_if(correct) / count(*) AS accuracy",
            "double(sum(cost_usd) / count(*)) AS avg_cost_usd",
            "avg(latency_sec) AS avg_latency_sec",
            "try_divide(double(sum(cost_usd)), count_if(correct)) AS cost_per_correct_usd",
        )
    )
    # Round latency so that floating-point summation order cannot break a tie.
    metrics_sql = (
        "struct(accuracy, avg_cost_usd AS cost, round(avg_latency_sec, 12) AS latency)"
    )
    run_metrics_sql = f"collect_list({metrics_sql}) OVER (PARTITION BY run_label)"
    is_dominated_sql = """exists(rivals, r -> r != own
        AND r.accuracy >= own.accuracy AND r.cost <= own.cost AND r.latency <= own.latency)"""
    with_run_metrics = model_stats.selectExpr(
        "*", f"{metrics_sql} AS own", f"{run_metrics_sql} AS rivals"
    )
    return with_run_metrics.selectExpr(
        *model_stats.columns, f"NOT {is_dominated_sql} AS efficient"
    )


def cost_by_intent(predictions_with_costs: DataFrame) -> DataFrame:
    """Roll up total cost and the cost of incorrect answers by run, model and true intent."""
    # Pre-aggregate to the finest grain, because a rollup duplicates its input once per level.
    intent_totals = predictions_with_costs.groupBy(*RUN_AND_MODEL, "truth").agg(
        *exprs(
            "count(*) AS n",
            "count_if(cost_usd IS NULL) AS unpriced",
            "sum(tokens) AS tokens",
            "sum(cost_usd) AS cost",
            "sum(cost_usd) FILTER (WHERE NOT correct) AS wasted",
        )
    )
    rollup_totals = intent_totals.rollup(*RUN_AND_MODEL, "truth").agg(
        *exprs(
            "array('intent', 'model', 'run', 'all')[bit_count(grouping_id())] AS level",
            "sum(n) AS n",
            "sum(unpriced) AS unpriced",
            "coalesce(sum(tokens), 0) AS tokens",
            "double(coalesce(sum(cost), 0)) AS cost_usd",
            "double(coalesce(sum(wasted), 0)) AS wasted_usd",
        )
    )
    return rollup_totals.selectExpr("level", "* EXCEPT (level)")


def price_history(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the periods during which each model's prices per million tokens were constant.

    Calls are sorted into partitions (``slice``) and aggregated into constant-price segments within
    each. One summary row per model and partition then determines whether its first segment
    continues the last segment of the previous partition.
    """
    prices = struct(
        *(
            expr(f"{usd_per_million(token_type)} AS {token_type}_usd_per_million")
            for token_type in TOKEN_TYPES
        )
    )
    request_models = requests.filter("model IS NOT NULL").select("request_id", "model")
    calls = join_by_block(usage_events(lines), request_models, lines).filter(
        least(*PRICE_FACTORS) > 0
    )
    sort_cols = ["model", "ts", "request_id", "seq"]
    partition_window = "OVER (PARTITION BY model, slice ORDER BY slot)"
    price_segments = materialize(
        sort_into_partitions(
            calls.select(*sort_cols, prices.alias("prices")), sort_cols
        )
        .selectExpr("*", f"prices != lag(prices) {partition_window} AS changed")
        .selectExpr("*", f"count_if(changed) {partition_window} AS stretch")
        .groupBy("model", "slice", "stretch", "prices")
        .agg(
            *exprs("min(ts) AS first_ts", "max(ts) AS last_ts", "count(*) AS n_events")
        )
    )
    model_window = "OVER (PARTITION BY model ORDER BY slice)"
    partition_offsets = (
        price_segments.groupBy("model", "slice")
        .agg(
            *exprs(
                "min_by(prices, stretch) AS opening",
                "max_by(prices, stretch) AS closing",
                "max(stretch) AS changes",
            )
        )
        .selectExpr(
            "*", f"if(opening = lag(closing) {model_window}, 0, 1) AS starts_anew"
        )
        .selectExpr(
            "model",
            "slice",
            f"sum(starts_anew + changes) {model_window} - changes AS first_period",
        )
    )
    return (
        price_segments.join(partition_offsets, ["model", "slice"])
        .groupBy("model", expr("first_period + stretch AS period_no"), "prices")
        .agg(
            *exprs(
                "min(first_ts) AS first_ts",
                "max(last_ts) AS last_ts",
                "sum(n_events) AS n_events",
            )
        )
        .select("model", "period_no", "prices.*", "first_ts", "last_ts", "n_events")
    )


def cost_by_length(predictions_with_costs: DataFrame) -> DataFrame:
    """Fit each model's call cost as ``base_usd + usd_per_char * length(text)`` by least squares."""
    calls = predictions_with_costs.filter("prompt_tokens > 0").selectExpr(
        "model", "length(text) AS chars", "double(cost_usd) AS cost"
    )
    slope_sql = "if(min(chars) = max(chars), 0, regr_slope(cost, chars))"
    return calls.groupBy("model").agg(
        *exprs(
            "count(*) AS n_train",
            f"avg(cost) - {slope_sql} * avg(chars) AS base_usd",
            f"{slope_sql} AS usd_per_char",
        )
    )


def run_cost_forecast(
    predictions_with_costs: DataFrame, clean_examples: DataFrame, models: ModelList
) -> DataFrame:
    """Forecast each listed model's cost for the clean examples within the input length limit."""
    planned_totals = clean_examples.filter(length("text") <= INPUT_LIMITS["text"]).agg(
        *exprs("count(*) AS n_planned", "coalesce(sum(length(text)), 0) AS chars")
    )
    per_model = planned_totals.select("*", inline(models.entries()))
    return per_model.join(
        cost_by_length(predictions_with_costs), "model", "left"
    ).selectExpr(
        "model",
        "coalesce(n_train, 0) AS n_train",
        "n_planned",
        "base_usd * n_planned + usd_per_char * chars AS forecast_usd",
    )


def approx_distinct_texts(requests: DataFrame) -> DataFrame:
    """Estimate each model's distinct text count per UTC ``day`` and overall (null ``day``).

    The overall count merges the daily HyperLogLog sketches, so the log is scanned only once.
    """
    # Texts are hashed first because a sketch ignores the empty string.
    dated_requests = requests.dropna(subset=["model", "text"]).withColumn(
        "day", utc_date("sent_at")
    )
    daily_sketches = dated_requests.groupBy("model", "day").agg(
        *exprs(
            "count(*) AS n", f"hll_sketch_agg(xxhash64(text), {_SKETCH_BITS}) AS sketch"
        )
    )
    period_sketches = daily_sketches.withColumn(
        "day", expr("explode(array(day, NULL))")
    )
    return period_sketches.groupBy("model", "day").agg(
        *exprs(
            "sum(n) AS n_requests",
            "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n)) AS distinct_texts",
        )
    )
