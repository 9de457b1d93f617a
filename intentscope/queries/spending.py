"""Queries on cost and latency."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.analysis import dataset, latency, spending
from intentscope.operators import costs, events, outcomes
from intentscope.operators.examples import clean_examples
from intentscope.queries.inputs import (
    classification_log,
    costed_predictions,
    generation_lines,
    generation_log,
)
from intentscope.queries.views import (
    CLEAN_EXAMPLES_CTE,
    COST_METRICS,
    COSTS_CTE,
    EVENTS_CTE,
    IS_CLASSIFICATION,
    OUTCOMES_CTE,
    SENTENCES_CTE,
)
from intentscope.sources.tables import Tables


def request_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each request's cost and legacy running-total cost, excluding transport errors."""
    tables = Tables(spark, folder)
    return outcomes.request_costs(
        tables["requests"], tables["response_lines"]
    ).selectExpr(
        "request_id",
        *events.USAGE_COLUMNS,
        "double(prompt_cost_usd)",
        "double(completion_cost_usd)",
        "running_cost_usd",
    )


REQUEST_COSTS_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT * EXCLUDE (prompt_cost, completion_cost, running_cost),
           prompt_cost / 1e15 AS prompt_cost_usd, completion_cost / 1e15 AS completion_cost_usd,
           running_cost / 1e15 AS running_cost_usd
    FROM costs"""


def cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cost, tokens, latency and success of classification attempts per run and model."""
    tables = Tables(spark, folder)
    priced_outcomes = outcomes.priced_outcomes(
        classification_log(tables), tables["response_lines"]
    )
    return costs.cost_summary(priced_outcomes).drop("connected")


COST_SUMMARY_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT run_label, model, count(*) AS attempted, {COST_METRICS}
    FROM outcomes LEFT JOIN costs USING (request_id)
    WHERE {IS_CLASSIFICATION} GROUP BY run_label, model"""


def generation_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report requested and generated example counts and cost per distinct text for each intent."""
    tables = Tables(spark, folder)
    return dataset.generation_yield(
        outcomes.priced_outcomes(generation_log(tables), generation_lines(tables))
    )


GENERATION_YIELD_SQL = f"""
    WITH {SENTENCES_CTE}
    SELECT intent_type, count(*) AS n_requests, count(*) FILTER (status = 'finished') AS finished,
           sum(wanted)::BIGINT AS asked, sum(received)::BIGINT AS produced,
           len(list_distinct(flatten(list([s.text FOR s IN sentences])))) AS distinct_texts,
           count(*) FILTER (received < wanted) AS short_answers,
           coalesce(sum(prompt_cost + completion_cost), 0) / 1e15 AS cost_usd,
           cost_usd / nullif(distinct_texts, 0) AS cost_per_text_usd
    FROM (SELECT *, coalesce(len(sentences), 0) AS received,
                 if(status = 'finished' AND regexp_full_match(generate_count, '[0-9]{{1,9}}'),
                    generate_count::BIGINT, 0) AS wanted
          FROM written)
    LEFT JOIN costs USING (request_id) GROUP BY intent_type"""


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's pricing periods. Costs are not comparable across periods."""
    tables = Tables(spark, folder)
    return spending.price_history(tables["requests"], tables["response_lines"])


PRICE_HISTORY_SQL = f"""
    WITH {EVENTS_CTE},
    steps AS (
        SELECT model, ts, request_id, seq, round(prompt_rate / 1e9, 6) AS p,
               round(completion_rate / 1e9, 6) AS c,
               [p, c] IS DISTINCT FROM lag([p, c]) OVER w AS new
        FROM calls JOIN requests USING (request_id)
        WHERE model IS NOT NULL AND prompt_price_unit > 0 AND prompt_unit_price > 0
              AND completion_price_unit > 0 AND completion_unit_price > 0
        WINDOW w AS (PARTITION BY model ORDER BY ts, request_id, seq))
    SELECT model, period_no, p AS prompt_usd_per_million, c AS completion_usd_per_million,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events
    FROM (SELECT *, count(*) FILTER (new) OVER (PARTITION BY model ORDER BY ts, request_id, seq)
                    AS period_no FROM steps)
    GROUP BY ALL"""


def cost_accuracy_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models on accuracy, cost and latency, flagging those on the Pareto frontier."""
    return spending.cost_accuracy_frontier(
        costed_predictions(Tables(spark, folder), "inner")
    )


COST_ACCURACY_FRONTIER_SQL = f"""
    WITH {COSTS_CTE},
    points AS (
        SELECT run_label, model, count(*) AS n, count(*) FILTER (correct) / count(*) AS accuracy,
               avg(cost) AS avg_cost_usd, avg(latency_sec) AS avg_latency_sec,
               sum(cost) / nullif(count(*) FILTER (correct), 0) AS cost_per_correct_usd
        FROM costed WHERE cost IS NOT NULL GROUP BY ALL)
    SELECT *, NOT EXISTS (
        SELECT 1 FROM points o
        WHERE o.run_label = p.run_label AND o.accuracy >= p.accuracy
              AND o.avg_cost_usd <= p.avg_cost_usd AND o.avg_latency_sec <= p.avg_latency_sec
              AND (o.accuracy > p.accuracy OR o.avg_cost_usd < p.avg_cost_usd
                   OR o.avg_latency_sec < p.avg_latency_sec)) AS efficient
    FROM points p"""


def cost_by_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up total cost and the cost of incorrect predictions by run, model and true intent."""
    return spending.cost_by_intent(costed_predictions(Tables(spark, folder)))


COST_BY_INTENT_SQL = f"""
    WITH {COSTS_CTE}
    SELECT CASE WHEN run_label IS NULL THEN 'all' WHEN model IS NULL THEN 'run'
                WHEN truth IS NULL THEN 'model' ELSE 'intent' END AS level,
           run_label, model, truth, count(*) AS n, count(*) - count(cost) AS unpriced,
           coalesce(sum(tokens), 0)::BIGINT AS tokens, coalesce(sum(cost), 0)::DOUBLE AS cost_usd,
           coalesce(sum(cost) FILTER (NOT correct), 0)::DOUBLE AS wasted_usd
    FROM costed GROUP BY ROLLUP (run_label, model, truth) HAVING n > 0"""


def run_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each model's cost to classify the full dataset, based on previous runs."""
    tables = Tables(spark, folder)
    return spending.run_cost_forecast(
        costed_predictions(tables), clean_examples(tables["examples"]), tables.models()
    )


RUN_COST_FORECAST_SQL = f"""
    WITH {COSTS_CTE}, {CLEAN_EXAMPLES_CTE},
    fits AS (
        SELECT model, count(*) AS n_train, count(DISTINCT length(text)) > 1 AS sloped,
               if(sloped, regr_intercept(cost, length(text)), avg(cost)) AS base,
               if(sloped, regr_slope(cost, length(text)), 0) AS slope
        FROM costed WHERE prompt_tokens > 0 GROUP BY model)
    SELECT model, coalesce(n_train, 0) AS n_train, count(text) AS n_planned,
           sum(coalesce(base + slope * length(text), 0 * base)) AS forecast_usd
    FROM eval_models LEFT JOIN fits USING (model) LEFT JOIN clean ON length(text) <= 200
    GROUP BY ALL"""


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct text count per model; the remaining billed calls are duplicates."""
    return spending.approx_distinct_texts(classification_log(Tables(spark, folder)))


def response_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize end-to-end response latency per run and model."""
    tables = Tables(spark, folder)
    return latency.response_timing(classification_log(tables), tables["response_lines"])


RESPONSE_TIMING_SQL = f"""
    WITH {OUTCOMES_CTE},
    waits AS (
        SELECT run_label, model, latency_sec,
               (epoch_us(finish_ts) - epoch_us(sent_at)) / 1e6 AS wait,
               (epoch_us(first_message) - epoch_us(sent_at)) / 1e6 AS first_words
        FROM outcomes JOIN costs USING (request_id) LEFT JOIN (
            SELECT request_id, arg_min(ts, seq) AS first_message FROM log_events
            WHERE event = 'message' AND seq < finish GROUP BY ALL) USING (request_id)
        WHERE status = 'finished' AND {IS_CLASSIFICATION})
    SELECT run_label, model, count(*) AS n,
           list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50_sec,
           list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_sec,
           list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS p99_sec,
           avg(first_words) AS avg_first_message_sec, avg(wait - latency_sec) AS avg_overhead_sec
    FROM waits GROUP BY run_label, model"""


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail quantiles of latency and answer length per run and model."""
    return latency.approx_latency_quantiles(Tables(spark, folder)["cost_rows"])


def latency_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each model's base and per-token latency, which are comparable across answer lengths."""
    return latency.latency_regression(Tables(spark, folder)["cost_rows"])


LATENCY_REGRESSION_SQL = """
    SELECT model, count(*) AS n, if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_sec,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS sec_per_token,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r2
    FROM (SELECT model, completion_tokens AS x, latency_sec AS y FROM cost_rows)
    WHERE x > 0 AND y > 0 GROUP BY model"""
