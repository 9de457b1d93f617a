"""Audit queries over logged runs: spend reconciliation, error review and concurrency profiling."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.analysis import concurrency
from intentscope.plans.reconciliation import SpendLedger
from intentscope.plans.review import review_errors
from intentscope.queries.views import (
    ANSWERS_CTE,
    IS_CLASSIFICATION,
    OUTCOMES_CTE,
    labelled,
    json_string_field_sql,
)
from intentscope.session import new_scratch_path
from intentscope.sources.tables import Tables


def spend_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Record every billed model call in a ledger and return totals by run, model and category."""
    tables = Tables(spark, folder)
    ledger = SpendLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.book(tables["requests"], tables["response_lines"])
    return ledger.totals()


SPEND_RECONCILIATION_JOB_SQL = f"""
    WITH {OUTCOMES_CTE},
    losers AS (
        SELECT request_id FROM requests
        WHERE {IS_CLASSIFICATION} AND model IS NOT NULL AND example_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run_label, model, example_id ORDER BY sent_at DESC, request_id DESC) > 1)
    SELECT run_label, model,
           CASE WHEN status IS NULL THEN 'unlogged'
                WHEN status = 'transport_error' THEN status
                WHEN b.finish < seq THEN 'after_finish'
                WHEN stage = 'gen_dataset' THEN 'generation'
                WHEN l.request_id IS NOT NULL THEN 'superseded'
                ELSE status END AS category,
           count(*) AS calls, count(DISTINCT b.request_id) AS n_requests,
           sum(prompt_tokens + completion_tokens)::BIGINT AS tokens,
           sum(prompt_tokens * prompt_rate + completion_tokens * completion_rate) / 1e15 AS cost_usd
    FROM billed b LEFT JOIN outcomes USING (request_id) LEFT JOIN losers l USING (request_id)
    GROUP BY ALL"""


def error_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write review sheets comparing each misclassification's reason with a correct prediction's."""
    tables = Tables(spark, folder)
    return review_errors(
        tables["requests"], tables["response_lines"], new_scratch_path(spark, "review")
    )


ERROR_REVIEW_JOB_SQL = f"""
    WITH {ANSWERS_CTE},
    counted AS (
        SELECT *, {json_string_field_sql("items[1]", "reason")} AS reason FROM {labelled("predicted")}
        WHERE answer_ok AND model IS NOT NULL AND example_id IS NOT NULL
              AND groundtruth_intent IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run_label, model, example_id ORDER BY sent_at DESC, request_id DESC) = 1)
    SELECT w.request_id, run_label, w.model, example_id, w.text, w.truth, w.prediction, w.reason,
           count(*) AS n_models, count(*) FILTER (o.prediction = w.prediction) AS n_agreeing,
           count(*) FILTER (o.correct) AS n_correct,
           min(o.model) FILTER (o.correct AND o.reason IS NOT NULL) AS right_model,
           arg_min(o.reason, o.model) FILTER (o.correct AND o.reason IS NOT NULL) AS right_reason
    FROM counted w JOIN counted o USING (run_label, example_id) WHERE NOT w.correct GROUP BY ALL"""


def concurrency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate throttling, completions and wait time by model and in-flight request count."""
    tables = Tables(spark, folder)
    return concurrency.concurrency_profile(tables["requests"], tables["response_lines"])


CONCURRENCY_PROFILE_SQL = f"""
    WITH {OUTCOMES_CTE},
    timed AS MATERIALIZED (
        SELECT request_id, model, sent_at, http_status, status,
               if(status = 'transport_error', NULL, coalesce(finish_ts, last_ts)) AS ended
        FROM outcomes LEFT JOIN (SELECT request_id, max(ts) AS last_ts FROM log GROUP BY ALL)
            USING (request_id)),
    loaded AS (
        SELECT *, (SELECT count(*) FROM timed o
                   WHERE o.model IS NOT DISTINCT FROM t.model AND o.request_id != t.request_id
                         AND o.sent_at <= t.sent_at AND t.sent_at < o.ended) AS in_flight
        FROM timed t)
    SELECT model, in_flight, count(*) AS n, count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (status = 'finished') AS finished,
           avg(epoch_us(ended) - epoch_us(sent_at)) FILTER (status = 'finished') / 1e6
               AS avg_wait_sec
    FROM loaded GROUP BY ALL"""
