"""Queries that backfill streaming jobs from stored logs in micro-batches and return the results."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.queries.dataset import READ_DATASET_SQL
from intentscope.queries.views import (
    ANSWERS_CTE,
    CATCH_ALL_CODE,
    EVENTS_CTE,
    labelled,
    leaderboard_sql,
)
from intentscope.session import new_scratch_path
from intentscope.sources.tables import Tables
from intentscope.streaming.dataset import DatasetLoader
from intentscope.streaming.deadlines import DeadlineMonitor, build_deadline_stream
from intentscope.streaming.error_rate import ErrorRateMonitor
from intentscope.streaming.ingest import EventIngest
from intentscope.streaming.leaderboard import LiveLeaderboard
from intentscope.streaming.outcomes import OutcomeTracker
from intentscope.streaming.replay import replay_table
from intentscope.streaming.spend import SpendMonitor


def stream_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each response's outcome and cost, using a one-minute inactivity timeout."""
    job = OutcomeTracker(spark, new_scratch_path(spark, "outcomes"))
    job.catch_up(replay_table(Tables(spark, folder), "response_lines", job.folder))
    return job.result()


STREAM_OUTCOMES_SQL = f"""
    WITH {EVENTS_CTE},
    heard AS (
        SELECT request_id, min(ts) AS first_ts, min(ts) FILTER (silence_follows) AS last_ts
        FROM (SELECT *, coalesce(epoch_us(lead(ts) OVER (PARTITION BY request_id ORDER BY ts))
                                 - epoch_us(ts) > 60000000, true) AS silence_follows FROM log)
        GROUP BY request_id),
    ended AS (
        SELECT h.*, min(seq) AS last_seq, arg_min(coalesce(answer, ''), seq) AS answer
        FROM heard h LEFT JOIN log_events e
            ON e.request_id = h.request_id AND ts <= last_ts AND event = 'workflow_finished'
        GROUP BY ALL)
    SELECT h.request_id, first_ts, if(last_seq IS NULL, 'unfinished', 'finished') AS status, answer,
           coalesce(sum(b.prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(b.completion_tokens), 0)::BIGINT AS completion_tokens,
           coalesce(sum(b.prompt_tokens * prompt_rate), 0) / 1e15 AS prompt_cost_usd,
           coalesce(sum(b.completion_tokens * completion_rate), 0) / 1e15 AS completion_cost_usd,
           coalesce(arg_max(b.latency_sec, seq), 0) AS latency_sec
    FROM ended h LEFT JOIN billed b
        ON b.request_id = h.request_id AND ts <= last_ts AND seq < coalesce(last_seq, seq + 1)
    GROUP BY 1, 2, 3, 4"""


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the response log into typed event and quarantine tables, and return row counts."""
    job = EventIngest(spark, new_scratch_path(spark, "events"))
    job.catch_up(replay_table(Tables(spark, folder), "response_lines", job.folder))
    return job.result()


STREAM_EVENT_INGEST_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT if(e.ts IS NULL, 'quarantine', 'events') AS target,
           make_timestamp(epoch_us(l.ts))::DATE AS day,
           event, count(*) AS n_lines, count(DISTINCT request_id) AS n_requests
    FROM log l LEFT JOIN log_events e USING (request_id, seq)
    WHERE starts_with(line, 'data: ') GROUP BY ALL"""


def stream_spend_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate token usage and cost per model in one-hour tumbling windows."""
    tables = Tables(spark, folder)
    job = SpendMonitor(
        spark, new_scratch_path(spark, "spend"), lambda: tables["requests"]
    )
    job.catch_up(replay_table(tables, "response_lines", job.folder))
    return job.result()


STREAM_SPEND_WINDOWS_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start, model,
           count(*) AS calls,
           sum(b.prompt_tokens)::BIGINT AS prompt_tokens,
           sum(b.completion_tokens)::BIGINT AS completion_tokens,
           sum(b.prompt_tokens * prompt_rate + b.completion_tokens * completion_rate) / 1e15
               AS cost_usd
    FROM billed b LEFT JOIN requests USING (request_id) GROUP BY 1, 2"""


def stream_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build each run's leaderboard from finished classification requests."""
    tables = Tables(spark, folder)
    job = LiveLeaderboard(
        spark, new_scratch_path(spark, "leaderboard"), lambda: tables["requests"]
    )
    job.catch_up(replay_table(tables, "response_lines", job.folder))
    return job.result()


STREAM_LEADERBOARD_SQL = f"""
    WITH {ANSWERS_CTE},
    scored AS (
        SELECT * FROM predicted
        WHERE status = 'finished' AND model IS NOT NULL AND groundtruth_intent IS NOT NULL)
    SELECT * EXCLUDE (n_labels) FROM {leaderboard_sql(labelled("scored"))}"""


def stream_deadline_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests that did not finish within their timeout, excluding transport errors."""
    tables = Tables(spark, folder)
    job = DeadlineMonitor(spark, new_scratch_path(spark, "deadlines"))
    requests, lines = (
        replay_table(tables, name, job.folder)
        for name in ("requests", "response_lines")
    )
    job.catch_up(build_deadline_stream(requests, lines))
    return job.result()


STREAM_DEADLINE_MISSES_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT request_id, run_label, model, deadline
    FROM (SELECT *, sent_at + to_seconds(if(stage = 'gen_dataset', 90, 60)) AS deadline
          FROM requests) r
    WHERE http_status < 400 AND NOT EXISTS (
        SELECT 1 FROM log_events e
        WHERE e.request_id = r.request_id AND event = 'workflow_finished'
              AND ts BETWEEN sent_at AND deadline)"""


def stream_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed and throttled requests per model in one-hour windows sliding by 15 minutes."""
    job = ErrorRateMonitor(spark, new_scratch_path(spark, "error-rate"))
    job.catch_up(replay_table(Tables(spark, folder), "requests", job.folder))
    return job.result()


STREAM_ERROR_RATE_SQL = """
    SELECT to_timestamp((epoch_us(sent_at) // 900000000 - back) * 900) AS window_start, model,
           count(*) AS n, count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed,
           count(*) FILTER (http_status = 429) AS throttled, failed / n AS error_rate
    FROM requests, range(4) quarters(back) GROUP BY 1, 2"""


def stream_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dataset files incrementally and count the examples per label."""
    tables = Tables(spark, folder)
    job = DatasetLoader(spark, new_scratch_path(spark, "dataset"), tables.taxonomy())
    job.catch_up(replay_table(tables, "dataset_files", job.folder))
    return job.result()


STREAM_DATASET_FILES_SQL = f"""
    SELECT intent_type, coalesce(code, {CATCH_ALL_CODE}) AS code, count(*) AS n_examples,
           count(DISTINCT path) AS n_files, max(modified_at) AS last_modified
    FROM ({READ_DATASET_SQL}) JOIN dataset_files USING (path)
    LEFT JOIN intents ON intent = intent_type
    GROUP BY intent_type, code"""
