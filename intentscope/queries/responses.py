"""Queries on the response log: events, outcomes, answers and failures."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.analysis import reliability
from intentscope.operators import answers, events, outcomes, recovery
from intentscope.queries.inputs import (
    classification_log,
    generation_lines,
    generation_log,
)
from intentscope.queries.views import (
    ANSWERS_CTE,
    CATCH_ALL_CODE,
    EVENTS_CTE,
    IS_CLASSIFICATION,
    OUTCOMES_CTE,
    SENTENCES_CTE,
    labelled,
    build_answers_cte,
    json_string_field_sql,
)
from intentscope.sources.tables import Tables


def _classification_outcomes(tables: Tables) -> DataFrame:
    return outcomes.request_outcomes(
        classification_log(tables), tables["response_lines"]
    )


def _generation_outcomes(tables: Tables) -> DataFrame:
    return outcomes.request_outcomes(generation_log(tables), generation_lines(tables))


def extract_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw response log into typed events."""
    return events.extract_events(Tables(spark, folder)["response_lines"])


EXTRACT_EVENTS_SQL = f"""
    WITH {EVENTS_CTE} SELECT request_id, seq, ts, event, node_type, answer FROM log_events"""


def events_until_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Return each response's events up to and including its first terminal event."""
    return events.events_until_finish(Tables(spark, folder)["response_lines"]).drop(
        "node_type", "answer"
    )


EVENTS_UNTIL_FINISH_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT request_id, seq, ts, event, seq IS NOT DISTINCT FROM finish AS terminal
    FROM log_events WHERE finish IS NULL OR seq <= finish"""


def usage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return token usage, prices and latency for each model call before the terminal event."""
    return events.usage_events(Tables(spark, folder)["response_lines"])


USAGE_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * EXCLUDE (finish, prompt_rate, completion_rate) FROM calls"


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's status (finished, unfinished or transport error) and answer."""
    tables = Tables(spark, folder)
    outcomes_df = outcomes.request_outcomes(
        tables["requests"], tables["response_lines"]
    )
    return outcomes_df.select(
        "request_id", "run_label", "stage", "model", "status", "answer"
    )


REQUEST_OUTCOMES_SQL = f"""
    WITH {OUTCOMES_CTE} SELECT request_id, run_label, stage, model, status, answer FROM outcomes"""


def normalize_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Strip code fences from each answer and classify its JSON shape."""
    normalized = answers.normalize_answers(request_outcomes(spark, folder))
    return normalized.select("request_id", "fenced", "body", "shape", "n_items")


NORMALIZE_ANSWERS_SQL = f"""
    WITH {ANSWERS_CTE}
    SELECT request_id, fenced, body,
           CASE WHEN document IS NULL THEN 'invalid' WHEN items IS NULL THEN 'scalar'
                ELSE lower(json_type(document)) END AS shape,
           len(items)::INT AS n_items
    FROM answers WHERE status = 'finished'"""


def explode_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Explode dataset generation answers into one row per labelled example."""
    return answers.explode_examples(_generation_outcomes(Tables(spark, folder)))


EXPLODE_EXAMPLES_SQL = f"""
    WITH {SENTENCES_CTE}
    SELECT request_id, generate_subscripts(sentences, 1)::INT AS pos,
           unnest(sentences, recursive := true)
    FROM written"""


def generation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and row count of each logged generation request. Writes no data."""
    tables = Tables(spark, folder)
    return answers.generation_summary(
        answers.with_examples(_generation_outcomes(tables)), tables.taxonomy()
    )


GENERATION_SUMMARY_SQL = f"""
    WITH {SENTENCES_CTE}
    SELECT request_id, run_label, intent_type, coalesce(code, {CATCH_ALL_CODE}) AS code,
           CASE WHEN status != 'finished' THEN status WHEN content IS NULL THEN 'bad_answer'
                ELSE 'ok' END AS status,
           coalesce(len(sentences), 0) AS rows_written
    FROM written LEFT JOIN intents ON intent = intent_type"""


def extract_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the predicted intent for each classification request, excluding transport errors."""
    return answers.extract_predictions(
        _classification_outcomes(Tables(spark, folder))
    ).select(
        "request_id",
        "run_label",
        "model",
        "example_id",
        "text",
        "predict_intent",
        "groundtruth_intent",
        "answer_ok",
    )


EXTRACT_PREDICTIONS_SQL = f"""
    WITH {ANSWERS_CTE}
    SELECT request_id, run_label, model, example_id, text, predict_intent, groundtruth_intent,
           answer_ok
    FROM predicted WHERE status != 'transport_error'"""


def recover_lost_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Report which missing classification answers can be recovered from streamed chunks."""
    tables = Tables(spark, folder)
    requests = classification_log(tables).select(
        "request_id", "run_label", "model", "http_status"
    )
    return recovery.recover_answers(requests, tables["response_lines"]).drop(
        "http_status"
    )


RECOVER_LOST_ANSWERS_SQL = f"""
    WITH {OUTCOMES_CTE},
    pieces AS (
        SELECT request_id, seq, {json_string_field_sql("payload", "answer")} AS piece
        FROM log_events JOIN payloads USING (request_id, seq)
        WHERE event = 'message' AND (finish IS NULL OR seq < finish)),
    rebuilt AS (
        SELECT request_id, run_label, model, stage, status, count(piece) AS n_pieces,
               coalesce(string_agg(piece, '' ORDER BY seq), '') AS answer
        FROM outcomes o LEFT JOIN pieces USING (request_id)
        WHERE {IS_CLASSIFICATION} AND (status = 'unfinished' OR o.answer = '') GROUP BY ALL),
    {build_answers_cte("rebuilt")}
    SELECT request_id, run_label, model, status, n_pieces, length(answer) AS n_chars,
           predict_intent, answer_ok AS recovered
    FROM predicted"""


def failure_adjusted_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy as reported and with failures and unusable answers counted as incorrect."""
    return reliability.failure_adjusted_accuracy(
        _classification_outcomes(Tables(spark, folder))
    )


FAILURE_ADJUSTED_ACCURACY_SQL = f"""
    WITH {ANSWERS_CTE}
    SELECT *, correct / nullif(predicted, 0) AS accuracy,
           (correct - correct_by_default) / attempted AS strict_accuracy
    FROM (SELECT run_label, model, count(*) AS attempted, count(predict_intent) AS predicted,
                 count(predict_intent) FILTER (l.correct) AS correct,
                 count(predict_intent) FILTER (l.correct AND NOT answer_ok) AS correct_by_default
          FROM {labelled("predicted")} l WHERE groundtruth_intent IS NOT NULL GROUP BY ALL)"""


def answer_format_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests by run, model and outcome (ok, transport error, invalid JSON, etc.)."""
    tables = Tables(spark, folder)
    return reliability.answer_format_breakdown(
        _classification_outcomes(tables), tables.taxonomy()
    )


ANSWER_FORMAT_BREAKDOWN_SQL = f"""
    WITH {ANSWERS_CTE}
    SELECT run_label, model,
           CASE WHEN status != 'finished' THEN status WHEN body = '' THEN 'empty'
                WHEN document IS NULL THEN 'not_json' WHEN NOT answer_ok THEN 'no_intent'
                WHEN intent IS NULL THEN 'unknown_label' ELSE 'ok' END AS category,
           count(*) AS n, count(*) FILTER (fenced) AS fenced,
           count(*) / sum(count(*)) OVER (PARTITION BY run_label, model) AS share
    FROM {labelled("predicted")} LEFT JOIN intents ON intent = prediction GROUP BY 1, 2, 3"""


def log_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find responses with log integrity issues, such as missing, duplicate or malformed lines."""
    tables = Tables(spark, folder)
    return reliability.log_integrity_audit(tables["requests"], tables["response_lines"])


LOG_INTEGRITY_AUDIT_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT request_id, bool_or(run_label IS NOT NULL) AS logged, count(DISTINCT seq) AS n_lines,
           count(seq) - n_lines AS copies, coalesce(max(seq) + 1 - n_lines, 0) AS lost,
           count(DISTINCT seq) FILTER (starts_with(line, 'data: ') AND e.ts IS NULL) AS malformed,
           count(DISTINCT seq) FILTER (
               seq > finish
               AND (event = 'workflow_finished' OR event = 'node_finished' AND node_type = 'llm')
           ) AS after_finish
    FROM response_lines LEFT JOIN log_events e USING (request_id, seq)
    FULL JOIN requests USING (request_id)
    WHERE seq IS NOT NULL OR http_status < 400 GROUP BY request_id
    HAVING copies + lost + malformed + after_finish > 0 OR n_lines = 0 OR NOT logged"""
