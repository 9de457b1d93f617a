"""End-to-end jobs over stored tables. Model calls are replayed from the recorded log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from intentscope.operators.responders import LogReplay
from intentscope.plans import reports, resume
from intentscope.plans.current_results import CurrentResults, extract_attempt_results
from intentscope.plans.experiment import run_experiment
from intentscope.plans.generation import run_generation_requests
from intentscope.plans.verification import verify_models
from intentscope.queries.files import COST_COMPARISON_SQL
from intentscope.queries.inputs import MAIN_RUN, generation_log
from intentscope.queries.responses import GENERATION_SUMMARY_SQL
from intentscope.queries.views import (
    ANSWERS_CTE,
    CLEAN_EXAMPLES_CTE,
    COST_METRICS,
    FILES_CTE,
    OUTCOMES_CTE,
    labelled,
    leaderboard_sql,
    routed_requests_sql,
)
from intentscope.session import materialize, new_scratch_path, write_and_read
from intentscope.sources import cost_files, result_files
from intentscope.sources.tables import Tables


def generate_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logged generation requests into a new CSV dataset and summarize each request."""
    tables = Tables(spark, folder)
    requests_df = generation_log(tables)
    replay = LogReplay.of_requests(requests_df, tables["response_lines"])
    return run_generation_requests(
        requests_df,
        tables.taxonomy(),
        tables.routes(),
        replay,
        new_scratch_path(spark, "dataset"),
    )


GENERATE_DATASET_JOB_SQL = f"""
    SELECT request_id, s.run_label, s.intent_type, code,
           if(sent, status, 'transport_error') AS status, if(sent, rows_written, 0) AS rows_written
    FROM ({GENERATION_SUMMARY_SQL}) s
    JOIN (SELECT *, len(violations) = 0 AND rule IS NOT NULL AS sent FROM {routed_requests_sql("requests")})
        USING (request_id)"""


def verify_models_job(
    spark: SparkSession, folder: str, run_label: str = MAIN_RUN
) -> DataFrame:
    """Classify all examples with each configured model, store results, and summarize by model."""
    tables = Tables(spark, folder)
    replay = LogReplay.of_evaluations(
        tables["requests"], tables["response_lines"], run_label
    )
    output_path = new_scratch_path(spark, "results")
    summary_df = verify_models(
        tables["examples"],
        run_label,
        tables.models(),
        tables.routes(),
        replay,
        output_path,
    )
    return summary_df.drop("run_label")


_VERIFIED_CTE = f"""{ANSWERS_CTE}, {CLEAN_EXAMPLES_CTE},
    plan AS (
        SELECT example_id, model, text, intent_type AS groundtruth_intent,
               'verify_dataset' AS stage,
               NULL::VARCHAR AS generate_count, NULL::VARCHAR AS intent_type
        FROM clean, eval_models),
    last_attempts AS (
        SELECT example_id, model, request_id, status, predict_intent, true AS sent FROM predicted
        WHERE stage = 'verify_dataset' AND run_label = '{MAIN_RUN}'
        QUALIFY row_number() OVER (
            PARTITION BY example_id, model ORDER BY sent_at DESC, request_id DESC) = 1),
    verified AS (
        SELECT *, '{MAIN_RUN}' AS run_label
        FROM (SELECT *, len(violations) = 0 AND rule IS NOT NULL AS sent FROM {routed_requests_sql("plan")})
        LEFT JOIN last_attempts USING (example_id, model, sent) LEFT JOIN costs USING (request_id)),
    summaries AS (
        SELECT model, count(*) AS attempted, count(predict_intent) AS results, {COST_METRICS}
        FROM verified GROUP BY model)"""
VERIFY_MODELS_JOB_SQL = f"WITH {_VERIFIED_CTE} SELECT * FROM summaries"


def experiment_job(
    spark: SparkSession, folder: str, run_label: str = MAIN_RUN
) -> DataFrame:
    """Evaluate each configured model, then build cost and intent reports from stored results."""
    tables = Tables(spark, folder)
    replay = LogReplay.of_evaluations(
        tables["requests"], tables["response_lines"], run_label
    )
    output_path = new_scratch_path(spark, "experiment")
    return run_experiment(
        tables["examples"],
        run_label,
        tables.models(),
        tables.taxonomy(),
        tables.routes(),
        replay,
        output_path,
    )


EXPERIMENT_JOB_SQL = f"""
    WITH {_VERIFIED_CTE}
    SELECT model, place, attempted, results, accuracy, precision, recall, f1, total_cost_usd,
           avg_latency_sec, success_rate
    FROM summaries JOIN {leaderboard_sql(labelled("verified WHERE predict_intent IS NOT NULL"))}
        USING (model)"""


def cost_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a per-run comparison of model cost, latency and success rate from the cost files."""
    tables = Tables(spark, folder)
    lines_df = cost_files.read_lines_from_table(tables["cost_files"])
    return reports.cost_report(
        lines_df, tables.models(), new_scratch_path(spark, "reports")
    )


COST_REPORT_JOB_SQL = f"""
    SELECT run_label, model, model_ord,
           printf('%.5e', COLUMNS(* EXCLUDE (run_label, model, model_ord)))::DOUBLE
    FROM ({COST_COMPARISON_SQL})"""


def intent_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-run leaderboards and confusion matrices; quarantine malformed result file lines."""
    tables = Tables(spark, folder)
    lines_df = result_files.lines_of_table(tables["result_files"])
    return reports.intent_report(
        lines_df, tables.models(), tables.taxonomy(), new_scratch_path(spark, "reports")
    )


INTENT_REPORT_JOB_SQL = f"""
    WITH {FILES_CTE}
    SELECT run_label, model, place, n, malformed, accuracy, precision, recall, f1
    FROM file_scores
    JOIN (SELECT run_label, model, count(bad_line) AS malformed FROM result_rows GROUP BY ALL)
        USING (run_label, model)"""


def run_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cost and intent reports from all run files and return their joined key metrics."""
    tables = Tables(spark, folder)
    return reports.both_reports(
        cost_files.read_lines_from_table(tables["cost_files"]),
        result_files.lines_of_table(tables["result_files"]),
        tables.models(),
        tables.taxonomy(),
        new_scratch_path(spark, "reports"),
    )


RUN_REPORTS_JOB_SQL = f"""
    SELECT run_label, model, c.model IS NOT NULL AS has_costs, s.model IS NOT NULL AS has_scores,
           total_cost_usd, avg_latency_sec, success_rate, place, accuracy, f1
    FROM ({COST_REPORT_JOB_SQL}) c FULL JOIN ({INTENT_REPORT_JOB_SQL}) s USING (run_label, model)"""


def resume_verification(
    spark: SparkSession, folder: str, run_label: str = MAIN_RUN
) -> DataFrame:
    """Write the pending (example, model) pairs of an interrupted run."""
    tables = Tables(spark, folder)
    pending_df = resume.pending_evaluations(
        tables["examples"],
        run_label,
        tables.models(),
        tables["requests"],
        tables["response_lines"],
    )
    saved_df = write_and_read(pending_df, new_scratch_path(spark, "pending"))
    return saved_df.select(
        "example_id", "model", "text", "attempts", "last_status", "too_long"
    )


RESUME_VERIFICATION_SQL = f"""
    WITH {OUTCOMES_CTE}, {CLEAN_EXAMPLES_CTE}
    SELECT example_id, model, p.text, count(request_id) AS attempts,
           coalesce(first(status ORDER BY sent_at DESC, request_id DESC), 'never_sent')
               AS last_status,
           length(p.text) > 200 AS too_long
    FROM (SELECT * FROM clean, eval_models) p
    LEFT JOIN (SELECT * FROM outcomes WHERE stage = 'verify_dataset' AND run_label = '{MAIN_RUN}')
        USING (example_id, model)
    GROUP BY example_id, model, p.text HAVING last_status != 'finished'"""


def resume_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pending requests of the logged generation runs."""
    tables = Tables(spark, folder)
    pending_df = resume.pending_generations(
        tables.taxonomy(), tables["requests"], tables["response_lines"]
    )
    saved_df = write_and_read(pending_df, new_scratch_path(spark, "pending"))
    return saved_df.selectExpr(
        "run_label",
        "code",
        "intent_type",
        "stage",
        "generate_count",
        "attempts",
        "request_id AS request_key",
    )


def upsert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the logged classifications into a current results table in daily batches."""
    tables = Tables(spark, folder)
    attempts_df = materialize(
        extract_attempt_results(tables["requests"], tables["response_lines"]),
        columnar=True,
    )
    current_results = CurrentResults(spark, new_scratch_path(spark, "current-results"))
    for (day,) in sorted(attempts_df.select("day").distinct().collect()):
        current_results.merge(attempts_df.filter(col("day") == day))
    return current_results.read()


UPSERT_OUTCOMES_SQL = f"""
    WITH {ANSWERS_CTE}
    SELECT run_label, model, example_id, request_id, sent_at, status, predict_intent,
           count(*) OVER same_key AS attempts
    FROM predicted WHERE model IS NOT NULL AND example_id IS NOT NULL
    WINDOW same_key AS (PARTITION BY run_label, model, example_id)
    QUALIFY row_number() OVER (same_key ORDER BY sent_at DESC, request_id DESC) = 1"""
