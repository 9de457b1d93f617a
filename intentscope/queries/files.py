"""Queries that parse result and cost files, or round-trip results through storage."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.operators import costs
from intentscope.operators.outcomes import priced_outcomes
from intentscope.operators.requests import is_connected
from intentscope.plans.reports import chart_series
from intentscope.queries.inputs import classification_log
from intentscope.queries.responses import extract_predictions
from intentscope.queries.scores import LEADERBOARD_SQL, leaderboard
from intentscope.queries.views import (
    ANSWERS_CTE,
    FILES_CTE,
    IS_CLASSIFICATION,
    NUMBER,
    OUTCOMES_CTE,
    divide_half_up_sql,
)
from intentscope.session import materialize, new_scratch_path
from intentscope.sources import cost_files, reports, result_files
from intentscope.sources.partitions import read_partitions
from intentscope.sources.results import ResultStore
from intentscope.sources.tables import Tables

# Partition values become directory names, so they cannot be null or empty.
_HAS_FOLDER = "run_label != '' AND model != ''"


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the configured models' result files, capturing malformed rows."""
    tables = Tables(spark, folder)
    lines_df = result_files.lines_of_table(tables["result_files"])
    return result_files.result_rows(lines_df, tables.models()).drop("path")


READ_PREDICTIONS_SQL = f"WITH {FILES_CTE} SELECT * FROM result_rows"


def read_cost_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the summary sections of the configured models' cost files into metric rows."""
    tables = Tables(spark, folder)
    return cost_files.cost_metrics(
        cost_files.read_lines_from_table(tables.models().restrict(tables["cost_files"]))
    )


READ_COST_METRICS_SQL = (
    f"WITH {FILES_CTE} SELECT * FROM metric_lines SEMI JOIN eval_models USING (model)"
)


def cost_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported cost metrics per run and configured model, unrounded. Writes nothing."""
    tables = Tables(spark, folder)
    metrics_df = cost_files.cost_metrics(
        cost_files.read_lines_from_table(tables["cost_files"])
    )
    return costs.cost_comparison(metrics_df, tables.models())


COST_COMPARISON_SQL = f"""
    WITH {FILES_CTE}
    SELECT run_label, model, model_ord,
           {", ".join(f"max(value) FILTER (metric = '{m}') AS {m}" for m in costs.COST_METRICS)}
    FROM stated JOIN eval_models USING (model) GROUP BY ALL"""


def cost_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each cost file's reported totals against its per-call lines."""
    return cost_files.audit_cost_files(
        cost_files.read_lines_from_table(Tables(spark, folder)["cost_files"])
    )


COST_FILE_AUDIT_SQL = f"""
    WITH {FILES_CTE},
    summed AS (
        SELECT run_label, model, count(*) AS n, sum(f[2]::BIGINT + f[6]::BIGINT) AS tokens,
               sum(f[5]::DECIMAL(36, 18) + f[9]::DECIMAL(36, 18)) AS cost
        FROM (SELECT *, string_split(line, ',') AS f FROM cost_lines)
        WHERE (opened IS NULL OR pos < opened) AND len(f) = 10
              AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
              AND regexp_full_match(f[5], '{NUMBER}') AND regexp_full_match(f[9], '{NUMBER}')
        GROUP BY ALL),
    claimed AS (
        SELECT run_label, model, max(value) FILTER (metric = 'total_cost_usd') AS stated_cost_usd,
               max(value) FILTER (metric = 'total_prompt_tokens')
               + max(value) FILTER (metric = 'total_completion_tokens') AS stated_tokens
        FROM stated GROUP BY ALL)
    SELECT run_label, model, coalesce(n, 0) AS calls, coalesce(tokens, 0)::BIGINT AS line_tokens,
           coalesce(cost, 0)::DOUBLE AS line_cost_usd, stated_tokens, stated_cost_usd,
           CASE WHEN stated_tokens + stated_cost_usd IS NULL THEN 'no_summary'
                WHEN stated_tokens != line_tokens
                     OR abs(coalesce(cost, 0) - stated_cost_usd::VARCHAR::DECIMAL(36, 18))
                         > 0.000001
                THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM cost_files
    LEFT JOIN summed USING (run_label, model) LEFT JOIN claimed USING (run_label, model)"""


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost and intent report metrics in long format for the comparison charts."""
    tables = Tables(spark, folder)
    return chart_series(
        cost_files.read_lines_from_table(tables["cost_files"]),
        result_files.lines_of_table(tables["result_files"]),
        tables.models(),
    )


METRIC_SERIES_SQL = f"""
    WITH {FILES_CTE}
    SELECT run_label, model, metric, 'cost' AS report, value
    FROM stated SEMI JOIN eval_models USING (model)
    WHERE metric IN ('success_rate', 'avg_latency_sec', 'total_prompt_cost_usd', 'total_cost_usd',
                     'total_completion_cost_usd', 'avg_prompt_tokens', 'avg_completion_tokens')
    UNION ALL
    SELECT run_label, model, unnest(['accuracy', 'precision', 'recall', 'f1']), 'intent',
           unnest([accuracy, precision, recall, f1])
    FROM file_scores"""


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Store existing predictions, overwrite the partitions found in the log, and return all rows."""
    store = ResultStore(spark, new_scratch_path(spark, "results"), id_type="bigint")
    store.write_predictions(
        Tables(spark, folder)["predictions"].withColumnRenamed(
            "result_id", "request_id"
        )
    )
    store.write_predictions(extract_predictions(spark, folder).filter(_HAS_FOLDER))
    return store.predictions().selectExpr(
        "run_label",
        "model",
        "request_id AS source_id",
        "* EXCEPT (run_label, model, request_id)",
    )


WRITE_PREDICTIONS_SQL = f"""
    WITH {ANSWERS_CTE},
    rerun AS (
        SELECT run_label, model, request_id AS source_id, example_id, text, predict_intent,
               groundtruth_intent
        FROM predicted WHERE status != 'transport_error' AND {_HAS_FOLDER})
    SELECT * FROM rerun
    UNION ALL
    SELECT run_label, model, result_id, example_id, text, predict_intent, groundtruth_intent
    FROM predictions ANTI JOIN rerun USING (run_label, model)"""


def write_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cost rows and cost summaries of the logged classifications, and return the rows."""
    tables = Tables(spark, folder)
    priced_df = priced_outcomes(
        classification_log(tables).filter(_HAS_FOLDER), tables["response_lines"]
    )
    priced_df = materialize(
        priced_df.drop("text", "groundtruth_intent", "answer", "running_cost_usd"),
        columnar=True,
    )
    store = ResultStore(spark, new_scratch_path(spark, "results"), id_type="bigint")
    store.write_costs(priced_df.filter(is_connected()), costs.cost_summary(priced_df))
    return store.costs()


WRITE_COSTS_SQL = f"""
    WITH {OUTCOMES_CTE}
    SELECT request_id, run_label, model, prompt_tokens, prompt_price_unit, prompt_unit_price,
           {divide_half_up_sql("prompt_cost", "1e15", 9)}::DECIMAL(18, 9) AS prompt_cost_usd,
           completion_tokens, completion_price_unit, completion_unit_price,
           {divide_half_up_sql("completion_cost", "1e15", 9)}::DECIMAL(18, 9) AS completion_cost_usd,
           latency_sec::VARCHAR::DECIMAL(18, 9) AS latency_sec
    FROM costs JOIN requests USING (request_id) WHERE {IS_CLASSIFICATION} AND {_HAS_FOLDER}"""


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the leaderboard of the stored predictions as one CSV file per run, and read it back."""
    leaderboard_df = leaderboard(spark, folder)
    path = new_scratch_path(spark, "leaderboard")
    reports.write_report(leaderboard_df, path, order=["place"])
    return read_partitions(
        spark, path, leaderboard_df.schema.toNullable().toDDL(), ["run_label"], "csv"
    )


WRITE_REPORT_SQL = LEADERBOARD_SQL
