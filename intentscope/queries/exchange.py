"""Jobs that export runs to files, import runs from files, and aggregate them by temperature."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.plans import exchange, sweep
from intentscope.queries.views import FILES_CTE, NUMBER, labelled, strip_sql
from intentscope.session import run_concurrently, new_scratch_path
from intentscope.sources import cost_files, result_files
from intentscope.sources.tables import Tables


def export_run_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export a result file and a cost file for each logged run and model, and return their lines.

    Skipped entries and requests with malformed rows are written next to the export directory.
    """
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "export")
    export = exchange.export_run_files(
        tables["requests"], tables["response_lines"], output_path
    )
    lines_df, *_ = run_concurrently(
        spark,
        export.lines,
        lambda: export.skipped.write.parquet(f"{output_path}/skipped"),
        lambda: export.broken.write.parquet(f"{output_path}/broken"),
    )
    return lines_df.selectExpr(
        f"'{exchange.TREE_NAME}/' || path AS path", "line_no", "line"
    )


def import_run_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import and return predictions from run files, repairing malformed rows and joining costs."""
    tables = Tables(spark, folder)
    runs = exchange.ImportedRuns(spark, new_scratch_path(spark, "import"))
    runs.import_lines(
        result_files.lines_of_table(tables["result_files"]),
        cost_files.read_lines_from_table(tables["cost_files"]),
    )
    return runs.results.read()


IMPORT_RUN_FILES_JOB_SQL = f"""
    WITH {FILES_CTE},
    body AS (
        SELECT *, count(*) FILTER (starts_with(line, model || ','))
                      OVER (PARTITION BY run_label, model ORDER BY line_no) AS row_no
        FROM (SELECT run_label, model, unnest(lines) AS line,
                     generate_subscripts(lines, 1) AS line_no
              FROM (SELECT *, regexp_split_to_array(content, '\\r?\\n') AS lines FROM result_files))
        WHERE line_no > 1),
    records AS (
        SELECT run_label, model, row_no, count(*) OVER (PARTITION BY run_label, model) AS n,
               rtrim(string_agg(line, chr(10) ORDER BY line_no), chr(10))[length(model) + 2:]
                   AS rest
        FROM body WHERE row_no > 0 GROUP BY run_label, model, row_no),
    mended AS (
        SELECT *, unnest(regexp_extract(rest, '(?s)^(.*),([^,]*),([^,]*)$',
                                        ['text', 'predict_intent', 'groundtruth_intent']))
        FROM records WHERE regexp_matches(rest, '(?s),.*,')),
    call_lines AS (
        SELECT run_label, model, f, {strip_sql("f[10]")} AS latency,
               row_number() OVER (PARTITION BY run_label, model ORDER BY pos) AS row_no,
               count(*) OVER (PARTITION BY run_label, model) AS n
        FROM (SELECT *, string_split(line, ',') AS f FROM cost_lines)
        WHERE (opened IS NULL OR pos < opened) AND len(f) = 10
              AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
              AND regexp_full_match(f[5], '{NUMBER}') AND regexp_full_match(f[9], '{NUMBER}'))
    SELECT run_label, model, row_no, text, predict_intent, groundtruth_intent,
           regexp_matches(text, '[,\\n]') AS repaired,
           f[2]::BIGINT AS prompt_tokens, f[6]::BIGINT AS completion_tokens,
           f[5]::DOUBLE AS prompt_cost_usd, f[9]::DOUBLE AS completion_cost_usd,
           CASE WHEN regexp_full_match(latency, '{NUMBER}')
                     AND isfinite(try_cast(latency AS DOUBLE))
                THEN latency::DOUBLE END AS latency_sec
    FROM mended LEFT JOIN call_lines USING (run_label, model, row_no, n)"""


def temperature_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each model's scores and costs by temperature, with variability across repeated runs."""
    tables = Tables(spark, folder)
    return sweep.temperature_sweep(
        cost_files.read_lines_from_table(tables["cost_files"]),
        result_files.lines_of_table(tables["result_files"]),
        tables.models(),
        new_scratch_path(spark, "sweep"),
    )


TEMPERATURE_SWEEP_JOB_SQL = f"""
    WITH {FILES_CTE},
    hits AS (
        SELECT run_label, model, count(*) FILTER (correct) AS hits
        FROM {labelled("result_rows WHERE bad_line IS NULL")} GROUP BY ALL),
    averages AS (
        SELECT run_label, model, max(value) FILTER (metric = 'avg_cost_usd') AS cost,
               max(value) FILTER (metric = 'avg_latency_sec') AS latency
        FROM stated GROUP BY ALL),
    pooled AS (
        SELECT split_part(run_label, '_', 1) AS temperature, model, count(*) AS runs,
               sum(n)::BIGINT AS n, avg(accuracy) AS mean_accuracy,
               stddev_samp(accuracy) AS accuracy_sd, sum(hits) / sum(n) AS pooled_accuracy,
               avg(f1) AS mean_f1, count(*) FILTER (standing = 1) AS wins,
               avg(cost) AS avg_cost_usd, avg(latency) AS avg_latency_sec
        FROM (SELECT *, rank() OVER (PARTITION BY run_label ORDER BY accuracy DESC) AS standing
              FROM file_scores)
        JOIN hits USING (run_label, model) LEFT JOIN averages USING (run_label, model)
        GROUP BY 1, 2)
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY pooled_accuracy DESC, temperature) = 1
                  AS best
    FROM pooled"""
