"""Cost and intent reports. Neither requires access to a model.

Under the output folder, CSV tables are partitioned by run, and Parquet tables are bucketed by run
and sorted by ``run_label``. A rerun overwrites only the rows of its own runs:

* ``cost/summary`` (CSV): one row per model, in listed order, to six significant digits
* ``cost/series`` (CSV): the charted cost metrics in long format
* ``intent/leaderboard`` (CSV): one row per model, best accuracy first, at full precision
* ``intent/label_codes`` (Parquet): the run's label encoding
* ``intent/confusion`` (Parquet): each model's dense confusion matrix
* ``intent/quarantine`` (Parquet): the malformed lines of result files, with path and line number

A report's tables are committed atomically, so an interruption cannot mix new scores with stale
matrices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from intentscope.config import ModelList, Taxonomy
from intentscope.functions.values import literal
from intentscope.operators.confusion import (
    RUN_AND_LISTED_MODEL,
    confusion_matrix,
    encode_labels,
)
from intentscope.operators.costs import (
    CHARTED_COST_METRICS,
    cost_comparison,
    metric_series,
)
from intentscope.operators.scores import (
    RUN_AND_MODEL,
    SCORES,
    confusion_cells,
    leaderboard,
    macro_metrics,
    normalize_labels,
)
from intentscope.session import materialize, run_concurrently
from intentscope.sources import cost_files, result_files
from intentscope.sources.folders import StoragePath
from intentscope.sources.reports import ReportWriter, round_to_significant_digits
from intentscope.sources.results import ResultStore

COST_REPORT_DIGITS = 6
HEADLINE_COST_METRICS = ("total_cost_usd", "avg_latency_sec", "success_rate")


def run_reports(
    spark: SparkSession,
    models: ModelList,
    taxonomy: Taxonomy,
    root: str,
    output: str,
    run_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Run `both_reports` on the files ``<root>/<run_label>/<model>/{cost,result}.csv``.

    Overwrites the reports of the given runs; defaults to all runs with a folder, even an empty one.
    """
    run_labels = list(
        StoragePath(spark, root).names() if run_labels is None else run_labels
    )
    runs = spark.range(1).select(
        explode(literal(run_labels, "array<string>")).alias("run_label")
    )
    cost_lines = cost_files.read_lines_from_tree(spark, root, run_labels, models.names)
    result_lines = result_files.lines_of_tree(spark, root, run_labels, models.names)
    return both_reports(cost_lines, result_lines, models, taxonomy, output, runs)


def both_reports(
    cost_lines: DataFrame,
    result_lines: DataFrame,
    models: ModelList,
    taxonomy: Taxonomy,
    output: str,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Write both reports and return a full outer join of their headline metrics.

    ``runs`` selects the runs whose reports are overwritten; defaults to all runs with a file.
    """
    runs = _distinct_runs(cost_lines.union(result_lines)) if runs is None else runs
    costs, scores = run_concurrently(
        cost_lines.sparkSession,
        lambda: cost_report(cost_lines, models, output, runs),
        lambda: intent_report(result_lines, models, taxonomy, output, runs),
    )
    return _join_headline_metrics(costs, scores)


def cost_report(
    lines: DataFrame, models: ModelList, output: str, runs: DataFrame | None = None
) -> DataFrame:
    """Write the cost report from cost file lines and return the summary as written."""
    runs = _distinct_runs(lines) if runs is None else runs
    return _write_cost_report(cost_files.cost_metrics(lines), models, output, runs)


def intent_report(
    lines: DataFrame,
    models: ModelList,
    taxonomy: Taxonomy,
    output: str,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Write the intent report from result file lines and return the leaderboard.

    A single pass counts the valid lines and quarantines the ``malformed`` ones.
    """
    error_info = expr("if(bad_line IS NULL, NULL, struct(path, line_no, bad_line))")
    rows = normalize_labels(result_files.result_rows(lines, models)).withColumn(
        "broken", error_info
    )
    counts = materialize(
        confusion_cells(rows, [*RUN_AND_LISTED_MODEL, "broken"], "line_no")
    )
    cells = counts.filter("broken IS NULL").drop("broken")
    quarantine = counts.filter("broken IS NOT NULL").select(*RUN_AND_MODEL, "broken.*")

    spark = lines.sparkSession
    runs = _distinct_runs(lines) if runs is None else runs
    with ReportWriter(spark, f"{output}/intent", runs) as writer:
        scores, _ = run_concurrently(
            spark,
            lambda: _write_scores(cells, taxonomy, writer),
            lambda: writer.write_details("quarantine", quarantine),
        )
    malformed_counts = quarantine.groupBy(*RUN_AND_MODEL).count()
    return scores.join(malformed_counts, list(RUN_AND_MODEL), "left").selectExpr(
        *RUN_AND_MODEL, "place", "n", "coalesce(count, 0) AS malformed", *SCORES
    )


class StoreReports:
    """Builds the cost and intent reports from a `ResultStore`, for all runs or the given ones."""

    def __init__(
        self,
        store: ResultStore,
        models: ModelList,
        taxonomy: Taxonomy,
        output: str,
        run_labels: Sequence[str] | None = None,
    ) -> None:
        self.models = models
        self.taxonomy = taxonomy
        self.output = output
        run_filter = (
            lit(True) if run_labels is None else col("run_label").isin(list(run_labels))
        )
        self.metrics = models.restrict(store.cost_metrics().filter(run_filter))
        predictions = normalize_labels(
            models.restrict(store.predictions().filter(run_filter))
        )
        self.cells = confusion_cells(predictions, RUN_AND_LISTED_MODEL, "example_id")

    def cost_report(self) -> DataFrame:
        return _write_cost_report(
            self.metrics, self.models, self.output, _distinct_runs(self.metrics)
        )

    def intent_report(self) -> DataFrame:
        spark = self.cells.sparkSession
        runs = _distinct_runs(self.metrics)
        with ReportWriter(spark, f"{self.output}/intent", runs) as writer:
            return _write_scores(self.cells, self.taxonomy, writer)

    def both_reports(self) -> DataFrame:
        costs, scores = run_concurrently(
            self.cells.sparkSession, self.cost_report, self.intent_report
        )
        return _join_headline_metrics(costs, scores)


def chart_series(
    cost_lines: DataFrame, result_lines: DataFrame, models: ModelList
) -> DataFrame:
    """Return the charted metrics of both reports in long format, unrounded. Writes nothing."""
    costs = cost_comparison(cost_files.cost_metrics(cost_lines), models)
    predictions = result_files.result_rows(result_lines, models).filter(
        "bad_line IS NULL"
    )
    scores = macro_metrics(confusion_cells(normalize_labels(predictions)))
    cost_series = metric_series(costs, CHARTED_COST_METRICS).withColumn(
        "report", lit("cost")
    )
    score_series = metric_series(scores, SCORES).withColumn("report", lit("intent"))
    return cost_series.unionByName(score_series).select(
        *RUN_AND_MODEL, "metric", "report", "value"
    )


def _write_cost_report(
    metrics: DataFrame, models: ModelList, output: str, runs: DataFrame
) -> DataFrame:
    comparison = materialize(cost_comparison(metrics, models))
    summary = round_to_significant_digits(comparison, COST_REPORT_DIGITS)
    series = metric_series(comparison, CHARTED_COST_METRICS)
    with ReportWriter(metrics.sparkSession, f"{output}/cost", runs) as writer:
        run_concurrently(
            writer.spark,
            lambda: writer.write_summary("summary", summary, ["model_ord"]),
            lambda: writer.write_summary("series", series, ["metric", "model"]),
        )
    return summary


def _write_scores(
    cells: DataFrame, taxonomy: Taxonomy, writer: ReportWriter
) -> DataFrame:
    cells = materialize(cells)

    def write_leaderboard() -> DataFrame:
        scores = materialize(leaderboard(cells))
        writer.write_summary("leaderboard", scores, ["place"])
        return scores

    def write_matrices() -> None:
        label_codes = materialize(encode_labels(cells, taxonomy))
        matrix = confusion_matrix(cells, label_codes)
        run_concurrently(
            writer.spark,
            lambda: writer.write_details("label_codes", label_codes),
            lambda: writer.write_details("confusion", matrix),
        )

    scores, _ = run_concurrently(writer.spark, write_leaderboard, write_matrices)
    return scores


def _join_headline_metrics(costs: DataFrame, scores: DataFrame) -> DataFrame:
    return costs.join(scores, list(RUN_AND_MODEL), "full").selectExpr(
        *RUN_AND_MODEL,
        "model_ord IS NOT NULL AS has_costs",
        "place IS NOT NULL AS has_scores",
        *HEADLINE_COST_METRICS,
        "place",
        "accuracy",
        "f1",
    )


def _distinct_runs(df: DataFrame) -> DataFrame:
    return df.select("run_label").distinct()
