"""Compare temperatures across the files of runs labelled ``<temperature>_<anything>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from intentscope.config import ModelList
from intentscope.functions.values import exprs
from intentscope.operators.costs import cost_comparison
from intentscope.operators.scores import (
    RUN_AND_MODEL,
    confusion_cells,
    macro_metrics,
    normalize_labels,
)
from intentscope.session import materialize
from intentscope.sources import cost_files, result_files
from intentscope.sources.reports import write_csv_file

FILE_NAME = "temperature_sweep.csv"


def sweep_tree(
    spark: SparkSession, models: ModelList, root: str, output: str
) -> DataFrame:
    """Run `temperature_sweep` on the files ``<root>/<run_label>/<model>/{cost,result}.csv``."""
    cost_lines = cost_files.read_lines_from_tree(spark, root, models=models.names)
    result_lines = result_files.lines_of_tree(spark, root, models=models.names)
    return temperature_sweep(cost_lines, result_lines, models, output)


def temperature_sweep(
    cost_lines: DataFrame, result_lines: DataFrame, models: ModelList, output: str
) -> DataFrame:
    """Aggregate each listed model's runs by temperature and write one CSV file to ``output``.

    Means and the standard deviation weight runs equally; ``pooled_accuracy`` weights rows equally.
    ``wins`` counts the runs in which a model has the highest accuracy, including ties. ``best``
    flags each model's temperature with the highest pooled accuracy, with ties going to the lowest
    temperature. Temperatures are compared as strings.
    """
    predictions = result_files.result_rows(result_lines, models).filter(
        "bad_line IS NULL"
    )
    scores = macro_metrics(confusion_cells(normalize_labels(predictions))).selectExpr(
        "*",
        "substring_index(run_label, '_', 1) AS temperature",
        "accuracy = max(accuracy) OVER (PARTITION BY run_label) AS won",
    )
    costs = cost_comparison(cost_files.cost_metrics(cost_lines), models)
    aggregated = (
        scores.join(costs, list(RUN_AND_MODEL), "left")
        .groupBy("temperature", "model")
        .agg(
            *exprs(
                "count(*) AS runs",
                "sum(n) AS n",
                "avg(accuracy) AS mean_accuracy",
                "stddev_samp(accuracy) AS accuracy_sd",
                "sum(round(accuracy * n)) / sum(n) AS pooled_accuracy",
                "avg(f1) AS mean_f1",
                "count_if(won) AS wins",
                "avg(avg_cost_usd) AS avg_cost_usd",
                "avg(avg_latency_sec) AS avg_latency_sec",
            )
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY pooled_accuracy DESC, temperature)"
    sweep = materialize(aggregated.withColumn("best", expr(rank_expr) == 1))
    write_csv_file(sweep, output, FILE_NAME, order=["model", "temperature"])
    return sweep
