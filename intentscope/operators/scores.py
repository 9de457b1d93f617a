"""Classification metrics.

Only `confusion_cells` scans every prediction, and it pre-aggregates before the shuffle. All metrics
derive from that sparse confusion matrix, so each hallucinated label adds just one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

from intentscope.functions.labels import normalize_label
from intentscope.functions.values import exprs

RUN_AND_MODEL = ("run_label", "model")
SCORES = ("accuracy", "precision", "recall", "f1")


def normalize_labels(predictions: DataFrame) -> DataFrame:
    """Add normalized ``truth`` and ``prediction`` labels, and ``correct``, true if they match."""
    labels = {
        "truth": normalize_label("groundtruth_intent"),
        "prediction": normalize_label("predict_intent"),
    }
    return predictions.withColumns(labels).withColumn(
        "correct", expr("truth = prediction")
    )


def confusion_cells(
    predictions: DataFrame,
    by: Sequence[str] = RUN_AND_MODEL,
    order_col: str | None = None,
) -> DataFrame:
    """Build a sparse confusion matrix with a count ``n`` per group, truth and prediction.

    If ``order_col`` is given, also add its minimum per cell as ``first_row``.
    """
    first_row = [F.min(order_col).alias("first_row")] if order_col else []
    return predictions.groupBy(*by, "truth", "prediction").agg(
        count("*").alias("n"), *first_row
    )


def accuracy(predictions: DataFrame, by: Sequence[str] = RUN_AND_MODEL) -> DataFrame:
    """Compute the total and correct prediction counts and the accuracy per group."""
    counts = predictions.groupBy(*by).agg(
        *exprs("count(*) AS n", "count_if(correct) AS n_correct")
    )
    return counts.withColumn("accuracy", expr("n_correct / n"))


def per_class_metrics(cells: DataFrame, by: Sequence[str] = RUN_AND_MODEL) -> DataFrame:
    """Compute counts, precision, recall and F1 per observed label. A zero denominator gives 0."""
    unpivoted = cells.withColumn(
        "wrong", expr("if(truth = prediction, 0L, n)")
    ).selectExpr(
        *by,
        "stack(2, truth, n - wrong, 0L, wrong, prediction, 0L, wrong, 0L) AS (label, tp, fp, fn)",
    )
    counts = unpivoted.groupBy(*by, "label").agg(
        *exprs("sum(tp) AS tp", "sum(fp) AS fp", "sum(fn) AS fn")
    )
    return counts.selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0) AS recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    )


def macro_metrics(cells: DataFrame, by: Sequence[str] = RUN_AND_MODEL) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 per group.

    A hallucinated label counts as a class with zero scores, so each one lowers all three averages.
    """
    return (
        per_class_metrics(cells, by)
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(tp + fn) AS n",
                "count(*) AS n_labels",
                "sum(tp) / sum(tp + fn) AS accuracy",
                "avg(precision) AS precision",
                "avg(recall) AS recall",
                "avg(f1) AS f1",
            )
        )
    )


def rank_models(scores: DataFrame) -> DataFrame:
    """Add each model's rank in its run as ``place``, by descending accuracy and then by name."""
    rank_window = Window.partitionBy("run_label").orderBy(desc("accuracy"), "model")
    other_cols = [column for column in scores.columns if column not in RUN_AND_MODEL]
    return scores.select(
        *RUN_AND_MODEL, row_number().over(rank_window).alias("place"), *other_cols
    )


def leaderboard(cells: DataFrame) -> DataFrame:
    """Return each run's models ranked by accuracy, with their macro-averaged metrics."""
    return rank_models(macro_metrics(cells))
