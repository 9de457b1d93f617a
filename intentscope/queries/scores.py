"""Queries that score the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.operators import confusion, scores
from intentscope.queries.inputs import labelled_predictions
from intentscope.queries.views import LABELLED_CTE, class_scores_sql, leaderboard_sql
from intentscope.session import materialize
from intentscope.sources.tables import Tables


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return scores.confusion_cells(labelled_predictions(Tables(spark, folder)))


def _cells_and_dictionary(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, folder)
    eval_df = tables.models().restrict(labelled_predictions(tables))
    cells = materialize(
        scores.confusion_cells(eval_df, confusion.RUN_AND_LISTED_MODEL, "result_id")
    )
    return cells, confusion.encode_labels(cells, tables.taxonomy())


_CODES_CTE = f"""{LABELLED_CTE},
    listed AS (SELECT * FROM labelled JOIN eval_models USING (model)),
    mentions AS (
        SELECT *, unnest([truth, prediction]) AS label, unnest([0, 1]) AS side FROM listed),
    codes AS (
        SELECT run_label, intent AS label, code::BIGINT AS code, true AS known
        FROM intents, (SELECT DISTINCT run_label FROM listed)
        UNION ALL
        SELECT run_label, label,
               (SELECT max(code::BIGINT) FROM intents) + row_number() OVER (
                   PARTITION BY run_label ORDER BY min([model_ord, side, result_id])), false
        FROM mentions WHERE label NOT IN (SELECT intent FROM intents) GROUP BY run_label, label),
    universe AS (
        SELECT DISTINCT run_label, model, label, code
        FROM mentions JOIN codes USING (run_label, label))"""


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the ground-truth and predicted labels for comparison."""
    return labelled_predictions(Tables(spark, folder)).drop(
        "text", "predict_intent", "groundtruth_intent"
    )


NORMALIZE_LABELS_SQL = f"""
    WITH {LABELLED_CTE} SELECT * EXCLUDE (text, predict_intent, groundtruth_intent) FROM labelled"""


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy per run and model."""
    return scores.accuracy(labelled_predictions(Tables(spark, folder)))


ACCURACY_SQL = f"""
    WITH {LABELLED_CTE}
    SELECT run_label, model, count(*) AS n, count(*) FILTER (correct) AS n_correct,
           avg(correct::INT) AS accuracy
    FROM labelled GROUP BY ALL"""


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per run, model and label."""
    return scores.per_class_metrics(_cells(spark, folder))


PER_CLASS_METRICS_SQL = (
    f"WITH {LABELLED_CTE} SELECT * FROM {class_scores_sql('labelled')}"
)


def macro_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute macro-averaged precision, recall and F1 per run and model."""
    return scores.macro_metrics(_cells(spark, folder)).drop("n", "accuracy")


MACRO_METRICS_SQL = f"""
    WITH {LABELLED_CTE} SELECT * EXCLUDE (place, n, accuracy) FROM {leaderboard_sql("labelled")}"""


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each run's models by accuracy and include their macro-averaged metrics."""
    return scores.leaderboard(_cells(spark, folder)).sortWithinPartitions(
        "run_label", "place"
    )


LEADERBOARD_SQL = f"WITH {LABELLED_CTE} SELECT * FROM {leaderboard_sql('labelled')}"


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build each run's label dictionary: taxonomy codes, then new labels in first-seen order."""
    return _cells_and_dictionary(spark, folder)[1]


ENCODE_LABELS_SQL = f"WITH {_CODES_CTE} SELECT * FROM codes"


def label_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix axis labels per run and evaluation model, ordered by code."""
    return confusion.observed_labels(*_cells_and_dictionary(spark, folder)).orderBy(
        "run_label", "model", "code"
    )


LABEL_UNIVERSE_SQL = f"WITH {_CODES_CTE} SELECT * FROM universe"


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dense confusion matrix for each run and evaluation model."""
    return confusion.confusion_matrix(*_cells_and_dictionary(spark, folder))


CONFUSION_MATRIX_SQL = f"""
    WITH {_CODES_CTE}
    SELECT run_label, model, truth, prediction, truth_code, prediction_code, count(result_id) AS n,
           n > max(n) OVER (PARTITION BY run_label, model) / 2 AS highlight
    FROM universe t(run_label, model, truth, truth_code)
    JOIN universe p(run_label, model, prediction, prediction_code) USING (run_label, model)
    LEFT JOIN listed USING (run_label, model, truth, prediction)
    GROUP BY 1, 2, 3, 4, 5, 6"""


def confusion_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each confusion matrix's non-zero cells, flagging counts above half its maximum."""
    return confusion.confusion_highlights(_cells(spark, folder))


CONFUSION_HIGHLIGHTS_SQL = f"""
    WITH {LABELLED_CTE}
    SELECT run_label, model, truth, prediction, count(*) AS n,
           n > max(n) OVER (PARTITION BY run_label, model) / 2 AS highlight
    FROM labelled GROUP BY 1, 2, 3, 4"""
