"""Queries that compare models and runs."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.analysis import comparisons
from intentscope.queries.inputs import costed_predictions, labelled_predictions
from intentscope.queries.views import COSTS_CTE, LABELLED_CTE, leaderboard_sql
from intentscope.sources.tables import Tables


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's predictions between pairs of runs on their common examples."""
    return comparisons.run_comparison(labelled_predictions(Tables(spark, folder)))


RUN_COMPARISON_SQL = f"""
    WITH {LABELLED_CTE}
    SELECT model, a.run_label AS run_a, b.run_label AS run_b, count(*) AS n,
           avg(a.correct::INT) AS accuracy_a, avg(b.correct::INT) AS accuracy_b,
           count(*) FILTER (b.correct > a.correct) AS gained,
           count(*) FILTER (a.correct > b.correct) AS lost,
           count(*) FILTER (a.prediction != b.prediction) AS changed
    FROM labelled a JOIN labelled b USING (model, example_id)
    WHERE a.run_label < b.run_label GROUP BY ALL"""


def model_pair_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute agreement, Cohen's kappa and McNemar's test for each pair of models in a run."""
    return comparisons.model_pair_comparison(
        labelled_predictions(Tables(spark, folder))
    )


MODEL_PAIR_COMPARISON_SQL = f"""
    WITH {LABELLED_CTE},
    pairs AS (
        SELECT run_label, a.model AS model_a, b.model AS model_b, count(*) AS n,
               avg((a.prediction = b.prediction)::INT) AS agreement,
               histogram(a.prediction) AS by_a, histogram(b.prediction) AS by_b,
               count(*) FILTER (a.correct > b.correct) AS only_a,
               count(*) FILTER (b.correct > a.correct) AS only_b
        FROM labelled a JOIN labelled b USING (run_label, example_id)
        WHERE a.model < b.model GROUP BY ALL)
    SELECT run_label, model_a, model_b, n, agreement, (agreement - e) / nullif(1 - e, 0) AS kappa,
           only_a, only_b, (only_a - only_b) ** 2 / greatest(only_a + only_b, 1) AS mcnemar,
           mcnemar > 3.841 AS significant
    FROM (SELECT *, list_sum([by_a[l] * coalesce(by_b[l], 0) FOR l IN map_keys(by_a)]) / n / n AS e
          FROM pairs)"""


def common_example_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank models on common examples only, so that failed requests do not bias the comparison."""
    return comparisons.common_example_leaderboard(
        labelled_predictions(Tables(spark, folder))
    )


COMMON_EXAMPLE_LEADERBOARD_SQL = f"""
    WITH {LABELLED_CTE},
    common AS (
        SELECT * FROM labelled
        QUALIFY count(*) OVER (PARTITION BY run_label, example_id)
                = count(DISTINCT model) OVER (PARTITION BY run_label))
    SELECT run_label, model, place, n, answered - n AS left_out, accuracy, precision, recall, f1
    FROM {leaderboard_sql("common")}
    JOIN (SELECT run_label, model, count(*) AS answered FROM labelled GROUP BY ALL)
        USING (run_label, model)"""


def majority_vote_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the accuracy of a majority-vote ensemble with that of the best single model."""
    return comparisons.majority_vote_accuracy(
        labelled_predictions(Tables(spark, folder))
    )


MAJORITY_VOTE_ACCURACY_SQL = f"""
    WITH {LABELLED_CTE},
    votes AS (
        SELECT *, count(*) OVER (PARTITION BY run_label, example_id, prediction) AS votes
        FROM labelled),
    polls AS (
        SELECT run_label, first(prediction ORDER BY votes DESC, prediction) AS vote,
               count(DISTINCT prediction) FILTER (votes = most) > 1 AS tied,
               arg_min(truth, result_id) AS truth, bool_or(correct) AS solved,
               count(DISTINCT prediction) = 1 AS alike
        FROM (SELECT *, max(votes) OVER (PARTITION BY run_label, example_id) AS most FROM votes)
        GROUP BY run_label, example_id)
    SELECT run_label, count(*) AS n, count(*) FILTER (tied) AS ties,
           avg((vote = truth)::INT) AS vote_accuracy, avg(solved::INT) AS any_correct,
           avg(alike::INT) AS unanimous, model AS best_model, accuracy AS best_accuracy
    FROM polls JOIN {leaderboard_sql("labelled")} USING (run_label) WHERE place = 1 GROUP BY ALL"""


def fallback_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score model pairs, using the fallback only when the primary predicts no valid intent."""
    tables = Tables(spark, folder)
    return comparisons.fallback_pair_scores(
        costed_predictions(tables), tables.taxonomy()
    )


FALLBACK_PAIR_SCORES_SQL = f"""
    WITH {COSTS_CTE}
    SELECT run_label, a.model AS first_model, b.model AS second_model, count(*) AS n,
           count(*) FILTER (intent IS NULL) AS escalated,
           avg(if(intent IS NULL, b.correct, a.correct)::INT) AS accuracy,
           sum(coalesce(a.cost, 0) + if(intent IS NULL, coalesce(b.cost, 0), 0))::DOUBLE AS cost_usd
    FROM costed a JOIN costed b USING (run_label, example_id)
    LEFT JOIN intents ON intent = a.prediction AND intent != 'None'
    WHERE a.model != b.model GROUP BY ALL"""
