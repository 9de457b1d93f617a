"""Pairwise comparisons of models and of runs on their shared examples.

A self-join on predictions would multiply the row count by the number of models. Instead, each
example's answers are collected into an array, at most one per model, and examples with the same
answer combination are counted. Only the distinct combinations are then exploded into pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, sort_array, struct

from intentscope.config import Taxonomy
from intentscope.functions.labels import FALLBACK_LABEL
from intentscope.functions.values import exprs
from intentscope.operators.scores import (
    RUN_AND_MODEL,
    SCORES,
    accuracy,
    confusion_cells,
    macro_metrics,
    rank_models,
)

# Chi-squared critical value for one degree of freedom at a significance level of 0.05.
CHI_SQUARED_CRITICAL_VALUE = 3.841


def count_answer_combinations(
    labelled: DataFrame, group_col: str, fields: Sequence[str]
) -> DataFrame:
    """Count the examples (``n``) for each distinct sorted ``answers`` array per ``group_col``."""
    answers = sort_array(collect_list(struct(*fields))).alias("answers")
    examples = labelled.groupBy(group_col, "example_id").agg(answers)
    return examples.groupBy(group_col, "answers").agg(count("*").alias("n"))


def explode_answer_pairs(combination_counts: DataFrame) -> DataFrame:
    """Explode ``answers`` into pairs of each answer ``a`` and each later answer ``b``."""
    exploded = combination_counts.selectExpr("*", "posexplode(answers) AS (pos, a)")
    return exploded.selectExpr(
        "* EXCEPT (answers, pos)",
        "explode(slice(answers, pos + 2, size(answers))) AS b",
    )


def run_comparison(labelled: DataFrame) -> DataFrame:
    """Compare model accuracy per run pair, with gains and losses for the label that sorts last."""
    pairs = explode_answer_pairs(
        count_answer_combinations(
            labelled, "model", ["run_label", "prediction", "correct"]
        )
    )
    return pairs.groupBy(
        "model", *exprs("a.run_label AS run_a", "b.run_label AS run_b")
    ).agg(
        *exprs(
            "sum(n) AS n",
            "sum(if(a.correct, n, 0)) / sum(n) AS accuracy_a",
            "sum(if(b.correct, n, 0)) / sum(n) AS accuracy_b",
            "sum(if(b.correct AND NOT a.correct, n, 0)) AS gained",
            "sum(if(a.correct AND NOT b.correct, n, 0)) AS lost",
            "sum(if(a.prediction != b.prediction, n, 0)) AS changed",
        )
    )


def model_pair_comparison(labelled: DataFrame) -> DataFrame:
    """Compute agreement, Cohen's kappa and McNemar's test for each pair of models in a run."""
    pairs = explode_answer_pairs(
        count_answer_combinations(
            labelled, "run_label", ["model", "prediction", "correct"]
        )
    )
    unpivoted = pairs.selectExpr(
        "*", "stack(2, a.prediction, n, 0L, b.prediction, 0L, n) AS (label, by_a, by_b)"
    )
    model_cols = exprs("a.model AS model_a", "b.model AS model_b")
    label_counts = unpivoted.groupBy("run_label", *model_cols, "label").agg(
        *exprs(
            "sum(by_a) AS by_a",
            "sum(by_b) AS by_b",
            "sum(if(a.prediction = b.prediction, by_a, 0)) AS agreed",
            "sum(if(a.correct AND NOT b.correct, by_a, 0)) AS only_a",
            "sum(if(b.correct AND NOT a.correct, by_a, 0)) AS only_b",
        )
    )
    totals = label_counts.groupBy("run_label", "model_a", "model_b").agg(
        *exprs(
            "sum(by_a) AS n",
            "sum(agreed) / sum(by_a) AS agreement",
            "sum(double(by_a) * by_b) / (double(sum(by_a)) * sum(by_b)) AS by_chance",
            "sum(only_a) AS only_a",
            "sum(only_b) AS only_b",
        )
    )
    return totals.selectExpr(
        "run_label",
        "model_a",
        "model_b",
        "n",
        "agreement",
        "try_divide(agreement - by_chance, 1 - by_chance) AS kappa",
        "only_a",
        "only_b",
        "coalesce(try_divide(pow(only_a - only_b, 2), only_a + only_b), 0) AS mcnemar",
    ).withColumn("significant", col("mcnemar") > CHI_SQUARED_CRITICAL_VALUE)


def common_example_leaderboard(labelled: DataFrame) -> DataFrame:
    """Rank the models in each run using only the examples that all of them answered."""
    with_answer_counts = labelled.selectExpr(
        "*", "count(*) OVER (PARTITION BY run_label, example_id) AS answered_by"
    )
    group_cols = [*RUN_AND_MODEL, "answered_by"]
    scores = macro_metrics(
        confusion_cells(with_answer_counts, group_cols), group_cols
    ).selectExpr(
        "*",
        "size(collect_set(model) OVER (PARTITION BY run_label)) AS n_models",
        "sum(n) OVER (PARTITION BY run_label, model) - n AS left_out",
    )
    return rank_models(
        scores.filter("answered_by = n_models").select(
            *RUN_AND_MODEL, "n", "left_out", *SCORES
        )
    )


def majority_vote_accuracy(labelled: DataFrame) -> DataFrame:
    """Compare each run's majority-vote accuracy with the accuracy of its best model."""
    candidates = labelled.groupBy("run_label", "example_id", "prediction").agg(
        *exprs(
            "count(*) AS votes",
            "min(struct(result_id, truth)) AS first",
            "bool_or(correct) AS correct",
        )
    )
    example_votes = candidates.groupBy("run_label", "example_id").agg(
        *exprs(
            "min(struct(-votes, prediction)).prediction AS vote",
            "max(struct(votes, prediction)).prediction AS last_of_the_tied",
            "min(first).truth AS truth",
            "bool_or(correct) AS any_correct",
            "count(*) = 1 AS unanimous",
        )
    )
    run_stats = example_votes.groupBy("run_label").agg(
        *exprs(
            "count(*) AS n",
            "count_if(vote != last_of_the_tied) AS ties",
            "avg(int(vote = truth)) AS vote_accuracy",
            "avg(int(any_correct)) AS any_correct",
            "avg(int(unanimous)) AS unanimous",
        )
    )
    best_models = rank_models(accuracy(labelled)).filter("place = 1")
    return run_stats.join(
        best_models.selectExpr(
            "run_label", "model AS best_model", "accuracy AS best_accuracy"
        ),
        "run_label",
    )


def fallback_pair_scores(
    predictions_with_costs: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute the accuracy and cost of each pair of primary and fallback models.

    The fallback model is called only when the primary predicts the fallback label or a label
    outside the taxonomy. The input is labelled predictions with a nullable ``cost_usd``.
    """
    prediction = col("prediction")
    needs_fallback = ((prediction == FALLBACK_LABEL) | ~taxonomy.has(prediction)).alias(
        "escalates"
    )
    answers = predictions_with_costs.withColumn(
        "own", struct("model", "correct", needs_fallback)
    ).selectExpr(
        "*",
        "sort_array(collect_list(own) OVER (PARTITION BY run_label, example_id)) AS answers",
    )
    answer_totals = answers.groupBy("run_label", "answers", "own").agg(
        *exprs("count(*) AS n", "coalesce(sum(cost_usd), 0) AS cost")
    )
    # Pair each answer with every other model's answer twice: as the primary and as the fallback.
    ordered_pairs = (
        answer_totals.withColumn("partner", explode("answers"))
        .filter("partner.model != own.model")
        .selectExpr(
            "*",
            "stack(2, true, own, partner, false, partner, own) AS (leads, first, second)",
        )
    )
    model_cols = exprs("first.model AS first_model", "second.model AS second_model")
    return ordered_pairs.groupBy("run_label", *model_cols).agg(
        *exprs(
            "sum(if(leads, n, 0)) AS n",
            "sum(if(leads AND first.escalates, n, 0)) AS escalated",
            "sum(if(if(first.escalates, second, first).correct, n, 0)) / sum(n) AS accuracy",
            "double(sum(if(leads OR first.escalates, cost, 0))) AS cost_usd",
        )
    )
