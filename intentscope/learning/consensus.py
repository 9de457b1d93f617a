"""Infer each example's likely intent from model predictions alone (one-coin Dawid-Skene)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr

from intentscope.session import materialize


def consensus_labels(
    labelled_df: DataFrame, iterations: int = 10, initial_reliability: float = 0.8
) -> DataFrame:
    """Return each predicted ``label`` with its ``votes`` and ``probability`` per run and example.

    Expectation-maximisation alternates between estimating label probabilities from model
    reliabilities and updating the reliabilities from those probabilities. True labels are not used.

    An example's contribution depends only on its agreement pattern (``camps``): the groups of
    models that predicted the same label. Iterations therefore run over the distinct patterns, and
    the examples are rescanned only once. Reliabilities are kept in a DataFrame with one row per
    run, so this scales to any number of runs.
    """
    votes_df = materialize(
        labelled_df.select("run_label", "example_id", "prediction", "model")
        .repartition("run_label", "example_id")
        .groupBy("run_label", "example_id", "prediction")
        .agg(expr("sort_array(collect_list(model)) AS camp"))
        .groupBy("run_label", "example_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(camp, prediction AS label))) AS candidates"
            )
        )
        .withColumn("camps", col("candidates.camp"))
    )
    patterns_df = materialize(
        votes_df.groupBy("run_label", "camps").agg(count("*").alias("n"))
    )
    reliability_df = labelled_df.groupBy("run_label").agg(
        expr("greatest(count(DISTINCT prediction), 2) - 1 AS other_labels"),
        expr(
            f"map_from_entries(collect_set(struct(model, {initial_reliability}D))) AS reliability"
        ),
    )
    for _ in range(iterations - 1):
        reliability_df = materialize(
            _estimate_model_reliability(
                _with_probabilities(patterns_df, reliability_df)
            )
        )
    return (
        _with_probabilities(votes_df, reliability_df)
        .selectExpr(
            "run_label", "example_id", "inline(arrays_zip(candidates, probability))"
        )
        .selectExpr(
            "run_label",
            "example_id",
            "candidates.label",
            "bigint(size(candidates.camp)) AS votes",
            "probability",
        )
    )


def _with_probabilities(df: DataFrame, reliability_df: DataFrame) -> DataFrame:
    # Vote weight: the log-likelihood ratio of a model's predicted label against any other label.
    weight = "ln(reliability[model] * other_labels / (1 - reliability[model]))"
    return (
        df.join(reliability_df, "run_label")
        .selectExpr(
            "*",
            f"transform(camps, camp -> aggregate(camp, 0D, (s, model) -> s + {weight})) AS scores",
        )
        .selectExpr(
            "*", "transform(scores, score -> exp(score - array_max(scores))) AS odds"
        )
        .selectExpr(
            "*",
            "aggregate(odds, 0D, (s, x) -> s + x, s -> transform(odds, x -> x / s)) AS probability",
        )
    )


def _estimate_model_reliability(patterns_df: DataFrame) -> DataFrame:
    run_keys = ["run_label", "other_labels"]
    return (
        patterns_df.selectExpr(*run_keys, "n", "inline(arrays_zip(camps, probability))")
        .withColumn("model", explode("camps"))
        .groupBy(*run_keys, "model")
        .agg(expr("(1 + sum(n * probability)) / (2 + sum(n)) AS rating"))
        .groupBy(*run_keys)
        .agg(
            expr("map_from_entries(collect_list(struct(model, rating))) AS reliability")
        )
    )
