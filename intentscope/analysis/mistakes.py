"""Error analysis for model predictions and dataset labels."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, try_divide

from intentscope.config import Taxonomy
from intentscope.functions.labels import FALLBACK_LABEL
from intentscope.functions.values import exprs
from intentscope.operators.components import connected_components
from intentscope.operators.frames import top_k_per_group
from intentscope.operators.scores import RUN_AND_MODEL, confusion_cells

_RUN_MODEL_AND_TRUTH = [*RUN_AND_MODEL, "truth"]


def top_confusions(labelled: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` confusions per run and model, with share of support and sample text."""
    confusions = (
        labelled.filter("NOT correct")
        .groupBy(*_RUN_MODEL_AND_TRUTH, "prediction")
        .agg(*exprs("count(*) AS n", "min_by(text, result_id) AS sample_text"))
    )
    most_frequent = top_k_per_group(
        confusions, RUN_AND_MODEL, [desc("n"), "truth", "prediction"], k
    )
    support = labelled.groupBy(*_RUN_MODEL_AND_TRUTH).agg(count("*").alias("support"))
    return most_frequent.join(support, _RUN_MODEL_AND_TRUTH).selectExpr(
        *RUN_AND_MODEL,
        "place",
        "truth",
        "prediction",
        "n",
        "n / support AS share",
        "sample_text",
    )


def invented_labels(labelled: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Match each predicted label outside the taxonomy to its nearest intent by edit distance.

    ``recoverable`` counts the rows that would be correct if the label were mapped to that intent.
    """
    out_of_taxonomy = labelled.filter(~taxonomy.has(col("prediction")))
    nearest_intent_sql = """
        array_min(transform(intents, i -> struct(
            levenshtein(prediction, i.intent) AS distance, bigint(i.code), i.intent AS intent
        )))"""
    cells = confusion_cells(out_of_taxonomy, ["model"]).withColumn(
        "intents", taxonomy.entries()
    )
    label_stats = (
        cells.withColumn("nearest", expr(nearest_intent_sql))
        .groupBy("prediction", "nearest")
        .agg(
            *exprs("sum(n) AS n", "count(DISTINCT model) AS n_models"),
            expr("sum(if(truth = nearest.intent, n, 0)) AS recoverable"),
        )
    )
    return label_stats.selectExpr(
        "prediction AS label",
        "n",
        "n_models",
        "nearest.intent AS nearest_intent",
        "nearest.distance",
        "recoverable",
    )


def hard_examples(labelled: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` examples by error rate per true label, across all runs and models."""
    example_stats = labelled.groupBy("example_id").agg(
        *exprs(
            "min_by(struct(truth, text), result_id) AS first",
            "count(*) AS n",
            "count_if(NOT correct) AS misses",
        )
    )
    misclassified = example_stats.filter("misses > 0").selectExpr(
        "*", "first.*", "misses / n AS miss_rate"
    )
    top_examples = top_k_per_group(
        misclassified.drop("first"),
        ["truth"],
        [desc("miss_rate"), desc("n"), "example_id"],
        k,
    )
    return top_examples.select(
        "example_id", "truth", "place", "text", "n", "misses", "miss_rate"
    )


def suspect_labels(
    labelled: DataFrame, taxonomy: Taxonomy, min_answers: int = 3
) -> DataFrame:
    """Find examples where a majority of answers agree on an intent other than the true label."""
    candidates = labelled.groupBy("example_id", "prediction").agg(
        *exprs("min(struct(result_id, text, truth)) AS first", "count(*) AS votes")
    )
    example_votes = candidates.groupBy("example_id").agg(
        *exprs(
            "min(first) AS first",
            "max_by(prediction, votes) AS suggested",
            "max(votes) AS votes",
            "sum(votes) AS n",
        )
    )
    label_mismatches = example_votes.filter(
        f"n >= {min_answers} AND 2 * votes > n AND suggested != first.truth"
    )
    return label_mismatches.filter(taxonomy.has(col("suggested"))).select(
        "example_id", "first.text", "first.truth", "suggested", "votes", "n"
    )


def frequent_missed_texts(labelled: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find texts that cause at least ``min_percent`` of a model's errors, with exact counts."""
    errors = labelled.filter("NOT correct")
    totals = errors.groupBy("model").agg(count("*").alias("total_misses"))
    text_counts = errors.groupBy("model", "text").agg(count("*").alias("misses"))
    # At most 100 / min_percent texts can meet the threshold, so the top-k limit drops none of them.
    top_texts = top_k_per_group(
        text_counts, ["model"], [desc("misses")], math.ceil(100 / min_percent)
    )
    return (
        top_texts.join(totals, "model")
        .filter(f"100 * misses >= {min_percent} * total_misses")
        .drop("place")
    )


def repeat_consistency(labelled: DataFrame) -> DataFrame:
    """Measure how often a model predicts the same label for the same text within a run.

    Pair counts are derived from group sizes, without generating the pairs.
    """
    prediction_counts = labelled.groupBy(*RUN_AND_MODEL, "text", "prediction").agg(
        count("*").alias("n")
    )
    text_stats = prediction_counts.groupBy(*RUN_AND_MODEL, "text").agg(
        *exprs(
            "sum(n) AS n", "count(*) AS answers", "sum(n * (n - 1) div 2) AS agreeing"
        )
    )
    model_stats = text_stats.groupBy(*RUN_AND_MODEL).agg(
        *exprs(
            "count_if(n > 1) AS repeated_texts",
            "count_if(answers > 1) AS unstable_texts",
            "sum(n * (n - 1) div 2) AS pairs",
            "sum(agreeing) AS agreeing_pairs",
        )
    )
    return model_stats.withColumn("consistency", try_divide("agreeing_pairs", "pairs"))


def confusable_label_groups(
    labelled: DataFrame, min_rows: int = 2, min_percent: float = 5
) -> DataFrame:
    """Group the labels a model confuses into connected components, named by their smallest label.

    Two labels share an edge if at least ``min_rows`` rows and ``min_percent`` of one label's rows
    are predicted as the other. The fallback label is excluded because it would connect everything.
    """
    cells = confusion_cells(labelled)
    support = cells.groupBy(*_RUN_MODEL_AND_TRUTH).agg(F.sum("n").alias("support"))
    confusions = cells.filter(
        f"truth != prediction AND '{FALLBACK_LABEL}' NOT IN (truth, prediction) AND n >= {min_rows}"
    )
    edges = confusions.join(support, _RUN_MODEL_AND_TRUTH).filter(
        f"100 * n >= {min_percent} * support"
    )
    node_components = connected_components(
        edges.selectExpr(
            "struct(run_label, model, truth AS label) AS source",
            "struct(run_label, model, prediction AS label) AS target",
        )
    )
    groups = node_components.groupBy("component").agg(
        *exprs("min(node.label) AS group_label", "count(*) AS group_size")
    )
    return node_components.join(groups, "component").select(
        "node.*", "group_label", "group_size"
    )
