"""Route each sentence to the cheapest model that is likely to classify it correctly.

A sentence's *segment* is the baseline classifier's predicted intent plus a high-confidence flag.
Historical results give each model's accuracy per segment and its cost per character. The classifier
and accuracies are fitted out of fold, so a sentence's own label and results never leak into its
routing, and `evaluate_router` estimates performance on unseen sentences.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    size,
    struct,
)

from intentscope.analysis.spending import cost_by_length
from intentscope.config import ModelList, Taxonomy
from intentscope.functions.values import exprs
from intentscope.learning.baseline import classify_out_of_fold, join_on_text
from intentscope.session import materialize

ROUTER = "router"
TOLERANCE = 0.05
_HIGH_CONFIDENCE_THRESHOLD = 0.999
_SEGMENT_KEYS = ["predicted", "sure"]
_HISTORY_COLUMNS = ["text", "model", "truth", "correct", "prompt_tokens", "cost_usd"]


def route_sentences(
    sentences: DataFrame,
    predictions: DataFrame,
    models: ModelList,
    taxonomy: Taxonomy,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``model`` for each ``text``, with ``likely_intent``, ``p_correct`` and expected cost.

    Select the cheapest model whose estimated accuracy is within ``tolerance`` of the best.
    ``predictions`` holds labelled predictions with costs. If empty, the added columns are null.
    """
    history = materialize(
        models.restrict(predictions).select(*_HISTORY_COLUMNS), columnar=True
    )
    labelled_texts = history.selectExpr("text", "truth AS intent_type")
    texts = labelled_texts.unionByName(
        sentences.select("text"), allowMissingColumns=True
    )
    classified = classify_out_of_fold(texts, taxonomy)
    segments = materialize(
        classified.withColumn("sure", col("confidence") >= _HIGH_CONFIDENCE_THRESHOLD)
    )
    accuracies = _estimate_accuracy(
        _count_out_of_fold_answers(history, segments, models)
    )
    candidates = accuracies.join(cost_by_length(history), "model")
    candidates_by_segment = candidates.groupBy("fold", *_SEGMENT_KEYS).agg(
        F.max("p_correct").alias("best"),
        collect_list(struct("model", "p_correct", "base_usd", "usd_per_char")).alias(
            "offers"
        ),
    )
    cheapest_model_sql = f"""
        array_min(transform(filter(offers, o -> o.p_correct >= best - {tolerance}), o -> struct(
            greatest(o.base_usd + o.usd_per_char * length(text), 0) AS expected_cost_usd,
            o.model AS model,
            o.p_correct AS p_correct
        )))"""
    routed = (
        segments.join(broadcast(candidates_by_segment), ["fold", *_SEGMENT_KEYS])
        .withColumn("choice", expr(cheapest_model_sql))
        .selectExpr("text", "predicted AS likely_intent", "choice.*")
    )
    return join_on_text(sentences, routed).select(
        *sentences.columns, "model", "likely_intent", "p_correct", "expected_cost_usd"
    )


def evaluate_router(
    predictions: DataFrame,
    models: ModelList,
    taxonomy: Taxonomy,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare the router's held-out accuracy and cost per call with single-model baselines.

    The router is scored using the stored answers of the models it would have selected. All
    policies are scored on the same ``n`` distinct texts: those with a priced answer from every
    model that has any priced answers. ``left_out`` is the number of excluded texts.
    """
    priced = models.restrict(predictions).filter("cost_usd IS NOT NULL")
    answers = priced.groupBy("text", col("model").alias("asked")).agg(
        *exprs("avg(int(correct)) AS hits", "avg(double(cost_usd)) AS cost")
    )
    answers_agg = expr("collect_list(struct(asked, hits, cost)) AS answers")
    texts = materialize(answers.groupBy("text").agg(answers_agg), columnar=True)
    routed = route_sentences(texts, predictions, models, taxonomy, tolerance)
    has_all_models = (
        size("answers") == texts.select(explode("answers.asked")).distinct().count()
    )
    routed = materialize(
        routed.withColumn("is_common", has_all_models & isnotnull("model"))
    )
    policies_sql = (
        f"array_compact(array('always ' || asked, if(asked = model, '{ROUTER}', NULL)))"
    )
    eval_answers = routed.filter("is_common").select("model", inline("answers"))
    return (
        eval_answers.withColumn("policy", explode(expr(policies_sql)))
        .groupBy("policy")
        .agg(
            count("*").alias("n"),
            lit(routed.filter("NOT is_common").count())
            .cast("bigint")
            .alias("left_out"),
            *exprs("avg(hits) AS accuracy", "avg(cost) AS avg_cost_usd"),
        )
    )


def _count_out_of_fold_answers(
    history: DataFrame, segments: DataFrame, models: ModelList
) -> DataFrame:
    """Count total (``n``) and correct (``hits``) out-of-fold answers by fold, segment and model."""
    answers = history.groupBy("text", "model").agg(
        *exprs("count(*) AS n", "count_if(correct) AS hits")
    )
    segment_model_grid = (
        segments.select("fold", *_SEGMENT_KEYS)
        .distinct()
        .select("*", inline(models.entries()))
    )
    fold_counts = (
        answers.join(segments.hint("merge"), "text")
        .unionByName(segment_model_grid, allowMissingColumns=True)
        .groupBy("fold", *_SEGMENT_KEYS, "model")
        .agg(*exprs("coalesce(sum(n), 0) AS n", "coalesce(sum(hits), 0) AS hits"))
    )
    all_folds_window = Window.partitionBy(*_SEGMENT_KEYS, "model")
    return fold_counts.withColumns(
        {name: F.sum(name).over(all_folds_window) - col(name) for name in ("n", "hits")}
    )


def _estimate_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``p_correct``: the segment's accuracy, shrunk towards the model's overall accuracy.

    Shrinkage is estimated from the data (empirical Bayes). It is stronger when a model's segments
    vary little beyond sampling noise, and when a segment has few answers.
    """
    model_window = "OVER (PARTITION BY fold, model)"
    return (
        counts.selectExpr(
            "*",
            f"(sum(hits) {model_window} + 1) / (sum(n) {model_window} + 2) AS overall",
        )
        .selectExpr(
            "*", "hits - n * overall AS surplus", "overall * (1 - overall) AS noise"
        )
        .selectExpr("*", "try_divide(surplus * surplus, n) - noise AS excess")
        .selectExpr(
            "*",
            f"greatest(try_divide(sum(excess) {model_window}, sum(n) {model_window}), 0) AS spread",
        )
        .selectExpr(
            "*", "overall + surplus * spread / (n * spread + noise) AS p_correct"
        )
    )
