"""A lightweight text classifier used as a baseline for paid models."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from intentscope.config import Taxonomy
from intentscope.functions.labels import FALLBACK_LABEL
from intentscope.functions.values import literal
from intentscope.learning.features import with_features
from intentscope.operators.frames import number_rows, salted_join
from intentscope.operators.scores import confusion_cells, macro_metrics
from intentscope.session import (
    materialize,
    run_concurrently,
    task_count,
    write_and_read,
)

FOLDS = 5
_NGRAM_SIZES = (1, 2)
_SMOOTHING = 0.01
_SALT_BUCKETS = 4_096

_log = logging.getLogger(__name__)


def classify_out_of_fold(
    sentences: DataFrame, taxonomy: Taxonomy, folds: int = FOLDS
) -> DataFrame:
    """Return each distinct ``text`` with its ``fold`` and out-of-fold ``predicted`` intent.

    Uses naive Bayes on character n-grams; ``confidence`` is the predicted class probability.
    Training uses rows whose ``intent_type`` is in the taxonomy, deduplicated by text and label so
    that a frequent sentence neither dominates training nor leaks across folds.
    """
    spark = sentences.sparkSession
    label = col("intent_type")
    texts = sentences.groupBy("text").agg(
        collect_set(when(taxonomy.has(label), label)).alias("labels")
    )
    numbered_df = number_rows(
        texts.withColumn("lot", xxhash64("text")), ["lot", "text"], "number"
    )
    repartitioned_df = numbered_df.repartition(task_count(spark), "text")
    features_df = materialize(
        with_features(repartitioned_df, _NGRAM_SIZES).selectExpr(
            "text", f"int(number % {folds}) AS fold", "labels", "features"
        )
    )
    labelled_df = features_df.select(
        "fold", explode("labels").alias("intent"), "features"
    )
    fold_intents = labelled_df.select("fold", "intent").distinct().collect()

    def predict_fold(fold: int) -> DataFrame:
        test_df = features_df.filter(col("fold") == fold)
        intents = sorted({row.intent for row in fold_intents if row.fold != fold})
        if len(intents) < 2:
            constant_label = lit(intents[0] if intents else FALLBACK_LABEL)
            return test_df.select(
                "text",
                "fold",
                constant_label.alias("predicted"),
                lit(0.0).alias("confidence"),
            )
        intent_names = literal(intents, "array<string>")
        train_df = labelled_df.filter(col("fold") != fold).withColumn(
            "label", array_position(intent_names, col("intent")) - 1
        )
        return (
            NaiveBayes(smoothing=_SMOOTHING)
            .fit(train_df)
            .transform(test_df)
            .select(
                "text",
                "fold",
                get(intent_names, col("prediction").cast("int")).alias("predicted"),
                array_max(vector_to_array(col("probability"))).alias("confidence"),
            )
        )

    fold_dfs = run_concurrently(
        spark, *(partial(predict_fold, fold) for fold in range(folds))
    )
    return reduce(DataFrame.unionByName, fold_dfs)


def baseline_predictions(clean_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return out-of-fold predictions for the clean examples whose label is in the taxonomy."""
    examples = clean_df.filter(taxonomy.has(col("intent_type")))
    predictions = join_on_text(examples, classify_out_of_fold(examples, taxonomy))
    return predictions.select("example_id", "intent_type", "fold", "predicted")


def join_on_text(sentences: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join on ``text``, salting the join key to reduce skew from frequent texts."""
    salt = pmod(xxhash64(*sentences.columns), _SALT_BUCKETS)
    return salted_join(sentences, lookup_df, "text", salt, "left", may_broadcast=False)


def baseline_scores(predictions: DataFrame) -> DataFrame:
    """Compute the leaderboard's accuracy and macro metrics for `baseline_predictions` output."""
    labelled_df = predictions.selectExpr(
        "intent_type AS truth", "predicted AS prediction"
    )
    return macro_metrics(confusion_cells(labelled_df, by=[]), by=[])


def run_baseline(clean_df: DataFrame, taxonomy: Taxonomy, output: str) -> DataFrame:
    """Write ``predictions`` (Parquet) and ``scores`` (CSV) to a new folder; return predictions."""
    predictions = write_and_read(
        baseline_predictions(clean_df, taxonomy), f"{output}/predictions"
    )
    scores = materialize(baseline_scores(predictions))
    scores.write.csv(f"{output}/scores", header=True)
    _log.info(
        "baseline scores, written to %s/scores: %s", output, scores.first().asDict()
    )
    return predictions
