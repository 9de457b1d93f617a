"""Queries that fit a statistical model."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.learning import (
    baseline,
    bootstrap,
    consensus,
    difficulty,
    router,
    strengths,
    themes,
)
from intentscope.queries.dataset import clean_examples
from intentscope.queries.inputs import costed_predictions, labelled_predictions
from intentscope.session import new_scratch_path
from intentscope.sources.tables import Tables


def bootstrap_score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for accuracy and macro F1 to tell real gaps from noise."""
    return bootstrap.bootstrap_score_intervals(
        labelled_predictions(Tables(spark, folder))
    )


def model_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ratings for each run's models from pairwise comparisons."""
    return strengths.model_strengths(labelled_predictions(Tables(spark, folder)))


def consensus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each example's intent from predictions alone, to validate machine-generated labels."""
    return consensus.consensus_labels(labelled_predictions(Tables(spark, folder)))


def example_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each example's difficulty, controlling for which models classified it."""
    return difficulty.example_difficulty(labelled_predictions(Tables(spark, folder)))


def baseline_intent_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lightweight baseline's cross-validated predictions, and also write its scores."""
    taxonomy = Tables(spark, folder).taxonomy()
    return baseline.run_baseline(
        clean_examples(spark, folder), taxonomy, new_scratch_path(spark, "baseline")
    )


def learned_model_router(spark: SparkSession, folder: str) -> DataFrame:
    """Route each clean example to the cheapest configured model likely to classify it correctly."""
    tables = Tables(spark, folder)
    examples_df = clean_examples(spark, folder).select("example_id", "text")
    return router.route_sentences(
        examples_df, costed_predictions(tables), tables.models(), tables.taxonomy()
    )


def router_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the router's held-out accuracy and cost with those of each individual model."""
    tables = Tables(spark, folder)
    return router.evaluate_router(
        costed_predictions(tables), tables.models(), tables.taxonomy()
    )


def error_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the misclassified texts by lexical similarity."""
    return themes.error_themes(labelled_predictions(Tables(spark, folder)))
