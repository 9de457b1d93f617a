"""Corpus table loading and train/holdout splits for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from intentscope.llm.toxicity import ToxicityModel, fit_toxicity_model

# File names under ``TOKENIZER_DIR``.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def is_language_holdout() -> Column:
    return _in_fold(2, of=4)


def is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the corpus labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~is_toxicity_holdout()))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
