"""Text features that need no word boundaries, since Chinese is written without spaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
FEATURE_COUNT = 1 << 16


def character_ngrams(ngram_sizes: Sequence[int]) -> Column:
    """Return the distinct character n-grams of the given sizes from the full ``text``.

    Text is lowercased and numbers are normalized to 0, as they identify devices, not intents.
    """
    normalized = regexp_replace(lower("text"), "[0-9]+", "0")
    ngrams = (
        regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{size}}}))."))
        for size in ngram_sizes
    )
    return array_distinct(concat(*ngrams))


def with_features(texts: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Add character n-grams as ``grams`` and their binary hashed vector as ``features``."""
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(
        texts.withColumn("grams", character_ngrams(ngram_sizes))
    )
