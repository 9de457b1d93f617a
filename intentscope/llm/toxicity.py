"""Score toxicity with gradient-boosted trees over dense features and isotonic calibration.

No fixed word list covers abuse in every language, so part of the lexicon is learned: a small set
of word stems that best covers the toxic texts of a sample. The sample is split into folds to avoid
label leakage. A text's features use stems learned from the other folds, and the calibrator is
fitted on out-of-fold predictions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from intentscope.llm.abuse_features import FEATURES, extract_abuse_features
from intentscope.llm.batches import WorkerLocal, with_arrow_columns
from intentscope.llm.boosting import BoostedTrees, IsotonicCalibrator
from intentscope.llm.frames import fetch_texts, store
from intentscope.llm.stems import SUFFICIENT_WORD_COUNT, StemEvidence
from intentscope.llm.text import sanitize_text
from intentscope.session import task_count

THRESHOLD = 0.5

_FOLDS = 5
# Weight of the raw score, blended in to preserve ranking where the calibration curve is flat.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``unseen_loss`` is the trees' out-of-fold log loss, used for tuning."""

    stems: tuple[str, ...]
    trees: BoostedTrees
    calibration: IsotonicCalibrator
    unseen_loss: float

    def score(self, texts: pa.Array) -> np.ndarray:
        raw_scores = self.trees.predict(extract_abuse_features(texts, self.stems))
        return (1 - _TIE_BREAK) * self.calibration.predict(
            raw_scores
        ) + _TIE_BREAK * raw_scores


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    trees: int = 60,
    depth: int = 3,
    enough_words: int = SUFFICIENT_WORD_COUNT,
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` distinct labelled texts, sampled by text hash.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and ids are ignored, and conflicting
    labels resolve to toxic. A model trained without toxic examples never flags a text as toxic.
    """
    sample = store(_sample_training_data(docs, labels, sample_size))
    evidence = StemEvidence(sample, enough_words)
    featurized = reduce(
        DataFrame.union,
        (
            _with_features(
                sample.filter(f"fold = {fold}"), evidence.choose(without_fold=fold)
            )
            for fold in range(_FOLDS)
        ),
    )
    table = featurized.drop("text").toArrow().sort_by("text_hash")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()
    oof_scores = np.empty(len(features))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        fold_model = BoostedTrees.fit(
            features[~is_holdout], targets[~is_holdout], trees, depth
        )
        oof_scores[is_holdout] = fold_model.predict(features[is_holdout])
    likelihoods = np.where(targets == 1, oof_scores, 1 - oof_scores)
    return ToxicityModel(
        evidence.choose(),
        BoostedTrees.fit(features, targets, trees, depth),
        IsotonicCalibrator.fit(oof_scores, targets),
        float(-np.log(likelihoods).sum() / max(len(likelihoods), 1)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each text is toxic.

    The score depends only on the full text. Null or empty texts score like any text without abuse.
    """
    worker_model = WorkerLocal(docs.sparkSession, lambda: model)
    return with_arrow_columns(
        docs,
        lambda texts: [worker_model.get().score(texts)],
        [sanitize_text()],
        f"{output_col} double",
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    hashed = docs.select("doc_id", xxhash64(sanitize_text()).alias("text_hash"))
    text_labels = (
        hashed.join(doc_labels, "doc_id")
        .groupBy("text_hash")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = fetch_texts(docs, text_labels, ["text_hash"], sample_size)
    with_folds = sample.withColumn("fold", pmod("text_hash", lit(_FOLDS)))
    return with_folds.repartition(task_count(docs.sparkSession))


def _with_features(sample: DataFrame, stems: tuple[str, ...]) -> DataFrame:
    def compute_features(texts: pa.Array) -> list[list[np.ndarray]]:
        return [list(extract_abuse_features(texts, stems))]

    return with_arrow_columns(
        sample, compute_features, [col("text")], "features array<double>"
    )
