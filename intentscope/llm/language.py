"""Language identification using averaged subword embeddings (Joulin et al., 2017).

Each word's character n-grams are hashed into an embedding table and averaged. The mean of a text's
word embeddings feeds a linear softmax classifier. Embeddings and classifier are trained with
stochastic gradient descent on a bounded sample. Part of the sample is held out to calibrate the
probabilities and choose the rejection threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from intentscope.llm.batches import (
    WorkerLocal,
    dictionary_encode_words,
    lengths_to_offsets,
    segment_sums,
    split_by_offsets,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.frames import fetch_texts, store
from intentscope.llm.text import sanitize_text, bind_once, extract_words
from intentscope.operators.frames import top_k_per_group
from intentscope.session import task_count

UNDETERMINED = "und"
SAMPLE_CHARS = 20_000_000

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_SIZE = 5
_BUCKET_BITS = 18
_DIMENSIONS = 16
# Augment each training text with excerpts of these word counts so the model handles short texts.
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
_CALIBRATION_STRIDE = 5
# Smooths the calibration likelihood so mislabelled examples do not lower every confidence score.
_LABEL_NOISE = 0.005

# A text's n-gram hash buckets and the weight of each bucket.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Logits are scaled by ``sharpness * n / (n + damping)`` for a
    text of n words, because a mean embedding over fewer words is less reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    min_score: float = 0.5

    def probabilities(
        self, mean_embeddings: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * word_counts / np.maximum(word_counts + self.damping, 1)
        return _softmax(mean_embeddings @ self.weights * scale[:, None])

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean embedding and word count of each text."""
        vocabulary, word_ids, offsets = dictionary_encode_words(texts)
        buckets, ngram_offsets = _hash_subwords(vocabulary)
        ngram_counts = np.diff(ngram_offsets).astype(np.float32)
        word_counts = np.diff(offsets)
        word_embeddings = (
            segment_sums(dimension.take(buckets), ngram_offsets, np.float32)
            / ngram_counts
            for dimension in np.ascontiguousarray(self.embeddings.T)
        )
        sums = np.stack(
            [
                segment_sums(dimension.take(word_ids), offsets)
                for dimension in word_embeddings
            ],
            1,
        )
        return sums / np.maximum(word_counts, 1)[:, None], word_counts


def fit_language_model(
    labelled_df: DataFrame,
    max_per_language: int = 1000,
    sample_size: int = 20_000,
    steps: int = 40_000,
    learning_rate: float = 4.0,
    target_precision: float = 0.98,
    seed: int = 0,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, sampling rows by text hash.

    The sample has at most ``max_per_language`` distinct texts per language and ``sample_size`` in
    total. Languages are sampled round-robin. After the first round, sampling stops at a total of
    ``sample_chars`` characters. This bounds driver memory, as features for prose take about 12
    bytes per character. Texts are never truncated, but the length each counts towards the budget
    is capped at the number of embeddings.

    The rejection threshold is chosen so that accepted predictions on the holdout set reach
    ``target_precision``. Rows with a null language or no letters are ignored. With no training
    data, the model labels every text as undetermined.
    """
    examples = _sample_training_examples(
        labelled_df, max_per_language, sample_size, sample_chars
    )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    # Buckets unseen in training stay zero, so an unknown script gets uniform probabilities.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (_DIMENSIONS, len(languages))).astype(np.float32)
    model = LanguageModel(tuple(languages), embeddings, weights)
    if len(languages) < 2:
        return model
    features = list(
        zip(_to_numpy_arrays(examples["buckets"]), _to_numpy_arrays(examples["shares"]))
    )
    is_holdout = examples["place"].to_numpy() % _CALIBRATION_STRIDE == 0
    train_features = list(compress(features, ~is_holdout))
    _train(model, train_features, labels[~is_holdout], steps, learning_rate, rng)
    if not is_holdout.any():
        return model
    means = np.stack(
        [
            bucket_weights @ embeddings[buckets]
            for buckets, bucket_weights in compress(features, is_holdout)
        ]
    )
    word_counts = examples["words"].to_numpy()[is_holdout]
    labels = labels[is_holdout]
    model = _calibrate(model, means, word_counts, labels)
    is_full_text = examples["pos"].to_numpy()[is_holdout] == 0
    threshold = _find_rejection_threshold(
        model.probabilities(means, word_counts)[is_full_text],
        labels[is_full_text],
        target_precision,
    )
    return replace(model, min_score=max(model.min_score, threshold))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a low-score ``rejected`` flag.

    Predictions use only the text. Null texts and texts with no letters are labelled ``und``, score
    0 and are rejected. Ties between languages are broken alphabetically. Existing columns are
    preserved unless they share a name with an output column.
    """
    worker_model = WorkerLocal(docs.sparkSession, lambda: model)
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array, has_letter: pa.Array) -> list:
        local_model = worker_model.get()
        predictions = np.full(len(texts), len(local_model.languages))
        scores = np.zeros(len(texts))
        if local_model.languages:
            is_valid = has_letter.to_numpy(zero_copy_only=False)
            probs = local_model.probabilities(*local_model.embed(texts))[is_valid]
            predictions[is_valid], scores[is_valid] = probs.argmax(1), probs.max(1)
        return [
            language_codes.take(predictions),
            scores,
            scores <= local_model.min_score,
        ]

    inputs = [sanitize_text(), sanitize_text().rlike(_LETTER_PATTERN)]
    return with_arrow_columns(
        docs, predict, inputs, "lang_pred string, score double, rejected boolean"
    )


def _sample_training_examples(
    labelled_df: DataFrame,
    max_per_language: int,
    sample_size: int,
    sample_chars: int = SAMPLE_CHARS,
) -> pa.Table:
    """Return features for the sampled texts and their excerpts, in deterministic order."""
    valid_df = labelled_df.filter(
        isnotnull("lang") & sanitize_text().rlike(_LETTER_PATTERN)
    )
    texts_df = valid_df.select(
        col("lang").cast("string"),
        xxhash64(sanitize_text()).alias("text_hash"),
        least(length(sanitize_text()), lit(1 << _BUCKET_BITS)).alias("chars"),
    )
    texts_df = store(texts_df.distinct())
    # Hashes are uniform, so each language's count gives a cutoff to pre-filter its lowest hashes.
    candidates_df = texts_df.join(
        store(texts_df.groupBy("lang").count()), "lang"
    ).filter(f"(text_hash / pow(2, 64) + 0.5) * count < {2 * max_per_language + 50}")
    ranked_df = top_k_per_group(
        candidates_df.drop("count"), ["lang"], ["text_hash"], max_per_language
    )
    round_robin_keys = ["place", "lang"]
    cumulative_chars = F.sum("chars").over(Window.orderBy(*round_robin_keys))
    cumulative_df = (
        ranked_df.orderBy(*round_robin_keys)
        .limit(sample_size)
        .withColumn("spent", cumulative_chars)
    )
    within_budget_df = cumulative_df.filter(
        f"place = 1 OR spent <= {sample_chars}"
    ).drop("chars", "spent")
    sample_df = fetch_texts(
        valid_df, store(within_budget_df), round_robin_keys, sample_size
    )

    def augment_text(words: Column) -> Column:
        def sample_excerpt(size: int) -> Column:
            num_starts = greatest(F.size(words) - size + 1, lit(1))
            start = pmod(F.hash("text_hash", lit(size)), num_starts)
            return array_join(F.slice(words, start + 1, size), " ")

        return array("text", *map(sample_excerpt, _EXCERPT_WORDS))

    augmented_df = sample_df.repartition(task_count(labelled_df.sparkSession)).select(
        "lang", "place", posexplode(bind_once(extract_words(col("text")), augment_text))
    )
    schema = "buckets array<int>, shares array<float>, words bigint"
    examples_df = with_arrow_columns(
        augmented_df, _extract_features, [col("col")], schema
    ).drop("col")
    sort_keys = [(name, "ascending") for name in ("lang", "place", "pos")]
    return examples_df.filter("words > 0").toArrow().sort_by(sort_keys)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and per-word offsets for the lower-cased, space-padded words."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    word_offsets = lengths_to_offsets(pc.utf8_length(padded))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    code_points = np.frombuffer(
        (joined + " " * _MAX_NGRAM_SIZE).encode("utf-32-le"), np.uint32
    )
    max_lengths = np.minimum(
        np.repeat(word_offsets[1:], np.diff(word_offsets))
        - np.arange(word_offsets[-1]),
        _MAX_NGRAM_SIZE,
    )
    hashes = np.zeros(len(max_lengths), np.uint32)
    buckets = np.empty((len(max_lengths), _MAX_NGRAM_SIZE), np.uint32)
    for i in range(_MAX_NGRAM_SIZE):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[i : i + len(hashes)]
        ) * 0x9E3779B1
        buckets[:, i] = hashes >> (32 - _BUCKET_BITS)
    return (
        buckets[np.arange(_MAX_NGRAM_SIZE) < max_lengths[:, None]].astype(np.intp),
        lengths_to_offsets(max_lengths)[word_offsets],
    )


def _extract_features(texts: pa.Array) -> list:
    vocabulary, word_ids, offsets = dictionary_encode_words(texts)
    buckets, ngram_offsets = _hash_subwords(vocabulary)
    buckets_by_word = pa.LargeListArray.from_arrays(ngram_offsets, buckets)
    rows = []
    for text_word_ids in split_by_offsets(word_ids, offsets):
        text_buckets = buckets_by_word.take(text_word_ids).flatten()
        ngram_counts = ngram_offsets[text_word_ids + 1] - ngram_offsets[text_word_ids]
        unique_buckets, inverse = np.unique(text_buckets, return_inverse=True)
        bucket_weights = np.bincount(
            inverse, np.repeat(1 / (ngram_counts * len(text_word_ids)), ngram_counts)
        )
        rows.append(
            (
                unique_buckets.astype(np.int32),
                bucket_weights.astype(np.float32),
                len(text_word_ids),
            )
        )
    return list(zip(*rows))


def _to_numpy_arrays(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    chunks = map(unnest, list_column.chunks)
    return [
        row
        for values, offsets in chunks
        for row in split_by_offsets(values.to_numpy(), offsets)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def _train(
    model: LanguageModel,
    features: list[Features],
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Train in place with SGD on cross-entropy loss, decaying the learning rate linearly to zero.

    Each step mixes two examples and uses the label of the dominant one. Without this, a quotation
    in a language with distinctive characters would outweigh the surrounding text.
    """
    for lr in np.linspace(learning_rate, 0, steps).tolist():
        pair = rng.integers(len(labels), size=2)
        mix_ratio = min(rng.uniform(0.5, 1.25), 1)
        mixture = zip(pair, (mix_ratio, 1 - mix_ratio))
        mixed_features = [
            (features[i][0], ratio * features[i][1]) for i, ratio in mixture if ratio
        ]
        mean = sum(
            bucket_weights @ model.embeddings.take(buckets, 0)
            for buckets, bucket_weights in mixed_features
        )
        error = _softmax(mean @ model.weights)
        error[labels[pair[0]]] -= 1
        if np.abs(error).max() > 1e-3:
            for buckets, bucket_weights in mixed_features:
                model.embeddings[buckets] -= np.outer(
                    bucket_weights, lr * (model.weights @ error)
                )
            # The classifier weights are shared by all examples, so use a lower learning rate.
            model.weights[:] -= np.outer(mean, lr / 100 * error)


def _calibrate(
    model: LanguageModel,
    mean_embeddings: np.ndarray,
    word_counts: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    """Grid-search ``sharpness`` and ``damping`` to maximize the log-likelihood of the labels."""

    def log_likelihood(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(mean_embeddings, word_counts)[
            np.arange(len(labels)), labels
        ]
        return np.log(label_probs + _LABEL_NOISE).sum()

    grid = product(np.geomspace(0.1, 10, 25).tolist(), (0.0, 0.5, 1.0, 2.0, 4.0, 8.0))
    return max(
        (replace(model, sharpness=s, damping=d) for s, d in grid), key=log_likelihood
    )


def _find_rejection_threshold(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the highest score that must be rejected to reach ``target_precision``, or 0 if none."""
    order = np.argsort(-probs.max(1), kind="stable")
    precision_at_k = np.cumsum((probs.argmax(1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    num_accepted = (
        np.flatnonzero(precision_at_k >= target_precision).max(initial=-1) + 1
    )
    return float(np.append(probs.max(1)[order], 0)[num_accepted])
