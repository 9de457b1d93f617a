"""Test language identification: holdout accuracy, calibration and edge cases."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring_index

from intentscope.llm import language
from intentscope.llm.corpus import is_language_holdout, read_table
from intentscope.llm.language import fit_language_model, identify_languages
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import make_edge_case_texts, documents


@pytest.fixture(scope="module")
def docs(spark, sample_tables):
    return read_table(spark, sample_tables, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter(~is_language_holdout()))


def outcomes(docs, model):
    predictions_df = identify_languages(docs.filter(is_language_holdout()), model)
    return np.array(
        collect_sorted(
            predictions_df.selectExpr("lang = lang_pred", "score", "rejected")
        ),
        float,
    ).T


def test_holdout_predictions_are_accurate_and_calibrated(docs, model):
    correct, scores, rejected = outcomes(docs, model)
    assert correct.mean() > 0.97
    assert abs(scores.mean() - correct.mean()) < 0.03
    assert rejected.mean() < 0.05


def test_single_word_scores_are_calibrated(docs, model):
    correct, scores, _ = outcomes(
        docs.withColumn("text", substring_index("text", " ", 1)), model
    )
    assert abs(scores.mean() - correct.mean()) < 0.07
    assert scores[correct == 0].mean() < scores[correct == 1].mean() - 0.1


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    texts = [None, "", "12 + 3 = 15!", "привет как дела у тебя сегодня", "這是一個句子"]
    actual = collect_sorted(
        identify_languages(documents(spark, texts), model).drop("text")
    )
    assert actual[:3] == [(n, "und", 0, True) for n in range(3)]
    assert all(
        lang in model.languages and rejected for _, lang, _, rejected in actual[3:]
    )


def test_prediction_uses_full_text_and_ignores_other_columns(spark, docs, model):
    text_by_lang = {
        row.lang: row.text
        for row in docs.filter("n_chars BETWEEN 2000 AND 2500").collect()
    }
    long_text = f"{text_by_lang['en']} " * 20 + f"{text_by_lang['de']} " * 2500
    rows = [(None, long_text, "fr", "old")] * 2
    schema = "doc_id int, text string, lang string, score string"
    predictions_df = identify_languages(make_df(spark, schema, rows), model)
    assert (
        collect_sorted(predictions_df.selectExpr("lang", "lang_pred", "score > 0.9"))
        == [("fr", "de", True)] * 2
    )


def test_training_and_inference_features_match(model):
    texts = pa.array([text or "" for text in make_edge_case_texts(200)])
    buckets, feature_weights, training_word_counts = language._extract_features(texts)
    mean_embeddings, inference_word_counts = model.embed(texts)
    expected = [
        weights @ model.embeddings[doc_buckets]
        for doc_buckets, weights in zip(buckets, feature_weights)
    ]
    np.testing.assert_allclose(mean_embeddings, expected, atol=1e-3)
    assert tuple(inference_word_counts) == training_word_counts


def test_training_sample_is_bounded_and_independent_of_partitioning(docs):
    assert (
        language._sample_training_examples(docs, 30, 50)["pos"].to_pylist().count(0)
        == 50
    )
    first_model, second_model = (
        fit_language_model(docs.repartition(n), 20, steps=500) for n in (1, 5)
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)


def test_training_sample_limits_characters_and_keeps_every_language(spark):
    rows = [
        (f"{lang}{n:02} " * 200, lang) for lang in ("aa", "bb", "cc") for n in range(30)
    ]
    labelled_df = make_df(spark, "text string, lang string", rows)
    for sample_chars, expected in [(7_999, "aa aa aa bb bb cc cc"), (0, "aa bb cc")]:
        examples = language._sample_training_examples(
            labelled_df, 30, 90, sample_chars
        ).to_pylist()
        full_text_examples = [
            (row["lang"], row["words"]) for row in examples if row["pos"] == 0
        ]
        assert full_text_examples == [(lang, 200) for lang in expected.split()]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("text", None), (None, "en"), ("123", "en")], "und"),
        ([("one", "xx"), ("one", "xx")], "xx"),
        ([("one", "xx"), ("zwei", "yy")], "xx"),
    ],
)
def test_training_handles_few_or_no_usable_labels(spark, rows, expected):
    model = fit_language_model(
        make_df(spark, "text string, lang string", rows), steps=100
    )
    assert (
        identify_languages(documents(spark, ["one"]), model).first().lang_pred
        == expected
    )


def test_features_and_softmax_match_reference():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(1 << 18, 16)).astype(np.float32)
    weights = rng.normal(size=(16, 3))
    model = language.LanguageModel(
        ("a", "b", "c"), embeddings, weights, sharpness=2, damping=1.5
    )

    def hash_to_bucket(ngram):
        hashed = 0
        for char in ngram:
            hashed = (hashed ^ (hashed >> 15) ^ ord(char)) * 0x9E3779B1 % 2**32
        return hashed >> 14

    def embed_word(word):
        padded = f" {word.lower()} "
        ngrams = [
            padded[start : start + n]
            for n in range(1, 6)
            for start in range(len(padded) - n + 1)
        ]
        return sum(embeddings[hash_to_bucket(ngram)] for ngram in ngrams) / len(ngrams)

    texts = [
        "a",
        "The the  THE cat",
        "Straße\nÉté 字😀",
        "internationalization " * 50 + "x",
    ]
    actual = model.probabilities(*model.embed(pa.array(texts)))
    training_features = language._extract_features(pa.array(texts))
    for text, probabilities, buckets, feature_weights, n_words in zip(
        texts, actual, *training_features
    ):
        mean = sum(map(embed_word, text.split())) / len(text.split())
        exp_logits = [
            math.exp(2 * n_words / (n_words + 1.5) * logit) for logit in mean @ weights
        ]
        assert probabilities == pytest.approx(
            [value / sum(exp_logits) for value in exp_logits], abs=1e-5
        )
        assert feature_weights @ embeddings[buckets] == pytest.approx(mean, abs=1e-5)
