"""Test toxicity features, boosted trees, isotonic calibration and holdout performance.

The insults are synthetic test data and do not target anyone.
"""

import math
import string
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from intentscope.llm import corpus
from intentscope.llm.abuse_features import (
    FEATURES,
    LEXICONS,
    SECOND_PERSON,
    extract_abuse_features,
)
from intentscope.llm.boosting import BoostedTrees, IsotonicCalibrator
from intentscope.llm.stems import StemEvidence
from intentscope.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import make_edge_case_texts, documents

LABELS_SCHEMA = "doc_id bigint, toxic int"


def features(*texts, stems=()):
    return [
        dict(zip(FEATURES, row))
        for row in extract_abuse_features(pa.array(texts), stems)
    ]


def test_extracts_expected_features_from_single_text():
    (actual,) = features("YOU are an idiot! A zorgle, and a sh*t one", stems=["zorg"])
    assert actual == pytest.approx(
        {
            "abuse_density": 0.3,
            "abuse_density_floor": (3 - 3**0.5) / 10,
            "abuse_variety": 3,
            "insult_density": 0.1,
            "profanity_density": 0.1,
            "threat_density": 0,
            "learned_density": 0.1,
            "second_person_density": 0.1,
            "second_person_proximity": 1 / 3,
            "addressed_abuse_density": 0.2,
            "capitals_rate": 0.1,
            "exclamation_rate": 0.1,
            "symbol_rate": 0.1,
            "obfuscation_rate": 0.1,
            "obfuscated_abuse_density": 0.1,
        }
    )


@pytest.mark.parametrize(
    "word", ["1d10t", "stuuupid!!", "m.o.r.o.n", "$cum", "L0SERS", "(tr@sh)"]
)
def test_detects_obfuscated_abuse(word):
    assert features(word)[0]["obfuscated_abuse_density"] == 1


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "you",
        "idiot",
        " ",
        "you",
        *(text or "" for text in make_edge_case_texts(100)),
        "idiot",
    ]
    assert features(*texts) == [features(text)[0] for text in texts]


def reference_features(text, stems):
    """Compute the expected features word by word, assuming no obfuscated words."""
    words = text.split()
    normalized, n_words = [word.lower().strip("!?,#") for word in words], max(
        len(words), 1
    )
    matches = {
        name: [
            n
            for n, word in enumerate(normalized)
            if word in lexicon or word[:-1] in lexicon
        ]
        for name, lexicon in LEXICONS.items()
    }
    matches["learned"] = [
        n for n, word in enumerate(normalized) if word.startswith(stems)
    ]
    matches["abuse"] = abuse_positions = set().union(*matches.values())
    matches["second_person"] = [
        n for n, word in enumerate(normalized) if word in SECOND_PERSON
    ]
    distances = [
        min((abs(n - pos) for pos in matches["second_person"]), default=math.inf)
        for n in abuse_positions
    ]
    return {
        f"{name}_density": len(positions) / n_words
        for name, positions in matches.items()
    } | {
        "abuse_density_floor": (len(abuse_positions) - len(abuse_positions) ** 0.5)
        / n_words,
        "abuse_variety": len({words[n] for n in abuse_positions}),
        "second_person_proximity": max(
            (1 / distance for distance in distances), default=0
        ),
        "addressed_abuse_density": sum(distance <= 5 for distance in distances)
        / n_words,
        "capitals_rate": sum(
            w.isupper() and len(norm) > 1 for w, norm in zip(words, normalized)
        )
        / n_words,
        "exclamation_rate": sum("!" in word or "?" in word for word in words) / n_words,
        "symbol_rate": sum("#" in word for word in words) / n_words,
        "obfuscation_rate": 0,
        "obfuscated_abuse_density": 0,
    }


def test_features_match_reference_implementation():
    rng, stems = Random(0), ("zorg", "idi")
    vocabulary = (
        "a I OK tree #tag why? you YOUR, du idiot Idiots! crap kill zorgle".split()
        + ["é"] * 9
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(300)]
    for text, actual in zip(texts, features(*texts, stems=stems)):
        assert actual == pytest.approx(reference_features(text, stems))


def test_boosted_trees_match_brute_force_reference():
    rng = Random(0)
    rows = [[rng.randrange(9) for _ in range(3)] for _ in range(300)]
    labels = [int((a > 2) != (c > 5) or rng.random() < b / 30) for a, b, c in rows]
    margins = [math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 1))] * len(
        rows
    )

    def grow_tree(indices, probs, depth):
        def sum_gradient_stats(subset):
            residual = sum(labels[n] - probs[n] for n in subset)
            return residual, sum(probs[n] * (1 - probs[n]) for n in subset) + 1

        def score_nodes(*nodes):
            return sum(
                residual**2 / hessian
                for residual, hessian in map(sum_gradient_stats, nodes)
            )

        splits = (
            [
                [n for n in indices if (rows[n][feature] > threshold) == side]
                for side in (False, True)
            ]
            for feature in range(3)
            for threshold in range(8)
        )
        best_split = max(splits, key=lambda nodes: score_nodes(*nodes))
        if depth and score_nodes(*best_split) - score_nodes(indices) > 2:
            return grow_tree(best_split[0], probs, depth - 1) | grow_tree(
                best_split[1], probs, depth - 1
            )
        residual, hessian = sum_gradient_stats(indices)
        return dict.fromkeys(indices, 0.2 * residual / hessian)

    for _ in range(8):
        updates = grow_tree(
            range(len(rows)), [1 / (1 + math.exp(-m)) for m in margins], 3
        )
        margins = [margin + updates[n] for n, margin in enumerate(margins)]
    actual = BoostedTrees.fit(np.array(rows, float), np.array(labels), 8, 3).predict(
        np.array(rows)
    )
    assert actual.tolist() == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_boosted_trees_learn_feature_interaction():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    predicted = (
        BoostedTrees.fit(rows[:3000], labels[:3000], 40, 3).predict(rows[3000:]) > 0.5
    )
    assert (predicted == labels[3000:]).mean() > 0.98


def test_isotonic_rates_match_max_min_formula():
    rng = np.random.default_rng(0)
    scores = np.sort(rng.random(60))
    labels = (rng.random(60) < scores).astype(int)
    expected_rates = {
        round(
            max(
                min(labels[a : b + 1].mean() for b in range(n, 60))
                for a in range(n + 1)
            ),
            9,
        )
        for n in range(60)
    }
    calibrator = IsotonicCalibrator.fit(scores, labels)
    assert calibrator.rates.tolist() == pytest.approx(sorted(expected_rates))
    assert (np.diff(calibrator.predict(np.linspace(-1, 2, 99))) >= 0).all()
    assert (
        IsotonicCalibrator.fit(np.ones(4), np.array([0, 1, 0, 0]))
        .predict([0, 1])
        .tolist()
        == [0.25] * 2
    )


def test_model_classifies_holdout_documents_accurately(spark, sample_tables):
    docs, labels = (
        corpus.read_table(spark, sample_tables, n) for n in ("documents", "labels")
    )
    scored_df = score_toxicity(docs, corpus.toxicity_model(docs, sample_tables))
    holdout_df = scored_df.filter(corpus.is_toxicity_holdout()).join(labels, "doc_id")
    scores, toxic = np.array(collect_sorted(holdout_df, "score", "toxic")).T
    assert ((scores >= 0.5) == toxic).mean() > 0.95
    assert (scores[toxic == 1] >= 0.5).mean() >= 0.7
    assert np.mean((scores - toxic) ** 2) < 0.04


def test_model_learns_abusive_stems_in_unknown_language(spark):
    rng = Random(0)

    def make_text(toxic, n_words=40):
        words = ["".join(rng.choices("aeioulmnst", k=6)) for _ in range(n_words)]
        return " ".join(
            f"zorg{w}" if toxic and n % 10 == 9 else w for n, w in enumerate(words)
        )

    texts = [make_text(n % 5 == 0) for n in range(200)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (0, 0),
    ]
    docs = documents(spark, [*texts, (0, texts[0]), (None, None)])
    model = fit_toxicity_model(
        docs, make_df(spark, LABELS_SCHEMA, labels), sample_size=150
    )
    assert model.stems == ("zorg",)

    toxic_suffix_text = f"{make_text(False, 1000)} {make_text(True, 700_000)}"
    rows = [
        (0, make_text(False), "a"),
        (1, None, "b"),
        (2, "", "c"),
        *[(None, toxic_suffix_text, "d")] * 2,
    ]
    scored_df = score_toxicity(
        make_df(spark, "doc_id int, text string, score string", rows), model
    )
    actual = collect_sorted(scored_df.selectExpr("doc_id", "round(score)"))
    assert actual == [(None, 1), (None, 1), (0, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_labels_predicts_low_scores(spark, labels):
    docs = documents(spark, ["you idiot", None])
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert scored_df.filter("score BETWEEN 0 AND 0.1").count() == 2


def test_selects_all_toxic_stems_from_large_candidate_set(spark):
    rng = Random(0)
    prefixes = rng.sample(list(product(string.ascii_lowercase, repeat=3)), 2_500)
    words = [
        "".join(prefix) + "".join(rng.choices("aeiou", k=9)) for prefix in prefixes
    ]
    labeled_texts = [(word, 1) for word in words] * 5 + [("1 2 3", 0)] * 100
    rows = [(text, n, toxic, n % 5) for n, (text, toxic) in enumerate(labeled_texts)]
    sample_df = make_df(
        spark, "text string, text_hash bigint, toxic int, fold int", rows
    )
    evidence = StemEvidence(sample_df)
    assert sorted(evidence.uses) == sorted(evidence.choose()) == sorted(words)
    assert features(" ".join(words), stems=evidence.choose())[0]["learned_density"] == 1
