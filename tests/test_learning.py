"""Validate fitted models and estimates against brute-force references and held-out data."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from intentscope import ModelList
from intentscope.learning.baseline import baseline_predictions, run_baseline
from intentscope.learning.bootstrap import bootstrap_score_intervals
from intentscope.learning.consensus import consensus_labels
from intentscope.learning.difficulty import example_difficulty
from intentscope.learning.router import evaluate_router, route_sentences
from intentscope.learning.strengths import model_strengths
from intentscope.learning.themes import error_themes
from intentscope.queries.dataset import clean_examples
from intentscope.sources.tables import Tables
from tests.builders import TAXONOMY, make_df, labelled, collect_sorted

EXAMPLES_SCHEMA = "example_id bigint, intent_type string, text string"


def make_synthetic_answers():
    """Generate answers of varying accuracy on overlapping examples, plus a single-answer run."""
    rng = Random(0)
    accuracies = {"perfect": 1, "good": 0.85, "poor": 0.5, "hopeless": 0}
    rows = [("solo", "good", 0, "A", "A"), ("x", "apart", 999, "A", "None")]
    for run in "xy":
        for example in range(60):
            truth = "ABC"[example % 3]
            for model, accuracy in accuracies.items():
                wrong_label = rng.choice(
                    ["None", "None", "D", f"made up {rng.randrange(25)}"]
                )
                if rng.random() < 0.8:
                    rows.append(
                        (
                            run,
                            model,
                            example,
                            truth,
                            truth if rng.random() < accuracy else wrong_label,
                        )
                    )
    return rows


def make_many_small_runs():
    """Generate answers for 2,400 (run, model) pairs, with a few examples shared between runs."""
    rng = Random(1)
    return [
        (f"run {run}", f"model {model}", example, "A", rng.choice("A" * model + "BC"))
        for run in range(300)
        for example in rng.sample(range(200), 3)
        for model in range(8)
    ]


ANSWERS = make_synthetic_answers()
parametrize_answer_sets = pytest.mark.parametrize(
    "answers", [ANSWERS, make_many_small_runs()], ids=["few", "many"]
)


def test_strengths_reproduce_each_models_wins(spark):
    is_correct = {
        (run, model, example): truth == pred
        for run, model, example, truth, pred in ANSWERS
    }
    wins = Counter(
        (run, model, opponent)
        for (run, model, example), correct in is_correct.items()
        for (
            opponent_run,
            opponent,
            opponent_example,
        ), opponent_correct in is_correct.items()
        if (run, example) == (opponent_run, opponent_example)
        and correct
        and not opponent_correct
    )
    ratings = model_strengths(labelled(spark, ANSWERS)).collect()
    assert {(row.run_label, row.model) for row in ratings} == {
        row[:2] for row in ANSWERS
    }
    for run, model, win_count, loss_count, strength in ratings:
        opponents = {
            row.model: row.strength
            for row in ratings
            if row.run_label == run and row.model != model
        }
        assert strength + sum(opponents.values()) == pytest.approx(1)
        assert (win_count, loss_count) == (
            sum(wins[run, model, opp] for opp in opponents),
            sum(wins[run, opp, model] for opp in opponents),
        )
        expected = sum(
            (wins[run, model, opp] + wins[run, opp, model] + 1)
            * strength
            / (strength + s)
            for opp, s in opponents.items()
        )
        assert expected == pytest.approx(win_count + len(opponents) / 2, rel=1e-9)


def brute_force_consensus(answers, run):
    rows = [
        (model, example, pred)
        for label, model, example, _, pred in answers
        if label == run
    ]
    num_other_labels = max(len({pred for *_, pred in rows}), 2) - 1
    reliability = {model: 0.8 for model, *_ in rows}
    for _ in range(10):
        weights = {(example, pred): 1.0 for _, example, pred in rows}
        for model, example, pred in rows:
            for label in {label for e, label in weights if e == example}:
                likelihood = (
                    reliability[model]
                    if pred == label
                    else (1 - reliability[model]) / num_other_labels
                )
                weights[example, label] *= likelihood
        posteriors = {
            key: w / sum(v for k, v in weights.items() if k[0] == key[0])
            for key, w in weights.items()
        }
        for model in reliability:
            model_posteriors = [
                posteriors[example, pred] for m, example, pred in rows if m == model
            ]
            reliability[model] = (1 + sum(model_posteriors)) / (
                2 + len(model_posteriors)
            )
    return {(run, *key): value for key, value in posteriors.items()}


@parametrize_answer_sets
def test_consensus_matches_brute_force(spark, answers):
    actual = consensus_labels(labelled(spark, answers)).collect()
    runs = {row[0] for row in answers}
    expected = {
        key: p for run in runs for key, p in brute_force_consensus(answers, run).items()
    }
    assert {row[:3]: row.probability for row in actual} == pytest.approx(
        expected, rel=1e-9
    )
    assert {row[:3]: row.votes for row in actual} == Counter(
        (run, e, pred) for run, _, e, _, pred in answers
    )


@parametrize_answer_sets
def test_difficulties_match_joint_fit_of_all_parameters(spark, answers):
    _, rater_idx = np.unique([repr(row[:2]) for row in answers], return_inverse=True)
    example_ids, example_idx = np.unique(
        [row[2] for row in answers], return_inverse=True
    )
    is_correct = np.array([row[3] == row[4] for row in answers])
    abilities = np.zeros(rater_idx.max() + 1)
    difficulties = np.zeros(len(example_ids))
    for _ in range(5000):
        residuals = is_correct - 1 / (
            1 + np.exp(difficulties[example_idx] - abilities[rater_idx])
        )
        abilities += 0.02 * (np.bincount(rater_idx, residuals) - abilities)
        difficulties -= 0.02 * (np.bincount(example_idx, residuals) + difficulties)
    actual = dict(
        collect_sorted(
            example_difficulty(labelled(spark, answers)), "example_id", "difficulty"
        )
    )
    assert actual == pytest.approx(
        dict(zip(example_ids, np.exp(difficulties))), rel=1e-8
    )


def resampled_scores(pairs, rng):
    sample = rng.choices(pairs, k=len(pairs))
    true_positives = Counter(truth for truth, pred in sample if truth == pred)
    label_counts = Counter(label for pair in sample for label in pair)
    f1 = sum(2 * true_positives[label] / n for label, n in label_counts.items()) / len(
        label_counts
    )
    return true_positives.total() / len(sample), f1


@pytest.mark.parametrize("cells_per_shard", [2000, 3])
def test_intervals_match_row_level_bootstrap(spark, cells_per_shard):
    predictions = labelled(spark, ANSWERS)
    rng = Random(0)
    pairs = defaultdict(list)
    for run, model, _, truth, pred in ANSWERS:
        pairs[run, model].append((truth, pred))
    intervals_df = bootstrap_score_intervals(
        predictions, cells_per_shard=cells_per_shard
    )
    columns = [
        "run_label",
        "model",
        "accuracy_low",
        "accuracy_high",
        "f1_low",
        "f1_high",
    ]
    intervals = collect_sorted(intervals_df, *columns)
    assert len(intervals) == len(pairs)
    for run, model, *bounds in intervals:
        scores = [resampled_scores(pairs[run, model], rng) for _ in range(3000)]
        for actual, expected in zip(
            (bounds[:2], bounds[2:]), np.percentile(scores, [2.5, 97.5], axis=0).T
        ):
            assert actual == pytest.approx(expected, abs=np.ptp(expected) / 5 + 1e-9)
    rerun_df = bootstrap_score_intervals(
        predictions.repartition(5), cells_per_shard=cells_per_shard
    )
    assert collect_sorted(rerun_df, *columns) == intervals


def test_baseline_is_accurate_on_held_out_examples(spark, sample_tables, folder):
    cleaned_df = clean_examples(spark, sample_tables)
    predictions = run_baseline(
        cleaned_df, Tables(spark, sample_tables).taxonomy(), folder
    )
    rows = predictions.join(
        cleaned_df.select("example_id", "text"), "example_id"
    ).collect()
    accuracy = np.mean([row.predicted == row.intent_type for row in rows])
    assert 0.75 < accuracy < 0.98
    reported_scores = spark.read.csv(f"{folder}/scores", header=True).first()
    assert float(reported_scores.accuracy) == pytest.approx(accuracy)
    distinct_predictions = {(row.text, row.fold, row.predicted) for row in rows}
    assert len(distinct_predictions) == len({row.text for row in rows})
    fold_sizes = Counter(fold for _, fold, _ in distinct_predictions)
    assert (
        sorted(fold_sizes) == [0, 1, 2, 3, 4] and np.ptp(list(fold_sizes.values())) <= 1
    )


def test_baseline_cannot_learn_random_labels(spark):
    rng = Random(0)
    rows = [
        (
            rng.choice("ABCD"),
            "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(8)),
        )
        for _ in range(200)
    ]
    duplicated_df = make_df(
        spark, EXAMPLES_SCHEMA, [(n, *row) for n, row in enumerate(rows * 3)]
    )
    correct_df = baseline_predictions(duplicated_df, TAXONOMY).filter(
        "predicted = intent_type"
    )
    assert correct_df.count() < 0.4 * 600


def test_baseline_handles_single_example(spark):
    predictions = baseline_predictions(
        make_df(spark, EXAMPLES_SCHEMA, [(1, "A", "x"), (2, "other", "y")]), TAXONOMY
    )
    assert collect_sorted(predictions, "example_id", "predicted") == [(1, "None")]


def test_router_selects_expensive_model_only_when_more_accurate(spark):
    history = [
        (f"{phrase} {n}", truth, model, model == "dear" or truth == "A", 10, cost)
        for truth, phrase in [("A", "查詢耗電量"), ("B", "調整天線傾角")]
        for n in range(100)
        for model, cost in [("cheap", 0.001), ("dear", 0.1), ("unlisted", 0.0)]
    ]
    history_df = make_df(
        spark,
        "text string, truth string, model string, correct boolean, prompt_tokens int, "
        "cost_usd double",
        [*history, ("查詢耗電量 only once", "A", "cheap", True, 10, 0.001)],
    )
    models = ModelList.of(["dear", "cheap", "untried"])
    unseen_df = make_df(spark, "text string", [("請查詢耗電量",), ("請調整天線傾角",)])
    routed_df = route_sentences(unseen_df, history_df, models, TAXONOMY)
    assert collect_sorted(routed_df, "likely_intent", "model") == [
        ("A", "cheap"),
        ("B", "dear"),
    ]
    assert collect_sorted(evaluate_router(history_df, models, TAXONOMY)) == [
        ("always cheap", 200, 1, 0.5, pytest.approx(0.001)),
        ("always dear", 200, 1, 1, pytest.approx(0.1)),
        ("router", 200, 1, 1, pytest.approx(0.0505)),
    ]


def test_themes_cluster_by_content_and_ignore_polite_prefixes(spark):
    phrase_by_label = {"A": "備援電池放電", "B": "扇區俯仰角", "C": "firmware"}
    rows = [
        (f"{prefix} {n} {phrase}", truth, "None", False)
        for truth, phrase in phrase_by_label.items()
        for prefix in ("麻煩你", "可以的話", "please")
        for n in range(10)
    ]
    schema = "text string, truth string, prediction string, correct boolean"
    predictions = make_df(spark, schema, [*rows, ("right", "A", "A", True)])
    themes = error_themes(predictions, themes=3).collect()
    assert {theme.top_truth: theme.phrases[0] for theme in themes} == phrase_by_label
    assert [
        (theme.theme, theme.misses, theme.top_confusion_share) for theme in themes
    ] == [(n, 30, 1) for n in (1, 2, 3)]
    assert collect_sorted(
        error_themes(make_df(spark, schema, [("", "A", "B", False)])), "misses"
    ) == [(1,)]


def test_themes_retain_rare_terms_in_large_vocabulary(spark):
    long_text = "".join(map(chr, range(0x4E00, 0x5400)))
    text_counts = [("A", long_text, 9), ("B", "firmware", 4), ("B", "antenna", 4)]
    rows = [
        (f"{n} {text}", truth, "None", False)
        for truth, text, count in text_counts
        for n in range(count)
    ]
    schema = "text string, truth string, prediction string, correct boolean"
    largest_theme, *rare_themes = collect_sorted(
        error_themes(make_df(spark, schema, rows), themes=3), "theme", "phrases"
    )
    assert len(largest_theme[1]) == 4
    assert sorted(phrases for _, phrases in rare_themes) == [["antenna"], ["firmware"]]
