"""Test substring deduplication against brute force, and graph paths against hand-computed cases."""

from random import Random

import pytest

from intentscope.llm import substrings
from intentscope.llm.substrings import drop_repeated_spans, find_repeated_paths
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import make_edge_case_texts, documents, prose, words_of
from tests.measure import get_shuffle_row_counts


def brute_force_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


@pytest.mark.parametrize("window", [2, 7, 20])
def test_dedup_matches_brute_force(spark, window):
    rng = Random(window)
    source_words = prose(0, 400).split()

    def join_random_excerpts():
        starts = (rng.randrange(400) for _ in range(rng.randrange(1, 5)))
        return "\n".join(
            " ".join(source_words[start : start + rng.randrange(1, 60)])
            for start in starts
        )

    texts = [join_random_excerpts() for _ in range(80)] + [
        prose(n, 300, vocabulary=2) for n in range(20)
    ]
    texts += [
        *make_edge_case_texts(30),
        "a " * 500,
        "a b c " * 40,
        "b c a " * 9,
        prose(1, 30_000),
    ] * 2
    texts += [
        prose(2, size) for size in (window - 1, window - 1, window, window, window + 1)
    ]
    rng.shuffle(texts)
    result_df = drop_repeated_spans(documents(spark, texts), window)
    rows = collect_sorted(result_df, "doc_id", "n_words", "n_removed", "clean_text")
    assert [(*counts, words_of(text)) for *counts, text in rows] == list(
        brute_force_dedup(texts, window)
    )


def test_long_repeated_path_splits_only_at_branch_points(spark):
    shared_words = [f"s{n}" for n in range(1000)]
    texts = [
        ["a", *shared_words, "b"],
        ["c", "d", *shared_words],
        [*shared_words[600:], "e"],
    ]
    paths_df = find_repeated_paths(documents(spark, map(" ".join, texts)))
    assert collect_sorted(
        paths_df, "document.doc_id", "start", "end", "first.start", "is_first"
    ) == [
        (0, 1, 620, 1, True),
        (0, 601, 1001, 601, True),
        (1, 2, 621, 1, False),
        (1, 602, 1002, 601, False),
        (2, 0, 400, 601, False),
    ]


def test_handles_whitespace_duplicate_rows_null_ids_and_extra_columns(spark):
    first_text = "a b c d"
    later_text = " x\n\na  b\tc d\ny z "
    rows = [(None, first_text), *[(-1, first_text), (2, later_text)] * 2, (3, None)]
    schema = "doc_id bigint, text string, key int, value int, n_words string"
    result_df = drop_repeated_spans(
        make_df(spark, schema, [(*row, 1, 2, "old") for row in rows]), 3
    )
    assert result_df.columns[:4] == ["doc_id", "text", "key", "value"]
    assert collect_sorted(
        result_df, "doc_id", "clean_text", "n_words", "removed_spans"
    ) == [
        (None, "", 4, [(0, 4)]),
        *[(-1, first_text, 4, [])] * 2,
        *[(2, " x\n\ny z ", 7, [(1, 5)])] * 2,
        (3, "", 0, []),
    ]


def test_shuffles_only_texts_with_repeated_spans(spark, monkeypatch):
    original_suspect_passages = substrings._suspect_passages
    captured_passages = []

    def suspect_passages_spy(*args):
        captured_passages.append(original_suspect_passages(*args))
        return captured_passages[-1]

    monkeypatch.setattr(substrings, "_suspect_passages", suspect_passages_spy)
    texts = [
        f"{prose(n, 40)} {prose(5_000, 30 * (n % 100 == 0))}" for n in range(2_000)
    ]
    result_df = drop_repeated_spans(documents(spark, texts))
    assert sum(row.n_removed for row in result_df.collect()) == 19 * 30
    assert len(captured_passages[0].collect()) == 20
    assert 20 <= sum(get_shuffle_row_counts(captured_passages[0], "text")) < 30
    assert 19 <= sum(get_shuffle_row_counts(result_df, "text")) < 30
