"""Test the line rules on examples, and the quality metrics against a pure-Python reference."""

from collections import Counter
from itertools import groupby
from random import Random

from intentscope.llm.corpus import read_table
from intentscope.llm.quality import (
    BOILERPLATE_PHRASES,
    MENU_LABELS,
    QualityRules,
    clean_documents,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    physical_plan,
    prose,
    words_of,
)

SENTENCE = "The river ran past the old mill and on towards the sea, as it always had."
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference(spark):
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "é\n", " \n"], k=n)) for n in range(80)
    ]
    # The long text contains distinct n-grams whose short hashes collide.
    texts = [
        *make_edge_case_texts(100),
        *repetitive_texts,
        prose(0, 300_000),
        "a " * 50_000,
    ]
    actual = collect_sorted(
        clean_documents(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [(doc_id, *counts(text)) for doc_id, text in enumerate(texts)]


def test_each_rule_removes_matching_lines(spark):
    rule_by_line = {
        "© Example. ALL RIGHTS RESERVED.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        f"{SENTENCE * 3} Its privacy policy said so.": None,
        "News | Sport | Weather.": "navigation",
        "Start » Shop » Shoes": "navigation",
        "  Read more...\r": "navigation",
        "Home is where the river runs.": None,
        "If a > b, then stop.": None,
        "A heading without an end": "punctuation",
        "see example.org for details": "punctuation",
        "BUY!! NOW!! CHEAP$$$": "punctuation",
        'She said "stop."': None,
        "這是一句話。下一句": None,
        " \t": None,
    }
    result_df = clean_documents(
        documents(spark, [f"{SENTENCE}\n{line}" for line in rule_by_line])
    )
    for row, (line, rule) in zip(
        sorted(result_df.collect()), rule_by_line.items(), strict=True
    ):
        failed_rules = [
            name
            for name in set(rule_by_line.values()) - {None}
            if row[f"n_{name}_lines"]
        ]
        assert (failed_rules, row.clean_text) == (
            ([rule], SENTENCE) if rule else ([], row.text)
        ), line


def test_rejects_documents_above_max_loss_or_below_min_words(spark):
    texts = [f"{SENTENCE}\n{'x' * size}" for size in (len(SENTENCE), len(SENTENCE) + 1)]
    docs = documents(spark, [*texts, "Too short.", None])
    actual = collect_sorted(clean_documents(docs), "doc_id", "base_failed", "kept")
    assert actual == [
        (0, False, True),
        (1, False, False),
        (2, True, False),
        (3, True, False),
    ]
    lenient_rules = QualityRules(max_loss=0.6, min_words=2, boilerplate_phrases=())
    assert collect_sorted(
        clean_documents(docs, lenient_rules).filter("kept"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_preserves_extra_columns_and_duplicate_rows(spark):
    schema = "doc_id bigint, text string, Words int, lines int, fields int, kept string"
    result_df = clean_documents(
        make_df(spark, schema, [(None, SENTENCE, 1, 2, 3, "old")] * 2)
    )
    actual = collect_sorted(result_df, "doc_id", "Words", "lines", "fields", "kept")
    assert actual == [(None, 1, 2, 3, True)] * 2


def test_filter_tokenizes_once_without_shuffle_or_python_udfs(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    plan = physical_plan(
        clean_documents(docs).filter("kept").select("doc_id", "clean_text")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"\S+, 0)") == 1


def test_kept_flag_agrees_with_quality_labels(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    base_passed_df = clean_documents(docs).filter("NOT base_failed")
    labelled_rows = collect_sorted(
        base_passed_df.join(labels, "doc_id"), "kept", "quality"
    )
    assert sum(kept == bool(quality) for kept, quality in labelled_rows) > 0.98 * len(
        labelled_rows
    )


def fails(line):
    """Return whether a line fails any rule, without regexes. Covers only the next test's tokens."""
    length = len(line.strip())
    words = line.split()
    lowered = line.strip().lower()
    n_separators = sum(word in ("|", ">", "»") for word in words)
    n_symbol_runs = sum(
        is_symbol and len(list(run)) > 1
        for is_symbol, run in groupby(line, "!?#|>".__contains__)
    )
    is_menu_or_boilerplate = lowered.rstrip(' .!?#»")>') in MENU_LABELS or any(
        phrase in lowered for phrase in BOILERPLATE_PHRASES
    )
    has_sentence = any(word.rstrip('")»').endswith((".", "!", "?")) for word in words)
    is_symbol_dense = max(n_separators, n_symbol_runs) >= max(2, length / 30)
    return length > 0 and (
        (length <= 200 and is_menu_or_boilerplate)
        or is_symbol_dense
        or not has_sentence
    )


def test_clean_text_and_kept_flag_match_reference(spark):
    rng = Random(0)
    tokens = [
        "Home",
        "Sign in",
        "Terms of Use",
        "|",
        "|",
        ">",
        "»",
        "!!",
        "#?",
        "a.b",
        'so.")',
        ".",
    ]

    def make_line():
        fragments = [
            prose(rng.random(), rng.choice([2, 9, 45])) + ".",
            *rng.sample(tokens, 4),
        ]
        return " ".join(rng.sample(fragments, rng.randrange(6)))

    texts = [
        "\n".join(make_line() for _ in range(rng.randrange(1, 6))) for _ in range(400)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        removed_chars, total_chars = (
            sum(len(x.strip()) for x in subset)
            for subset in (filter(fails, lines), lines)
        )
        kept = not counts(text)[-1] and 2 * removed_chars <= total_chars
        expected.append((doc_id, "\n".join(x for x in lines if not fails(x)), kept))
    result_df = clean_documents(documents(spark, texts))
    assert collect_sorted(result_df, "doc_id", "clean_text", "kept") == expected
    assert 100 < sum(kept for _, _, kept in expected) < 300
