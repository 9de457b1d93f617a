"""Test phrase and proximity matching against a brute-force search of every window and position."""

import re
from random import Random

import pytest

from intentscope.llm import decontamination
from intentscope.llm.decontamination import (
    BenchmarkSearch,
    build_index,
    with_contamination,
)
from intentscope.llm.frames import store
from intentscope.llm.postings import PositionalIndex, broadcast_lookup
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_texts,
    documents,
    physical_plan,
    prose,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items, window, slop):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = terms(item_text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    words = terms(text)
    for start, word in enumerate(words):
        for ngram, item_ids in item_ids_by_ngram.items():
            for gaps in range(slop + 1 if word == ngram[0] else 0):
                span_terms = iter(words[start : start + len(ngram) + gaps])
                if all(term in span_terms for term in ngram):
                    yield start, start + len(ngram) + gaps, gaps, sorted(
                        item_ids - {None}
                    )
                    break


@pytest.mark.parametrize(
    ("slop", "rare_terms", "broadcast_bytes"), [(2, 3, 10**6), (0, 1, 0)]
)
def test_matches_equal_brute_force(spark, slop, rare_terms, broadcast_bytes):
    rng = Random(slop)
    texts = [
        *make_edge_case_texts(60),
        *(prose(i, 150, vocabulary=4) for i in range(25)),
        "w0 " * 300,
    ]
    items = [
        (i % 9, prose(100 + i, rng.randrange(2, 12), vocabulary=5)) for i in range(14)
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, "W0, w0; w0"),
        *enumerate(make_edge_case_texts(20), 30),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    search = BenchmarkSearch(
        docs_df, benchmark_df, None, 5, slop, rare_terms, broadcast_bytes
    )
    expected = [
        (i, *match)
        for i, text in enumerate(texts)
        for match in brute_force_contamination(text, items, 5, slop)
    ]
    assert collect_sorted(search.matches()) == sorted(expected)
    assert {gaps for _, _, _, gaps, _ in expected} == set(range(slop + 1))


def test_flags_contamination_at_five_percent_of_words(spark):
    item = " ".join(f"t{i}" for i in range(14))
    texts = [
        (0, f"{prose(0, 266)} {item.upper()}!"),
        (1, f"{prose(0, 267)} {item}"),
        (2, item.replace("t6", "t6 inserted")),
        (3, f"{prose(1, 200_000)} {item}"),
        *[(None, item), (None, None)] * 2,
    ]
    schema = "doc_id bigint, text string, key int, value int, matches int"
    docs_df = make_df(spark, schema, [(*row, 1, 2, 3) for row in texts])
    result_df = with_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(10, item), (9, item), (9, item)])
    )
    assert "Python" not in physical_plan(result_df)
    assert result_df.columns[:4] == docs_df.columns[:4]
    assert collect_sorted(
        result_df, "doc_id", "n_words", "n_hit", "n_near", "item_ids", "contaminated"
    ) == [
        *[(None, 0, 0, 0, [], False)] * 2,
        *[(None, 14, 14, 14, [9, 10], True)] * 2,
        (0, 280, 14, 14, [9, 10], True),
        (1, 281, 14, 14, [9, 10], False),
        (2, 15, 0, 15, [], False),
        (3, 200_014, 14, 14, [9, 10], False),
    ]


def test_stored_index_is_reusable_across_benchmarks(spark, folder):
    docs_df = documents(spark, ["One two three.", "two, THREE four"])
    assert build_index(docs_df, folder).postings.count() == 6
    for items, expected_hits in [
        ([(1, "two three")], [2, 2]),
        ([(1, "four")], [0, 1]),
        ([], [0, 0]),
    ]:
        benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
        result_df = with_contamination(
            docs_df, benchmark_df, index=PositionalIndex.read(spark, folder)
        )
        assert collect_sorted(result_df, "doc_id", "n_hit") == list(
            enumerate(expected_hits)
        )


def test_handles_document_containing_entire_benchmark_with_shared_window(spark):
    items = [(i, f"{prose(0, 13)} question{i}") for i in range(10_000)]
    docs_df = documents(spark, [" ".join(text for _, text in items), prose(0, 13)])
    result_df = with_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    counts_df = result_df.selectExpr(
        "doc_id", "n_hit", "size(item_ids)", "size(matches)"
    )
    assert collect_sorted(counts_df) == [
        (0, 140_000, 10_000, 20_000),
        (1, 13, 10_000, 1),
    ]


def test_avoids_postings_join_fan_out_when_no_term_is_rare(spark, monkeypatch):
    joined_dfs = []

    def spy_broadcast_lookup(df, lookup_df, join_key):
        joined_dfs.append(store(broadcast_lookup(df, lookup_df, join_key)))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "broadcast_lookup", spy_broadcast_lookup)
    items = [(i, prose(1000 + i, 32, vocabulary=10)) for i in range(200)]
    docs_df = documents(
        spark, [*(prose(i, 1000, vocabulary=10) for i in range(100)), items[7][1]]
    )
    matches_df = BenchmarkSearch(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), slop=0
    ).matches()
    assert collect_sorted(matches_df) == [
        (100, start, start + 13, 0, [7]) for start in range(20)
    ]
    assert (
        max(df.count() for df in joined_dfs) < 2 * 100_000
    ), "not 10,000 postings per window"
