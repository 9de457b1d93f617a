"""Test the Jaccard join against a brute-force all-pairs comparison, and check how it scales."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from intentscope.llm import jaccard, tiles
from intentscope.llm.jaccard import jaccard_join
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_texts,
    documents,
    prose,
    words_of,
)


def shingles(text, size):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def reference_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_clusters(docs, shingle_words, min_percent):
    shingle_sets = {doc_id: shingles(text, shingle_words) for doc_id, text in docs}

    def meets_threshold(pair):
        left, right = map(shingle_sets.get, pair)
        overlap = len(left & right)
        return overlap and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = reference_components(
        shingle_sets, filter(meets_threshold, combinations(shingle_sets, 2))
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in component_ids.items()
    )


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        word = f"e{rng.randrange(9)}"
        words[position : position + rng.randrange(2)] = [word] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_texts(seed):
    """Generate near-threshold clusters, sliding-window chains, nested and low-vocabulary texts."""
    rng = Random(seed)
    texts = make_edge_case_texts(40, seed) * 2
    for size in (30, 70, 160):
        texts += [edited(rng, prose(size, size), rng.randrange(7)) for _ in range(60)]
    texts += [" ".join(prose(1, 400).split()[3 * n : 3 * n + 80]) for n in range(60)]
    texts += [prose(2, size) for size in (1, 2, 3, 4, 11, 12, 20, 22, 25)]
    texts += [prose(n, rng.randrange(3, 30), vocabulary=2) for n in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("words", "percent", "orders", "block"), [(3, 90, 3, 4), (5, 80, 2, 512)]
)
def test_groups_and_links_match_brute_force(spark, words, percent, orders, block):
    docs = make_near_duplicate_texts(words)
    result = jaccard_join(documents(spark, docs), words, percent, orders, block)
    actual = collect_sorted(
        result.groups, "doc_id", "n_shingles", "component_id", "copy_of"
    )
    assert [row[:3] for row in actual] == brute_force_clusters(docs, words, percent)

    sets = [shingles(text, words) for _, text in docs]
    links = collect_sorted(result.links)
    assert len(links) > 100
    for left, right, overlap, union in links:
        assert (overlap, union) == (
            len(sets[left] & sets[right]),
            len(sets[left] | sets[right]),
        )
        assert union > overlap >= percent * union / 100
    assert all(
        sets[doc_id] == sets[canonical_id] for doc_id, _, _, canonical_id in actual
    )
    edges = [(row[0], row[3]) for row in actual] + [link[:2] for link in links]
    assert reference_components(range(len(docs)), edges) == {
        row[0]: row[2] for row in actual
    }


def test_candidates_must_pass_prefix_filter_for_every_ordering():
    def make_block(*prefixes):
        return pa.array(
            {
                "component": id(pair),
                "size": 10,
                "prefixes": {"one": pair[0], "two": pair[1]},
            }
            for pair in prefixes
        )

    left = ([1, 2], [3, 4])
    right = [([2], [4]), ([2], [9]), ([9], [3]), ([3, 4], [1, 2])]
    candidate_mask = tiles.candidates(make_block(left), make_block(*right), 90)
    assert candidate_mask.tolist() == [[True, False, False, False]]


def test_large_cluster_needs_linear_comparisons_with_edge_case_rows(spark, monkeypatch):
    original_verify = jaccard._verify
    comparison_counts = []

    def verify_spy(block_pairs, blocks, min_percent):
        comparison_counts.append(block_pairs.count())
        return original_verify(block_pairs, blocks, min_percent)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    long_text = prose(1, 200_000)
    near_duplicates = [(100 + n, f"{prose(0, 100)} page{n}") for n in range(2_000)]
    edge_cases = [
        (1, long_text),
        (2, f"{long_text} end"),
        (None, long_text.upper()),
        (3, "tied id"),
        (3, "other text"),
    ]
    edge_cases += [(4, None), (5, " "), (6, "Other TEXT"), (None, "no id at all")] * 2
    schema = "doc_id bigint, text string, size int, node int, component_id int"
    docs = make_df(
        spark, schema, [(*pair, 0, 0, 0) for pair in near_duplicates + edge_cases]
    )
    actual = collect_sorted(
        jaccard_join(docs, block_sets=10).groups, "doc_id", "component_id"
    )
    assert actual[:-2_000] == [
        *[(None, None), (None, None), (None, 1), (1, 1), (2, 1), (3, 3), (3, 3)],
        *[(4, 4), (4, 4), (5, 5), (5, 5), (6, 3), (6, 3)],
    ]
    assert {component_id for _, component_id in actual[-2_000:]} == {100}
    assert comparison_counts[0] < 3 * 2_000 / 10 and comparison_counts[1] == 0


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 4), (5, 80, 512)])
def test_link_counts_match_brute_force(spark, words, percent, block):
    docs = make_near_duplicate_texts(percent)
    docs += [(1_000 + n, f"{prose(7, 100)} page{n % 40}") for n in range(100)]
    shingle_sets = {doc_id: shingles(text, words) for doc_id, text in docs}

    def count_links(doc_id):
        doc_set = shingle_sets[doc_id]
        candidates = (
            other
            for other_id, other in shingle_sets.items()
            if other_id != doc_id and doc_set & other
        )
        return sum(
            100 * len(doc_set & other) >= percent * len(doc_set | other)
            for other in candidates
        )

    rows = docs + docs[::7]
    result = jaccard_join(
        documents(spark, rows), words, percent, 3, block, count_links=True
    )
    actual = collect_sorted(result.groups, "doc_id", "n_links")
    assert actual == sorted((doc_id, count_links(doc_id)) for doc_id, _ in rows)
    assert actual[-1] == (1_099, 99)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, "a b"), (1, "A b"), (1, "a  B"), (2, None), (3, ""), (4, "c")],
            [(None, 2), (1, 2), (1, 2), (2, 0), (3, 0), (4, 0)],
        ),
    ],
)
def test_link_counts_handle_edge_case_rows(spark, rows, expected):
    docs = documents(spark, rows).selectExpr("*", "'old' AS n_links", "5 AS copies")
    assert (
        collect_sorted(jaccard_join(docs, count_links=True).groups, "doc_id", "n_links")
        == expected
    )
