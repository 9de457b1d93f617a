"""Test the automata, and spelling variant groups against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations, product
from os.path import commonprefix
from random import Random

import pytest

from intentscope.llm import automata
from intentscope.llm.spelling import group_variants, near_pairs, word_occurrences
from tests.builders import make_df, collect_sorted


def is_one_edit_apart(left, right):
    left, right = sorted((left, right), key=len)
    prefix_length = len(commonprefix((left, right)))
    return (
        left != right
        and right[prefix_length + 1 :]
        == left[prefix_length + (len(left) == len(right)) :]
    )


def brute_force_corrections(counts, min_length=5, min_count=3, find_neighbours=None):
    counts = {
        w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count
    }
    find_neighbours = find_neighbours or (
        lambda word, words: [w for w in words if is_one_edit_apart(word, w)]
    )
    neighbours = {word: find_neighbours(word, counts) for word in counts}
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word in sorted(counts)
    ]


def make_random_words(seed, count, alphabet, lengths):
    rng = Random(seed)
    sizes = rng.choices(lengths, k=count)
    return sorted({"".join(rng.choices(alphabet, k=size)) for size in sizes})


def test_acceptor_is_minimal_and_maps_words_to_ranks():
    word_lists = [make_random_words(seed, 150, "ab😀", range(6)) for seed in range(3)]
    acceptor = automata.Acceptor()
    for words, initial_state in zip(word_lists, map(acceptor.add, word_lists)):
        assert acceptor.sizes[initial_state] == len(words)
        for expected_rank, word in enumerate(words):
            state, rank = initial_state, 0
            for symbol in [*word, automata.END]:
                state, rank_offset = acceptor.arcs[state][symbol]
                rank += rank_offset
            assert rank == expected_rank
    suffix_sets = {
        frozenset(other[n:] for other in words if other.startswith(word[:n]))
        for words in word_lists
        for word in words
        for n in range(len(word) + 1)
    }
    assert len(acceptor.arcs) == len(suffix_sets) + 1


def test_composition_accepts_each_single_edit_pair_once():
    shorter = make_random_words(0, 60, "abc", [4])
    longer = make_random_words(1, 150, "abc", [5])
    acceptor = automata.Acceptor()

    def get_accepted_pairs(edit, targets):
        pairs = automata.accepted_pairs(
            acceptor, acceptor.add(shorter), edit, acceptor.add(targets)
        )
        return sorted((shorter[left], targets[right]) for left, right in pairs)

    insertion_pairs = [
        pair for pair in product(shorter, longer) if is_one_edit_apart(*pair)
    ]
    substitution_pairs = [
        pair for pair in combinations(shorter, 2) if is_one_edit_apart(*pair)
    ]
    assert get_accepted_pairs(automata.TO_REPLACE, shorter) == substitution_pairs
    assert get_accepted_pairs(automata.TO_INSERT_OR_APPEND, longer) == insertion_pairs
    assert get_accepted_pairs(automata.TO_INSERT, longer) == [
        (a, b) for a, b in insertion_pairs if b[:-1] != a
    ]


@pytest.mark.parametrize("max_partition", [10_000, 8])
def test_near_pairs_are_found_once_regardless_of_partition_splits(spark, max_partition):
    words = make_random_words(0, 700, "aaab😀", range(1, 9))
    words += [f"{'z' * 20}{word}" for word in words[:40]]
    words += ["q" * 3000, "q" * 3001, f"{'q' * 1500}é{'q' * 1499}"]
    words_df = make_df(
        spark, "word string, n int", [(word, len(word)) for word in words]
    )
    actual = near_pairs(words_df, max_partition).collect()
    assert all(
        (row.n, row.other_n) == (len(row.word), len(row.other)) for row in actual
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted((row.word, row.other))) for row in actual) == expected


def test_corrections_and_roots_match_brute_force(spark):
    rng = Random(0)
    words = make_random_words(1, 500, "abéÿ", [4, 5, 6])
    counts = {word: rng.choice([2, 3, 3, 5, 6, 12]) for word in words}
    counts |= {f"chain{'s' * n}": 3 << n for n in range(6)} | {"lonely": 3, "": 9}
    rows = [(word, 1, "x") for word in [*Counter(counts).elements(), None, None, None]]
    actual = collect_sorted(
        group_variants(make_df(spark, "word string, n int, form string", rows))
    )
    assert actual == brute_force_corrections(counts)
    assert ("chain", "chains", "chainsssss", 3, 1, 6) in actual


def test_word_occurrences_handles_edge_case_documents(spark):
    texts = [(1, "Café×ÉTÉ, l'Œuf_A1b"), (2, None), (3, ""), (4, "Ab " * 300_000)]
    texts += [(None, "x")] * 2
    docs = make_df(
        spark, "doc_id int, text string, word int", [(*pair, 0) for pair in texts]
    )
    expected_counts = {
        "a": 1,
        "ab": 300_000,
        "b": 1,
        "café×ÉtÉ": 1,
        "l": 1,
        "uf": 1,
        "x": 2,
    }
    assert (
        dict(collect_sorted(word_occurrences(docs).groupBy("word").count()))
        == expected_counts
    )
    assert group_variants(word_occurrences(docs.limit(0))).collect() == []
