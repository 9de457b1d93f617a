"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from intentscope.llm import simhash
from intentscope.llm.components import find_connected_components
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_texts,
    documents,
    physical_plan,
    prose,
    words_of,
)


def fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(a, b, distance=3):
    return ((a ^ b) % 2**64).bit_count() <= distance


def test_fingerprints_and_components_match_brute_force(spark):
    rng = Random(0)
    texts = [*make_edge_case_texts(60), prose(1, 20_000), "a " * 700]
    for seed in range(6):
        words = prose(seed, 300).split()
        for _ in range(25):
            words[rng.randrange(300)] = "edited"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_components(ids, edges)
    assert any(
        not is_within_hamming_distance(fingerprints[n], fingerprints[component_ids[n]])
        for n in ids
    ), "no group is a chain"

    result_df = simhash.near_duplicate_groups(documents(spark, texts))
    rows = collect_sorted(
        result_df, "doc_id", "fingerprint", "component_id", "is_first"
    )
    expected = [
        (n, fingerprints[n], component_ids[n], component_ids[n] == n) for n in ids
    ]
    assert [(n, signed % 2**64, *rest) for n, signed, *rest in rows] == expected


@pytest.mark.parametrize(("distance", "max_cell"), [(3, 1024), (3, 40), (6, 300)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, max_cell):
    rng = Random(1)
    centre = rng.getrandbits(64)
    neighbours = {
        centre ^ sum(1 << b for b in rng.sample(range(64), n % 9)) for n in range(700)
    }
    fingerprints = (
        np.array([*neighbours, 0, 2**64 - 1], np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    spanning_edges = set(
        collect_sorted(
            simhash.spanning_links(fingerprints_df, distance, max_cell=max_cell)
        )
    )
    all_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(a, b, distance)
    ]
    assert reference_components(fingerprints, spanning_edges) == reference_components(
        fingerprints, all_edges
    )
    assert len(spanning_edges) < len(all_edges)


@pytest.mark.parametrize("task_links", [20, 1000])
def test_each_long_chain_forms_one_component_regardless_of_task_size(spark, task_links):
    edges = [(n, n + 1) for n in range(-200, 200) if n]
    actual = collect_sorted(
        find_connected_components(
            make_df(spark, "source long, target long", edges), task_links
        )
    )
    assert [node for node, _ in actual] == list(range(-200, 201))
    assert len({(node > 0, component) for node, component in actual}) == 2
    assert actual[0][1] != actual[-1][1]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(0, 50), prose(1, 50)
    schema = "doc_id bigint, text string, fingerprint string, document int, `a.b` int"
    rows = [
        (None, text, "no id", 0, 0),
        (7, text.upper(), "copy", 0, 0),
        (5, text, "tie b", 0, 0),
        *[(5, text, "tie a", 0, 0)] * 2,
        (5, prose(2, 50), "same id", None, 0),
        *[(None, other_text, "alone", 0, 0)] * 2,
        (9, None, "null", 0, 0),
        (10, " ", "blank", 0, 0),
    ]
    docs = make_df(spark, schema, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        "Exchange" not in physical_plan(deduplicated_df).partition("Join")[0]
    ), "texts are shuffled twice"
    assert collect_sorted(deduplicated_df, "fingerprint") == [
        ("alone",),
        ("null",),
        ("same id",),
        ("tie a",),
    ]
