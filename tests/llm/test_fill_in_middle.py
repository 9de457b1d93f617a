"""Test the learned index against exact token offsets, and FIM splits against plain slicing."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from intentscope.llm import rank_index
from intentscope.llm.fill_in_middle import (
    fill_in_middle,
    restore_text,
    with_boundary_index,
)
from intentscope.llm.frames import store
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import make_edge_case_texts, documents, physical_plan, prose

OUTPUT_COLUMNS = ["output", "form", "n_tokens", "prefix_chars", "middle_chars"]
TOKEN_PATTERN = r"[A-Za-z]+|[^A-Za-z]"


def reference_fill_in_middle(doc_id, text, seed=1, percent=90, spm_percent=20):
    text = text or ""
    tokens = re.findall(TOKEN_PATTERN, text)
    digest = hashlib.sha256(
        f"{seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return text, "plain", len(tokens), None, None
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:low], tokens[low:high], tokens[high:])
    )
    if draws[3] % 100 < spm_percent:
        return (
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            "spm",
            len(tokens),
            len(prefix),
            len(middle),
        )
    return (
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        "psm",
        len(tokens),
        len(prefix),
        len(middle),
    )


@pytest.mark.parametrize("max_error", [0, 3, 127])
def test_segments_stay_within_error_bound(max_error):
    lengths = np.random.default_rng(0).choice(
        [1, 5, 9, 70_000], 20_000, p=[0.5, 0.3, 0.199, 0.001]
    )
    offsets = np.r_[0, lengths.cumsum()]
    knot_ranks, knot_offsets, residuals = rank_index.fit(offsets, max_error)
    predicted = np.interp(np.arange(len(offsets)), knot_ranks, knot_offsets)
    assert np.abs(predicted - offsets).max() < max_error + 1
    assert len(residuals) == len(offsets)
    assert len(knot_ranks) < 400 or max_error < 127


def test_uniform_offsets_use_one_segment_and_max_error_must_fit_in_a_byte():
    assert rank_index.fit(np.arange(0, 3_000_000, 3), 0)[0].tolist() == [0, 999_999]
    with pytest.raises(ValueError, match="byte"):
        rank_index.fit(np.arange(3), 128)


def test_index_returns_exact_token_boundaries(spark):
    texts = [
        *make_edge_case_texts(60),
        "a",
        "@[`{",
        f"{prose(0, 500)} {'x' * 90_000}字{prose(1, 500)}",
    ]
    indexed_df = with_boundary_index(documents(spark, texts), max_error=2)
    index = col("boundaries")
    ranks = sequence(lit(0), rank_index.last_rank(index))
    result_df = indexed_df.select(
        "doc_id", transform(ranks, lambda rank: rank_index.offset_of(index, rank))
    )
    token_ends = (
        [token.end() for token in re.finditer(TOKEN_PATTERN, text or "")]
        for text in texts
    )
    assert collect_sorted(result_df) == [
        (doc_id, [0, *ends]) for doc_id, ends in enumerate(token_ends)
    ]


def test_output_matches_reference_and_round_trips(spark):
    sentinel_like_texts = ["<P", "a<S>b", "<M>", "<<S<P>", "S><M", "< P>"] * 5
    texts = [
        *make_edge_case_texts(300),
        *sentinel_like_texts,
        prose(0, 400_000),
        "é" * 300_000,
    ]
    pairs = [*enumerate(texts), (-(2**63), "a b c"), (1000, "tied")]
    pairs += [(1000, "x y"), (None, "u v")] * 2
    schema = "doc_id bigint, text string, boundaries int, inputs int, FORM int"
    result_df = fill_in_middle(
        make_df(spark, schema, [(*pair, 1, 2, 3) for pair in pairs])
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "boundaries",
        "inputs",
        *OUTPUT_COLUMNS,
    ]
    assert "Exchange" not in physical_plan(result_df)
    restored_text = restore_text(col("output"), col("form"))
    rows = result_df.select("doc_id", restored_text, *OUTPUT_COLUMNS).collect()
    assert rows == [
        (doc_id, text or "", *reference_fill_in_middle(doc_id, text))
        for doc_id, text in pairs
    ]
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_stored_index_is_reusable_across_seeds_without_python_udfs(spark):
    texts = [prose(n, 300) for n in range(40)]
    indexed_df = store(with_boundary_index(documents(spark, texts)))
    result_df = fill_in_middle(
        indexed_df, seed=7, percent=50, spm_percent=100, index="boundaries"
    )
    assert "Python" not in physical_plan(result_df)
    expected = [
        (n, *reference_fill_in_middle(n, text, 7, 50, 100))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted(result_df, "doc_id", *OUTPUT_COLUMNS) == expected
