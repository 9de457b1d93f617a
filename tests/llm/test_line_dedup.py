"""Test the perfect hash, and both line deduplication modes against a dict-based reference."""

from random import Random

import numpy as np
import pytest

from intentscope.llm.line_dedup import build_line_index, drop_repeated_lines
from intentscope.llm.perfect_hash import PerfectHash
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    ascii_lower,
    make_edge_case_texts,
    documents,
    physical_plan,
)

FOOTER = "This footer is everywhere."
parametrize_load_modes = pytest.mark.parametrize(
    "load_in_workers", [True, False], ids=["in place", "at shards"]
)


def dedup_key(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64)
    high, low = keys // 7, keys % 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


@parametrize_load_modes
def test_keeps_duplicate_lines_only_in_first_document(spark, load_in_workers):
    rng = Random(0)
    line_pool = [FOOTER, f" {FOOTER.upper()}\r", "", "nine char", "ten chars!"]
    line_pool += ["é" * 9, "é" * 10, "É" * 10]
    line_pool += [f"line number {n}" for n in range(400)]
    texts = [
        "\n".join(rng.choices(line_pool[: 8 + 2 * n], k=n % 9)) for n in range(200)
    ]
    texts += [
        *make_edge_case_texts(40),
        *make_edge_case_texts(40),
        "\n".join(line_pool * 200),
    ]
    first_doc_ids, expected = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(dedup_key(x)) < 10
            or first_doc_ids.setdefault(dedup_key(x), doc_id) == doc_id
        ]
        expected.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )

    docs = documents(spark, texts)
    index = build_line_index(docs, shard_lines=20)
    result_df = drop_repeated_lines(docs, index, load_in_workers=load_in_workers)
    assert index.shards > 10
    assert (
        collect_sorted(result_df, "doc_id", "n_lines", "n_dropped", "clean_text")
        == expected
    )


@parametrize_load_modes
def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, load_in_workers):
    schema = "doc_id bigint, text string, dropped int, value int, n_lines string"
    null_id_text = "Only rows without an id have this."
    texts = [
        (-4, f"{FOOTER}\n{FOOTER}"),
        (3, FOOTER),
        (None, FOOTER),
        (None, null_id_text),
    ]
    docs = make_df(spark, schema, [(*pair, 1, 2, "old") for pair in texts * 2])
    result_df = drop_repeated_lines(docs, load_in_workers=load_in_workers)
    assert result_df.columns == [
        *docs.columns[:4],
        "clean_text",
        "n_lines",
        "n_dropped",
    ]
    expected_distinct = [(None, ""), (None, null_id_text), texts[0], (3, "")]
    assert collect_sorted(result_df, "doc_id", "clean_text") == [
        row for row in expected_distinct for _ in range(2)
    ]


def test_new_documents_probe_existing_index_without_shuffle(spark, folder):
    rare_line = "A line of just two documents."
    indexed_texts = [f"{FOOTER}\n{rare_line}"] * 2 + [
        f"{FOOTER}\nknown line {n}" for n in range(500)
    ]
    index = build_line_index(documents(spark, indexed_texts), folder)
    unseen_text = "\n".join(f"unknown line {n}" for n in range(5000))
    new_docs = documents(spark, [(1000, f"{FOOTER}\n{rare_line}\n{unseen_text}")])
    for min_documents, expected_text in [
        (1, unseen_text),
        (3, f"{rare_line}\n{unseen_text}"),
    ]:
        result_df = drop_repeated_lines(
            new_docs, index, min_documents, load_in_workers=True
        )
        assert collect_sorted(result_df, "clean_text") == [(expected_text,)]
        assert "Exchange" not in physical_plan(result_df)
    assert "REBALANCE" in physical_plan(
        drop_repeated_lines(new_docs, index)
    ), "sharded unless asked"
