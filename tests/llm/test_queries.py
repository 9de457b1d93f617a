"""Test the corpus queries on sample data, edge cases and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from intentscope.llm import corpus, queries
from tests.builders import collect_sorted
from tests.compare import assert_same_table, run_sql
from tests.llm.corpora import make_edge_case_texts, load_reference_tokenizer
from tests.llm.test_fill_in_middle import reference_fill_in_middle
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_simhash import fingerprint

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES_WITH_SQL = {
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.warc_captures: queries.WARC_CAPTURES_SQL,
    queries.benchmark_decontamination: queries.BENCHMARK_DECONTAMINATION_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.simhash_near_dedup,
    queries.quality_rules,
    queries.packed_token_ids,
    queries.language_id,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.shingle_jaccard_groups,
    queries.fill_in_middle_round_trip,
]


@pytest.fixture(scope="module")
def folders(sample_tables, tmp_path_factory):
    """Write two copies of the sample tables: one with edge-case texts appended and one empty."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    texts = [*make_edge_case_texts(40), *[" ".join(make_edge_case_texts(30)[1:])] * 3]
    for name in TABLES:
        table = pq.read_table(f"{sample_tables}/{name}.parquet")
        rows = [
            {table.column_names[0]: -n, "text": x, "html": x}
            for n, x in enumerate(texts, 1)
        ]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]),
            edge_case_dir / f"{name}.parquet",
        )
        pq.write_table(table.slice(0, 0), empty_dir / f"{name}.parquet")
    return {"awkward": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def texts(folders):
    rows = (
        pq.read_table(f"{folders['awkward']}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folders, query):
    expected = run_sql(folders["awkward"], QUERIES_WITH_SQL[query])
    assert_same_table(query(spark, folders["awkward"]).toArrow(), expected)


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_fingerprints_are_sixteen_hex_digits(spark, folders, texts):
    actual = collect_sorted(
        queries.simhash_near_dedup(spark, folders["awkward"]), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{fingerprint(text):016x}") for doc_id, text in texts.items()
    ]


def test_token_checksums_match_reference_tokenizer(spark, folders, texts):
    encodings = load_reference_tokenizer(corpus.BYTE_TOKENIZER).encode_batch(
        list(texts.values())
    )
    token_ids = [
        np.array([*encoding.ids, corpus.END_OF_DOCUMENT], "<u4")
        for encoding in encodings
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(texts, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )
    assert (
        collect_sorted(queries.packed_token_ids(spark, folders["awkward"])) == expected
    )


def test_round_trip_digests_match_reference_tokenizer(spark, folders, texts):
    tokenizer = load_reference_tokenizer(corpus.WORD_TOKENIZER)
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, folders["awkward"])) == expected


def test_jaccard_groups_match_brute_force(spark, folders, texts):
    expected = brute_force_clusters(
        list(texts.items()), shingle_words=3, min_percent=90
    )
    assert (
        collect_sorted(queries.shingle_jaccard_groups(spark, folders["awkward"]))
        == expected
    )


def test_fill_in_middle_digests_match_reference(spark, folders, texts):
    expected = []
    for doc_id, text in texts.items():
        output, form, n_tokens, *lengths = reference_fill_in_middle(doc_id, text)
        expected.append(
            (doc_id, n_tokens, form, *lengths, sha256(output), sha256(text))
        )
    assert (
        collect_sorted(queries.fill_in_middle_round_trip(spark, folders["awkward"]))
        == expected
    )
