"""Test byte-pair encoding and decoding against the tokenizers library."""

import json

import pyarrow as pa
import pytest

from intentscope.llm.bpe import (
    BytePairTokenizer,
    decode_documents,
    encode_documents,
    merge_symbols,
)
from intentscope.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from intentscope.llm.pieces import PiecewiseEncoder, read_tokenizer, starts_word
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import make_edge_case_texts, load_reference_tokenizer, prose

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


def assert_matches_reference(name, texts):
    tokenizer = BytePairTokenizer(read_tokenizer(name))
    reference = load_reference_tokenizer(name)
    encoded = tokenizer.encode(pa.array(texts))
    for text, token_ids, decoded in zip(
        texts, encoded.to_pylist(), tokenizer.decode(encoded).to_pylist()
    ):
        assert token_ids == reference.encode(text, add_special_tokens=False).ids, ascii(
            text
        )
        assert decoded.decode() == reference.decode(
            token_ids, skip_special_tokens=False
        )


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 23): (2, 123), (7, 7): (3, 77)}
    assert merge_symbols([1, 2, 3], merges) == [123]
    assert merge_symbols([1, 2, 1, 2, 3, 3], merges) == [12, 123, 3]
    assert merge_symbols([7, 7, 7], merges) == [77, 7]
    assert merge_symbols([], merges) == []


@parametrize_tokenizers
def test_matches_reference_on_edge_cases_and_long_words(name):
    texts = [text or "" for text in make_edge_case_texts(5000)]
    long_texts = ["a" * 100_001, "!?" * 50_000, " " * 50_000, "inthe" * 20_000]
    assert_matches_reference(name, texts + long_texts)


@parametrize_tokenizers
def test_matches_reference_across_unicode_code_points(name):
    code_points = [*range(0xD800), *range(0xE000, 0x20400), *range(0x2EB00, 0x32400)]
    samples = [f"a{chr(code_point)}̣a{chr(code_point)}!" for code_point in code_points]
    assert_matches_reference(
        name, [" ".join(samples[i : i + 16]) for i in range(0, len(samples), 16)]
    )


def test_full_piece_cache_does_not_change_token_ids():
    def encode_as_lengths(pieces):
        return [len(piece).to_bytes(4, "little") for piece in pieces]

    encoder = PiecewiseEncoder(starts_word, encode_as_lengths, memory_bytes=1)
    for _ in range(2):
        assert encoder.encode(pa.array(["a bb  a", "", " a"])).to_pylist() == [
            [1, 3, 3],
            [],
            [2],
        ]


def test_encodes_documents_row_by_row(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "It's  ÉTÉ")] * 2,
        (3, prose(0, 1_200_000, vocabulary=9)),
    ]
    schema = "doc_id int, text string, inputs int, token_ids int"
    docs_df = make_df(spark, schema, [(*row, 5, 6) for row in rows])
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    expected = [(doc_id, 5, reference.encode(text or "").ids) for doc_id, text in rows]
    assert (
        collect_sorted(encode_documents(docs_df, WORD_TOKENIZER).drop("text"))
        == expected
    )
    round_trip_df = encode_documents(docs_df, BYTE_TOKENIZER, decode=True)
    assert round_trip_df.filter("decoded = coalesce(text, '')").count() == len(rows)


@parametrize_tokenizers
def test_decoding_skips_invalid_ids_and_replaces_malformed_utf8(spark, name):
    rows = [
        (0, None),
        (1, []),
        (2, [None, -1, 300, 10**6, 301]),
        (3, [127, 64, 158, 222]),
    ]
    decoded_df = decode_documents(
        make_df(spark, "n int, token_ids array<bigint>", rows), name
    )
    valid_ids = [[], [], [300, 301], rows[3][1]]
    expected = map(load_reference_tokenizer(name).decode, valid_ids)
    assert collect_sorted(decoded_df, "n", "decoded") == list(enumerate(expected))


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder", "model"])
def test_rejects_unsupported_tokenizer_config(part):
    unsupported_config = json.loads(read_tokenizer(BYTE_TOKENIZER)) | {
        part: {"type": "Other"}
    }
    with pytest.raises(ValueError, match="unsupported"):
        BytePairTokenizer(json.dumps(unsupported_config))
