"""Test PFOR blocks and token files with round trips and against the reference tokenizer."""

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from intentscope.llm import pfor
from intentscope.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from intentscope.llm.pieces import read_tokenizer
from intentscope.llm.token_files import (
    HuggingFaceEncoder,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    load_reference_tokenizer,
    prose,
)


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0),
)
def test_pfor_round_trip_is_lossless(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, count) >> rng.choice([0, 0, 0, 5, 20], count)
    values += rng.integers(0, 2**32 - values.max(initial=0))
    assert (
        pfor.unpack(*pfor.pack(values, percentile))[:count].tolist() == values.tolist()
    )


def test_pfor_block_matches_documented_layout():
    values = np.array([1000, 1003, 1001, 1002] * 32)
    values[5] = 1000 + (0x1234 << 2) + 3
    data, offsets = pfor.pack(values)
    header = struct.pack("<IBBB", 1000, 2, 1, 2)
    exception = bytes([5, 0x34, 0x12])
    assert data.tobytes() == header + bytes([0b10_01_11_00]) * 32 + exception
    assert offsets.tolist() == [0, 42]
    with pytest.raises(ValueError, match="sizes"):
        pfor.unpack(data, np.array([0, 41]))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    encoder = HuggingFaceEncoder(read_tokenizer(name))
    tokenizer = load_reference_tokenizer(name)
    for batch in (
        make_edge_case_texts(3000),
        make_edge_case_texts(3000, seed=1),
        [""],
        ["word"],
        ["word"],
    ):
        texts = [text or "" for text in batch]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, folder):
    sorted_rows = [
        (-(2**63), "first"),
        *enumerate(make_edge_case_texts(300)),
        *[(400, "twice")] * 2,
        *((500 + n, prose(n, 700_000, vocabulary=50)) for n in range(3)),
        (2**63 - 1, ""),
        (None, "no id"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    docs = make_df(
        session,
        "doc_id bigint, text string, key int",
        [(*r, 0) for r in sorted_rows[::-1]],
    )
    manifest = write_token_files(
        docs, f"{folder}/a b%20", BYTE_TOKENIZER, 2, file_bytes=1
    )
    assert manifest.count() > 1

    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = []
    start = 0
    for doc_id, text in sorted_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((start, doc_id, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    tokens_df = read_token_files(spark, f"{folder}/a b%20")
    assert (
        collect_sorted(tokens_df, "start", "doc_id", "n_tokens", "token_bytes")
        == expected
    )


def test_index_supports_random_access_range_reads(spark, folder):
    text = prose(0, 2000)
    write_token_files(documents(spark, [text]), folder, BYTE_TOKENIZER, 2)
    ids = [*load_reference_tokenizer(BYTE_TOKENIZER).encode(text).ids, 2]
    (path,) = Path(folder).glob("*.pfor")
    assert path.stat().st_size < 0.55 * np.array(ids, "<u4").nbytes
    token_file = TokenFile(pa.BufferReader(path.read_bytes()))
    for start, end in [(0, 0), (0, 1), (127, 129), (128, 256), (1000, len(ids))]:
        assert token_file.read(start, end).tolist() == ids[start:end]
    with pytest.raises(IndexError):
        token_file.read(0, len(ids) + 1)
    with pytest.raises(ValueError, match="whole"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [text]), folder, BYTE_TOKENIZER, 2)
