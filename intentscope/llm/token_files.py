"""Store a corpus as one stream of token ids, in packed files that support random access.

The stream is the concatenation of a folder's ``.pfor`` files in file name order, and no document
spans two files. Each file has the following little-endian layout:

    blocks      128 token ids each, encoded as described in ``pfor``
    index       the offset of every block and the end offset of the last, 8 bytes each
    documents   per document: id (8 bytes), token count (8) and null-id flag (1)
    footer      block count and document count (8 bytes each), and ``PFORTOK1``

The Parquet table ``manifest`` lists the files with their offsets in the stream. It is written last,
so its presence marks the folder as complete.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr
from tokenizers import Tokenizer

from intentscope.llm import pfor
from intentscope.llm.batches import (
    WorkerLocal,
    arrow_schema,
    lengths_to_offsets,
    slices,
    unnest,
)
from intentscope.llm.frames import store
from intentscope.llm.pieces import (
    ID_TYPE,
    PiecewiseEncoder,
    read_tokenizer,
    starts_word,
)
from intentscope.llm.text import document_key, sanitize_text
from intentscope.session import write_and_read
from intentscope.sources.folders import StoragePath
from intentscope.sources.task_files import (
    create_empty_dir,
    open_file,
    part_file_name,
    published,
    repartition_files,
)

_MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("unnamed", "?")])
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
# Encoding larger chunks reduces the number of word cache lookups.
_ENCODE_BYTES = 16 << 20
_READ_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = 90,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize all texts, append ``eos_id`` to each and write them in ascending ``doc_id`` order.

    ``path`` must be new or empty. Files roll over soon after reaching ``file_bytes``.
    Returns the manifest: ``file``, ``n_documents``, ``n_tokens`` and ``start``.

    A null or empty text encodes to just ``eos_id``. Every row is written, including duplicates,
    with null ids last. Other columns are ignored. Empty input produces only a manifest.
    """
    spark = docs.sparkSession
    folder = create_empty_dir(spark, path)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    encoder = WorkerLocal(
        spark, partial(HuggingFaceEncoder, read_tokenizer(tokenizer_file))
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chain.from_iterable(
            slices(batch, _ENCODE_BYTES) for batch in batches
        ):
            ids, offsets = unnest(encoder.get().encode(chunk["text"]))
            documents = np.empty(len(chunk), _DOCUMENT_DTYPE)
            documents["doc_id"] = chunk["doc_id"].fill_null(0)
            documents["n_tokens"] = np.diff(offsets) + 1
            documents["unnamed"] = chunk["doc_id"].is_null()
            yield documents, np.insert(ids.to_numpy(), offsets[1:], eos_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode_batches(batches)
        for file_index, first_chunk in enumerate(chunks):
            name = part_file_name(file_index, ".pfor")
            with published(f"{folder}/{name}") as file:
                sizes = _write_token_file(
                    file, chain([first_chunk], chunks), percentile, file_bytes
                )["n_tokens"]
            yield pa.record_batch([[name], [len(sizes)], [sizes.sum()]], schema)

    keyed = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    keyed = keyed.select("key.doc_id", "key.text_hash", "text")
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_stats = store(
        sorted_docs.select("doc_id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    # This unpartitioned window processes only one row per file.
    manifest = file_stats.withColumn(
        "start", expr("sum(n_tokens) OVER (ORDER BY file) - n_tokens")
    )
    return write_and_read(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes``.

    ``start`` is the stream offset, and ``token_bytes`` holds the ids as little-endian uint32.
    """
    folder = StoragePath(spark, path).uri()
    columns = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"
    schema = arrow_schema(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                for doc_ids, starts, ids in TokenFile(file).scan():
                    sizes, starts = np.diff(starts), starts[:-1] + entry["start"]
                    yield pa.record_batch([doc_ids, starts, sizes, ids], schema)

    manifest = spark.read.schema("file string, start bigint").parquet(
        f"{folder}/manifest"
    )
    return repartition_files(manifest).mapInArrow(read_partition, columns)


class TokenFile:
    """Token file reader. ``starts`` holds the offsets of its ``documents``, plus the end offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a whole token file")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(
            index_bytes + table_bytes, footer_offset - index_bytes - table_bytes
        )
        self._file = file
        self._index = np.frombuffer(metadata, _OFFSET_DTYPE, n_blocks + 1)
        self.documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, n_documents, index_bytes
        )
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, fetching only the blocks that contain them."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(
                f"the file has {self.starts[-1]} ids, not {start} to {end}"
            )
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._index[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.unpack(data, offsets - offsets[0])[
            offset_in_block : offset_in_block + end - start
        ]

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, list[bytes]]]:
        """Yield document ids, offsets and token ids in batches of about a million tokens."""
        batch_starts = np.unique(self.starts[:-1] // _READ_TOKENS, return_index=True)[1]
        for first, last in pairwise([*batch_starts, len(self.documents)]):
            documents = self.documents[first:last]
            starts = self.starts[first : last + 1]
            ids = np.split(self.read(starts[0], starts[-1]), starts[1:-1] - starts[0])
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["unnamed"].copy()
            )
            yield doc_ids, starts, [doc_tokens.tobytes() for doc_tokens in ids]


def _write_token_file(
    file: pa.NativeFile,
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    percentile: float,
    file_bytes: int,
) -> np.ndarray:
    """Write ``(documents, ids)`` chunks until the file is full, and return its document table."""
    block_sizes = []
    tables = []
    buffered_ids = np.empty(0, ID_TYPE)

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = pfor.pack(ids, percentile)
        file.write(data)
        block_sizes.append(np.diff(offsets))

    for documents, ids in chunks:
        ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        tables.append(documents)
        if file.tell() >= file_bytes:
            break
    write_blocks(buffered_ids)
    index = lengths_to_offsets(np.concatenate(block_sizes))
    table = np.concatenate(tables)
    file.write(index.astype(_OFFSET_DTYPE).tobytes() + table.tobytes())
    file.write(struct.pack(_FOOTER_FORMAT, len(index) - 1, len(table), _MAGIC))
    return table


class HuggingFaceEncoder:
    """Encode texts with the ``tokenizers`` library, without special tokens, truncation or padding.

    A plain byte-level tokenizer has known split points, so each distinct word is encoded only
    once. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = None
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._pieces = PiecewiseEncoder(starts_word, self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces:
            return self._pieces.encode(texts)
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in batches, since a tokenizer call costs as much as encoding a word.

        Pieces are concatenated only where the tokenizer would split them again.
        """
        data = b"".join(pieces)
        starts = lengths_to_offsets(list(map(len, pieces)))
        is_batch_start = np.append(
            ~starts_word(np.frombuffer(data, np.uint8))[starts[:-1]], True
        )
        is_batch_start[::64] = True
        texts = (
            data[start:end].decode()
            for start, end in pairwise(starts[is_batch_start].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode_text, texts)), ID_TYPE)
        offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
            * ID_TYPE.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        spec["normalizer"] is None
        and all(pre_tokenizer.get(name) == value for name, value in expected.items())
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" ,.")
            and not any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in spec["added_tokens"]
        )
    )
