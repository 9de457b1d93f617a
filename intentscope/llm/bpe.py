"""Byte-pair encoding and decoding from a ``tokenizer.json`` file.

The symbols of a word form a doubly linked list, and a priority queue holds the candidate merges of
adjacent symbols, ordered by rank and then position. An entry whose symbols have changed since it
was queued is stale and skipped, so a word of n bytes takes O(n log n) steps.

Only normalization and pre-tokenization are delegated to the ``tokenizers`` package. It uses
different Unicode versions than Python, and token ids must not depend on that difference.
"""

from __future__ import annotations

import json
import re
import struct
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from intentscope.llm.batches import (
    WorkerLocal,
    to_list_array,
    lengths_to_offsets,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.pieces import PiecewiseEncoder, read_tokenizer, starts_word
from intentscope.llm.text import sanitize_text

# Maps each mergeable pair of token ids to (merge rank, merged token id).
Merges = dict[tuple[int, int], tuple[int, int]]

# Pre-tokenizer regex for tokenizers that use an end-of-word suffix and drop whitespace.
_SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, if ``decode`` is set, the round-tripped text as ``decoded``.

    No special tokens are inserted, but one that appears literally in a text maps to its own id.
    Null or empty text yields no ids. Each row is encoded independently, without truncation. Other
    columns are preserved unless they share a name with an output column.
    """
    tokenizer = _create_worker_tokenizer(docs, tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.get().encode(texts)
        return [ids, tokenizer.get().decode(ids)] if decode else [ids]

    if not decode:
        return with_arrow_columns(
            docs, encode_batch, [sanitize_text()], "token_ids array<int>"
        )
    round_trip_df = with_arrow_columns(
        docs, encode_batch, [sanitize_text()], "token_ids array<int>, decoded binary"
    )
    return round_trip_df.withColumn("decoded", sanitize_text("decoded"))


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the concatenated vocabulary strings of ``token_ids``.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    tokenizer = _create_worker_tokenizer(encoded_df, tokenizer_file)
    decoded_df = with_arrow_columns(
        encoded_df,
        lambda ids: [tokenizer.get().decode(ids)],
        [col("token_ids")],
        "decoded binary",
    )
    return decoded_df.withColumn("decoded", sanitize_text("decoded"))


def _create_worker_tokenizer(
    df: DataFrame, tokenizer_file: str
) -> WorkerLocal[BytePairTokenizer]:
    factory = partial(BytePairTokenizer, read_tokenizer(tokenizer_file))
    # Fail fast on the driver if the file is unsupported, rather than in every task.
    factory()
    return WorkerLocal(df.sparkSession, factory)


def merge_symbols(symbols: list[int | None], merges: Merges) -> list[int]:
    """Apply BPE merges in rank order until none remain. Mutates ``symbols``."""
    heap = [
        (merge, position)
        for position, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # One sentinel terminates both ends of the list: it follows the last symbol and is at index -1.
    symbols.append(None)
    prev_indices = list(range(-1, len(symbols) - 1))
    next_indices = list(range(1, len(symbols) + 1))
    while heap:
        merge, left = heappop(heap)
        right = next_indices[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if left_merge := merges.get((symbols[prev_index], symbols[left])):
            heappush(heap, (left_merge, prev_index))
        if right_merge := merges.get((symbols[left], symbols[next_index])):
            heappush(heap, (right_merge, left))
    return [symbol for symbol in symbols if symbol is not None]


class BytePairTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Unsupported settings raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _check_supported(spec)
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        alphabet = _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = {char: vocabulary[char] for char in alphabet}
        self._last_ids = {char: vocabulary[char + word_suffix] for char in alphabet}
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model_spec))
        self._normalize = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        # No supported normalizer, word pattern or added token spans these split points.
        self._pieces = PiecewiseEncoder(starts_word, self._encode_pieces)
        self._separator = b"" if spec["decoder"] else b" "
        self._spellings = _spellings(
            vocabulary, self._added_ids, as_bytes=bool(spec["decoder"])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._pieces.encode(texts)

    def decode(self, token_ids: pa.Array) -> pa.BinaryArray:
        """Decode each id list to bytes. Tokens are space-separated if no decoder is configured."""
        ids, offsets = unnest(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid())[offsets],
            )
        return pc.binary_join(to_list_array(tokens, offsets), self._separator)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        encoded = (self._encode_text(piece.decode()) for piece in pieces)
        return [struct.pack(f"<{len(ids)}i", *ids) for ids in encoded]

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._added.split(text):
            if part in self._added_ids:
                ids.append(self._added_ids[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                symbols = [self._inner_ids[char] for char in word]
                symbols[-1] = self._last_ids[word[-1]]
                ids += merge_symbols(symbols, self._merges)
        return ids


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


def _spellings(
    vocabulary: dict[str, int], added_ids: dict[str, int], as_bytes: bool
) -> pa.Array:
    """Build the id-to-bytes decoding table. Unused ids and one extra trailing entry are null."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token)) if as_bytes else token.encode()
        for token, token_id in vocabulary.items()
        if token not in added_ids
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added_ids.items()}
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary())


def _get_pipeline_steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return stage.get("normalizers") or stage.get("pretokenizers") or []
    return [stage] if stage else []


def _check_supported(spec: dict) -> None:
    supported_normalizers = [{"type": name} for name in ("NFC", "NFD", "Lowercase")]
    supported_normalizers.append(
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    )
    if any(
        step not in supported_normalizers
        for step in _get_pipeline_steps(spec["normalizer"])
    ):
        raise ValueError(f"unsupported normalizer: {spec['normalizer']}")
    match _get_pipeline_steps(spec["pre_tokenizer"]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pass
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _SPACELESS_WORD_PATTERN
        ):
            pass
        case steps:
            raise ValueError(f"unsupported pre-tokenizer: {steps}")
    model, decoder = spec["model"], spec["decoder"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"unsupported model: only BPE without {', '.join(unsupported_options)}"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    for token in spec["added_tokens"]:
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(map(token.get, unsupported_flags)) or set(token["content"]) & set(" ,."):
            raise ValueError(f"unsupported added token: {token}")
