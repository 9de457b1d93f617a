"""Cached tokenization that splits texts into pieces and encodes each distinct piece only once.

Words repeat so often that caching saves over 90% of the work. The result is exact as long as texts
are split only at boundaries where the tokenizer would also split them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from intentscope.llm.batches import as_bytes, to_list_array, lengths_to_offsets

ID_TYPE = np.dtype("<i4")


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file's JSON. Relative paths resolve against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def starts_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes at which a byte-level tokenizer always starts a new word.

    These are spaces that do not follow whitespace, and commas or periods after an ASCII letter.
    """
    prev_byte = np.roll(data, 1)
    # A two-byte character is never whitespace if its leading byte is above 0xC2.
    after_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (np.roll(data, 2) > 0xC2)
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    return (after_word & (data == ord(" "))) | (after_letter & is_punctuation)


class PiecewiseEncoder:
    """Encodes texts to token ids using a size-bounded cache of encoded pieces.

    ``find_boundaries`` returns a mask of the bytes at which a piece may start. ``encode_pieces``
    returns the token ids of each piece, as the bytes of an ``ID_TYPE`` array.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        memory_bytes: int = 64 << 20,
    ) -> None:
        self._may_cut = find_boundaries
        self._encode_pieces = encode_pieces
        self._memory_bytes = memory_bytes
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        text_bytes = as_bytes(texts)
        data = b"".join(text_bytes)
        text_starts = lengths_to_offsets([len(text) for text in text_bytes])
        is_start = np.append(self._may_cut(np.frombuffer(data, np.uint8)), True)
        is_start[text_starts] = True
        piece_starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(piece_starts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_starts) - 1, buffers
        )
        dict_encoded = pieces.dictionary_encode()
        _, piece_offsets, token_ids = (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        offsets = np.frombuffer(piece_offsets, np.int64)[
            np.searchsorted(piece_starts, text_starts)
        ]
        offsets //= ID_TYPE.itemsize
        return to_list_array(np.frombuffer(token_ids, ID_TYPE, offsets[-1]), offsets)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > self._memory_bytes:
            # Evict the newer half of the cache, since pieces seen first tend to be more frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        piece_indices = pc.index_in(self._known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null()] = np.flatnonzero(
            piece_indices.is_valid()
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        encoded = pa.array(
            self._encode_pieces(as_bytes(cache_misses)), pa.large_binary()
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, encoded])
        return self._known_ids.take(cache_indices)
