"""Minimal perfect hashing of 128-bit keys, using about four bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit: the number of
set bits before it.
"""

from __future__ import annotations

import numpy as np

from intentscope.llm.batches import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
# Each level places about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 100


class PerfectHash:
    """Maps n distinct keys, given as their ``high`` and ``low`` halves, to slots 0 to n - 1.

    ``words`` holds the concatenated bit arrays of all levels, and ``levels`` holds their offsets.
    """

    def __init__(self, words: np.ndarray, levels: np.ndarray) -> None:
        self.words, self.levels = words, levels
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = -(-len(high) * _BITS_PER_KEY // 64) * 64
            positions = _hash_to_position(high, low, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        words = np.concatenate([np.empty(0, np.uint64), *levels])
        return cls(words, lengths_to_offsets(list(map(len, levels))))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, num_words) in enumerate(
            zip(self.levels, np.diff(self.levels).tolist())
        ):
            if not len(pending):
                break
            positions = _hash_to_position(
                high[pending], low[pending], level, num_words * 64
            )
            word_idx = start + (positions >> 6)
            bit_mask = 1 << (positions & 63).astype(np.uint64)
            found = (self.words[word_idx] & bit_mask) != 0
            ranks = self._ranks[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - 1)
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots


def _hash_to_position(
    high: np.ndarray, low: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (mix64(mix64(high + level) ^ low) % num_bits).astype(np.int64)
