"""A Bloom filter over a table's keys, used to prefilter a much larger table before a shuffle.

Spark only injects runtime Bloom filters for up to a few million keys and after a selective
predicate. This filter is built and probed with plain column expressions. All bits for a key are in
one 64-bit word (Putze, Sanders and Singler, 2007), so a probe costs two hashes and one lookup.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from intentscope.operators.frames import with_computed_once
from intentscope.session import materialize

MAX_BYTES = 256 << 20

_NUM_HASHES = 5
_PAGE_BITS = 10
_PAGE_WORDS = 1 << _PAGE_BITS


class BloomFilter:
    """A Bloom filter built from the single-column DataFrame ``keys``.

    ``keys`` is scanned twice unless ``count`` is provided. At 16 bits per key, the false positive
    rate is about 0.5%. The filter is broadcast and capped at ``max_bytes``; the false positive
    rate rises if the keys exceed that capacity.
    """

    def __init__(
        self,
        keys: DataFrame,
        count: int | None = None,
        bits_per_key: int = 16,
        max_bytes: int = MAX_BYTES,
    ) -> None:
        (field,) = keys.schema
        self._key_type = field.dataType
        target_bytes = (keys.count() if count is None else count) * bits_per_key // 8
        num_pages = max(
            1, min(target_bytes + 8 * _PAGE_WORDS - 1, max_bytes) // (8 * _PAGE_WORDS)
        )
        self._words = num_pages * _PAGE_WORDS
        self.size_bytes = 8 * self._words

        hashes = keys.select(xxhash64(keys[0]).alias("hash"))
        key_masks = hashes.select(self._word("hash"), _bit_mask("hash"))
        zero_masks = keys.sparkSession.range(self._words).selectExpr(
            "id AS word", "0L AS mask"
        )
        self._pages = materialize(
            zero_masks.union(key_masks)
            .withColumn("page", shiftright("word", _PAGE_BITS))
            .repartition("page")
            .groupBy("page", "word")
            .agg(bit_or("mask").alias("bits"))
            .groupBy("page")
            .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        )

    def likely(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose ``key`` is in the set, plus false positives, without a shuffle."""
        return self._tested(df, key, "left_semi")

    def ruled_out(self, df: DataFrame, key: Column) -> DataFrame:
        """Return exactly the rows that `likely` filters out."""
        return self._tested(df, key, "left_anti")

    def _tested(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        suffix = uuid.uuid4().hex[:8]
        hash_col = f"hash_{suffix}"
        page_col = f"page_{suffix}"
        words_col = f"words_{suffix}"
        word_index = self._word(hash_col)
        mask = _bit_mask(hash_col)
        bits = col(words_col)[(word_index % _PAGE_WORDS).cast("int")]
        is_match = (shiftright(word_index, _PAGE_BITS) == col(page_col)) & (
            bits.bitwiseAND(mask) == mask
        )
        with_hash = with_computed_once(
            df, **{hash_col: xxhash64(key.try_cast(self._key_type))}
        )
        return with_hash.join(
            broadcast(self._pages.toDF(page_col, words_col)), is_match, how
        ).drop(hash_col)

    def _word(self, hash_col: str) -> Column:
        return pmod(hash_col, lit(self._words))


def _bit_mask(hash_col: str) -> Column:
    """Build a key's bit mask, using 6-bit slices of a second hash as bit positions."""
    positions = (
        f"int(shiftright(xxhash64({hash_col}), {6 * i}) & 63)"
        for i in range(_NUM_HASHES)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
