"""Build a corpus's word shingle sets and prune them to the candidates for a similarity join.

Most sets contain too many shingles found nowhere else to be similar to any other set. To prune
them without shuffling every shingle, the first pass counts only the *probes*: shingles whose hashes
fall in a fixed fraction of the hash range. The second pass counts all shingles of the remaining
candidate sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from intentscope.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    mix64,
    split_by_offsets,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.frames import GroupedAggregates, store
from intentscope.llm.text import document_key, sanitize_text
from intentscope.operators.bloom import BloomFilter

# Expected probes per set, as a multiple of the number of shingles a similar set may be missing.
_PROBES_PER_SPARE = 2.5


class ShingleSets:
    """Per-row shingle sets and the distinct sets among them.

    ``rows`` holds each row's ``document`` key, set ``size`` and ``digest``. ``copies`` groups the
    non-empty sets by digest, and gives each group its ``first`` document and a ``node`` id. Each
    shingle is represented by a 64-bit hash, called a token.
    """

    def __init__(self, docs: DataFrame, shingle_words: int, min_percent: int) -> None:
        self._shingle_words = shingle_words
        # Maximum number of a set's tokens that a similar set may be missing.
        self._spare = f"int((100L - {min_percent}) * size div 100)"
        self._texts = docs.select(
            document_key().alias("document"), sanitize_text().alias("text")
        )
        probe_fraction = _PROBES_PER_SPARE * (100 - min_percent) / 100
        sketches = with_arrow_columns(
            self._texts,
            partial(_sketches, shingle_words=shingle_words, share=probe_fraction),
            [col("text")],
            "size int, digest binary, probes array<bigint>",
        )
        with_node_ids = sketches.drop("text").withColumn(
            "node", monotonically_increasing_id()
        )
        self._sketches = store(with_node_ids)
        self.rows = self._sketches.selectExpr(
            "document", "size", "digest", "node AS row"
        )
        self.copies = GroupedAggregates(
            self.rows.filter("size > 0"),
            "digest",
            ["document"],
            first=F.min("document"),
            node=min_by("row", "document"),
        )

    def shared_tokens(self) -> DataFrame:
        """Return the ``node`` and ``size`` of each distinct set that may be similar to another.

        ``shared`` lists each ``token`` that also occurs in another candidate set, with its
        ``frequency`` among the candidates. A similar set must contain at least one of any
        ``prefix_length`` of these tokens.
        """
        candidates = store(self._suspects())
        prefiltered = BloomFilter(candidates.select("document")).likely(
            self._texts, col("document")
        )
        texts = prefiltered.dropDuplicates(["document"]).join(
            candidates.hint("shuffle_hash"), "document"
        )
        build_token_sets = partial(_token_sets_batch, shingle_words=self._shingle_words)
        sets = with_arrow_columns(
            texts, build_token_sets, [col("text")], "tokens array<bigint>"
        )
        postings = store(sets.select("node", "tokens")).selectExpr(
            "node", "size(tokens) AS size", "explode(tokens) AS token"
        )
        token_counts = GroupedAggregates(
            postings, "token", ["node"], count("*") > 1, frequency=count("*")
        )
        return (
            token_counts.join()
            .repartition("node")
            .groupBy("node", "size")
            .agg(expr("collect_list(struct(frequency, token)) AS shared"))
            .withColumn(
                "prefix_length", expr(f"{self._spare} + 1 - (size - size(shared))")
            )
            .filter("prefix_length > 0")
        )

    def _suspects(self) -> DataFrame:
        nodes = self.copies.summary.select("node").hint("shuffle_hash")
        distinct_sets = self._sketches.join(nodes, "node", "left_semi")
        by_token = distinct_sets.select(
            "node", explode("probes").alias("token")
        ).groupBy("token")
        unshared_probes = by_token.agg(
            count("*").alias("n"), F.min("node").alias("node")
        ).filter("n = 1")
        unshared_counts = unshared_probes.groupBy("node").agg(count("*").alias("own"))
        candidates = distinct_sets.join(unshared_counts, "node", "left").filter(
            f"coalesce(own, 0) <= {self._spare}"
        )
        return candidates.select("document", "node")


def token_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct tokens. Non-blank text shorter than a shingle has one."""
    pieces, offsets = unnest(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.not_equal(pieces, "")
    encoded = pieces.filter(is_word).dictionary_encode()
    vocab_hashes = np.array(
        list(map(xxh3_64_intdigest, as_bytes(encoded.dictionary))), np.uint64
    )
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[offsets]
    sets = []
    for word_hashes in split_by_offsets(
        vocab_hashes[encoded.indices.to_numpy()], offsets
    ):
        tokens = np.zeros(
            max(len(word_hashes) - shingle_words + 1, min(len(word_hashes), 1)),
            np.uint64,
        )
        for offset in range(min(shingle_words, len(word_hashes))):
            tokens = mix64(tokens + word_hashes[offset : offset + len(tokens)])
        tokens = np.sort(tokens.view(np.int64))
        sets.append(np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]]))
    return sets


def _token_sets_batch(texts: pa.Array, shingle_words: int) -> list[list[np.ndarray]]:
    return [token_sets(texts, shingle_words)]


def _sketches(texts: pa.Array, shingle_words: int, share: float) -> list[list]:
    sets = token_sets(texts, shingle_words)
    return [
        [len(tokens) for tokens in sets],
        [xxh3_128_digest(tokens.tobytes()) for tokens in sets],
        [tokens[tokens & 0xFFFF < share * 0x10000] for tokens in sets],
    ]
