"""Deduplicate substrings by compacting the De Bruijn graph of a corpus.

Every window of k words is an edge, from the node of its first k - 1 words to the node of its last,
and a text is a walk. A node is a junction unless all walks enter it by one edge and leave it by one
edge. Joining the junctions to the walks splits them into the graph's maximal nonbranching paths
(Minkin, Pham and Medvedev, 2017). A walk that traverses one edge of such a path traverses all of
it, so a window is repeated if and only if its path is, and a passage of any length needs one row.

The graph is built from short hashes and only generates candidate paths. Two paths are considered
equal if the words at their source positions have the same SHA-256.

Most edges occur once and cannot affect the result, so a prefilter excludes them from the graph.
Equal windows have the same anchor (minimizer), the shorter n-gram in them with the lowest hash, so
only windows around a repeated anchor can be duplicates. Identical texts have the same walk, so only
the first of them goes through the prefilter.

Bloom filters at the scan reduce shuffle volume: a text is shuffled for graph construction only if
it may have a shared anchor, and for the join with its removed spans only if it may have any.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from intentscope.llm.batches import (
    as_bytes,
    mix64,
    split_by_offsets,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.frames import (
    GroupedAggregates,
    store,
    with_lookup,
    with_sparse_lookup,
)
from intentscope.llm.text import ASCII_WHITESPACE, document_key, span, sanitize_text

WINDOW_WORDS = 20


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``clean_text``, ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it lies in a sequence of ``window`` words that also starts earlier in the
    corpus, in either an earlier document or the same one. Duplicates are detected on the original
    input, not the cleaned text. Each word is removed with its trailing whitespace, and everything
    else is unchanged. ``removed_spans`` lists each ``start`` and ``end`` as 0-based word offsets.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a
    null id are ordered last, and rows with the same id and text do not count as duplicates of each
    other. Other columns are preserved unless an output column has the same name.
    """
    duplicates = find_repeated_paths(docs, window).filter("NOT is_first")
    spans = duplicates.groupBy("document").agg(
        collect_set(span(col("start"), col("end")))
    )
    joined, spans_col = with_sparse_lookup(docs, document_key(), spans)
    columns = """clean_text string, n_words bigint, n_removed bigint,
        removed_spans array<struct<start: int, end: int>>"""
    inputs = [sanitize_text(), col(spans_col)["start"], col(spans_col)["end"]]
    return with_arrow_columns(joined, _remove_spans, inputs, columns).drop(spans_col)


def find_repeated_paths(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return every occurrence of each nonbranching path that occurs more than once.

    Each row has the ``path`` digest, the ``document`` key, ``start`` and ``end`` word offsets, the
    position of the ``first`` occurrence, and an ``is_first`` flag. An exact duplicate of an earlier
    text is reported as a single path.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    keyed = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    columns = "path binary, end int, anchors array<bigint>, positions array<int>"
    texts = with_arrow_columns(
        keyed, partial(_extract_anchors, window=window), [col("text")], columns
    )
    texts = store(texts.drop("text").filter(col("end") >= window))
    repeated_texts = _filter_repeated_paths(
        texts.select("document", "path", lit(0).alias("start"), "end")
    )
    duplicates = store(repeated_texts.filter("NOT is_first"))
    joined, duplicate_col = with_sparse_lookup(
        texts, col("document"), duplicates.select("document", "end")
    )
    originals = joined.filter(isnull(duplicate_col))
    passages = store(_suspect_passages(keyed, originals, window))
    return duplicates.unionByName(
        _filter_repeated_paths(store(_compact_paths(passages, window)))
    )


def _filter_repeated_paths(paths: DataFrame) -> DataFrame:
    position = struct("document", "start")
    repeated = GroupedAggregates(
        paths, "path", ["document"], having=F.count("*") > 1, first=F.min(position)
    )
    return repeated.join().withColumn("is_first", position == col("first"))


def _suspect_passages(keyed: DataFrame, originals: DataFrame, window: int) -> DataFrame:
    """Return candidate passages that together contain all repeated windows.

    The columns are ``walk``, ``document``, ``start`` and ``text``. The join key is a short hash of
    the document key; a collision would only produce extra candidates.
    """
    hashed = originals.withColumn("source", xxhash64("document"))
    pairs = inline(arrays_zip("anchors", "positions")).alias("anchor", "place")
    anchors = hashed.select("source", pairs)
    shared = GroupedAggregates(
        anchors, "anchor", ["source"], having=F.count("*") > 1
    ).join("left_semi")
    positions = shared.groupBy("source").agg(
        sort_array(collect_set("place")).alias("places")
    )
    candidates, positions_col = with_sparse_lookup(
        keyed, xxhash64("document"), positions, "inner"
    )
    with_passages = with_arrow_columns(
        candidates,
        partial(_extract_candidate_passages, window=window),
        [col("text"), col(positions_col)],
        "passages array<struct<start: int, text: string>>",
    )
    passages = with_passages.select("document", inline("passages"))
    return passages.withColumn("walk", monotonically_increasing_id())


def _compact_paths(passages: DataFrame, window: int) -> DataFrame:
    """Split the walks at all junctions, giving one row per nonbranching ``path`` occurrence."""
    with_visits = with_arrow_columns(
        passages.select("walk", "text"),
        partial(_extract_node_visits, node_words=window - 1),
        [col("text")],
        "nodes array<bigint>, edges array<bigint>",
    )
    visits = with_visits.select(
        "walk", posexplode(arrays_zip("nodes", "edges"))
    ).selectExpr("walk", "pos AS step", "col.nodes AS node", "col.edges")
    junctions = GroupedAggregates(
        visits, "node", ["walk"], having=F.min("edges") != F.max("edges")
    )
    junction_steps = (
        junctions.join("left_semi").groupBy("walk").agg(collect_list("step"))
    )
    walks, steps_col = with_lookup(passages, col("walk"), junction_steps)
    with_paths = with_arrow_columns(
        walks,
        partial(_split_at_junctions, window=window),
        [col("text"), col("start"), col(steps_col)],
        "paths array<struct<path: binary, start: int, end: int>>",
    )
    return with_paths.select("document", inline("paths"))


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers that combine ``count`` consecutive word hashes into one hash."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _anchor_length(window: int) -> int:
    """Return the words per anchor. A lower value gives fewer anchors but more chance matches."""
    return -(-window // 3)


def _extract_anchors(texts: pa.Array, window: int) -> list[tuple]:
    """Return each text's digest, word count, anchor hashes and anchor positions."""
    multipliers = _hash_multipliers(_anchor_length(window))
    rows = []
    for text in as_bytes(texts):
        hashes = _word_hashes(text)
        if len(hashes) < window:
            rows.append((None, len(hashes), None, None))
            continue
        ngram_hashes = np.correlate(hashes, multipliers).view(np.int64)
        windows = sliding_window_view(ngram_hashes, window - len(multipliers) + 1)
        positions = np.flatnonzero(
            np.bincount(windows.argmin(1) + np.arange(len(windows)))
        )
        rows.append(
            (
                sha256(text).digest(),
                len(hashes),
                ngram_hashes[positions],
                positions.astype(np.int32),
            )
        )
    return list(zip(*rows))


def _extract_candidate_passages(
    texts: pa.Array, shared: pa.Array, window: int
) -> list[list]:
    """Return the passages of each text that are covered by windows around its shared anchors."""
    margin, rows = window - _anchor_length(window), []
    for words, positions in zip(
        map(bytes.split, as_bytes(texts)), _to_numpy_arrays(shared)
    ):
        gaps = np.flatnonzero(np.diff(positions) > margin + 1)
        starts = np.maximum(
            np.append(positions[0], positions[gaps + 1]) - margin, 0
        ).tolist()
        ends = (np.append(positions[gaps], positions[-1]) + window).tolist()
        rows.append(
            [(start, b" ".join(words[start:end])) for start, end in zip(starts, ends)]
        )
    return [rows]


def _extract_node_visits(texts: pa.Array, node_words: int) -> list[list[np.ndarray]]:
    """Return the node hash and a hash of the incoming and outgoing edges for each step of a walk.

    At a given node, those edges are identified by the preceding and following words.
    """
    multipliers = _hash_multipliers(node_words)
    nodes = []
    edges = []
    for hashes in map(_word_hashes, as_bytes(texts)):
        node_hashes = (
            np.correlate(hashes, multipliers)
            if len(hashes) >= node_words
            else hashes[:0]
        )
        edge_hashes = np.zeros(len(node_hashes), np.uint64)
        edge_hashes[1:] += hashes[:-node_words] * multipliers[0]
        edge_hashes[:-1] += hashes[node_words:]
        nodes.append(node_hashes.view(np.int64))
        edges.append(edge_hashes.view(np.int64))
    return [nodes, edges]


def _split_at_junctions(
    texts: pa.Array, starts: pa.Array, junctions: pa.Array, window: int
) -> list[list]:
    """Split each walk at its junctions and return each segment's digest and source offsets."""
    rows = []
    for text, start, steps in zip(
        as_bytes(texts), starts.to_pylist(), _to_numpy_arrays(junctions)
    ):
        words = text.split()
        split_points = sorted({0, *steps.tolist(), max(len(words) - window + 1, 0)})
        segments = (
            (first_step, last_step + window - 1)
            for first_step, last_step in pairwise(split_points)
        )
        rows.append(
            [
                (sha256(b" ".join(words[a:b])).digest(), start + a, start + b)
                for a, b in segments
            ]
        )
    return [rows]


def _to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    values, offsets = unnest(lists)
    return split_by_offsets(values.to_numpy(), offsets)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list[tuple]:
    is_word_byte = bytes(chr(byte) not in ASCII_WHITESPACE for byte in range(256))
    rows = []
    for text, span_starts, span_ends in zip(
        as_bytes(texts), _to_numpy_arrays(starts), _to_numpy_arrays(ends)
    ):
        in_word = np.frombuffer((b" " + text).translate(is_word_byte), np.uint8)
        word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
        size = len(word_starts)
        if not len(span_starts):
            rows.append((text, size - 1, 0, []))
            continue
        start_counts, end_counts = (
            np.bincount(offsets, minlength=size) for offsets in (span_starts, span_ends)
        )
        is_removed = np.cumsum(start_counts - end_counts) > 0
        bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
        byte_offsets = [0, *word_starts[bounds].tolist(), len(text)]
        clean_text = b"".join(
            text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
        )
        spans = list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))
        rows.append((clean_text, size - 1, int(is_removed.sum()), spans))
    return list(zip(*rows))
