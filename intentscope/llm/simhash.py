"""Near-duplicate detection using SimHash and pivot-based filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any third fingerprint. Each fingerprint gets a vector of distances to a
set of pivots. A pair is pruned if any coordinate differs too much, and the rest are verified.

A single distance table for the whole corpus would still need an all-pairs comparison. The distinct
fingerprints are therefore partitioned into small buckets (cells) so that every near-duplicate pair
shares at least one cell, and each cell gets its own table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from intentscope.llm.batches import (
    segment_sums,
    mix64,
    slices,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.components import find_connected_components, union_pairs
from intentscope.llm.frames import GroupedAggregates, unique_column_name, store
from intentscope.llm.text import (
    ascii_lower,
    document_key,
    positions,
    sanitize_text,
    bind_once,
    extract_words,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. Text shorter than a
    shingle is treated as one shingle. Text that is null or has no words gets a fingerprint of zero.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(
            positions(n_shingles),
            lambda start: xxhash64(
                concat_ws(" ", *(get(words, start + n) for n in range(shingle_words)))
            ),
        )

    hashes = bind_once(extract_words(ascii_lower(sanitize_text())), hash_shingles)
    return with_arrow_columns(
        docs, _compute_fingerprints, [hashes], "fingerprint bigint"
    )


def _compute_fingerprints(hashes: pa.Array) -> list[np.ndarray]:
    values, offsets = unnest(hashes)
    values = values.to_numpy().view(np.uint64)
    # Each uint64 sum packs eight one-byte counters. Cap chunks at 255 values to avoid overflow.
    chunk_offsets = np.union1d(offsets, np.arange(0, len(values), 255))
    doc_chunk_offsets = np.searchsorted(chunk_offsets, offsets)
    fingerprints = np.zeros((len(hashes), 8), np.uint8)
    for bit in range(8):
        sums = segment_sums(
            (values >> bit) & 0x0101010101010101, chunk_offsets, np.uint64
        )
        counts = segment_sums(
            sums.view(np.uint8).reshape(-1, 8), doc_chunk_offsets, np.int64
        )
        fingerprints |= (2 * counts > np.diff(offsets)[:, None]).astype(np.uint8) << bit
    return [fingerprints.view(np.int64).ravel()]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``document`` key, ``fingerprint``, ``component_id``, ``is_first`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if no member has an id.
    All texts that are null or have no words share a component. Duplicate rows get identical
    results, and other columns are ignored.
    """
    keyed = docs.select(document_key().alias("document"), "text")
    fingerprints = store(with_fingerprints(keyed, shingle_words).drop("text"))
    by_fingerprint = GroupedAggregates(
        fingerprints, "fingerprint", ["document"], first_copy=F.min("document")
    )
    edges = spanning_links(by_fingerprint.summary.select("fingerprint"), max_distance)
    components = find_connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    connected = store(
        by_fingerprint.summary.drop("salts").join(components, "fingerprint")
    )
    representatives = GroupedAggregates(
        connected, "component", ["fingerprint"], first_linked=F.min("first_copy")
    ).join()
    lookup = by_fingerprint.summary.join(
        representatives.select("fingerprint", "first_linked"), "fingerprint", "left"
    )
    representative = coalesce("first_linked", "first_copy")
    return by_fingerprint.join(summary=lookup).select(
        "document.doc_id",
        "document",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (col("document") == representative).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, for the first document of each group."""
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = (
        groups.filter("is_first")
        .select(col("document").alias(key_col))
        .hint("shuffle_hash")
    )
    # Break ties on the remaining columns so that deduplication is deterministic.
    tiebreaker = struct("*").withField("text", lit(""))
    return (
        docs.withColumn(key_col, document_key())
        .join(representatives, key_col, "left_semi")
        .withColumn(rank_col, to_json(tiebreaker))
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pivot_count: int = 32,
    max_cell: int = 1024,
) -> DataFrame:
    """Return ``(source, target)`` edges spanning each near-duplicate group of distinct fingerprints.

    Each cell emits fewer edges than it has members. ``pivot_count`` and ``max_cell`` only affect
    performance: oversized cells are split again without losing any matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    pivots = mix64(np.arange(1, pivot_count + 1, dtype=np.uint64))

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in slices(batch["members"]):
                yield _link_cells(cells, pivots, max_distance)

    assignments = reduce(
        DataFrame.union, _partition_into_cells(fingerprints, max_distance, max_cell)
    )
    cells = assignments.groupBy("cell").agg(
        collect_list("fingerprint").alias("members")
    )
    candidate_cells = cells.filter(size("members") > 1).select("members")
    return candidate_cells.mapInArrow(generate_edges, "source bigint, target bigint")


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> Iterator[DataFrame]:
    """Yield one ``(cell, fingerprint)`` DataFrame per level of splitting.

    The bits that vary within a cell are split across ``max_distance + 1`` masks. Two near
    duplicates agree under at least one mask, so they share the cell for that mask and masked value.
    """
    n_masks = max_distance + 1
    initial_masks = np.array(
        [sum(1 << bit for bit in range(i, 64, n_masks)) for i in range(n_masks)],
        np.uint64,
    )
    pending = fingerprints.withColumns(
        {"cell": lit(0), "masks": lit(initial_masks.view(np.int64).tolist())}
    )
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
    needs_split = (count("*") > max_cell) & (bit_count(varying_bits) >= n_masks)
    masks = when(
        needs_split,
        bind_once(varying_bits, lambda bits: _split_bits_into_masks(bits, n_masks)),
    )
    while True:
        assignments = pending.withColumn("mask", explode("masks")).selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
        )
        oversized = GroupedAggregates(
            assignments, "cell", ["fingerprint"], having=needs_split, masks=masks
        )
        if oversized.summary.isEmpty():
            yield assignments
            return
        flagged = store(oversized.join("left"))
        yield flagged.filter("masks IS NULL").select("cell", "fingerprint")
        pending = flagged.filter("masks IS NOT NULL")


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``n_masks`` masks."""
    bit_values = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    set_bits = F.filter(bit_values, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_masks)))


def _link_cells(
    cells: pa.Array, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    members, offsets = unnest(cells)
    members = members.to_numpy().view(np.uint64)
    pivot_distances = np.stack(
        [np.bitwise_count(members ^ pivot) for pivot in pivots], 1
    ).view(np.int8)
    # Sort by cell and distance to the first pivot so each member's candidates directly follow it.
    sort_key = (
        np.repeat(np.arange(len(cells)) * 256, np.diff(offsets)) + pivot_distances[:, 0]
    )
    order = np.lexsort((members, sort_key))
    members, pivot_distances, sort_key = (
        members[order],
        pivot_distances[order],
        sort_key[order],
    )
    upper_bounds = np.searchsorted(sort_key, sort_key + max_distance, "right")
    indices = np.arange(len(members))
    roots, left, step = indices.copy(), indices, 1
    while len(left := left[left + step < upper_bounds[left]]):
        candidates = left[
            np.abs(pivot_distances[left] - pivot_distances[left + step]).max(1)
            <= max_distance
        ]
        distances = np.bitwise_count(members[candidates] ^ members[candidates + step])
        matches = candidates[distances <= max_distance]
        union_pairs(roots, matches, matches + step)
        step += 1
    is_non_root = roots != indices
    signed = members.view(np.int64)
    return pa.record_batch(
        {"source": signed[is_non_root], "target": signed[roots[is_non_root]]}
    )
