"""Compare two blocks of token sets in one task: prefix filtering, then exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa

from intentscope.llm.batches import to_list_array, slices, unnest
from intentscope.llm.components import union_pairs

LINK_FIELDS = ("source", "target", "n_shared", "n_union")
COUNT_FIELDS = ("node", "partners")

_BLOCK_BYTES = 2 << 20
_MATRIX_CELLS = 1 << 21
_TILES_PER_BATCH = 500


def pack_blocks(
    batches: Iterator[pa.RecordBatch], block_sets: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``member`` values into bounded ``members`` lists. Input must be sorted by ``family``."""
    for chunk in chain.from_iterable(slices(batch, _BLOCK_BYTES) for batch in batches):
        families = chunk["family"].to_numpy()
        index_in_family = np.arange(len(chunk)) - families.searchsorted(families)
        starts = np.flatnonzero(index_in_family % block_sets == 0)
        yield pa.record_batch(
            {"members": to_list_array(chunk["member"], np.append(starts, len(chunk)))}
        )


def link_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Return edges that connect the similar sets in each tile, as `LINK_FIELDS` batches.

    Input must be sorted by ``tile``. In a single-block tile, the block is compared with itself.
    """
    edges = (
        _find_similar_pairs(blocks[0], blocks[-1], min_percent)
        for blocks in _iter_tiles(batches)
    )
    return _to_record_batches(edges, LINK_FIELDS)


def count_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Sum the ``copies`` of each set's similar sets per tile, as `COUNT_FIELDS` batches.

    Input must be sorted by ``tile``. A tile emits at most one row per set, regardless of how many
    pairs are similar.
    """
    return _to_record_batches(
        (_counts(blocks, min_percent) for blocks in _iter_tiles(batches)), COUNT_FIELDS
    )


def candidates(
    left: pa.StructArray, right: pa.StructArray, min_percent: int
) -> np.ndarray:
    """Return a mask of pairs in different components that pass the size and all prefix filters."""
    sizes = _get_int64_field(left, "size")[:, None], _get_int64_field(right, "size")
    mask = _get_int64_field(left, "component")[:, None] != _get_int64_field(
        right, "component"
    )
    mask &= 100 * np.minimum(*sizes) >= min_percent * np.maximum(*sizes)
    for prefixes in zip(
        left.field("prefixes").flatten(), right.field("prefixes").flatten()
    ):
        if mask.any():
            mask &= _count_shared_tokens(*prefixes) > 0
    return mask


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.StructArray]]:
    rows = chain.from_iterable(
        zip(b["tile"].to_pylist(), b["members"]) for b in batches
    )
    return (
        [members.values for _, members in group]
        for _, group in groupby(rows, lambda row: row[0])
    )


def _to_record_batches(
    results: Iterator[np.ndarray], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(results, _TILES_PER_BATCH):
        yield pa.record_batch(list(np.hstack(chunk)), fields)


def _compare_sets(
    left: pa.StructArray, right: pa.StructArray, min_percent: int
) -> tuple[pa.StructArray, pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each side's candidate sets, the similarity mask, and intersection and union sizes."""
    mask = candidates(left, right, min_percent)
    rows, columns = mask.any(1), mask.any(0)
    left = left.filter(rows)
    right = right.filter(columns)
    mask = mask[np.ix_(rows, columns)]
    n_shared = _count_shared_tokens(left.field("tokens"), right.field("tokens"))
    n_union = (
        _get_int64_field(left, "size")[:, None]
        + _get_int64_field(right, "size")
        - n_shared
    )
    return (
        left,
        right,
        mask & (100 * n_shared >= min_percent * n_union),
        n_shared,
        n_union,
    )


def _counts(blocks: list[pa.StructArray], min_percent: int) -> np.ndarray:
    left, right, is_similar, _, _ = _compare_sets(blocks[0], blocks[-1], min_percent)
    sides = [(left, is_similar @ _get_int64_field(right, "copies"))]
    # A single block is self-joined, so its pairs are already counted in both directions.
    if len(blocks) > 1:
        sides.append((right, _get_int64_field(left, "copies") @ is_similar))
    counts = np.hstack(
        [
            np.stack([_get_int64_field(sets, "node"), n_matches])
            for sets, n_matches in sides
        ]
    )
    return counts[:, counts[1] > 0]


def _find_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, min_percent: int
) -> np.ndarray:
    left, right, is_similar, n_shared, n_union = _compare_sets(left, right, min_percent)
    rows, columns = np.nonzero(is_similar)
    in_forest = _find_spanning_forest(
        _get_int64_field(left, "component")[rows],
        _get_int64_field(right, "component")[columns],
    )
    pairs = rows, columns = rows[in_forest], columns[in_forest]
    nodes = (
        _get_int64_field(left, "node")[rows],
        _get_int64_field(right, "node")[columns],
    )
    return np.stack([*nodes, n_shared[pairs], n_union[pairs]])


def _count_shared_tokens(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the tokens shared by every pair of left and right lists."""
    sides = unnest(left), unnest(right)
    common = np.intersect1d(*(tokens for tokens, _ in sides))
    counts = np.zeros((len(left), len(right)), np.int64)
    width = _MATRIX_CELLS // max(*counts.shape, 1)
    for start in range(0, len(common), width):
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, common[start : start + width])
            for side in sides
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _build_incidence_matrix(
    tokens: pa.Array, offsets: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    tokens = tokens.to_numpy()
    rows = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    columns = np.minimum(vocabulary.searchsorted(tokens), len(vocabulary) - 1)
    in_vocabulary = vocabulary[columns] == tokens
    matrix = np.zeros((len(offsets) - 1, len(vocabulary)), np.float32)
    matrix[rows[in_vocabulary], columns[in_vocabulary]] = 1
    return matrix


def _find_spanning_forest(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask that selects a spanning forest from the given edges."""
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    in_forest = np.zeros(len(sources), bool)
    while len(cross_edges := np.flatnonzero(roots[edges[0]] != roots[edges[1]])):
        # Each component merges into one with a lower root, which cannot create a cycle.
        merge_edges = cross_edges[
            np.unique(roots[edges[:, cross_edges]].max(0), return_index=True)[1]
        ]
        in_forest[merge_edges] = True
        union_pairs(roots, *edges[:, merge_edges])
    return in_forest


def _get_int64_field(members: pa.StructArray, name: str) -> np.ndarray:
    return members.field(name).to_numpy().astype(np.int64)
