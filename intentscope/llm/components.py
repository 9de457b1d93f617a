"""Connected components of graphs with numeric or string node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from intentscope.operators.components import contract_graph, follow
from intentscope.session import materialize


def find_connected_components(
    edges: DataFrame, max_local_edges: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the ``(source, target)`` edges to its ``component`` representative.

    The graph is contracted iteratively across the cluster. The last iterations would take as many
    steps as the first for very little data, so a single task finishes the job once at most
    ``max_local_edges`` edges remain.
    """

    def solve(graph: DataFrame, seed: int) -> DataFrame:
        merges, remaining_edges = contract_graph(graph, seed)
        if remaining_edges.count() > max_local_edges:
            return follow(merges, solve(remaining_edges, seed + 1))
        return follow(
            merges,
            remaining_edges.repartition(1).mapInArrow(
                _find_local_components, merges.schema
            ),
        )

    return solve(materialize(edges), 0)


def union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every element at its set's smallest member."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("source", "target") for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        parents = np.arange(len(encoded.dictionary))
        union_pairs(parents, *encoded.indices.to_numpy().reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes.take(parents)})
