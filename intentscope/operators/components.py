"""Compute connected components from an edge list.

All joins are salted to handle skew: one hub may have a third of all edges, and one component may
contain most of the nodes.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, pmod, xxhash64

from intentscope.operators.frames import salted_join
from intentscope.session import materialize

# One bucket per bit of a long, so a node's salts fit in a single bit mask.
_SALT_BUCKETS = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in undirected ``(source, target)`` edges to its ``component`` representative.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new random
    ordering and merges every node into the first node of its neighborhood. This removes a constant
    fraction of nodes on average, so even a long chain converges in O(log n) iterations.
    """
    mappings = []
    remaining_edges = materialize(edges)
    for seed in count():
        mapping, remaining_edges = contract_graph(remaining_edges, seed)
        mappings.append(mapping)
        if remaining_edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = follow(mappings.pop(), components)
    return components


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning the node-to-component mapping and the edges between components."""
    mapping, relabeled = _merge(edges, seed)
    ordered = ["least(source, target) AS source", "greatest(source, target) AS target"]
    return mapping, materialize(
        relabeled.filter("source != target").selectExpr(*ordered).distinct()
    )


def follow(mapping: DataFrame, later_mapping: DataFrame) -> DataFrame:
    """Compose one iteration's node-to-component mapping with that of later iterations."""
    lookup = later_mapping.selectExpr("node AS component", "component AS final")
    return salted_join(mapping, lookup, "component", _salt("node"), "left").selectExpr(
        "node", "coalesce(final, component) AS component"
    )


def _merge(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``component`` and the edges with both endpoints relabeled by component.

    The aggregation that picks a node's representative also records the salts of its edges. This
    lets the joins spread out hubs with little replication of leaf nodes and no extra shuffle.
    """
    salted = edges.select("source", "target", _salt("source", "target").alias("salt"))
    endpoints = explode(array("source", "target"))
    neighbors = salted.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    representative = expr(
        f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS component"
    )
    salt_mask = expr("bit_or(shiftleft(1L, salt)) AS salts")
    mapping = materialize(neighbors.groupBy("node").agg(representative, salt_mask))
    salts_sql = f"explode(filter(sequence(0, {_SALT_BUCKETS - 1}), n -> bit_get(salts, n) = 1)) AS salt"
    for endpoint in ("source", "target"):
        lookup = mapping.selectExpr(f"node AS {endpoint}", salts_sql, "component")
        salted = (
            salted.join(lookup, [endpoint, "salt"])
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return mapping.drop("salts"), salted.drop("salt")


def _salt(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(_SALT_BUCKETS)).cast("int")
