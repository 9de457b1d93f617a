"""Exact Jaccard similarity join on word shingles, with prefix filtering under multiple orderings.

If all sets sort their tokens by one global ordering, two similar sets share a token among their
first few, their *prefix*. This holds for any ordering, so a candidate must pass the filter under
several before its overlap is computed (Rong et al., 2013). The first ordering puts the rarest
tokens first. The others each scale token frequencies by their own random factors, so they select
different rare tokens for the prefix while all excluding the common ones.

A near-duplicate cluster may hold a third of the corpus, so pairs of sets are never materialized as
rows:

* Sets that share a prefix token are packed into *blocks* of bounded size. The posting lists of
  prefix tokens reference blocks. A pair of blocks, a *tile*, is compared in one task, which emits
  only the links between sets that are not yet connected.
* The first pass compares each block in a posting list with only the list's hub, the block most
  likely to match. This connects most of a large cluster in linear time. The second pass compares
  every tile that may still add a link.
* To count all links, every tile that passes the filters is compared and emits one sum per set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from intentscope.functions.values import exprs
from intentscope.llm import tiles
from intentscope.llm.components import find_connected_components
from intentscope.llm.frames import GroupedAggregates, store
from intentscope.llm.shingles import ShingleSets
from intentscope.operators.frames import salted_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80
ORDERS = 3

# Maximum factor by which an ordering scales a token's frequency.
_SPREAD = 4
_SALTS = 256
_ENTRY = "struct(block, smallest, reach, low, high)"


@dataclass(frozen=True)
class JaccardJoin:
    """The result of `jaccard_join`.

    ``groups`` has ``doc_id``, ``n_shingles``, ``copy_of`` and ``component_id`` for every input row.
    ``copy_of`` is the smallest id with the same shingle set, and ``component_id`` the smallest id
    in the connected component. ``links`` holds the edges connecting the distinct sets of each
    component, with ``doc_id``, ``other_id``, ``n_shared`` and ``n_union``.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    orders: int = ORDERS,
    block_sets: int = 512,
    count_links: bool = False,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a
    shingle counts as one shingle. ``orders`` and ``block_sets`` affect performance only.

    ``count_links`` adds ``n_links`` to the groups: the exact number of other documents each one is
    linked to, including duplicates. Rows with the same id and text count as one document. Exact
    duplicates add no cost, but counting a cluster of distinct near-duplicates is quadratic in its
    number of blocks.

    Null texts and texts without words have no shingles and no links. Text length is unlimited. Null
    ids sort last, so a group's id is null only if all of its ids are null. Duplicate rows get the
    same results, other columns are ignored, and empty input yields no rows.
    """
    if not (0 < min_percent <= 100 and shingle_words > 0 and orders > 0):
        raise ValueError(
            "a join needs a positive percentage, shingle length and number of orders"
        )
    shingles = ShingleSets(docs, shingle_words, min_percent)
    sets = store(_with_prefixes(shingles.shared_tokens(), orders))

    blocks = _assign_blocks(sets.withColumn("component", col("node")), block_sets)
    links = _verify(
        _build_hub_tiles(_build_posting_lists(blocks, min_percent)), blocks, min_percent
    )
    components = store(find_connected_components(links.select("source", "target")))

    labeled_sets = sets.join(components.hint("shuffle_hash"), "node", "left")
    blocks = _assign_blocks(
        labeled_sets.withColumn("component", coalesce("component", "node")), block_sets
    )
    new_links = _verify(
        _find_cross_component_tiles(_build_posting_lists(blocks, min_percent), orders),
        blocks,
        min_percent,
    )
    if not new_links.isEmpty():
        links = links.union(new_links)
        components = find_connected_components(links.select("source", "target"))
    distinct_sets = _with_representatives(shingles.copies.summary, components)
    if count_links:
        link_counts = _count_links(shingles, sets, min_percent, orders, block_sets)
        distinct_sets = distinct_sets.join(link_counts, "node")
    return JaccardJoin(
        _build_document_groups(shingles, distinct_sets),
        _expand_to_document_links(links, shingles),
    )


def _with_prefixes(sets: DataFrame, orders: int) -> DataFrame:
    """Return each set's shared ``tokens``, its ``prefixes`` and its blocking key, ``family``.

    The key is a token sampled from the first prefix by weighted min-hash, so similar sets tend to
    pick the same one, and tokens with long posting lists are favored.
    """

    def uniform_hash(seed: int, token: Column) -> Column:
        return pmod(xxhash64(lit(seed), token), lit(1 << 32)) / (1 << 32)

    def build_prefix(order: int) -> Column:
        def rank_token(entry: Column) -> Column:
            token = entry["token"]
            rank = entry["frequency"] * F.pow(
                _SPREAD if order else 1, uniform_hash(order, token)
            )
            return struct(rank.alias("rank"), token.alias("token"))

        return F.slice(
            sort_array(transform("shared", rank_token)), 1, col("prefix_length")
        )

    def weighted_hash(entry: Column) -> Column:
        return struct(
            uniform_hash(0, entry["token"]) / entry["rank"],
            entry["token"].alias("token"),
        )

    prefix_cols = [f"order{order}" for order in range(orders)]
    return sets.withColumns(
        {name: build_prefix(order) for order, name in enumerate(prefix_cols)}
    ).select(
        "node",
        "size",
        sort_array("shared.token").alias("tokens"),
        struct(*(col(name)["token"].alias(name) for name in prefix_cols)).alias(
            "prefixes"
        ),
        array_min(transform(prefix_cols[0], weighted_hash))["token"].alias("family"),
    )


def _assign_blocks(sets: DataFrame, block_sets: int) -> DataFrame:
    """Pack sets into numbered blocks of ``members``, keeping those of one component adjacent."""
    sort_cols = ["family", "component", "node"]
    member = struct(*sets.drop("family").columns).alias("member")
    sorted_sets = (
        sets.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("family", member)
    )
    schema = StructType().add(
        "members", ArrayType(sorted_sets.schema["member"].dataType)
    )
    blocks = sorted_sets.mapInArrow(
        partial(tiles.pack_blocks, block_sets=block_sets), schema
    )
    return store(blocks.selectExpr("members[0].node AS block", "members"))


def _build_posting_lists(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Build one posting per ``block`` and ``list``, where a list is an (ordering, prefix token).

    The ``n`` members with the token have component ids from ``low`` to ``high``, and ``smallest``
    is their minimum size. If this is the first token that two sets share, their overlap is limited
    to the tokens from this position on. That bounds the size of a matching set, and ``reach`` is
    the largest such bound. ``slack`` is the most by which a member's bound exceeds its own size.
    """
    members = blocks.selectExpr("block", "inline(members)")
    prefixes = members.selectExpr(
        "block",
        "component",
        "size",
        "size(tokens) AS n_shared",
        "posexplode(array(prefixes.*)) AS (order, prefix)",
    )
    postings = prefixes.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (position, token)"
    )
    size_bound_expr = (
        f"(n_shared - position) * {100 + min_percent}L div {min_percent} - size"
    )
    return postings.groupBy(struct("order", "token").alias("list"), "block").agg(
        *exprs("count(*) AS n", "min(component) AS low", "max(component) AS high"),
        *exprs(
            "min(size) AS smallest",
            f"max({size_bound_expr}) AS reach",
            f"max({size_bound_expr} - size) AS slack",
        ),
    )


def _build_hub_tiles(postings: DataFrame) -> DataFrame:
    """Pair each block with itself and with the hub (max-slack block) of each of its lists."""
    hub = expr(f"max(struct(slack, {_ENTRY} AS entry)).entry")
    rarest_first_postings = store(postings.filter("list.order = 0"))
    postings_with_hub = GroupedAggregates(
        rarest_first_postings, "list", ["block"], F.sum("n") > 1, hub=hub
    ).join()
    return _intersect_candidate_tiles(
        postings_with_hub.selectExpr("*", f"explode(array(hub, {_ENTRY})) AS other"),
        orders=1,
    )


def _find_cross_component_tiles(postings: DataFrame, orders: int) -> DataFrame:
    """Find the tiles that may link two components, using the posting lists of every ordering.

    Such a link has an endpoint outside a list's ``main`` component, so only pairs involving those
    entries are generated.
    """
    main_component = expr("max(struct(low = high, n, low)).low")
    multi_component_lists = GroupedAggregates(
        store(postings),
        "list",
        ["block"],
        F.min("low") != F.max("high"),
        main=main_component,
    )
    entries = store(multi_component_lists.join())
    non_main_entries = entries.filter("low != main OR high != main")
    other_entries = non_main_entries.selectExpr("list", f"{_ENTRY} AS other")
    return _intersect_candidate_tiles(
        salted_join(entries, other_entries, "list", _salt("block")), orders
    )


def _intersect_candidate_tiles(pairs: DataFrame, orders: int) -> DataFrame:
    """Keep each ``tile`` that has a pair of entries passing the filters under every ordering."""
    candidate_pairs = pairs.filter(
        "smallest <= other.reach AND other.smallest <= reach"
    ).filter("least(low, other.low) != greatest(high, other.high)")
    tile = sort_array(array_distinct(array("block", "other.block"))).alias("tile")
    order_masks = candidate_pairs.groupBy(tile).agg(
        expr("bit_or(shiftleft(1L, list.order)) AS orders")
    )
    return order_masks.filter(bit_count("orders") == min(orders, 64)).select("tile")


def _verify(chosen: DataFrame, blocks: DataFrame, min_percent: int) -> DataFrame:
    """Verify the candidate tiles in ``chosen`` and return their links."""
    link_fn = partial(tiles.link_tiles, min_percent=min_percent)
    return _compare_tiles(chosen, blocks, link_fn, tiles.LINK_FIELDS)


def _count_links(
    shingles: ShingleSets,
    sets: DataFrame,
    min_percent: int,
    orders: int,
    block_sets: int,
) -> DataFrame:
    """Compute ``n_links`` for the documents of each ``node``, weighting sets by document count."""
    documents = shingles.copies.join().select("node", "document").distinct()
    weights = store(documents.groupBy("node").agg(count("*").alias("copies")))
    blocks = _assign_blocks(
        sets.join(weights, "node").withColumn("component", col("node")), block_sets
    )
    candidate_tiles = _find_cross_component_tiles(
        _build_posting_lists(blocks, min_percent), orders
    )
    count_fn = partial(tiles.count_tiles, min_percent=min_percent)
    near_duplicate_counts = _compare_tiles(
        candidate_tiles, blocks, count_fn, tiles.COUNT_FIELDS
    )
    all_counts = near_duplicate_counts.union(weights.selectExpr("node", "copies - 1"))
    return all_counts.groupBy("node").agg(F.sum("partners").alias("n_links"))


def _compare_tiles(
    chosen: DataFrame, blocks: DataFrame, compare_fn: Callable, fields: Sequence[str]
) -> DataFrame:
    """Compare the blocks of each candidate tile. The join is salted because hubs are hot keys."""
    tile_blocks = store(chosen).select("tile", explode("tile").alias("block"))
    tile_members = salted_join(tile_blocks, blocks, "block", _salt("tile")).select(
        "tile", "members"
    )
    schema = ", ".join(f"{name} bigint" for name in fields)
    partitioned_members = tile_members.repartition("tile").sortWithinPartitions("tile")
    return store(partitioned_members.mapInArrow(compare_fn, schema))


def _with_representatives(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``leader``, the first document of the component, to each linked set."""
    linked_sets = store(distinct_sets.select("node", "first").join(components, "node"))
    representatives = GroupedAggregates(
        linked_sets, "component", ["node"], leader=F.min("first")
    ).join()
    return distinct_sets.join(representatives.select("node", "leader"), "node", "left")


def _build_document_groups(
    shingles: ShingleSets, distinct_sets: DataFrame
) -> DataFrame:
    """Join the per-set results in ``distinct_sets`` back to the document rows."""
    empty_docs = shingles.rows.filter("size = 0")
    docs = shingles.copies.join(summary=distinct_sets).unionByName(
        empty_docs, allowMissingColumns=True
    )
    link_count_exprs = (
        ["coalesce(n_links, 0) AS n_links"]
        if "n_links" in distinct_sets.columns
        else []
    )
    return docs.selectExpr(
        "document.doc_id",
        "bigint(size) AS n_shingles",
        "coalesce(leader, first, document).doc_id AS component_id",
        "coalesce(first, document).doc_id AS copy_of",
        *link_count_exprs,
    )


def _expand_to_document_links(links: DataFrame, shingles: ShingleSets) -> DataFrame:
    for endpoint_col, id_col in (("source", "doc_id"), ("target", "other_id")):
        doc_ids = shingles.copies.summary.selectExpr(
            f"node AS {endpoint_col}", f"first.doc_id AS {id_col}"
        )
        links = links.join(doc_ids, endpoint_col)
    return links.select("doc_id", "other_id", "n_shared", "n_union")


def _salt(column: str) -> Column:
    return pmod(F.hash(column), lit(_SALTS))
