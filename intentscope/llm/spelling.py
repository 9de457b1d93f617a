"""Group the spelling variants in a corpus using finite-state composition.

Two words are *near* if their edit distance is one: a single code point is inserted, deleted or
replaced. Near pairs are found by composing the vocabulary's minimal acceptor with a single-edit
transducer and then with the same acceptor again.

The acceptor for a web corpus would not fit in one task. However, an edit in one half of a word
leaves the other half unchanged, so the vocabulary can be split into *partitions* of words with the
same prefix and suffix around a variable middle. Each partition is an initial state of the composed
automaton. A task minimises the states reachable from its partitions and enumerates their pairs.
Oversized partitions are split recursively. Every pair belongs to exactly one partition: the one
whose middle contains the first position at which the two words differ.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, lit, when, xxhash64

from intentscope.llm import automata
from intentscope.llm.batches import slices, unnest
from intentscope.llm.frames import GroupedAggregates, store
from intentscope.llm.text import ascii_lower, sanitize_text, extract_words

# A word is a sequence of ASCII or Latin-1 letters.
LETTER_RUN = rf"[{string.ascii_letters}\xC0-\xFF]+"
MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2

# Bytes of partition data per acceptor, and maximum number of pairs per output batch.
_ACCEPTOR_BYTES = 2 << 20
_PAIRS_PER_BATCH = 50_000


def word_occurrences(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return one ``(doc_id, word)`` row per word occurrence, with ASCII letters lowercased.

    Null text yields no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        explode(extract_words(ascii_lower(sanitize_text()), pattern)).alias("word"),
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` counts its occurrences and ``n_near`` its near words. ``form`` is the most frequent near
    word, with ties broken lexicographically, provided its count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the word reached by following
    ``form`` transitively.

    Null words and other columns are ignored, there is no maximum word length, and empty input
    gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    long_words = occurrences.select("word").filter(length("word") >= max(min_length, 1))
    word_counts = long_words.groupBy("word").agg(count("*").alias("n"))
    words = store(word_counts.filter(col("n") >= min_count))

    # Emit each pair in both directions, then union the vocabulary to retain unmatched words.
    symmetric_expr = "stack(2, word, n, other, other_n, other, other_n, word, n)"
    pairs = near_pairs(words).selectExpr(
        f"{symmetric_expr} AS (word, n, other, other_n)"
    )
    meets_min_ratio = col("other_n") >= min_ratio * col("n")
    best_form = F.min(when(meets_min_ratio, expr("struct(-other_n AS minus_n, other)")))
    aggregated = (
        pairs.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(count("other").alias("n_near"), best_form.alias("best"))
    )
    word_forms = aggregated.selectExpr(
        "* EXCEPT (best)", "best.other AS form", "-best.minus_n AS form_n"
    )
    return _propagate_roots(store(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def near_pairs(words: DataFrame, max_partition_size: int = 10_000) -> DataFrame:
    """Return one ``(word, n, other, other_n)`` row per pair of words at edit distance one.

    ``max_partition_size`` only affects performance: larger partitions are split without losing pairs.
    """

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in slices(batch, _ACCEPTOR_BYTES)
        )
        return chain.from_iterable(map(_generate_pair_batches, chunks))

    assignments = reduce(
        DataFrame.unionByName, _partition_words(words, max_partition_size)
    )
    member_expr = (
        "struct(extra, substr(word, start + 1, end - start + extra) AS middle, word, n)"
    )
    partitions = assignments.groupBy(_partition_key()).agg(
        expr(f"sort_array(collect_list({member_expr})) AS members")
    )
    candidates = partitions.filter("size(members) > 1 AND members[0].extra = 0")
    return candidates.selectExpr(
        "members", "partition.tail = '' AS ends_word"
    ).mapInArrow(enumerate_pairs, "word string, n bigint, other string, other_n bigint")


def _partition_words(words: DataFrame, max_partition_size: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per level of splitting, with each middle's ``start`` and ``end``.

    Each word is grouped with words of the same length and, when ``extra`` is 1, with words one
    letter shorter. Positions are relative to the shorter word. A one-letter middle cannot be split
    further, but its partition size is bounded by the number of letter pairs.
    """
    expanded = words.selectExpr(
        "word", "bigint(n) AS n", "explode(array(0, 1)) AS extra"
    )
    pending = expanded.selectExpr(
        "*", "0 AS start", "length(word) - extra AS end"
    ).filter("end > 0")
    midpoint_expr = "int((start + end) div 2)"
    split_expr = (
        f"stack(2, start, {midpoint_expr}, {midpoint_expr}, end) AS (start, end)"
    )
    is_oversized = expr(
        f"count_if(end - start > 1) > {max_partition_size} AND min(extra) = 0"
    )
    while True:
        assignments = pending.selectExpr("word", "n", "extra", split_expr).filter(
            "start < end"
        )
        hashed = assignments.withColumn("hash", xxhash64(_partition_key()))
        oversized = GroupedAggregates(
            hashed, "hash", ["word"], having=is_oversized, crowded=lit(True)
        )
        if oversized.summary.isEmpty():
            yield assignments
            return
        flagged = store(oversized.join("left"))
        needs_split = expr("crowded IS TRUE AND end - start > 1")
        yield flagged.filter(~needs_split).select(assignments.columns)
        pending = flagged.filter(needs_split)


def _partition_key() -> Column:
    prefix_expr = "left(word, start) AS head"
    suffix_expr = "substr(word, end + extra + 1) AS tail"
    return expr(f"struct({prefix_expr}, end, {suffix_expr}) AS partition")


def _generate_pair_batches(partitions: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    members, offsets = unnest(partitions["members"])
    extra_lengths, middles, words, counts = members.flatten()
    ends_word = partitions["ends_word"].to_pylist()
    pairs = _match_within_partitions(
        extra_lengths.to_pylist(), middles.to_pylist(), offsets.tolist(), ends_word
    )
    for batch in batched(pairs, _PAIRS_PER_BATCH):
        columns = [
            values.take(indices)
            for indices in np.array(batch).T
            for values in (words, counts)
        ]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _match_within_partitions(
    extra_lengths: list[int],
    middles: list[str],
    offsets: list[int],
    ends_word: list[bool],
) -> Iterator[tuple[int, int]]:
    """Yield the indices of near pairs. Appending to a middle only counts if the suffix is empty."""
    acceptor = automata.Acceptor()
    for (start, end), may_append in zip(pairwise(offsets), ends_word):
        longer_start = end - sum(extra_lengths[start:end])
        shorter = acceptor.add(middles[start:longer_start])
        longer = acceptor.add(middles[longer_start:end])
        insert_state = (
            automata.TO_INSERT_OR_APPEND if may_append else automata.TO_INSERT
        )
        for left, right in automata.accepted_pairs(
            acceptor, shorter, automata.TO_REPLACE, shorter
        ):
            yield start + left, start + right
        for left, right in automata.accepted_pairs(
            acceptor, shorter, insert_state, longer
        ):
            yield start + left, longer_start + right


def _propagate_roots(word_forms: DataFrame) -> DataFrame:
    """Propagate each root to its descendants, one tree level at a time.

    Counts fall by at least a fixed ratio per level, so the trees are shallow. To avoid skew, the
    join key is ``form``, which only near words can share, rather than ``root``, which a third of
    all words might share.
    """
    forms = word_forms.selectExpr("form AS word").dropna().distinct()
    parent_nodes = store(word_forms.select("word", "form").join(forms, "word"))
    levels = [
        parent_nodes.filter("form IS NULL").selectExpr("word AS form", "word AS root")
    ]
    while not levels[-1].isEmpty():
        levels.append(
            store(
                parent_nodes.join(levels[-1], "form").selectExpr("word AS form", "root")
            )
        )
    variants = word_forms.join(reduce(DataFrame.union, levels), "form")
    return variants.unionByName(
        word_forms.filter("form IS NULL").withColumn("root", col("word"))
    )
