"""Benchmark contamination detection using a positional inverted index.

The index holds a posting for every word of every document. Intersecting the posting lists of each
benchmark window's rarest terms yields a few candidate start positions, which are then verified
against the document's words. Results are therefore exact even though the index uses short hashes.

A document may quote an entire benchmark whose items all share a window. To limit fan-out, an
occurrence holds only a start position and a window hash, and items are looked up once per document
and distinct item list.

Only DataFrame functions are used. One index can be reused for any number of benchmarks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    size,
    struct,
    transform,
    xxhash64,
)

from intentscope.llm.frames import store, with_struct_fields, with_sparse_lookup
from intentscope.llm.postings import PositionalIndex, broadcast_lookup, shuffled_lookup
from intentscope.llm.text import (
    ascii_lower,
    count_covered_positions,
    positions,
    stretch,
    sanitize_text,
    bind_once,
    extract_words,
)
from intentscope.operators.frames import with_computed_once
from intentscope.session import new_scratch_path

# A word is a run of ASCII letters, digits and any non-ASCII characters. Java matches an enumerated
# character class several times faster than one written with ranges.
WORD = rf"[{string.ascii_letters}{string.digits}\x80-\x{{10FFFF}}]+"
WINDOW_WORDS = 13
# Size threshold for broadcasting a benchmark's windows.
BROADCAST_BYTES = 128 << 20


def build_index(docs: DataFrame, path: str | None = None) -> PositionalIndex:
    """Write the postings and term counts for all words, and return the persisted index."""
    # Hash in a separate select. Next to a generator, it would be recomputed for every word.
    keyed_docs = docs.select(_row_key()["document"].alias("document"), "text")
    words = keyed_docs.select("document", posexplode(_words()))
    postings = words.selectExpr("xxhash64(col) AS term", "document", "pos AS position")
    return PositionalIndex.write(
        postings, path or new_scratch_path(docs.sparkSession, "index")
    )


class BenchmarkSearch:
    """Find every occurrence of a benchmark item's windows in the documents.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item,
    or all words of a shorter item, with ASCII letters lowercased. A match has ``start`` and ``end``
    as zero-based word offsets, and ``gaps``: the number of intervening words, from 0 for an exact
    phrase up to ``slop``. ``index`` must have been built from ``docs``; if omitted, one is built.
    ``rare_terms`` and ``broadcast_bytes`` affect performance only.

    Null texts have no words, and text length is unlimited. Items with the same id count as one
    item, and an item with a null id is matched but not listed. Each row of ``docs`` is evaluated on
    its own text, regardless of its id or of duplicate rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        index: PositionalIndex | None = None,
        window: int = WINDOW_WORDS,
        slop: int = 2,
        rare_terms: int = 3,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        index = build_index(docs) if index is None else index
        phrases = store(_extract_benchmark_phrases(benchmark, window))
        row_bytes_expr = (
            "octet_length(to_json(struct(*))) + 32 * (size(words) + size(item_ids))"
        )
        (estimated_bytes,) = phrases.selectExpr(
            f"coalesce(sum({row_bytes_expr}), 0)"
        ).first()
        self._look_up = (
            broadcast_lookup if estimated_bytes <= broadcast_bytes else shuffled_lookup
        )
        self._item_lists = phrases.select("item_list", "item_ids").distinct()

        hashed_phrases = phrases.selectExpr(
            "phrase", "transform(words, word -> xxhash64(word)) AS terms"
        )
        candidate_starts = index.possible_starts(
            hashed_phrases, rare_terms, slop, self._look_up
        )
        excerpts = _fetch_excerpts(docs, candidate_starts, window + slop)
        candidates = self._look_up(excerpts, phrases.drop("item_ids"), "phrase")
        matches = with_computed_once(candidates, gaps=_min_gap_words(slop)).filter(
            "gaps IS NOT NULL"
        )
        end_expr = "start + size(words) + gaps AS end"
        self._matches = store(
            matches.selectExpr(
                "doc_id", "row", "document", "start", end_expr, "gaps", "item_list"
            )
        )

    def matches(self) -> DataFrame:
        """Return one row per match, with ``doc_id`` and the ``item_ids`` containing its window."""
        matches_with_items = self._look_up(self._matches, self._item_lists, "item_list")
        return matches_with_items.select("doc_id", "start", "end", "gaps", "item_ids")

    def by_row(self) -> DataFrame:
        """Aggregate each matched ``row`` into ``found``: its matches and exact-match item ids."""
        exact_matches = (
            self._matches.filter("gaps = 0")
            .select("row", "document", "item_list")
            .distinct()
        )
        items = self._look_up(exact_matches, self._item_lists, "item_list")
        matches_and_items = self._matches.selectExpr(
            "row", "struct(start, end, gaps) AS match"
        ).unionByName(
            items.selectExpr("row", "explode(item_ids) AS item_id"),
            allowMissingColumns=True,
        )
        found_expr = """struct(sort_array(collect_set(match)) AS matches,
            sort_array(collect_set(item_id)) AS item_ids) AS found"""
        return matches_and_items.groupBy("row").agg(expr(found_expr))


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, min_percent: int = 5, **search_kwargs
) -> DataFrame:
    """Add ``matches`` and contamination metrics, passing ``search_kwargs`` to `BenchmarkSearch`.

    Of a text's ``n_words``, ``n_hit`` are covered by an exact match and ``n_near`` by any match.
    ``item_ids`` lists the items with an exact match. A document is ``contaminated`` if ``n_hit`` is
    positive and at least ``min_percent`` of its words, so empty or null text is never flagged.
    Other columns are preserved unless they share a name with an output column.
    """
    matches_by_row = BenchmarkSearch(docs, benchmark, **search_kwargs).by_row()
    joined_docs, found_col = with_sparse_lookup(docs, _row_key(), matches_by_row)
    matches = coalesce(col(found_col)["matches"], array())
    metrics = struct(
        matches.alias("matches"),
        regexp_count(sanitize_text(), lit(WORD)).cast("bigint").alias("n_words"),
        count_covered_positions(
            F.filter(matches, lambda match: match["gaps"] == 0)
        ).alias("n_hit"),
        count_covered_positions(matches).alias("n_near"),
        coalesce(col(found_col)["item_ids"], array()).alias("item_ids"),
    )
    return with_struct_fields(joined_docs, metrics).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def _words() -> Column:
    return extract_words(ascii_lower(sanitize_text()), WORD)


def _row_key() -> Column:
    """Build a key of two hashes. The index uses the first, and results are joined back on both."""
    return struct(
        xxhash64("doc_id", sanitize_text()).alias("document"),
        xxhash64(lit(1), sanitize_text()).alias("text_hash"),
    )


def _extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each window's ``words`` and ``item_ids``, with hashes ``phrase`` and ``item_list``."""

    def sliding_windows(words: Column) -> Column:
        n_windows = greatest(size(words) - window + 1, least(size(words), lit(1)))
        return transform(
            positions(n_windows), lambda start: stretch(words, start, window)
        )

    return (
        benchmark.select(
            "item_id", explode(bind_once(_words(), sliding_windows)).alias("words")
        )
        .groupBy("words")
        .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
        .selectExpr(
            "*",
            "xxhash64(words) AS phrase",
            "unhex(md5(to_json(item_ids))) AS item_list",
        )
    )


def _fetch_excerpts(
    docs: DataFrame, candidate_starts: DataFrame, length: int
) -> DataFrame:
    """Return an ``excerpt`` of ``length`` words per start, shuffling only candidate documents."""
    starts_by_doc = candidate_starts.groupBy("document").agg(
        collect_list(struct("start", "phrase"))
    )
    keyed_docs = with_computed_once(docs.select("doc_id", "text"), row=_row_key())
    candidate_docs, starts_col = with_sparse_lookup(
        keyed_docs, col("row.document"), starts_by_doc, "inner"
    )
    tokenized_docs = candidate_docs.select(
        "doc_id", "row", _words().alias("words"), starts_col
    )
    return tokenized_docs.select("*", inline(starts_col)).selectExpr(
        "doc_id",
        "row",
        "row.document",
        "start",
        "phrase",
        f"slice(words, start + 1, {length}) AS excerpt",
    )


def _min_gap_words(slop: int) -> Column:
    """Return the fewest gap words needed to match ``words`` at the start of ``excerpt``.

    The result is null if there is no match within ``slop``.
    """
    return expr(f"""aggregate(
            excerpt,
            struct(0 AS found, 0 AS gaps),
            (s, word) -> CASE
                WHEN s.found = size(words) THEN s
                WHEN word = words[s.found] THEN struct(s.found + 1 AS found, s.gaps)
                ELSE struct(s.found, s.gaps + 1 AS gaps) END,
            s -> if(s.found = size(words) AND s.gaps <= {slop} AND get(excerpt, 0) = words[0],
                s.gaps, NULL))""")
