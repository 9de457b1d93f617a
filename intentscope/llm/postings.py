"""A positional inverted index for finding candidate start positions of phrases.

For each phrase, the posting lists of its rarest terms are shifted by their offsets and intersected.
Phrases whose search plans share a prefix share that work: each posting is processed once per
distinct step rather than once per phrase, and phrases are joined only to positions that pass all
their steps. Phrases without rare terms need more steps. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from intentscope.llm.frames import store
from intentscope.operators.bloom import BloomFilter
from intentscope.operators.frames import salted_join
from intentscope.session import write_and_read

Lookup = Callable[[DataFrame, DataFrame, str], DataFrame]
"""Strategy for joining document-side rows to a phrase-side lookup table on the given join key."""

_SALT_BUCKETS = 256


def broadcast_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Broadcast-join the phrase table. The caller must check that it is small enough."""
    return rows.join(broadcast(table), key)


def shuffled_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join a phrase table of any size, Bloom-filtering before the shuffle and salting hot keys."""
    table = store(table)
    filtered_df = store(BloomFilter(table.select(key)).likely(rows, col(key)))
    return salted_join(
        filtered_df, table, key, pmod(F.hash("document"), lit(_SALT_BUCKETS))
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index of ``(term, document, position)`` postings, with term ``frequency`` in ``counts``."""

    postings: DataFrame
    counts: DataFrame

    @classmethod
    def write(cls, postings_df: DataFrame, path: str) -> PositionalIndex:
        """Write the index, with each task writing a term-sorted segment for its own documents.

        This avoids shuffling postings and spreads a frequent term's posting list over all segments.
        """
        stored_df = write_and_read(
            postings_df.sortWithinPartitions("term"), f"{path}/postings"
        )
        counts_df = stored_df.groupBy("term").agg(count("*").alias("frequency"))
        return cls(stored_df, write_and_read(counts_df, f"{path}/counts"))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(
            spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/counts")
        )

    def possible_starts(
        self, phrases_df: DataFrame, min_terms: int, slop: int, lookup_join: Lookup
    ) -> DataFrame:
        """Return ``document``, ``phrase`` and ``start`` for all matches and a few false positives.

        ``phrases_df`` holds each ``phrase`` and its ``terms``. Gaps can move a term up to ``slop``
        words further from the rarest term, and the start up to ``slop`` words earlier.
        """
        plans_df = store(self._plans(phrases_df, min_terms, slop))
        (max_steps,) = plans_df.selectExpr("coalesce(max(size(steps)), 1)").first()
        query_terms_df = plans_df.select(explode("steps.term").alias("term")).distinct()
        postings_df = store(
            lookup_join(self.postings, query_terms_df, "term").distinct()
        )
        positions_df = postings_df.withColumnRenamed("position", "place").hint(
            "shuffle_hash"
        )

        # A node identifies a plan prefix. Exhausted plans repeat their first step as a no-op.
        next_node = xxhash64("node", "offset", "term").alias("node")
        candidates_df = postings_df.withColumnRenamed("term", "node")
        plan_nodes_df = plans_df.withColumn("node", expr("steps[0].term"))
        for step_idx in range(1, max_steps):
            step_df = plan_nodes_df.selectExpr(
                "*", f"inline(array(coalesce(get(steps, {step_idx}), steps[0])))"
            )
            candidates_df = (
                lookup_join(
                    candidates_df, step_df.select("node", "offset").distinct(), "node"
                )
                .distinct()
                .withColumn(
                    "gaps", expr(f"explode(sequence(0, if(offset = 0, 0, {slop})))")
                )
                .withColumn(
                    "place", expr("position + offset + if(offset < 0, -gaps, gaps)")
                )
                .join(positions_df, ["document", "place"])
                .select("document", "position", next_node)
            )
            plan_nodes_df = step_df.select(*plans_df.columns, next_node)
        starts_df = lookup_join(
            candidates_df, plan_nodes_df.drop("steps"), "node"
        ).selectExpr(
            "document",
            "phrase",
            f"explode(sequence(position - lead - {slop}, position - lead)) AS start",
        )
        return starts_df.filter("start >= 0").distinct()

    def _plans(self, phrases_df: DataFrame, min_terms: int, slop: int) -> DataFrame:
        """Build a search plan for each phrase.

        ``steps`` lists terms and their offsets from the rarest term, and ``lead`` is the number of
        terms before the rarest. Terms of similar frequency are ordered nearest first, so more
        phrases share steps. After ``min_terms`` terms, another is added as long as the expected
        number of chance matches across the phrases using it exceeds its posting count. Phrases
        with a term missing from the corpus get no plan.
        """
        (total_postings,) = self.counts.selectExpr(
            "coalesce(sum(frequency), 1)"
        ).first()
        terms_df = phrases_df.selectExpr("phrase", "posexplode(terms) AS (at, term)")
        term_stats_df = (
            terms_df.groupBy("term")
            .agg(count("*").alias("uses"))
            .join(self.counts, "term")
        )
        phrase_terms_df = (
            terms_df.join(store(term_stats_df), "term", "left")
            .groupBy("phrase")
            .agg(
                expr(
                    "sort_array(collect_list(struct(frequency, at, term, uses))) AS rare"
                )
            )
        )
        sorted_steps_sql = """sort_array(transform(rare, t -> struct(
            floor(log(4, t.frequency / rare[0].frequency)) AS tier,
            pmod(t.at - rare[0].at, size(rare)) AS distance,
            struct(t.at - rare[0].at AS offset, t.term) AS step, t.frequency, t.uses)))"""
        num_steps_sql = f"""aggregate(
            slice(ordered, 2, size(ordered)),
            struct(1 AS taken, double(ordered[0].frequency) AS places),
            (s, t) -> if(s.taken < {min_terms} OR s.places * t.uses > t.frequency,
                struct(s.taken + 1 AS taken,
                    s.places * least(1, t.frequency * {slop + 1} / {total_postings}) AS places),
                struct(s.taken, 0D AS places))).taken"""
        return (
            phrase_terms_df.filter("rare[0].frequency IS NOT NULL")
            .selectExpr(
                "phrase", "rare[0].at AS lead", f"{sorted_steps_sql} AS ordered"
            )
            .selectExpr(
                "phrase", "lead", f"slice(ordered.step, 1, {num_steps_sql}) AS steps"
            )
        )
