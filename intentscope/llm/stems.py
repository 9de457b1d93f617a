"""Learn an abuse lexicon: a small set of stems that covers the toxic texts of a labelled sample."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, lit

from intentscope.llm.abuse_features import normalize_words
from intentscope.llm.batches import (
    dictionary_encode_words,
    to_list_array,
    split_by_offsets,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.frames import store

# Distinct abusive words needed to fully cover a toxic text; further matches add no evidence.
SUFFICIENT_WORD_COUNT = 6

_STEM_LENGTHS = range(3, 13)
# A candidate stem must be at least this many times as frequent in toxic as in non-toxic texts.
_MIN_LIFT = 8
# Minimum gain to select a stem: newly covered words in toxic texts minus non-toxic matches.
_MIN_EVIDENCE = 5


class StemEvidence:
    """Inverted index from candidate stems to texts and their counts of distinct matching words.

    ``sample`` has ``text``, ``text_hash``, ``toxic`` and ``fold``, and a bounded number of rows.
    """

    def __init__(
        self, sample: DataFrame, enough_words: int = SUFFICIENT_WORD_COUNT
    ) -> None:
        texts = (
            sample.select("text_hash", "toxic", "fold").toArrow().sort_by("text_hash")
        )
        self._enough_words = enough_words
        self._is_toxic = texts["toxic"].to_numpy() == 1
        self._folds = texts["fold"].to_numpy()
        occurrences = _extract_stem_occurrences(sample)
        candidates = _select_candidate_stems(
            occurrences, self._is_toxic.sum(), (~self._is_toxic).sum()
        )
        per_text = occurrences.join(store(candidates), "stem", "left_semi").groupBy(
            "stem", "text_hash"
        )
        stem_index = (
            per_text.agg(expr(f"smallint(least(count(*), {enough_words})) AS words"))
            .groupBy("stem")
            .agg(expr("collect_list(struct(text_hash, words)) AS uses"))
            .toArrow()
        )
        pairs, offsets = unnest(stem_index["uses"].combine_chunks())
        hashes, word_counts = (column.to_numpy() for column in pairs.flatten())
        text_indices = texts["text_hash"].to_numpy().searchsorted(hashes)
        postings = zip(
            split_by_offsets(text_indices, offsets),
            split_by_offsets(word_counts, offsets),
        )
        self.uses = dict(zip(stem_index["stem"].to_pylist(), postings))

    def choose(self, without_fold: int | None = None) -> tuple[str, ...]:
        """Select stems by greedy set cover, so none is selected just for co-occurring with abuse.

        Ties go to the longest stem, since it matches the fewest unseen words. A stem's marginal
        gain never increases, so it is recomputed lazily when the stem reaches the top of the heap.
        """
        uncovered = np.full(len(self._folds), self._enough_words)
        train_mask = self._folds != without_fold

        def compute_gains(stem: str) -> np.ndarray:
            text_indices, word_counts = self.uses[stem]
            covered = np.minimum(word_counts, uncovered[text_indices])
            return (
                np.where(self._is_toxic[text_indices], covered, -word_counts)
                * train_mask[text_indices]
            )

        def compute_priority(stem: str) -> tuple[int, int, str]:
            return -int(compute_gains(stem).sum()), -len(stem), stem

        heap = sorted(map(compute_priority, self.uses))
        selected = {}
        selected_prefixes = set()
        while heap and -heap[0][0] >= _MIN_EVIDENCE:
            stem = (cached_priority := heapq.heappop(heap))[-1]
            prefixes = {stem[:length] for length in _STEM_LENGTHS}
            # A prefix or extension of a selected stem would double-count the same words.
            if stem in selected_prefixes or prefixes & selected.keys():
                continue
            if (priority := compute_priority(stem)) != cached_priority:
                heapq.heappush(heap, priority)
                continue
            selected[stem] = None
            selected_prefixes |= prefixes
            uncovered[self.uses[stem][0]] -= np.maximum(compute_gains(stem), 0)
        return tuple(selected)


def _extract_stem_occurrences(sample: DataFrame) -> DataFrame:
    """Return one row per ``stem`` of each distinct word in each text."""

    def extract_alpha_words(texts: pa.Array) -> list[pa.Array]:
        vocabulary, word_ids, offsets = dictionary_encode_words(texts)
        normalized = normalize_words(vocabulary)
        return [
            to_list_array(
                pc.if_else(pc.utf8_is_alpha(normalized), normalized, "").take(word_ids),
                offsets,
            )
        ]

    return (
        with_arrow_columns(
            sample, extract_alpha_words, [col("text")], "words array<string>"
        )
        .select("text_hash", "toxic", explode(array_distinct("words")).alias("word"))
        .withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .filter("length <= length(word)")
        .selectExpr("text_hash", "toxic", "left(word, length) AS stem")
    )


def _select_candidate_stems(
    occurrences: DataFrame, n_toxic: int, n_non_toxic: int
) -> DataFrame:
    """Return the stems that meet the evidence and lift thresholds.

    A stem that matches the same words as a longer one is dropped, as it would lose the tie-break.
    """
    candidates = (
        occurrences.groupBy("stem")
        .agg(expr("count_if(toxic = 1) AS toxic"), expr("count_if(toxic = 0) AS other"))
        .filter(f"toxic >= {_MIN_EVIDENCE}")
        .filter(f"toxic * {n_non_toxic} >= other * {_MIN_LIFT * n_toxic}")
    )
    prefixes = candidates.withColumn("stem", expr("left(stem, length(stem) - 1)"))
    return candidates.join(prefixes, ["stem", "toxic", "other"], "left_anti").select(
        "stem"
    )
