"""Bootstrap confidence intervals for accuracy and macro F1.

Sampling n predictions with replacement is equivalent to one multinomial draw over the confusion
matrix cells, so the cost scales with the number of cells rather than predictions. Hallucinated
labels increase the number of cells, so the cells are sharded. Each shard uses a shared seed to
compute the same allocation of the n draws to shards, then samples its share from its own cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, percentile

from intentscope.operators.scores import RUN_AND_MODEL, confusion_cells, macro_metrics
from intentscope.session import materialize, task_count

_GROUP_KEYS = list(RUN_AND_MODEL)
_LABEL_COUNTS_SCHEMA = """
    run_label string, model string, shards bigint, label string, hits binary, mentions binary"""
_PARTIAL_SCORES_SCHEMA = """
    run_label string, model string, resample int, hits bigint, mentions bigint, labels bigint,
    f1 double"""


def bootstrap_score_intervals(
    labelled_df: DataFrame,
    resamples: int = 2_000,
    confidence: float = 0.95,
    seed: int = 0,
    cells_per_shard: int = 2_000,
) -> DataFrame:
    """Compute accuracy and macro F1 with percentile confidence intervals per run and model."""
    cells = materialize(confusion_cells(labelled_df))
    label_counts = _group_by_shard(
        _assign_shards(cells, cells_per_shard, seed)
    ).applyInPandas(lambda pdf: _resample_labels(pdf, resamples), _LABEL_COUNTS_SCHEMA)
    label_counts = label_counts.withColumn(
        "shard", expr("pmod(xxhash64(label), shards)")
    )
    partial_scores = _group_by_shard(label_counts).applyInPandas(
        lambda pdf: _score_resamples(pdf, resamples), _PARTIAL_SCORES_SCHEMA
    )
    scores = partial_scores.groupBy(*_GROUP_KEYS, "resample").agg(
        expr("2 * sum(hits) / sum(mentions) AS accuracy"),
        # Round so that results are reproducible regardless of the order shards are summed in.
        expr("round(sum(f1) / sum(labels), 12) AS f1"),
    )
    tail_prob = (1 - confidence) / 2
    bounds = scores.groupBy(*_GROUP_KEYS).agg(
        *(
            percentile(metric, quantile).alias(f"{metric}_{bound}")
            for metric in ("accuracy", "f1")
            for bound, quantile in (("low", tail_prob), ("high", 1 - tail_prob))
        )
    )
    return (
        macro_metrics(cells)
        .join(bounds, _GROUP_KEYS)
        .select(
            *_GROUP_KEYS,
            "n",
            "accuracy",
            "accuracy_low",
            "accuracy_high",
            "f1",
            "f1_low",
            "f1_high",
        )
    )


def _assign_shards(cells: DataFrame, cells_per_shard: int, seed: int) -> DataFrame:
    """Assign each cell to a ``shard`` and append one metadata row per shard.

    That row holds the group's ``seed``, all its shard ``sizes`` and this shard's index (``place``).
    """
    shard_counts = cells.groupBy(*_GROUP_KEYS).agg(
        ceil(count("*") / cells_per_shard).alias("shards")
    )
    shard_id = expr("pmod(xxhash64(truth, prediction), shards)")
    sharded_df = cells.join(shard_counts, _GROUP_KEYS).withColumn("shard", shard_id)
    partition_clause = "PARTITION BY run_label, model"
    metadata_df = (
        sharded_df.groupBy(*_GROUP_KEYS, "shard")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            *_GROUP_KEYS,
            "shard",
            f"hash({seed}, run_label, model) AS seed",
            f"row_number() OVER ({partition_clause} ORDER BY shard) - 1 AS place",
            f"sort_array(collect_list(struct(shard, n)) OVER ({partition_clause})).n AS sizes",
        )
    )
    return sharded_df.unionByName(metadata_df, allowMissingColumns=True)


def _group_by_shard(df: DataFrame) -> GroupedData:
    shard_keys = [*_GROUP_KEYS, "shard"]
    return df.repartition(task_count(df.sparkSession), *shard_keys).groupBy(*shard_keys)


def _resample_labels(pdf: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Resample a shard and return counts per label and resample.

    ``hits`` counts true positives; ``mentions`` counts true plus predicted occurrences.
    """
    metadata = pdf.dropna(subset="seed").iloc[0]
    cells = pdf.dropna(subset="n").sort_values(["truth", "prediction"])
    seed = int(metadata["seed"]) % 2**32
    shard_index = int(metadata["place"])
    sizes = metadata["sizes"]
    group_rng = np.random.default_rng([seed, 0])
    shard_rng = np.random.default_rng([seed, 1 + shard_index])
    draws = group_rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)[
        :, shard_index
    ]
    counts = shard_rng.multinomial(draws, cells["n"] / cells["n"].sum())

    occurrences: dict[str, np.ndarray] = {}
    true_positives: dict[str, bytes] = {}
    for truth, prediction, cell_counts in zip(
        cells["truth"], cells["prediction"], counts.T
    ):
        occurrences[truth] = occurrences.get(truth, 0) + cell_counts
        occurrences[prediction] = occurrences.get(prediction, 0) + cell_counts
        if truth == prediction:
            true_positives[truth] = _pack_counts(cell_counts)
    rows = [
        (label, true_positives.get(label), _pack_counts(total))
        for label, total in occurrences.items()
    ]
    group = cells.iloc[0][[*_GROUP_KEYS, "shards"]]
    return pd.DataFrame(rows, columns=["label", "hits", "mentions"]).assign(**group)


def _score_resamples(pdf: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Aggregate a shard's label counts into per-resample partial sums for accuracy and macro F1."""
    counts: dict[str, np.ndarray] = {}
    for label, *packed in zip(pdf["label"], pdf["hits"], pdf["mentions"]):
        partial_counts = np.stack(
            [_unpack_counts(column, resamples) for column in packed]
        )
        counts[label] = counts.get(label, 0) + partial_counts
    true_positives, occurrences = np.stack(
        [counts[label] for label in sorted(counts)], axis=1
    )
    sums = {
        "resample": np.arange(resamples),
        "hits": true_positives.sum(axis=0),
        "mentions": occurrences.sum(axis=0),
        "labels": (occurrences > 0).sum(axis=0),
        "f1": (2 * true_positives / np.maximum(occurrences, 1)).sum(axis=0),
    }
    return pd.DataFrame(sums).assign(**pdf.iloc[0][_GROUP_KEYS])


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts in the smallest unsigned dtype, so rare labels take one byte per count."""
    return counts.astype(f"<u{np.min_scalar_type(counts.max()).itemsize}").tobytes()


def _unpack_counts(packed: bytes | None, length: int) -> np.ndarray:
    if packed is None:
        return np.zeros(length, np.int64)
    return np.frombuffer(packed, f"<u{len(packed) // length}").astype(np.int64)
