"""Cross-document line deduplication that probes an index instead of joining on lines.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lower-cased. The
distinct 128-bit key hashes are partitioned into shards. Within each shard, a minimal perfect hash
maps every line to a slot in three arrays: a fingerprint to reject unknown lines, the line's
document count, and the smallest id of a document containing it. The index takes about 17 bytes per
line, regardless of line length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from intentscope.llm.batches import (
    WorkerLocal,
    to_list_array,
    lengths_to_offsets,
    split_by_offsets,
    unnest,
    with_arrow_columns,
)
from intentscope.llm.frames import (
    unique_column_name,
    store,
    with_struct_fields,
    with_lookup,
)
from intentscope.llm.perfect_hash import PerfectHash
from intentscope.llm.text import (
    ASCII_WHITESPACE,
    ascii_lower,
    document_key,
    positions,
    sanitize_text,
    bind_once,
)
from intentscope.session import task_count, new_scratch_path
from intentscope.sources.task_files import create_empty_dir, open_file, published

# The arrays in a shard file, in serialization order.
_SHARD_ARRAY_NAMES = ("words", "levels", "fingerprints", "counts", "owners")
_MAX_DOC_ID = np.iinfo(np.int64).max
_MAX_COUNT = np.iinfo(np.uint32).max
# Maps the high and low halves of line hashes and document sort keys to a mask of lines to drop.
_DuplicatePredicate = Callable[[pa.Array, pa.Array, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LineIndex:
    """A sharded index in ``folder`` of every line key with at least ``min_length`` code points."""

    folder: str
    shards: int
    min_length: int
    size_bytes: int


def build_line_index(
    docs: DataFrame,
    path: str | None = None,
    min_length: int = 10,
    shard_lines: int = 1 << 20,
) -> LineIndex:
    """Write an index of line counts to a new directory, with about ``shard_lines`` lines per shard.

    A line is counted once per row that contains it. Counts are partially aggregated before the
    shuffle, so a line that appears in every document causes no skew.
    """
    spark = docs.sparkSession
    index_dir = create_empty_dir(spark, path or new_scratch_path(spark, "line-index"))
    hashes = transform(
        F.filter(array_distinct(_line_keys()), lambda key: length(key) >= min_length),
        lambda key: struct(*_hash_halves(key)),
    )
    line_hashes_df = docs.select(_doc_sort_key().alias("rank"), inline(hashes))
    agg_exprs = [count("*").alias("n"), F.min("rank").alias("owner")]
    line_stats_df = store(line_hashes_df.groupBy("high", "low").agg(*agg_exprs))
    num_shards = max(task_count(spark), -(-line_stats_df.count() // shard_lines))

    def write_shard(key: tuple, _: pa.Table, shard_table: pa.Table) -> pa.Table:
        arrays = _build_shard_arrays(
            *(shard_table[name].to_numpy() for name in ("high", "low", "n", "owner"))
        )
        with published(_shard_file(index_dir, key[0].as_py())) as file:
            for name in _SHARD_ARRAY_NAMES:
                np.save(file, arrays[name])
            return pa.table({"size": [file.tell()]})

    # Write a file for every shard, even empty ones, so that a missing file is always an error.
    all_shards = (
        spark.range(num_shards)
        .toDF("shard")
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )
    lines_by_shard = (
        line_stats_df.withColumn("shard", _shard_id(num_shards))
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )
    sizes_df = all_shards.cogroup(lines_by_shard).applyInArrow(
        write_shard, "size bigint"
    )
    return LineIndex(
        index_dir, num_shards, min_length, sizes_df.agg(F.sum("size")).first()[0]
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    load_in_workers: bool = False,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``clean_text``, ``n_lines`` and ``n_dropped``.

    A line found in at least ``min_documents`` documents is kept only in the one with the smallest
    ``doc_id``, which retains all its occurrences. Lines that are too short to index or missing from
    the index are kept. If no ``index`` is given, one is built from ``docs``.

    By default, line hashes are shuffled by shard and each task loads one shard at a time, so the
    index can be any size. If its ``size_bytes`` fit in each worker's memory, set
    ``load_in_workers`` to get the same result without a shuffle.

    A null or empty text counts as one empty line. Rows with the same id are not deduplicated
    against each other, nor are rows with a null id, which sort last. Existing columns are preserved
    unless they share a name with an output column.
    """
    index = index or build_line_index(docs)
    shard_cache = WorkerLocal(
        docs.sparkSession, partial(_ShardCache, index, keep_all=load_in_workers)
    )

    def is_repeat(high: pa.Array, low: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        doc_counts, min_doc_ids = shard_cache.get().probe(
            high.to_numpy(), low.to_numpy()
        )
        return (doc_counts >= min_documents) & (min_doc_ids < doc_ids)

    probe = _probe_map_side if load_in_workers else _probe_with_shuffle
    flagged_df, dropped_col = probe(docs, index, is_repeat)

    def remove_flagged_lines(lines: Column) -> Column:
        drop_indices = coalesce(dropped_col, array())
        retained_lines = transform(
            array_except(positions(size(lines)), drop_indices), lambda i: lines[i]
        )
        return struct(
            array_join(retained_lines, "\n").alias("clean_text"),
            size(lines).cast("bigint").alias("n_lines"),
            size(drop_indices).cast("bigint").alias("n_dropped"),
        )

    return with_struct_fields(
        flagged_df, bind_once(split(sanitize_text(), "\n"), remove_flagged_lines)
    ).drop(dropped_col)


def _probe_map_side(
    docs: DataFrame, index: LineIndex, is_repeat: _DuplicatePredicate
) -> tuple[DataFrame, str]:
    """Add a column of line numbers to drop, and return the DataFrame and that column's name."""

    def find_duplicate_lines(probes: pa.Array, doc_ids: pa.Array) -> list[pa.Array]:
        lines, offsets = unnest(probes)
        line_numbers, high, low = lines.flatten()
        drop_mask = is_repeat(
            high, low, np.repeat(doc_ids.to_numpy(), np.diff(offsets))
        )
        return [
            to_list_array(
                line_numbers.filter(drop_mask), lengths_to_offsets(drop_mask)[offsets]
            )
        ]

    dropped_col = unique_column_name(docs, "dropped")
    inputs = [_build_probes(index.min_length), _doc_sort_key()]
    return (
        with_arrow_columns(
            docs, find_duplicate_lines, inputs, f"{dropped_col} array<int>"
        ),
        dropped_col,
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, is_repeat: _DuplicatePredicate
) -> tuple[DataFrame, str]:
    """Like ``_probe_map_side``, for any index size. Rebalancing splits shards with hot keys."""
    keyed_df = docs.select(
        document_key().alias("document"), _doc_sort_key().alias("rank"), "text"
    )
    probes_df = keyed_df.select(
        "document", "rank", inline(_build_probes(index.min_length))
    )
    sharded_df = probes_df.withColumn("shard", _shard_id(index.shards)).hint(
        "rebalance", "shard"
    )
    flagged_df = with_arrow_columns(
        sharded_df.sortWithinPartitions("shard"),
        lambda high, low, doc_ids: [is_repeat(high, low, doc_ids.to_numpy())],
        [col("high"), col("low"), col("rank")],
        "is_repeat boolean",
    )
    duplicates_df = (
        flagged_df.filter("is_repeat").groupBy("document").agg(collect_set("number"))
    )
    return with_lookup(docs, document_key(), duplicates_df)


def _line_keys() -> Column:
    lines = split(ascii_lower(sanitize_text()), "\n")
    return transform(lines, lambda line: btrim(line, lit(ASCII_WHITESPACE)))


def _hash_halves(key: Column) -> list[Column]:
    return [xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low")]


def _build_probes(min_length: int) -> Column:
    def build_probe(key: Column, line_number: Column) -> Column:
        fields = struct(line_number.alias("number"), *_hash_halves(key))
        return when(length(key) >= min_length, fields)

    return array_compact(transform(_line_keys(), build_probe))


def _doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))


def _shard_id(num_shards: int) -> Column:
    return pmod("high", lit(num_shards))


def _shard_file(index_dir: str, shard_id: int) -> str:
    return f"{index_dir}/shard-{shard_id:07d}.npy"


def _build_shard_arrays(
    high: np.ndarray, low: np.ndarray, doc_counts: np.ndarray, min_doc_ids: np.ndarray
) -> dict[str, np.ndarray]:
    high = high.view(np.uint64)
    low = low.view(np.uint64)
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    return {
        "words": perfect_hash.words,
        "levels": perfect_hash.levels,
        "fingerprints": low[slot_order].astype(np.uint32),
        "counts": np.minimum(doc_counts[slot_order], _MAX_COUNT).astype(np.uint32),
        "owners": min_doc_ids[slot_order],
    }


class _ShardCache:
    """Per-worker cache that loads shards lazily and retains either the latest one or all of them."""

    def __init__(self, index: LineIndex, keep_all: bool) -> None:
        self._index, self._keep_all = index, keep_all
        self._loaded: dict[int, tuple[PerfectHash, dict[str, np.ndarray]]] = {}

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document count and smallest document id for each line hash."""
        doc_counts = np.zeros(len(high), np.uint32)
        min_doc_ids = np.full(len(high), _MAX_DOC_ID)
        shard_ids = high % self._index.shards
        unique_shard_ids, probe_counts = np.unique(shard_ids, return_counts=True)
        high = high.view(np.uint64)
        low = low.view(np.uint64)
        for shard_id, indices in zip(
            unique_shard_ids.tolist(),
            split_by_offsets(np.argsort(shard_ids), lengths_to_offsets(probe_counts)),
        ):
            perfect_hash, arrays = self._load(shard_id)
            slots = perfect_hash.slots(high[indices], low[indices])
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            is_match = arrays["fingerprints"][slots] == low[indices].astype(np.uint32)
            doc_counts[indices[is_match]] = arrays["counts"][slots[is_match]]
            min_doc_ids[indices[is_match]] = arrays["owners"][slots[is_match]]
        return doc_counts, min_doc_ids

    def _load(self, shard_id: int) -> tuple[PerfectHash, dict[str, np.ndarray]]:
        if shard_id not in self._loaded:
            if not self._keep_all:
                self._loaded.clear()
            with open_file(_shard_file(self._index.folder, shard_id)) as file:
                arrays = {name: np.load(file) for name in _SHARD_ARRAY_NAMES}
            self._loaded[shard_id] = (
                PerfectHash(arrays["words"], arrays["levels"]),
                arrays,
            )
        return self._loaded[shard_id]
