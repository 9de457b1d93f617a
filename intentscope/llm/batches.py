"""Utilities for running NumPy and Arrow code on DataFrame rows in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intentscope.llm.frames import unique_column_name, with_struct_fields
from intentscope.operators.frames import with_computed_once

BATCH_BYTES = 4 << 20


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[Any]],
    inputs: Sequence[Column],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` with one Arrow array per input.

    Only the inputs are serialized to Python; all other columns stay in the JVM.
    """
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(batch):
                yield pa.record_batch(
                    list(compute(*chunk.flatten())), output_schema
                ).to_struct_array()
        # Release memory, as this worker may sit idle while another stage needs it.
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    # Spark cannot extract a Python UDF from an expression that has nested lambdas.
    temp_col = unique_column_name(df, "inputs")
    return with_struct_fields(
        with_computed_once(df, **{temp_col: input_struct}), process_batches(temp_col)
    ).drop(temp_col)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slices[Batch](batch: Batch, max_bytes: int = BATCH_BYTES) -> Iterator[Batch]:
    """Halve an array or record batch until each slice fits in ``max_bytes`` or is a single row."""
    if batch.nbytes <= max_bytes or len(batch) == 1:
        yield batch
    else:
        yield from slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from slices(batch.slice(len(batch) // 2), max_bytes)


class WorkerLocal[Value]:
    """A value that each Python worker builds once and keeps for all its tasks of a stage."""

    def __init__(self, spark: SparkSession, build: Callable[[], Value]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Value:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array and return its values and list offsets."""
    return lists.flatten(), lengths_to_offsets(pc.list_value_length(lists).fill_null(0))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the vocabulary, word ids and per-text offsets."""
    stripped = pc.utf8_trim_whitespace(texts)
    texts_or_null = pc.if_else(pc.equal(stripped, ""), None, stripped)
    words, offsets = unnest(pc.utf8_split_whitespace(texts_or_null))
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
