"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill text.

A text is split at two token boundaries, and its middle is moved to the end (Bavarian et al., 2022).
A token is a run of ASCII letters or any other single code point. Split points are sampled as
boundary ranks, and a learned `rank_index` of all boundaries maps them to offsets. All randomness
comes from a hash of the seed and id, so task retries are deterministic and a different seed gives
different splits.

There is no shuffle, and only index fitting runs in Python.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from intentscope.llm import rank_index
from intentscope.llm.batches import as_bytes, with_arrow_columns
from intentscope.llm.frames import unique_column_name, with_struct_fields
from intentscope.llm.text import sanitize_text, bind_once

# The sentinel token that precedes each part, and the order of the parts in each FIM format.
SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"

_SENTINEL_PATTERN = "|".join(SENTINELS.values())


def with_boundary_index(
    docs: DataFrame,
    output_col: str = "boundaries",
    max_error: int = rank_index.MAX_ERROR,
) -> DataFrame:
    """Add the `rank_index` of each text's token boundaries, in code points, as ``output_col``."""
    fit_batch = partial(_fit_boundary_indexes, max_error=max_error)
    return with_arrow_columns(
        docs, fit_batch, [sanitize_text()], f"{output_col} {rank_index.INDEX_TYPE}"
    )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    index: str | None = None,
) -> DataFrame:
    """Add ``output``, its ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars``.

    About ``percent`` of the texts are transformed, ``spm_percent`` of them with the suffix first.
    The rest are ``plain``: unchanged, with null lengths. Empty texts are always plain, as are texts
    containing a sentinel, which `restore_text` could not recover. ``index`` names a column added by
    `with_boundary_index`; if omitted, the index is fitted here.

    Null text is treated as empty, and text length is unlimited. Rows with the same id get the same
    random draws, and rows with a null id are seeded by their text. Other columns are preserved
    unless they share a name with an output column.
    """
    if index is None:
        index = unique_column_name(docs, "boundaries")
        indexed_docs = with_boundary_index(docs, index)
        return fill_in_middle(indexed_docs, seed, percent, spm_percent, index).drop(
            index
        )

    def apply_fim(text: Column) -> Column:
        sampling_key = coalesce(col("doc_id").cast("string"), text)
        digest = sha2(concat(lit(f"{seed}:"), sampling_key), 256)
        draws = [
            conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(4)
        ]
        n_tokens = rank_index.last_rank(col(index))
        is_plain = (
            (draws[2] % 100 >= percent)
            | (n_tokens == 0)
            | text.rlike(_SENTINEL_PATTERN)
        )
        form = (
            when(is_plain, PLAIN)
            .when(draws[3] % 100 < spm_percent, "spm")
            .otherwise("psm")
        )
        ranks = sort_array(array(*(draw % (n_tokens + 1) for draw in draws[:2])))
        split_offsets = transform(
            ranks, lambda rank: rank_index.offset_of(col(index), rank)
        )
        split_plan = struct(form.alias("form"), split_offsets.alias("cuts"))
        return bind_once(
            split_plan,
            lambda plan: _build_fim_struct(text, n_tokens, plan["form"], plan["cuts"]),
        )

    return with_struct_fields(docs, bind_once(sanitize_text(), apply_fim))


def restore_text(output: Column, form: Column) -> Column:
    """Reconstruct the original text from the ``output`` of `fill_in_middle`."""

    def reassemble(segments: Column) -> Column:
        text = output
        for form_name, part_order in FORMS.items():
            parts = (
                segments[1 + part_order.index(part)]
                for part in ("prefix", "middle", "suffix")
            )
            text = when(form == form_name, concat(*parts)).otherwise(text)
        return text

    return bind_once(split(output, _SENTINEL_PATTERN), reassemble)


def _build_fim_struct(
    text: Column, n_tokens: Column, form: Column, split_offsets: Column
) -> Column:
    prefix_chars = split_offsets[0]
    middle_chars = split_offsets[1] - split_offsets[0]
    parts = {
        "prefix": left(text, prefix_chars.cast("int")),
        "middle": substr(
            text, (split_offsets[0] + 1).cast("int"), middle_chars.cast("int")
        ),
        "suffix": substr(text, (split_offsets[1] + 1).cast("int")),
    }
    output = text
    for form_name, part_order in FORMS.items():
        segments = (
            segment
            for part in part_order
            for segment in (lit(SENTINELS[part]), parts[part])
        )
        output = when(form == form_name, concat(*segments)).otherwise(output)
    return struct(
        output.alias("output"),
        form.alias("form"),
        n_tokens.alias("n_tokens"),
        when(form != PLAIN, prefix_chars).alias("prefix_chars"),
        when(form != PLAIN, middle_chars).alias("middle_chars"),
    )


def _fit_boundary_indexes(texts: pa.Array, max_error: int) -> list[list[tuple]]:
    return [
        [
            rank_index.fit(_find_token_boundaries(text), max_error)
            for text in as_bytes(texts)
        ]
    ]


def _find_token_boundaries(utf8: bytes) -> np.ndarray:
    """Return the code point offset of each token start, followed by the end offset."""
    byte_values = np.frombuffer(utf8, np.uint8)
    lowercased = byte_values[byte_values & 0xC0 != 0x80] | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.ones(len(is_letter) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    return np.flatnonzero(is_boundary)
