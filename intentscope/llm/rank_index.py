"""A learned index that maps the rank of a token boundary to its offset in the text.

Offsets grow almost linearly with rank, so a piecewise linear model with a few segments predicts
them within a fixed error bound. A one-byte residual per boundary makes each prediction exact
(Boffa, Ferragina and Vinciguerra, 2022). The index is fitted in NumPy. Lookups are column
expressions, so downstream jobs can reuse a stored index without a Python UDF.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    conv,
    element_at,
    greatest,
    lit,
    size,
    substring,
)

from intentscope.llm.text import bind_once

# ``ranks`` and ``offsets`` hold the knots (segment endpoints), which are exact token boundaries.
INDEX_TYPE = "struct<ranks: array<int>, offsets: array<int>, residuals: binary>"
MAX_ERROR = 63

_RESIDUAL_BIAS = 128


def fit(
    offsets: np.ndarray, max_error: int = MAX_ERROR
) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Fit an index to a non-empty array of increasing offsets and return the `INDEX_TYPE` fields.

    Fitting starts with a single segment. Each pass bisects every segment whose error exceeds
    ``max_error``, so the number of passes is logarithmic in the length of the text.
    """
    if not 0 <= max_error < _RESIDUAL_BIAS:
        raise ValueError("a residual must fit into a byte")
    knots = np.array([0, len(offsets) - 1])
    residuals = np.zeros(len(offsets), np.int64)
    while knots[-1]:
        runs = np.diff(knots)
        rises = np.diff(offsets[knots])
        starts = knots[:-1]
        steps = np.arange(knots[-1]) - starts.repeat(runs)
        predicted = offsets[starts].repeat(runs) + steps * rises.repeat(
            runs
        ) // runs.repeat(runs)
        residuals[:-1] = offsets[:-1] - predicted
        exceeds_max_error = np.maximum.reduceat(np.abs(residuals), starts) > max_error
        if not exceeds_max_error.any():
            break
        knots = np.sort(
            np.concatenate([knots, (starts + runs // 2)[exceeds_max_error]])
        )
    residual_bytes = (residuals + _RESIDUAL_BIAS).astype(np.uint8).tobytes()
    return knots.astype(np.int32), offsets[knots].astype(np.int32), residual_bytes


def last_rank(index: Column) -> Column:
    """Return the rank of the final boundary, which equals the text's token count."""
    return element_at(index["ranks"], -1).cast("bigint")


def offset_of(index: Column, rank: Column) -> Column:
    """Return a boundary's exact offset: its segment's prediction plus its stored residual.

    Predictions use integer arithmetic, so they match those computed in `fit` exactly.
    """
    ranks, offsets = index["ranks"], index["offsets"]

    def look_up_offset(rank: Column) -> Column:
        def predict(segment: Column) -> Column:
            rise = offsets[segment + 1] - offsets[segment]
            run = greatest(ranks[segment + 1] - ranks[segment], lit(1))
            return offsets[segment] + call_function(
                "div", (rank - ranks[segment]) * rise, run
            )

        n_preceding_knots = size(F.filter(ranks, lambda knot: knot < rank))
        residual_byte = substring(index["residuals"], (rank + 1).cast("int"), 1)
        residual = conv(F.hex(residual_byte), 16, 10).cast("int") - _RESIDUAL_BIAS
        return bind_once(greatest(n_preceding_knots - 1, lit(0)), predict) + residual

    return bind_once(rank.cast("bigint"), look_up_offset)
