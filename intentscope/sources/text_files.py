"""Read text files as numbered lines, from either a directory tree or a table.

Result and cost files are stored as ``<root>/<run_label>/<model>/<name>``, where a model such as
``org/model`` spans several directory levels. Both readers return ``path``, ``run_label``,
``model``, ``line_no`` (1-based) and ``line``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    split,
    substring_index,
)

from intentscope.operators.frames import running_total
from intentscope.sources.trees import (
    SPLIT_BYTES,
    split_byte_ranges,
    list_tree,
    read_ranges,
)

_BLOCK_BITS = 16


def split_files(files_df: DataFrame, line_sep_pattern: str) -> DataFrame:
    """Explode a table with one file's ``content`` per row into numbered lines."""
    lines_df = files_df.select(
        "path", "run_label", "model", posexplode(split("content", line_sep_pattern))
    )
    return lines_df.selectExpr(
        "path", "run_label", "model", "pos + 1L AS line_no", "col AS line"
    )


def list_run_files(
    spark: SparkSession,
    root: str,
    file_names: Sequence[str],
    run_labels: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """List files with the given names under ``root``, optionally filtered by run and model."""
    files_df = list_tree(spark, root, tuple(file_names), run_labels).withColumns(
        {
            "run_label": substring_index("path", "/", 1),
            "model": regexp_extract("path", "(?s)/(.*)/", 1),
        }
    )
    matched_df = files_df.filter(substring_index("path", "/", -1).isin(*file_names))
    return matched_df.filter(
        col("model") != "" if models is None else col("model").isin(models)
    )


def read_tree_lines(
    files_df: DataFrame, line_sep_pattern: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the files returned by `list_run_files` as numbered lines.

    A trailing line break does not add an empty line. Large files are read in parallel by byte
    range, and each task numbers its own lines.
    """
    has_trailing_empty = "size > 0 AND element_at(pieces, -1) = ''"
    return (
        read_ranges(
            split_byte_ranges(files_df, split_bytes),
            regexp_count("content", lit(line_sep_pattern)),
        )
        .withColumn("pieces", split("content", line_sep_pattern))
        .selectExpr(
            "*",
            f"posexplode(slice(pieces, 1, size(pieces) - int({has_trailing_empty})))",
        )
        .selectExpr(
            "path", "run_label", "model", "before + pos + 1 AS line_no", "col AS line"
        )
    )


def with_running_count(
    lines_df: DataFrame, condition: Column, output_col: str
) -> DataFrame:
    """Add a per-file running count of lines matching ``condition``, including the current line.

    Lines are counted in blocks, so no task has to process an entire file.
    """
    flagged_df = lines_df.withColumn("counted", condition.cast("bigint"))
    file_key = ["run_label", "model"]
    return running_total(
        flagged_df, file_key, "line_no", "counted", output_col, _BLOCK_BITS
    ).drop("counted")
