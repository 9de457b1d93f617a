"""Split CSV files at record boundaries, allowing for newlines in quoted values.

Whether a newline ends a record depends on all preceding quotes. However, a line can start in only
two states: inside or outside quotes. Each task therefore scans one byte range and computes the end
state for both start states. A prefix scan over these small results resolves each range's actual
start state, and hence the offset of its first record.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from intentscope.sources.task_files import read_lines_in_range, repartition_files
from intentscope.sources.trees import split_byte_ranges

# A quote opens a value only at the start of a field. Within the value, it is doubled or closes it.
_UNTIL_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
_UNTIL_UNCLOSED_QUOTE = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"%b|(?<=[^,\n])")*+' % _UNTIL_CLOSING_QUOTE
)
_UNTIL_NEXT_RECORD = re.compile(
    rb'%b(?:[^"\n]++|(?<=,)"%b|(?<!,)")*+\n'
    % (_UNTIL_CLOSING_QUOTE, _UNTIL_CLOSING_QUOTE)
)
_SCAN_RESULT_TYPE = "struct<first_record: bigint, ends_inside: int>"


def split_record_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per record-aligned byte range (``start`` to ``end``) of the listed files.

    Each range spans about ``split_bytes``, or more if a single record is larger. Files no larger
    than ``split_bytes`` form a single range and are not opened.
    """
    is_large = col("size") > split_bytes
    unsplit = files.where(~is_large).selectExpr("*", "0L AS start", "size AS end")
    ranges = _with_quote_states(split_byte_ranges(files.where(is_large), split_bytes))
    # A range preserves the quote state, toggles it, or resets it to a fixed value. The state after
    # a range is therefore the last reset value, flipped once for each toggle since.
    window = "OVER (PARTITION BY uri ORDER BY start)"
    toggle_count = f"count_if(outside.ends_inside > inside.ends_inside) {window}"
    reset_state = (
        "if(outside.ends_inside = inside.ends_inside, inside.ends_inside + swaps, NULL)"
    )
    ends_inside = f"(coalesce(last({reset_state}, true) {window}, 0) + swaps) % 2 = 1"
    first_record = f"if(lag(ends_inside) {window}, inside, outside).first_record"
    starts = (
        ranges.withColumn("swaps", expr(toggle_count))
        .withColumn("ends_inside", expr(ends_inside))
        .select(*files.columns, expr(first_record).alias("start"))
        .where("start IS NOT NULL")
    )
    return unsplit.union(
        starts.selectExpr("*", f"coalesce(lead(start) {window}, size) AS end")
    )


def _with_quote_states(ranges: DataFrame) -> DataFrame:
    """Add each range's scan results for both start states: ``outside`` and ``inside`` quotes."""
    scan_schema = StructType.fromDDL(
        f"outside {_SCAN_RESULT_TYPE}, inside {_SCAN_RESULT_TYPE}"
    )
    arrow_type = to_arrow_type(scan_schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch.select(["uri", "start", "end"]).to_pylist()
            results = [
                _scan_quote_states(*read_lines_in_range(**split)) for split in splits
            ]
            yield batch.append_column("readings", pa.array(results, arrow_type))

    schema = StructType(list(ranges.schema)).add("readings", scan_schema)
    return (
        repartition_files(ranges)
        .mapInArrow(scan, schema)
        .select(*ranges.columns, "readings.*")
    )


def _scan_quote_states(offset: int, lines: bytes) -> tuple[tuple, tuple]:
    """Return the first record's offset, if any, and the end state for each start state."""

    def scan_from(pos: int) -> tuple[int | None, int]:
        remaining = lines[pos:] if offset + pos else lines.removeprefix(codecs.BOM_UTF8)
        ends_inside = _UNTIL_UNCLOSED_QUOTE.match(remaining).end() < len(remaining)
        return offset + pos if pos < len(lines) else None, int(ends_inside)

    boundary = _UNTIL_NEXT_RECORD.match(lines)
    return scan_from(0), scan_from(boundary.end()) if boundary else (None, 1)
