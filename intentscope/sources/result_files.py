"""Result files: ``model,text,predict_intent,groundtruth_intent``, joined by commas and unquoted.

A comma or a newline in a text breaks its row. The reports set such rows aside, and only an
import mends them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, startswith

from intentscope.config import ModelList
from intentscope.functions.text import NEWLINE
from intentscope.functions.values import exprs
from intentscope.sources.text_files import (
    list_run_files,
    read_tree_lines,
    split_files,
    with_running_count,
)
from intentscope.sources.trees import SPLIT_BYTES

FILE_NAME = "result.csv"
FIELDS = ("model", "text", "predict_intent", "groundtruth_intent")


def lines_of_table(files: DataFrame) -> DataFrame:
    return split_files(files, NEWLINE)


def lines_of_tree(
    spark: SparkSession,
    root: str,
    run_labels: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    files = list_run_files(spark, root, [FILE_NAME], run_labels, models)
    return read_tree_lines(files, NEWLINE, split_bytes)


def result_rows(lines: DataFrame, models: ModelList) -> DataFrame:
    """Parse result rows for the given models. The run and model come from the file's path.

    A line without exactly four fields gets null fields, and the raw line is kept in ``bad_line``.
    """
    data_lines = models.restrict(lines).filter("line_no > 1 AND line != ''")
    return data_lines.selectExpr("*", "split(line, ',', 5) AS fields").selectExpr(
        "path",
        "run_label",
        "model",
        "line_no",
        "model_ord",
        "if(size(fields) = 4, fields[1], NULL) AS text",
        "if(size(fields) = 4, fields[2], NULL) AS predict_intent",
        "if(size(fields) = 4, fields[3], NULL) AS groundtruth_intent",
        "if(size(fields) = 4, NULL, line) AS bad_line",
    )


def parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records, each with a ``row_no`` and its starting ``line_no``.

    A record runs from a line that starts with the file's model and a comma to the next such line.
    Its last two commas delimit the labels, so ``text`` may contain commas and newlines, in which
    case it is flagged as ``repaired``. Records with too few commas keep only their raw ``content``,
    as do lines before the first record, which have ``row_no`` 0.
    """
    is_record_start = startswith("line", concat("model", lit(",")))
    numbered = with_running_count(
        lines.filter("line_no > 1"), is_record_start, "row_no"
    )
    orphan_line_no = expr("if(row_no = 0, line_no, NULL) AS stray")
    records = numbered.groupBy(
        "path", "run_label", "model", "row_no", orphan_line_no
    ).agg(
        *exprs(
            "min(line_no) AS line_no",
            "array_join(sort_array(collect_list(struct(line_no, line))).line, '\\n') AS joined",
        )
    )
    parsed = records.filter("joined != ''").selectExpr(
        "*",
        "trim(TRAILING '\\n' FROM joined) AS content",
        "if(row_no > 0, split(substr(content, length(model) + 2), ','), array()) AS fields",
        "if(size(fields) > 2, array_join(slice(fields, 1, size(fields) - 2), ','), NULL) AS text",
    )
    return parsed.selectExpr(
        "path",
        "run_label",
        "model",
        "row_no",
        "line_no",
        "text",
        "nvl2(text, element_at(fields, -2), NULL) AS predict_intent",
        "nvl2(text, element_at(fields, -1), NULL) AS groundtruth_intent",
        "text RLIKE '[,\\n]' AS repaired",
        "nvl2(text, NULL, content) AS content",
    )
