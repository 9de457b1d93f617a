"""Export runs as result and cost files for other tools, and import such files into tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    inline,
    isnull,
    lit,
    octet_length,
    split,
    struct,
)

from intentscope.functions.text import NEWLINE, format_python_float
from intentscope.operators.answers import with_predictions
from intentscope.operators.costs import COST_METRICS, cost_summary
from intentscope.operators.outcomes import priced_outcomes
from intentscope.operators.requests import is_connected, is_generation
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.session import materialize, run_concurrently
from intentscope.sources import cost_files, result_files
from intentscope.sources.partitions import OverwriteTransaction
from intentscope.sources.results import COST_COLUMNS
from intentscope.sources.run_buckets import BucketedRunTable
from intentscope.sources.run_table import DECIMAL_18_9
from intentscope.sources.text_files import list_run_files, read_tree_lines
from intentscope.sources.trees import write_tree

TREE_NAME = "verify_dataset"

_PAIR = list(RUN_AND_MODEL)
_CALL_COLUMN_TYPES = {
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
    "prompt_cost_usd": "double",
    "completion_cost_usd": "double",
    "latency_sec": "double",
}


@dataclass(frozen=True)
class ExportResult:
    """The exported directory tree at ``root``, plus the data that could not be exported intact.

    ``skipped`` lists the runs and models whose names are not valid folder names, or whose path
    conflicts with another model's file, with their ``n_requests``.
    ``broken`` lists the requests with a comma or newline in a field, which the format cannot quote.
    """

    root: str
    skipped: DataFrame
    broken: DataFrame

    def lines(self) -> DataFrame:
        """Read the lines of all result and cost files in the tree."""
        spark = self.skipped.sparkSession
        names = [result_files.FILE_NAME, cost_files.FILE_NAME]
        return read_tree_lines(list_run_files(spark, self.root, names), NEWLINE)


def export_run_files(
    requests: DataFrame,
    lines: DataFrame,
    output: str,
    run_labels: Sequence[str] | None = None,
    models: Sequence[str] | None = None,
) -> ExportResult:
    """Write logged classifications as ``verify_dataset/<run_label>/<model>/{result,cost}.csv``.

    Exports all runs and models unless filtered by ``run_labels`` or ``models``, and overwrites only
    their files. Rows are ordered by ``request_id``. The tree can be used as input to the reports.
    """
    classifications = requests.filter(~is_generation())
    selected = classifications.join(
        _find_path_conflicts(classifications), _PAIR, "left"
    )
    for column, names in zip(RUN_AND_MODEL, (run_labels, models)):
        selected = (
            selected
            if names is None
            else selected.filter(col(column).isin(list(names)))
        )
    is_exportable = _has_valid_folder_names() & isnull("blocked")
    outcomes = with_predictions(priced_outcomes(selected.filter(is_exportable), lines))
    outcomes = materialize(
        outcomes.drop("answer", "body", "running_cost_usd"), columnar=True
    )
    calls = outcomes.filter(is_connected())
    summary = materialize(cost_summary(outcomes))

    root = f"{output.rstrip('/')}/{TREE_NAME}"
    write_tree(_build_file_chunks(calls, summary), root, ["section", "request_id"])
    skipped = (
        selected.filter(~is_exportable)
        .groupBy(*_PAIR)
        .agg(expr("count(*) AS n_requests"))
    )
    has_delimiter = concat_ws("", *result_files.FIELDS).rlike("[,\n]")
    return ExportResult(
        root, skipped, calls.filter(has_delimiter).select(*_PAIR, "request_id")
    )


class ImportedRuns:
    """Imported runs, stored in three tables under ``root``. Many runs share each data file.

    ``results`` holds the predictions, each with its call's cost. ``quarantine`` holds records with
    too few fields and lines outside any record. ``unpaired`` lists the runs and models whose
    results have no costs because the record and call counts of their files differ.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def make_table(name: str, **columns: str) -> BucketedRunTable:
            return BucketedRunTable(
                spark, root, name, dict.fromkeys(_PAIR, "string") | columns, _PAIR
            )

        string_columns = dict.fromkeys(result_files.FIELDS[1:], "string")
        self.spark, self.root = spark, root
        self.results = make_table(
            "results",
            row_no="bigint",
            **string_columns,
            repaired="boolean",
            **_CALL_COLUMN_TYPES,
        )
        self.quarantine = make_table(
            "quarantine", path="string", line_no="bigint", content="string"
        )
        self.unpaired = make_table("unpaired", n_records="bigint", n_calls="bigint")

    def import_tree(self, root: str, run_labels: Sequence[str] | None = None) -> None:
        """Run `import_lines` on the files ``<root>/<run_label>/<model>/{result,cost}.csv``."""
        self.import_lines(
            result_files.lines_of_tree(self.spark, root, run_labels),
            cost_files.read_lines_from_tree(self.spark, root, run_labels),
        )

    def import_lines(self, result_lines: DataFrame, cost_lines: DataFrame) -> None:
        """Repair and store result records, overwriting only the runs and models in those files.

        Records and calls share no join key, so they are joined by position when their counts match.
        """
        records, calls = run_concurrently(
            self.spark,
            lambda: materialize(
                result_files.parse_multiline_records(result_lines), columnar=True
            ),
            lambda: materialize(
                cost_files.parse_call_records(cost_lines), columnar=True
            ),
        )
        files = result_lines.filter("line_no = 1").select(*_PAIR)
        for name, df in (("n_records", records), ("n_calls", calls)):
            files = files.join(
                df.groupBy(*_PAIR).agg(F.max("row_no").alias(name)), _PAIR, "left"
            )
        files = materialize(files.fillna(0))
        matched_calls = calls.join(
            files.filter("n_records = n_calls"), _PAIR, "left_semi"
        )
        valid_records = records.filter("text IS NOT NULL")
        results = valid_records.join(
            matched_calls.hint("merge"), [*_PAIR, "row_no"], "left"
        )
        with OverwriteTransaction(self.spark, self.root) as txn:
            run_concurrently(
                self.spark,
                lambda: self.results.stage(txn, results, files),
                lambda: self.quarantine.stage(
                    txn, records.filter("text IS NULL"), files
                ),
                lambda: self.unpaired.stage(
                    txn, files.filter("n_records != n_calls"), files
                ),
            )


def _has_valid_folder_names() -> Column:
    """Check that the run label and each path segment of the model are valid folder names."""
    segments = array_prepend(split("model", "/"), col("run_label"))
    is_valid = forall(
        segments,
        lambda segment: ~segment.isin("", ".", "..")
        & (octet_length(segment) <= 255)
        & ~segment.rlike(r"[/\p{Cc}]"),
    )
    return coalesce(is_valid, lit(False))


def _find_path_conflicts(requests: DataFrame) -> DataFrame:
    """Flag models such as ``a/result.csv`` as ``blocked`` if their run also has model ``a``."""
    file_names = f"'{result_files.FILE_NAME}', '{cost_files.FILE_NAME}'"
    pairs = requests.select(*_PAIR).distinct()
    candidates = (
        pairs.selectExpr("*", "posexplode(split(model, '/')) AS (depth, folder)")
        .filter(f"depth > 0 AND folder IN ({file_names})")
        .withColumn("owner", expr("substring_index(model, '/', depth)"))
    )
    conflicts = candidates.join(
        pairs.toDF("run_label", "owner"), ["run_label", "owner"], "left_semi"
    )
    return materialize(
        conflicts.selectExpr(*_PAIR, "true AS blocked").distinct(), columnar=True
    )


def _build_file_chunks(calls: DataFrame, summary: DataFrame) -> DataFrame:
    """Build the text chunks of both files: a header, one row per call, and the cost summary."""

    def make_chunk(file_name: str, section: int, *parts: Column) -> Column:
        path = concat_ws("/", *_PAIR, lit(file_name))
        fields = {"path": path, "section": lit(section), "text": concat(*parts)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def to_csv_row(*fields: Column | str) -> Column:
        return array_join(array(*fields), ",", "")

    results_file = result_files.FILE_NAME
    costs_file = cost_files.FILE_NAME
    line_end = lit("\r\n")
    dtypes = dict(summary.dtypes)
    cost_row = to_csv_row(
        "model", *(_format_column(name, dtype) for name, dtype in COST_COLUMNS.items())
    )
    metric_rows = (
        concat(lit(f"{name},"), _format_column(name, dtypes[name]), line_end)
        for name in COST_METRICS
    )
    row_chunks = array(
        make_chunk(results_file, 1, lit("\n"), to_csv_row(*result_files.FIELDS)),
        make_chunk(costs_file, 1, cost_row, line_end),
    )
    header_footer_chunks = array(
        make_chunk(results_file, 0, lit(",".join(result_files.FIELDS))),
        make_chunk(costs_file, 0, lit(",".join(["model", *COST_COLUMNS])), line_end),
        make_chunk(
            costs_file, 2, line_end, lit(cost_files.MARKER_LINE), line_end, *metric_rows
        ),
    )
    return calls.select("request_id", inline(row_chunks)).unionByName(
        summary.select(inline(header_footer_chunks)), allowMissingColumns=True
    )


def _format_column(name: str, dtype: str) -> Column:
    if dtype == DECIMAL_18_9:
        return expr(f"format_number(try_cast({name} AS {dtype}), '0.000000000')")
    return (
        format_python_float(col(name))
        if dtype == "double"
        else col(name).cast("string")
    )
