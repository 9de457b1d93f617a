"""Write report tables, overwriting existing rows per run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_csv

from intentscope.functions.text import round_significant
from intentscope.session import materialize, task_count
from intentscope.sources.folders import StoragePath
from intentscope.sources.partitions import CSV_OPTIONS, OverwriteTransaction
from intentscope.sources.run_buckets import BucketedRunTable
from intentscope.sources.trees import write_tree


def round_to_significant_digits(report: DataFrame, digits: int) -> DataFrame:
    """Round every double column of a report to ``digits`` significant digits."""
    columns = (name for name, dtype in report.dtypes if dtype == "double")
    return report.withColumns(
        {name: round_significant(col(name), digits) for name in columns}
    )


def write_report(
    report: DataFrame,
    path: str,
    order: Sequence[str],
    replacing: DataFrame | None = None,
) -> None:
    """Write or overwrite one sorted CSV file per run, for a table with a few rows per model.

    Runs in ``replacing`` are overwritten even if they have no new rows.
    """
    with ReportWriter(report.sparkSession, path, replacing) as writer:
        writer.write_summary("", report, order)


def write_csv_file(
    report: DataFrame, directory: str, file_name: str, order: Sequence[str]
) -> None:
    """Write or overwrite a single sorted CSV file named ``file_name``, always with a header."""
    record = to_csv(struct(*report.columns), CSV_OPTIONS)
    rows = report.select(struct(*order).alias("place"), record.alias("text"))
    header = report.sparkSession.range(1).select(
        lit(",".join(report.columns)).alias("text")
    )
    lines = rows.unionByName(header, allowMissingColumns=True)
    output_cols = {"path": lit(file_name), "text": concat("text", lit("\n"))}
    write_tree(lines.withColumns(output_cols), directory, ["place"])


class ReportWriter(OverwriteTransaction):
    """Context manager that atomically commits the overwrites of a report's tables on exit.

    All ``runs`` are overwritten in each table that is written, even if they have no new rows.
    """

    def __init__(self, spark: SparkSession, path: str, runs: DataFrame | None) -> None:
        super().__init__(spark, path)
        is_rerun = runs is not None and StoragePath(spark, path).exists()
        self._reruns = materialize(runs) if is_rerun else None

    def write_summary(self, name: str, df: DataFrame, order: Sequence[str]) -> None:
        """Write a table with a few rows per model as one sorted CSV file per run."""
        repartitioned = df.repartition(task_count(self.spark), "run_label")
        ordered = repartitioned.sortWithinPartitions("run_label", *order)
        self.stage_small_csv(name, ordered, "run_label", self._reruns)

    def write_details(self, name: str, df: DataFrame) -> None:
        """Write a table of any size as Parquet, bucketed by run so that small runs share files."""
        table = BucketedRunTable(self.spark, self._root.path, name, dict(df.dtypes))
        table.stage(self, df, self._reruns)
