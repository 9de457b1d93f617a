"""Store the dataset as a table with stable example ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from intentscope.config import Taxonomy
from intentscope.operators.frames import number_rows
from intentscope.sources.batch_table import BatchTable
from intentscope.sources.dataset import dataset_files, parse_dataset_records

_SCHEMA = """
    source string, position bigint, example_id bigint, code string, intent_type string,
    text string, modified_at timestamp"""


class ExampleStore:
    """A table of cleaned examples, partitioned by intent code.

    Each row records its source file, and each batch is committed atomically. An ingestion ledger
    with one row per file is derived once from each committed batch, so it stays consistent with
    the table. Later loads read the ledger instead of scanning the examples.
    """

    def __init__(self, spark: SparkSession, path: str, taxonomy: Taxonomy) -> None:
        self.table = BatchTable(spark, path, _SCHEMA, partition_by=["code"])
        self.taxonomy = taxonomy
        self._ledger = BatchTable(
            spark, f"{path}/_ledger", "path string, highest_id bigint"
        )

    def seed(self, examples: DataFrame, source: str) -> None:
        """Seed the store, if it is empty, with cleaned examples that already have ids."""
        if not self.table.batches():
            lineage_cols = {
                "source": lit(source),
                "position": col("example_id"),
                "modified_at": lit(None).cast("timestamp"),
            }
            self._append(examples.withColumns(lineage_cols))

    def deliver(self, files: DataFrame) -> None:
        """Ingest files not yet loaded using `parse_dataset_records`, assigning the next ids."""
        ledger = self._loaded()
        self._load(
            files.join(ledger, "path", "left_anti").dropDuplicates(["path"]), ledger
        )

    def deliver_tree(self, root: str) -> None:
        """Ingest new files under ``root`` using `deliver`. Already loaded files are not opened."""
        self.deliver(dataset_files(self.table.spark, root))

    def read(self) -> DataFrame:
        return self.table.read()

    def _loaded(self) -> DataFrame:
        for batch_id in sorted(set(self.table.batches()) - set(self._ledger.batches())):
            by_file = self.table.read_batch(batch_id).groupBy(
                col("source").alias("path")
            )
            self._ledger.append(
                by_file.agg(F.max("example_id").alias("highest_id")), batch_id
            )
        return self._ledger.read()

    def _load(self, new_files: DataFrame, ledger: DataFrame) -> None:
        records = number_rows(
            parse_dataset_records(new_files), ["path", "row_no"], "number"
        )
        records = records.withColumnsRenamed({"path": "source", "row_no": "position"})
        max_id = ledger.agg(coalesce(F.max("highest_id"), lit(0))).scalar()
        self._append(records.withColumn("example_id", max_id + col("number")))

    def _append(self, examples: DataFrame) -> None:
        code = self.taxonomy.filing_code(col("intent_type"))
        self.table.append(examples.withColumn("code", code))
