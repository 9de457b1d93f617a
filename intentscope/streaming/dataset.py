"""Incrementally ingest dataset files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentscope.config import Taxonomy
from intentscope.functions.values import exprs
from intentscope.sources.dataset import stream_dataset_files
from intentscope.sources.example_store import ExampleStore
from intentscope.streaming.job import StreamJob


class DatasetLoader(StreamJob):
    """Loads a stream of dataset files into ``examples`` and maintains per-label counts."""

    def __init__(self, spark: SparkSession, job_dir: str, taxonomy: Taxonomy) -> None:
        super().__init__(spark, job_dir)
        self.examples = ExampleStore(spark, f"{self.folder}/examples", taxonomy)
        self._counts = self.table(
            "counts",
            "intent_type string, code string, n_examples bigint, n_files bigint, "
            "last_modified timestamp",
        )

    def arrivals(self, root: str, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the dataset files under ``root``, tracking seen files in the job directory."""
        return stream_dataset_files(
            self.spark, root, files_per_batch, f"{self.folder}/arrivals"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data; ``availableNow`` reads only one batch of a Python source."""
        query = self.start(stream_df, every="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The store deduplicates files by path, so the counts use the store's batch IDs rather
        # than the stream's.
        self.examples.deliver(batch_df)
        for store_batch_id in sorted(
            set(self.examples.table.batches()) - set(self._counts.batches())
        ):
            self._counts.append(self._counts_after(store_batch_id), store_batch_id)

    def result(self) -> DataFrame:
        return self._counts.read_last_batch()

    def _counts_after(self, store_batch_id: int) -> DataFrame:
        label_cols = ["intent_type", "code"]
        file_counts_df = (
            self.examples.table.read_batch(store_batch_id)
            .groupBy(*label_cols, "source")
            .agg(
                *exprs(
                    "count(*) AS n_examples",
                    "1L AS n_files",
                    "max(modified_at) AS last_modified",
                )
            )
        )
        counts_df = file_counts_df.drop("source").unionByName(
            self._counts.read_batch(store_batch_id - 1)
        )
        return counts_df.groupBy(*label_cols).agg(
            F.sum("n_examples").alias("n_examples"),
            F.sum("n_files").alias("n_files"),
            F.max("last_modified").alias("last_modified"),
        )
