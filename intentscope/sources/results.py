"""Store predictions and costs, partitioned by run label and model.

A write overwrites only the runs and models it covers. Each write is atomic, even when it spans
multiple tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from intentscope.operators.costs import COST_METRICS
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.session import run_concurrently
from intentscope.sources.partitions import OverwriteTransaction
from intentscope.sources.run_table import DECIMAL_18_9, RunTable

_PREDICTION_COLUMNS = {
    "example_id": "bigint",
    "text": "string",
    "predict_intent": "string",
    "groundtruth_intent": "string",
}
COST_COLUMNS = {
    "prompt_tokens": "bigint",
    "prompt_price_unit": "double",
    "prompt_unit_price": "double",
    "prompt_cost_usd": DECIMAL_18_9,
    "completion_tokens": "bigint",
    "completion_price_unit": "double",
    "completion_unit_price": "double",
    "completion_cost_usd": DECIMAL_18_9,
    "latency_sec": DECIMAL_18_9,
}
_METRIC_COLUMNS = {
    "attempted": "bigint",
    "pos": "bigint",
    "metric": "string",
    "value": "double",
}


class ResultStore:
    """Read and write the ``predictions``, ``costs`` and ``cost_metrics`` tables under ``root``.

    ``id_type`` is the data type of ``request_id``: string for planned requests, or the type used in
    a client's own log. ``file_format`` is ``parquet``, or ``csv`` for export to other tools.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        id_type: str = "string",
        file_format: str = "parquet",
    ) -> None:
        self.spark, self.root = spark, root
        key_cols = dict.fromkeys(RUN_AND_MODEL, "string")
        self._predictions, self._costs, self._metrics = (
            RunTable(spark, root, name, columns, file_format)
            for name, columns in (
                (
                    "predictions",
                    {"request_id": id_type, **key_cols, **_PREDICTION_COLUMNS},
                ),
                ("costs", {"request_id": id_type, **key_cols, **COST_COLUMNS}),
                ("cost_metrics", {**key_cols, **_METRIC_COLUMNS}),
            )
        )

    def write_predictions(
        self, predictions: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Write predictions. Runs and models in ``replacing`` are overwritten even without rows."""
        self._predictions.write(predictions, replacing)

    def write_costs(self, costs: DataFrame, summary: DataFrame) -> None:
        """Write cost rows (money and latency to nine decimals) and their summary as metric rows."""
        self._write_with_summary([self._costs], costs, summary)

    def write_results(self, results: DataFrame, summary: DataFrame) -> None:
        """Write predictions, costs and summary together. ``results`` has both tables' columns."""
        self._write_with_summary([self._predictions, self._costs], results, summary)

    def predictions(self) -> DataFrame:
        return self._predictions.read()

    def costs(self) -> DataFrame:
        return self._costs.read()

    def cost_metrics(self) -> DataFrame:
        return self._metrics.read()

    def _write_with_summary(
        self, tables: list[RunTable], df: DataFrame, summary: DataFrame
    ) -> None:
        structs = ", ".join(
            f"struct('{name}' AS metric, double({name}) AS value)"
            for name in COST_METRICS
        )
        metrics = summary.selectExpr(
            *RUN_AND_MODEL, "attempted", f"posexplode(array({structs}))"
        )
        metrics = metrics.selectExpr(
            *RUN_AND_MODEL, "attempted", "pos + 1 AS pos", "col.*"
        )
        with OverwriteTransaction(self.spark, self.root) as transaction:
            run_concurrently(
                self.spark,
                partial(self._metrics.stage, transaction, metrics),
                *(partial(table.stage, transaction, df, summary) for table in tables),
            )
