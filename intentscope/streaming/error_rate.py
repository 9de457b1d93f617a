"""Monitor the live request log for outages and rate limiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from intentscope.operators.requests import is_connected
from intentscope.streaming.job import StreamJob

_TOO_MANY_REQUESTS = 429


class ErrorRateMonitor(StreamJob):
    """Tracks the request error rate per model over sliding ``windows``.

    The state is three counts per window and model regardless of traffic, so it is kept in Spark's
    state store and by default is never evicted. ``max_lateness`` (e.g. ``"7 days"``) sets a
    watermark that evicts older windows and drops rows that arrive beyond it.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, job_dir)
        self.length = window_duration
        self.slide = slide_duration
        self.max_lateness = max_lateness
        self.windows = self.table(
            "windows",
            "window_start timestamp, model string, n bigint, failed bigint, throttled bigint, "
            "error_rate double",
            key=["window_start", "model"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.max_lateness:
            stream_df = stream_df.withWatermark("sent_at", self.max_lateness)
        counts_df = stream_df.groupBy(
            window("sent_at", self.length, self.slide), "model"
        ).agg(
            count("*").alias("n"),
            count_if(~is_connected()).alias("failed"),
            count_if(col("http_status") == _TOO_MANY_REQUESTS).alias("throttled"),
        )
        return counts_df.selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "failed / n AS error_rate",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.windows.has(batch_id):
            # The state store commits a batch only when all its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        self.windows.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
