"""Join a stream to the request log, where a request may arrive hours after its response."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from intentscope.sources.batch_table import BatchTable
from intentscope.streaming.job import build_request_id_filter


class RequestLookup:
    """Enriches rows with their request's columns and carries unmatched rows over to later batches.

    ``table`` has the input columns, those of ``requests()`` and a boolean ``logged``. It persists
    each batch's join result, so a replayed batch gets the same result even if the log has grown.
    """

    def __init__(self, table: BatchTable, requests: Callable[[], DataFrame]) -> None:
        self.table, self.requests = table, requests

    def waiting(self, batch_id: int) -> DataFrame:
        """Return the rows that still had no matching request after the given batch."""
        return self.table.read_batch(batch_id).filter("NOT logged")

    def scope(self, batch_df: DataFrame, batch_id: int) -> Column:
        """Build a request ID filter covering this batch and the previous batch's unmatched rows."""
        unmatched_df = self.waiting(batch_id - 1).select("request_id")
        return build_request_id_filter(
            batch_df.select("request_id").union(unmatched_df)
        )

    def look_up(self, df: DataFrame, id_filter: Column | None = None) -> DataFrame:
        """Left join ``df`` to the current request log without persisting the result."""
        requests_df = self.requests().withColumn("logged", lit(True))
        base_df = df.drop(
            *(name for name in requests_df.columns if name != "request_id")
        )
        lookup_df = requests_df.filter(
            build_request_id_filter(df) if id_filter is None else id_filter
        )
        return base_df.join(lookup_df, "request_id", "left").fillna(False, "logged")


def with_request_trigger(lines_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Union request IDs into the line stream so new requests alone also trigger a micro-batch."""
    return lines_df.unionByName(
        requests_df.select("request_id"), allowMissingColumns=True
    )
