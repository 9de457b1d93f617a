"""Ingest live response lines into a table of typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from intentscope.functions.values import exprs, utc_date
from intentscope.operators import events as ev
from intentscope.session import materialize, run_concurrently
from intentscope.sources.batch_table import BatchTable
from intentscope.streaming.job import StreamJob, build_request_id_filter

_LINE_SCHEMA = "request_id bigint, seq bigint, ts timestamp, day date"


class EventIngest(StreamJob):
    """Deduplicates data lines, appending events to ``events`` and malformed lines to ``quarantine``.

    Both tables are partitioned by UTC day. A duplicate has the same timestamp as its original, so
    only that day's partition has to be scanned, however late the duplicate arrives.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        payload_schema = (
            f"event string, node_type string, answer string, {ev.USAGE_SCHEMA}"
        )
        self.events = self.table(
            "events", f"{_LINE_SCHEMA}, {payload_schema}", partition_by=["day"]
        )
        self.quarantine = self.table(
            "quarantine", f"{_LINE_SCHEMA}, line string", partition_by=["day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(ev.is_data_line())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = ev.with_usage(ev.decode_lines(ev.deduplicate_lines(batch_df)))
        column_exprs = {"day": utc_date("ts"), "line": expr("if(is_event, NULL, line)")}
        lines_df = materialize(decoded_df.withColumns(column_exprs))
        days = [row.day for row in lines_df.select("day").distinct().collect()]
        scan_filter = col("day").isin(days) & build_request_id_filter(lines_df)

        def append_new(table: BatchTable, incoming_df: DataFrame) -> None:
            table.append(
                incoming_df.join(
                    table.read(scan_filter), ["request_id", "seq"], "left_anti"
                ),
                batch_id,
            )

        run_concurrently(
            self.spark,
            lambda: append_new(self.events, lines_df.filter("is_event")),
            lambda: append_new(self.quarantine, lines_df.filter("NOT is_event")),
        )

    def result(self) -> DataFrame:
        """Count stored lines and distinct requests per ``target`` table, day and event type."""
        events_df = self.events.read().selectExpr(
            "'events' AS target", "day", "event", "request_id"
        )
        quarantine_df = self.quarantine.read().selectExpr(
            "'quarantine' AS target", "day", "request_id"
        )
        combined_df = events_df.unionByName(quarantine_df, allowMissingColumns=True)
        return combined_df.groupBy("target", "day", "event").agg(
            *exprs("count(*) AS n_lines", "count(DISTINCT request_id) AS n_requests")
        )
