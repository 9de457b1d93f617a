"""Streaming aggregation of token usage and cost per model and hour."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from intentscope.functions.money import MONEY_TYPE, TOKEN_TYPES, token_cost
from intentscope.functions.values import time_bucket, exprs
from intentscope.operators import events as ev
from intentscope.streaming.job import StreamJob
from intentscope.streaming.late_requests import RequestLookup

_SECONDS_PER_HOUR = 3_600
_WINDOW_KEY = ["window_start", "model"]
_SUM_COLUMN_TYPES = {
    "calls": "bigint",
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
    "cost_usd": MONEY_TYPE,
}
_SUMS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SUM_COLUMN_TYPES.items()
)


class SpendMonitor(StreamJob):
    """Consumes response lines and maintains ``hourly`` totals of all billed model calls.

    ``requests`` loads the request log for each batch. Calls are attributed to the null model
    until their request appears in the log, then reassigned to that request's model.
    """

    def __init__(
        self, spark: SparkSession, folder: str, requests: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self.hourly = self.table(
            "hourly",
            f"window_start timestamp, model string, {_SUMS_SCHEMA}",
            key=_WINDOW_KEY,
        )
        self._calls = self.table(
            "calls",
            f"request_id bigint, seq bigint, window_start timestamp, {_SUMS_SCHEMA}",
        )
        charge_schema = f"request_id bigint, window_start timestamp, {_SUMS_SCHEMA}"
        self._charges = RequestLookup(
            self.table("charges", f"{charge_schema}, model string, logged boolean"),
            lambda: requests().select("request_id", "model"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(ev.may_be_kind(ev.USAGE))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._calls.append(_extract_call_costs(batch_df), batch_id)

        incoming_df = self._calls.read_batch(batch_id)
        charges = self._charges
        request_filter = charges.scope(incoming_df, batch_id)
        pending_df = charges.waiting(batch_id - 1)
        new_calls_df = incoming_df.join(
            self._calls.read_before(batch_id).filter(request_filter),
            ["request_id", "seq"],
            "left_anti",
        )
        unattributed_df = _aggregate_totals(
            ["request_id", "window_start"], new_calls_df, pending_df
        )
        charges.table.append(charges.look_up(unattributed_df, request_filter), batch_id)

        deltas_df = _aggregate_totals(
            _WINDOW_KEY, charges.table.read_batch(batch_id), _negate_totals(pending_df)
        )
        current_totals_df = self.hourly.read().join(
            deltas_df, "window_start", "left_semi"
        )
        self.hourly.append(
            _aggregate_totals(_WINDOW_KEY, current_totals_df, deltas_df), batch_id
        )

    def result(self) -> DataFrame:
        """Return the ``hourly`` totals, adjusted for requests logged since the last batch."""
        pending_df = self._charges.waiting(max(self.hourly.batches(), default=-1))
        reassigned_df = self._charges.look_up(pending_df)
        totals_df = _aggregate_totals(
            _WINDOW_KEY, self.hourly.read(), reassigned_df, _negate_totals(pending_df)
        )
        return totals_df.filter("calls > 0").withColumn(
            "cost_usd", col("cost_usd").cast("double")
        )


def _extract_call_costs(lines_df: DataFrame) -> DataFrame:
    cost = " + ".join(
        f"CAST({token_cost(token_type)} AS {MONEY_TYPE})" for token_type in TOKEN_TYPES
    )
    return ev.billed_calls(lines_df).select(
        "*",
        timestamp_seconds(
            time_bucket("ts", _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
        ).alias("window_start"),
        *exprs("1L AS calls", f"CAST({cost} AS {MONEY_TYPE}) AS cost_usd"),
    )


def _negate_totals(df: DataFrame) -> DataFrame:
    return df.withColumns({name: -col(name) for name in _SUM_COLUMN_TYPES})


def _aggregate_totals(group_cols: list[str], *dfs: DataFrame) -> DataFrame:
    combined_df = reduce(
        DataFrame.union, (df.select(*group_cols, *_SUM_COLUMN_TYPES) for df in dfs)
    )
    return combined_df.groupBy(*group_cols).agg(
        *exprs(
            *(
                f"CAST(sum({name}) AS {data_type}) AS {name}"
                for name, data_type in _SUM_COLUMN_TYPES.items()
            )
        )
    )
