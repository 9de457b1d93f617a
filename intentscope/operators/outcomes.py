"""Per-request outcomes: status, answer and cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
)

from intentscope.functions.money import MONEY_TYPE, TOKEN_TYPES, token_cost
from intentscope.functions.values import exprs
from intentscope.operators import events as ev
from intentscope.operators.requests import is_connected
from intentscope.operators.sizing import SUMMARY_SHARE, repartition_by_size

FINISHED = "finished"
UNFINISHED = "unfinished"
TRANSPORT_ERROR = "transport_error"

PRICE_FACTORS = (
    "prompt_price_unit",
    "prompt_unit_price",
    "completion_price_unit",
    "completion_unit_price",
)
# Columns summed over a request's calls, mapped to the data type of each sum.
_SUMS = {
    **{f"{token_type}_tokens": "bigint" for token_type in TOKEN_TYPES},
    **{f"{token_type}_cost_usd": MONEY_TYPE for token_type in TOKEN_TYPES},
}
_TOTALS = _SUMS | {f"{token_type}_running_usd": "double" for token_type in TOKEN_TYPES}


def request_outcomes(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``answer`` to every request.

    A request that never connected is a ``transport_error`` even if it has lines. Otherwise it is
    ``finished`` if it has a terminal event and ``unfinished`` if not. ``answer`` comes from the
    first terminal event and is null unless the request finished.
    """
    answers = ev.first_terminal_events(lines).select("request_id", "answer")
    return requests.join(answers, "request_id", "left").withColumns(
        _status_and_answer()
    )


def priced_outcomes(
    requests: DataFrame, lines: DataFrame, cumulative: bool = False
) -> DataFrame:
    """Compute `request_outcomes` plus `aggregate_responses` tokens, prices and costs in one pass.

    A connected request without usage has zero tokens, costs and latency and null price factors.
    All of these are null for a request that never connected.

    ``running_cost_usd`` is the cost under the legacy billing rule, which charges each call for the
    request's cumulative tokens. Set ``cumulative`` to apply that rule to the two cost columns as
    well and reproduce legacy figures.
    """
    metrics = {name: f"coalesce({name}, 0)" for name in (*_SUMS, "latency_sec")}
    metrics |= {name: name for name in PRICE_FACTORS}
    metrics["running_cost_usd"] = (
        "coalesce(prompt_running_usd + completion_running_usd, 0)"
    )
    for token_type in TOKEN_TYPES if cumulative else ():
        metrics[f"{token_type}_cost_usd"] = (
            f"try_cast(coalesce({token_type}_running_usd, 0) AS decimal(33,15))"
        )
    joined = requests.join(aggregate_responses(milestones(lines)), "request_id", "left")
    return joined.withColumns(
        {**_status_and_answer(), "billable": is_connected()}
    ).selectExpr(
        *requests.columns,
        "status",
        "answer",
        *(
            f"if(billable, {metric_sql}, NULL) AS {name}"
            for name, metric_sql in metrics.items()
        ),
    )


def request_costs(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `priced_outcomes` for connected requests, the only billable ones."""
    return priced_outcomes(requests.filter(is_connected()), lines)


def milestones(lines: DataFrame) -> DataFrame:
    """Extract the terminal and usage events, which fully determine a response's outcome."""
    events = ev.with_usage(ev.filter_events_by_kind(lines, ev.TERMINAL, ev.USAGE))
    return events.select("request_id", *milestone_fields())


def milestone_fields() -> list[Column | str]:
    is_terminal = ev.is_kind(ev.TERMINAL)
    answer = when(is_terminal, expr("coalesce(answer, '')"))
    return [
        "seq",
        "ts",
        is_terminal.alias("terminal"),
        answer.alias("answer"),
        *ev.USAGE_COLUMNS,
    ]


def aggregate_responses(events: DataFrame) -> DataFrame:
    """Aggregate `milestones` events, which may contain duplicates, into one row per request.

    ``finish_seq``, ``finish_ts`` and ``answer`` come from the first terminal event. Tokens, costs
    and running costs are summed per token type over the model calls before it. The price factors
    and ``latency_sec`` come from the last of those calls.
    """
    prior_blocks = Window.partitionBy("request_id").orderBy("block")
    prior_blocks = prior_blocks.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {"earlier_finishes": count("finish").over(prior_blocks)}
    for token_type in TOKEN_TYPES:
        prior_tokens = coalesce(
            F.sum(f"{token_type}_tokens").over(prior_blocks), lit(0)
        )
        cost_col = f"{token_type}_running_usd"
        window_cols[cost_col] = col(cost_col) + prior_tokens * col(f"{token_type}_rate")
    blocks = repartition_by_size(
        _aggregate_blocks(events), "request_id", share=SUMMARY_SHARE
    )
    blocks = blocks.withColumns(window_cols).filter("earlier_finishes = 0")
    totals = blocks.groupBy("request_id").agg(
        *exprs("min(finish) AS finish", "max(last_call) AS last_call"),
        *exprs(
            *(
                f"CAST(sum({name}) AS {dtype}) AS {name}"
                for name, dtype in _TOTALS.items()
            )
        ),
    )
    return totals.selectExpr(
        "request_id",
        "finish.seq AS finish_seq",
        "finish.ts AS finish_ts",
        "finish.answer",
        *_TOTALS,
        *(f"last_call.{name}" for name in PRICE_FACTORS),
        "coalesce(last_call.latency_sec, 0) AS latency_sec",
    )


def _aggregate_blocks(events: DataFrame) -> DataFrame:
    """Sum tokens, costs and rates per block, up to the block's own first terminal event."""
    call_struct = struct(
        "seq",
        *ev.USAGE_COLUMNS,
        *(
            expr(f"{token_cost(token_type)} AS {token_type}_cost_usd")
            for token_type in TOKEN_TYPES
        ),
        *(
            expr(
                f"{token_type}_price_unit * {token_type}_unit_price AS {token_type}_rate"
            )
            for token_type in TOKEN_TYPES
        ),
    )
    bucketed = events.withColumn("block", ev.seq_block())
    partitioned = repartition_by_size(
        bucketed, "request_id", "block", share=SUMMARY_SHARE
    )
    blocks = partitioned.groupBy("request_id", "block").agg(
        expr("min(if(terminal, struct(seq, ts, answer), NULL)) AS finish"),
        collect_set(when(~col("terminal"), call_struct)).alias("calls"),
    )
    valid_calls_sql = (
        "sort_array(filter(calls, c -> finish IS NULL OR c.seq < finish.seq)) AS calls"
    )
    sums = (
        f"aggregate(calls, CAST(0 AS {dtype}), (s, c) -> CAST(s + c.{name} AS {dtype})) AS {name}"
        for name, dtype in (
            _SUMS | {f"{token_type}_rate": "double" for token_type in TOKEN_TYPES}
        ).items()
    )
    running_costs = (
        f"""aggregate(calls, struct(0D AS tokens, 0D AS cost), (so_far, c) -> struct(
            so_far.tokens + c.{token_type}_tokens AS tokens,
            so_far.cost + (so_far.tokens + c.{token_type}_tokens) * c.{token_type}_rate AS cost
        )).cost AS {token_type}_running_usd""" for token_type in TOKEN_TYPES
    )
    return blocks.selectExpr(
        "request_id", "block", "finish", valid_calls_sql
    ).selectExpr(
        "* EXCEPT (calls)",
        "try_element_at(calls, -1) AS last_call",
        *sums,
        *running_costs,
    )


def _status_and_answer() -> dict[str, Column]:
    connected = is_connected()
    answer = col("answer")
    status = (
        when(~connected, TRANSPORT_ERROR)
        .when(answer.isNull(), UNFINISHED)
        .otherwise(FINISHED)
    )
    return {"status": status, "answer": when(connected, answer)}
