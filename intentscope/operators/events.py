"""Parse the raw lines of streamed responses into typed events.

A log has ``request_id``, ``seq``, ``ts`` and ``line`` columns. Rows with the same ``request_id``
and ``seq`` are duplicates, and "first" and "last" always refer to ``seq`` order.

A response that never terminates can account for much of a log, so no step collects all lines of a
request. Order-dependent logic runs per *block* of consecutive ``seq`` values, and only one small
row per block is then compared across the request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    substr,
    when,
)

from intentscope.functions.strict_json import ANY, STRING, parse_object
from intentscope.functions.text import to_number
from intentscope.functions.values import exprs
from intentscope.operators.bloom import BloomFilter
from intentscope.operators.frames import salted_join, with_computed_once
from intentscope.operators.sizing import repartition_by_size
from intentscope.session import materialize

DATA_PREFIX = "data: "


@dataclass(frozen=True)
class EventKind:
    """An event kind, identified by ``event`` and optionally narrowed by ``node_type``."""

    event: str
    node_type: str | None = None

    def fields(self) -> dict[str, str]:
        return {name: value for name, value in vars(self).items() if value}


# The end of a response with its answer, a completed model call, and a streamed answer chunk.
TERMINAL = EventKind("workflow_finished")
USAGE = EventKind("node_finished", node_type="llm")
MESSAGE = EventKind("message")

TOKEN_COUNTS = ("prompt_tokens", "completion_tokens")
USAGE_COLUMNS = (
    "prompt_tokens",
    "prompt_price_unit",
    "prompt_unit_price",
    "completion_tokens",
    "completion_price_unit",
    "completion_unit_price",
    "latency_sec",
)
USAGE_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in TOKEN_COUNTS else 'double'}" for name in USAGE_COLUMNS
)
_USAGE_KEYS = {column: column.removesuffix("_sec") for column in USAGE_COLUMNS}
_EVENT_SHAPE = {
    "event": STRING,
    "data": {
        "node_type": STRING,
        "outputs": {
            "answer": STRING,
            "usage": dict.fromkeys(_USAGE_KEYS.values(), ANY),
        },
    },
}

BLOCK_BITS = 12
# Maximum number of request IDs to broadcast when filtering a log.
BROADCAST_REQUESTS = 1_000_000


def seq_block() -> Column:
    """Return a line's ``block`` index. Each block spans 4,096 consecutive ``seq`` values."""
    return shiftright("seq", BLOCK_BITS).alias("block")


def is_data_line() -> Column:
    return col("line").startswith(DATA_PREFIX)


def payload() -> Column:
    """Return the text after a data line's prefix, or null for other lines."""
    return when(is_data_line(), substr("line", lit(len(DATA_PREFIX) + 1)))


def is_kind(*kinds: EventKind) -> Column:
    """Return a null-safe predicate matching decoded events of any of the given kinds."""
    return expr(_build_kind_predicate(kinds, "{name} <=> '{value}'"))


def may_be_kind(*kinds: EventKind) -> Column:
    """Return a cheap prefilter for the given kinds, so most lines skip JSON parsing.

    There are no false negatives: a matching line either contains its kind's field values
    literally or encodes an ASCII character as a Unicode escape.
    """
    literal_match = _build_kind_predicate(kinds, "contains(line, '{value}\"')")
    return is_data_line() & (expr(literal_match) | col("line").contains("\\u00"))


def _build_kind_predicate(kinds: tuple[EventKind, ...], template: str) -> str:
    return " OR ".join(
        " AND ".join(
            template.format(name=name, value=value)
            for name, value in kind.fields().items()
        )
        for kind in kinds
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Run before parsing so heavy duplication does not cause a straggler."""
    repartitioned = repartition_by_size(lines, "request_id", "seq")
    return repartitioned.dropDuplicates(["request_id", "seq", "line"])


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_event``, ``event``, ``node_type``, ``answer`` and the raw ``usage`` to every line.

    An event is ``data: `` followed by one strict JSON object.
    """
    return with_computed_once(
        lines, parsed=parse_object(payload(), _EVENT_SHAPE)
    ).selectExpr(
        "* EXCEPT (parsed)",
        "parsed IS NOT NULL AS is_event",
        "parsed.event",
        "parsed.data.node_type",
        "parsed.data.outputs.answer",
        "parsed.data.outputs.usage",
    )


def with_usage(events: DataFrame) -> DataFrame:
    """Flatten ``usage`` into `USAGE_COLUMNS`, defaulting missing or non-numeric values to 0."""

    def parse_field(column: str) -> Column:
        number = to_number(col(f"usage.{_USAGE_KEYS[column]}"))
        return coalesce(
            number.try_cast("bigint") if column in TOKEN_COUNTS else number, lit(0)
        )

    return events.withColumns(
        {column: parse_field(column) for column in USAGE_COLUMNS}
    ).drop("usage")


def extract_events(lines: DataFrame) -> DataFrame:
    """Return a log's deduplicated events with their event type, node type and answer."""
    events = decode_lines(deduplicate_lines(lines.filter(is_data_line()))).filter(
        "is_event"
    )
    return events.select("request_id", "seq", "ts", "event", "node_type", "answer")


def filter_events_by_kind(lines: DataFrame, *kinds: EventKind) -> DataFrame:
    """Return decoded, deduplicated events of the given kinds."""
    candidates = decode_lines(deduplicate_lines(lines.filter(may_be_kind(*kinds))))
    return candidates.filter(is_kind(*kinds)).drop("line", "is_event")


def first_terminal_events(lines: DataFrame) -> DataFrame:
    """Return the ``seq`` and ``answer`` of each request's first terminal event, if it has one."""
    aggregates = exprs("min(seq) AS seq", "min_by(coalesce(answer, ''), seq) AS answer")
    return filter_events_by_kind(lines, TERMINAL).groupBy("request_id").agg(*aggregates)


def join_by_block(
    events: DataFrame, per_request: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``events`` from ``lines`` to per-request rows, salting by block to split long responses."""
    return salted_join(
        events, per_request, "request_id", seq_block(), how, keys_from=lines
    )


def filter_lines_by_requests(
    lines: DataFrame,
    requests: DataFrame,
    broadcast_limit: int = BROADCAST_REQUESTS,
    drop_copies: bool = False,
) -> DataFrame:
    """Filter a log to the given requests before its lines are compared or parsed.

    ``requests`` has one narrow row per ``request_id``; its other columns are added to the lines.
    The scan is pruned to the range of these IDs. Up to ``broadcast_limit`` requests are broadcast
    directly. Above that, lines are prefiltered with a Bloom filter and joined by block. Either
    way, shuffle volume scales with the matching lines rather than the size of the log.

    Lines are shuffled at most once, even when deduplicating with ``drop_copies``, because
    duplicates are already co-located by block.
    """
    count, min_id, max_id = requests.selectExpr(
        "count(*)", "min(request_id)", "max(request_id)"
    ).first()
    candidates = lines.filter(col("request_id").between(min_id, max_id))
    if count <= broadcast_limit:
        join_keys = ["request_id"]
        filtered = candidates.join(broadcast(requests), join_keys)
        filtered = (
            repartition_by_size(filtered, *join_keys, "seq")
            if drop_copies
            else filtered
        )
    else:
        requests = materialize(requests)
        bloom = BloomFilter(requests.select("request_id"), count)
        candidates = bloom.likely(candidates, col("request_id")).select(
            "*", seq_block()
        )
        join_keys = ["request_id", "block"]
        filtered = repartition_by_size(candidates, *join_keys).join(
            _replicate_per_block(requests, candidates), join_keys
        )
    if drop_copies:
        filtered = filtered.dropDuplicates(
            [*join_keys, *requests.columns, "seq", "line"]
        )
    return filtered.drop("block")


def _replicate_per_block(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Replicate each request row for ``block`` 0 and every other block it has in ``lines``.

    Few responses extend past the first block. Finding them reads only two columns, prunes row
    groups by ``seq`` range and shuffles very little data. The shuffle hash join hint avoids
    sorting the lines.
    """
    overflow_lines = lines.filter(~col("seq").between(0, (1 << BLOCK_BITS) - 1))
    extra_blocks = (
        overflow_lines.select("request_id", "block")
        .distinct()
        .join(requests, "request_id")
    )
    first_blocks = requests.withColumn("block", lit(0))
    return first_blocks.unionByName(extra_blocks).hint("shuffle_hash")


def truncate_at_finish(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Flag each request's first terminal event in ``lines`` and drop the ``events`` after it."""
    terminal_seqs = first_terminal_events(lines).selectExpr(
        "request_id", "seq AS finish"
    )
    return (
        join_by_block(events, terminal_seqs, lines, "left")
        .filter("finish IS NULL OR seq <= finish")
        .selectExpr(*events.columns, "seq <=> finish AS terminal")
    )


def events_until_finish(lines: DataFrame) -> DataFrame:
    """Return each request's events up to and including its first ``terminal`` event."""
    return truncate_at_finish(extract_events(lines), lines)


def billed_calls(lines: DataFrame) -> DataFrame:
    """Return all model calls with `USAGE_COLUMNS`, including those after the terminal event."""
    calls = with_usage(filter_events_by_kind(lines, USAGE))
    return calls.select("request_id", "seq", "ts", *USAGE_COLUMNS)


def usage_events(lines: DataFrame) -> DataFrame:
    """Return tokens, prices and latency of model calls up to each request's first terminal event."""
    return truncate_at_finish(billed_calls(lines), lines).drop("terminal")
