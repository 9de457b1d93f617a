"""Recover billed answers from streamed chunks when the terminal event is missing or empty."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lit, nullif

from intentscope.functions.strict_json import STRING, parse_object
from intentscope.functions.text import strip
from intentscope.functions.values import exprs
from intentscope.operators import events as ev
from intentscope.operators.answers import with_predictions
from intentscope.operators.frames import with_computed_once
from intentscope.operators.outcomes import FINISHED, UNFINISHED
from intentscope.operators.requests import is_connected
from intentscope.session import materialize


def recover_answers(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return connected requests that have no answer, with predictions rebuilt from message events.

    Adds ``status``, ``n_pieces``, ``n_chars``, the ``predict_intent`` of the concatenated chunks,
    and ``recovered``, which is true if they name an intent. Chunks after the first terminal event
    are ignored. Chunks are concatenated per block of lines, and a response's blocks are collected
    in one task only if it both starts and ends with a JSON or code fence delimiter.
    """
    terminal_events = ev.first_terminal_events(lines).selectExpr(
        "request_id", "seq AS finish", "answer"
    )
    unanswered = materialize(
        requests.filter(is_connected())
        .join(terminal_events, "request_id", "left")
        .filter("coalesce(answer, '') = ''")
        .selectExpr(
            "* EXCEPT (answer)", f"nvl2(finish, '{FINISHED}', '{UNFINISHED}') AS status"
        )
    )
    blocks = materialize(
        _concat_chunks_by_block(lines, unanswered.select("request_id", "finish"))
    )
    stripped = blocks.withColumn("bare", nullif(strip("text"), lit("")))
    totals = stripped.groupBy("request_id").agg(
        *exprs(
            "sum(n_pieces) AS n_pieces",
            "sum(length(text)) AS n_chars",
            """min_by(left(bare, 1), nvl2(bare, block, NULL)) IN ('{', '[', '`')
                AND max_by(right(bare, 1), nvl2(bare, block, NULL)) IN ('}', ']', '`') AS closed""",
        )
    )
    candidate_blocks = blocks.join(totals.filter("closed"), "request_id", "left_semi")
    answers = candidate_blocks.groupBy("request_id").agg(
        expr(
            "array_join(sort_array(collect_list(struct(block, text))).text, '') AS answer"
        )
    )
    rebuilt = unanswered.join(totals, "request_id", "left").join(
        answers, "request_id", "left"
    )
    return with_predictions(rebuilt.fillna(0, ["n_pieces", "n_chars"])).selectExpr(
        *requests.columns,
        "status",
        "n_pieces",
        "n_chars",
        "predict_intent",
        "answer_ok AS recovered",
    )


def _concat_chunks_by_block(lines: DataFrame, terminal_seqs: DataFrame) -> DataFrame:
    candidates = lines.filter(ev.may_be_kind(ev.MESSAGE))
    chunks = ev.filter_lines_by_requests(candidates, terminal_seqs, drop_copies=True)
    chunks_before_terminal = chunks.filter("finish IS NULL OR seq < finish")
    parsed = parse_object(ev.payload(), {"event": STRING, "answer": STRING})
    return (
        with_computed_once(chunks_before_terminal, parsed=parsed)
        .selectExpr("request_id", "seq", "parsed.event", "parsed.answer AS piece")
        .filter(ev.is_kind(ev.MESSAGE) & isnotnull("piece"))
        .groupBy("request_id", ev.seq_block())
        .agg(
            count("*").alias("n_pieces"),
            expr(
                "array_join(sort_array(collect_list(struct(seq, piece))).piece, '') AS text"
            ),
        )
    )
