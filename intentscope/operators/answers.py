"""Parse predicted intents and example sentences from model answers, without shuffling.

Each operator takes outcomes: requests with ``status`` and ``answer`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, regexp_replace, when

from intentscope.config import Taxonomy
from intentscope.functions.labels import FALLBACK_LABEL
from intentscope.functions.strict_json import (
    STRING,
    is_json,
    parse_first_object,
    parse_objects,
)
from intentscope.functions.text import nonblank_lines, strip
from intentscope.operators.frames import with_computed_once
from intentscope.operators.outcomes import FINISHED, TRANSPORT_ERROR

# Markdown code fences: opening backticks with an optional language tag, and closing backticks.
_FENCE = "```"
_FENCE_ENDS = rf"\A{_FENCE}[A-Za-z]*|{_FENCE}\z"


def unwrap_answers(outcomes: DataFrame) -> DataFrame:
    """Add a ``fenced`` flag and ``body``, the trimmed answer without its enclosing code fence."""
    answer = strip("answer")
    is_fenced = answer.startswith(_FENCE)
    body = when(is_fenced, strip(regexp_replace(answer, _FENCE_ENDS, ""))).otherwise(
        answer
    )
    return with_computed_once(outcomes, fenced=is_fenced, body=body)


def answer_shape() -> Column:
    """Classify ``body`` as a JSON ``object``, ``array`` or ``scalar``, or as ``invalid``."""
    json_type = expr(
        "CASE left(body, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' ELSE 'scalar' END"
    )
    return when(is_json(col("body")), json_type).otherwise("invalid")


def extract_intent() -> Column:
    """Return the ``intent`` string if ``body`` is or starts with a JSON object, otherwise null."""
    return parse_first_object(col("body"), {"intent": STRING})["intent"]


def normalize_answers(outcomes: DataFrame) -> DataFrame:
    """Return finished requests with ``fenced``, ``body``, its JSON ``shape`` and ``n_items``."""
    answers = unwrap_answers(outcomes.filter(col("status") == FINISHED))
    n_items = (
        "CASE shape WHEN 'object' THEN 1 WHEN 'array' THEN json_array_length(body) END"
    )
    return with_computed_once(answers, shape=answer_shape()).withColumn(
        "n_items", expr(n_items)
    )


def with_predictions(outcomes: DataFrame) -> DataFrame:
    """Add ``predict_intent`` and ``answer_ok``, which is true if the intent came from the model.

    Interrupted requests and unusable answers get the fallback label. Requests that never
    connected get a null prediction.
    """
    parsed = with_computed_once(unwrap_answers(outcomes), named=extract_intent())
    prediction_sql = (
        f"if(status = '{TRANSPORT_ERROR}', NULL, coalesce(named, '{FALLBACK_LABEL}'))"
    )
    return parsed.selectExpr(
        "* EXCEPT (named)",
        f"{prediction_sql} AS predict_intent",
        "named IS NOT NULL AS answer_ok",
    )


def extract_predictions(outcomes: DataFrame) -> DataFrame:
    """Filter out transport errors and apply `with_predictions`."""
    return with_predictions(outcomes.filter(col("status") != TRANSPORT_ERROR))


def with_examples(outcomes: DataFrame) -> DataFrame:
    """Add ``examples``, an array of ``(intent_type, text)`` parsed from a generation answer.

    Each line of the items' ``text``, or of the whole body if it is not JSON, is one sentence.
    Sentences are labeled with the requested intent, not the one the model reports. Double-encoded
    answers are parsed again and keep their own labels. ``examples`` is null if the answer is
    missing, or is JSON that does not consist of objects with string ``text`` values.
    """
    body = col("body")
    parsed = with_computed_once(
        unwrap_answers(outcomes),
        well_formed=is_json(body),
        items=parse_objects(body, {"text": STRING}),
    )
    content_sql = """
        CASE WHEN NOT well_formed THEN body
             WHEN forall(items, i -> i IS NOT NULL AND (i.text IS NOT NULL OR i.mistyped IS NULL))
             THEN array_join(items.text, chr(10), '')
        END"""
    decoded = with_computed_once(
        with_computed_once(parsed, content=expr(content_sql)),
        nested=parse_objects(col("content"), {"intent": STRING, "text": STRING}),
        sentences=nonblank_lines("content"),
    )
    examples_sql = """
        CASE WHEN size(nested) > 0
                  AND forall(nested, i -> i.intent IS NOT NULL AND i.text IS NOT NULL)
             THEN transform(nested, i -> struct(i.intent AS intent_type, i.text AS text))
             ELSE transform(sentences, s -> struct(intent_type, s AS text))
        END"""
    return decoded.select(*outcomes.columns, expr(examples_sql).alias("examples"))


def explode_examples(outcomes: DataFrame) -> DataFrame:
    """Explode `with_examples` into one row per sentence, with a 1-based ``pos`` per request."""
    exploded = with_examples(outcomes).select("request_id", posexplode("examples"))
    return exploded.selectExpr("request_id", "pos + 1 AS pos", "col.*")


def generation_summary(outcomes: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the filing code, status and sentence count for each request from `with_examples`.

    A usable answer has status ``ok`` even if it contains no sentences.
    """
    status_sql = (
        f"if(status != '{FINISHED}', status, if(examples IS NULL, 'bad_answer', 'ok'))"
    )
    return outcomes.select(
        "request_id",
        "run_label",
        "intent_type",
        taxonomy.filing_code(col("intent_type")).alias("code"),
        expr(status_sql).alias("status"),
        expr("CAST(coalesce(array_size(examples), 0) AS bigint) AS rows_written"),
    )
