"""Column expressions for text cleaning, tokenization and document keys."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# ASCII whitespace, matching the definition used by Java's ``\s`` and Python's ``bytes.split``.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build the key that identifies and orders documents. Unlike ``doc_id``, it is never null.

    It is cast to its stored type up front, as an implicit cast in a join would add a shuffle.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ).cast("struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def positions(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def stretch(values: Column, start: Column, size: Column | int) -> Column:
    """Return up to ``size`` elements from the 0-based index ``start``.

    This avoids ``slice``, which copies the whole array when used inside a lambda.
    """
    size = least(lit(size), F.size(values) - start)
    return transform(positions(size), lambda offset: values[start + offset])


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over the elements of an array."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans may overlap."""

    def make_state(count: Column, max_end: Column) -> Column:
        return struct(
            count.cast("bigint").alias("count"), max_end.cast("bigint").alias("reach")
        )

    def merge_span(acc: Column, next_span: Column) -> Column:
        max_end = greatest(acc["reach"], next_span["end"])
        return make_state(
            acc["count"] + max_end - greatest(acc["reach"], next_span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)["count"]
