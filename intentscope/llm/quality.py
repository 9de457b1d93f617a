"""Line-level quality filtering: remove non-prose lines, then flag documents by the fraction removed.

All logic uses per-row column expressions, so it needs no shuffle and no Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    get,
    greatest,
    length,
    lit,
    nvl2,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from intentscope.llm.frames import unique_column_name, with_struct_fields
from intentscope.llm.text import (
    ASCII_WHITESPACE,
    count_covered_positions,
    positions,
    span,
    stretch,
    sanitize_text,
    total,
    bind_once,
    extract_words,
)

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Link and button labels. These only match when they make up the entire line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "read more",
    "click here",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।](?:(?<=[。！？])|["'”’»)\]]*+(?!\S))"""
_PUNCTUATION_RUN_PATTERN = "[!?#*$%&|<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|>»›•·](?<!\S.)(?!\S)"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Lengths are in characters, excluding leading and trailing whitespace."""

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_boilerplate_length: int = 200
    menu_labels: tuple[str, ...] = MENU_LABELS
    # A line is navigation or noise if it has at least two separators or punctuation runs, and at
    # least one per this many characters.
    chars_per_mark: int = 30
    max_loss: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the supporting quality metrics.

    Each removed line is counted under the first rule it violates, in ``n_boilerplate_lines``,
    ``n_navigation_lines`` or ``n_punctuation_lines``; blank lines are preserved. ``loss`` is the
    fraction of characters removed. ``base_failed`` flags original text that is too short or too
    repetitive, based on ``n_words`` and ``n_repeat_words``; ``word_chars``, ``n_symbols`` and
    ``n_dup_lines`` are informational. ``kept`` is false if ``base_failed`` is true or ``loss``
    exceeds ``rules.max_loss``.

    Null or empty text has zero counts and is not kept. Rows are evaluated independently, and input
    columns are preserved unless an output column has the same name.
    """
    words_col, lines_col, windows_col, evaluated_col = (
        unique_column_name(docs, name)
        for name in ("words", "lines", "windows", "judged")
    )
    parsed = docs.withColumns(
        {
            words_col: extract_words(sanitize_text()),
            lines_col: split(sanitize_text(), "\n"),
        }
    )
    parsed = parsed.withColumns(
        {
            windows_col: sort_array(_hashed_windows(col(words_col))),
            evaluated_col: transform(
                lines_col, lambda line: _evaluate_line(line, rules)
            ),
        }
    )
    metrics = {
        "n_words": F.size(words_col).cast("bigint"),
        "word_chars": length(array_join(words_col, "")).cast("bigint"),
        "n_symbols": regexp_count(sanitize_text(), lit(_SYMBOL_PATTERN)).cast("bigint"),
        "n_dup_lines": _count_repeated_lines(col(evaluated_col)).cast("bigint"),
        "n_repeat_words": _count_words_in_repeated_windows(
            col(words_col), col(windows_col)
        ),
        **_compute_removal_stats(col(evaluated_col)),
    }
    with_metrics = with_struct_fields(
        parsed, struct(*(c.alias(name) for name, c in metrics.items()))
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return with_metrics.drop(
        words_col, lines_col, windows_col, evaluated_col
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("loss") <= rules.max_loss),
        }
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's ``text``, ``size`` and first violated ``rule``, if any."""
    stripped = btrim(line, lit(ASCII_WHITESPACE))

    def apply_rules(size: Column) -> Column:
        def is_dense(pattern: str) -> Column:
            min_matches = greatest(lit(2), size / rules.chars_per_mark)
            return regexp_count(line, lit(pattern)) >= min_matches

        has_boilerplate = line.rlike(_build_phrase_pattern(rules.boilerplate_phrases))
        is_menu_label = stripped.rlike(
            rf"\A{_build_phrase_pattern(rules.menu_labels)}[\s\p{{P}}>]*+\z"
        )
        is_short = size <= rules.max_boilerplate_length
        rule = (
            when(size == 0, lit(None))
            .when(is_short & has_boilerplate, "boilerplate")
            .when(
                (is_short & is_menu_label) | is_dense(_MENU_SEPARATOR_PATTERN),
                "navigation",
            )
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN) | is_dense(_PUNCTUATION_RUN_PATTERN),
                "punctuation",
            )
        )
        return struct(line.alias("text"), size.alias("size"), rule.alias("rule"))

    return bind_once(length(stripped), apply_rules)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _compute_removal_stats(evaluated_lines: Column) -> dict[str, Column]:
    def count_violations(rule: str) -> Column:
        return total(
            evaluated_lines, lambda line: line["rule"].eqNullSafe(rule).cast("int")
        )

    total_chars = total(evaluated_lines, lambda line: line["size"])
    removed_chars = total(
        evaluated_lines, lambda line: nvl2(line["rule"], line["size"], lit(0))
    )
    valid_lines = F.filter(evaluated_lines, lambda line: line["rule"].isNull())
    return {
        "n_boilerplate_lines": count_violations("boilerplate"),
        "n_navigation_lines": count_violations("navigation"),
        "n_punctuation_lines": count_violations("punctuation"),
        "loss": removed_chars / greatest(total_chars, lit(1)),
        "clean_text": array_join(valid_lines["text"], "\n"),
    }


def _count_repeated_lines(evaluated_lines: Column) -> Column:
    non_blank_lines = F.filter(evaluated_lines, lambda line: line["size"] > 0)["text"]
    return bind_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _hashed_windows(words: Column) -> Column:
    """Pack each window's hash (high 32 bits) and start (low 32) into a bigint for fast sorting."""

    def encode_windows(hashes: Column) -> Column:
        def encode_window(start: Column) -> Column:
            window_hash = F.hash(*(hashes[start + n] for n in range(_REPEAT_WINDOW)))
            return shiftleft(window_hash.cast("bigint"), 32) + start

        return transform(positions(F.size(words) - _REPEAT_WINDOW + 1), encode_window)

    return bind_once(transform(words, lambda word: F.hash(word)), encode_windows)


def _count_words_in_repeated_windows(words: Column, sorted_windows: Column) -> Column:
    """Count the words covered by repeated windows, comparing text only where hashes match."""

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(0x7FFFFFFF).cast("int")
        text = array_join(stretch(words, start, _REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    candidates = _find_adjacent_duplicates(
        sorted_windows, lambda window: shiftright(window, 32)
    )
    duplicates = bind_once(
        sort_array(transform(candidates, decode_window)),
        lambda ordered: _find_adjacent_duplicates(
            ordered, lambda window: window["text"]
        ),
    )
    return count_covered_positions(
        transform(
            duplicates["start"], lambda start: span(start, start + _REPEAT_WINDOW)
        )
    )


def _find_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def is_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(get(sorted_items, i - 1))) | (
            key(item) == key(get(sorted_items, i + 1))
        )

    return F.filter(sorted_items, is_duplicate)
