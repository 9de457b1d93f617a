"""Unicode-aware whitespace stripping, line splitting and number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F. Spark's trim removes only U+0020.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))

# CRLF, LF, VT, FF, CR, NEL, the line and paragraph separators, and U+001C to U+001E.
ANY_LINE_BREAK = r"\R|[\x1c-\x1e]"
NEWLINE = r"\r?\n"

_DECIMAL_NUMBER = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def nonblank_lines(text: Column | str) -> Column:
    """Split text into lines, strip whitespace and drop empty lines."""
    return array_remove(transform(split(text, ANY_LINE_BREAK), strip), "")


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal numbers.
    """
    number = when(text.rlike(_DECIMAL_NUMBER), text.cast("double"))
    return when(F.abs(number) < float("inf"), number)


def round_significant(number: Column, digits: int) -> Column:
    return format_string(f"%.{digits - 1}e", number).try_cast("double")


def format_python_float(number: Column) -> Column:
    """Format a double as Python does, e.g. ``13.0``, ``0.0001``, ``5.6e-05`` or ``1e+16``."""
    java_str = number.cast("string")
    fixed_point = regexp_replace(
        java_str.try_cast("decimal(38,22)").cast("string"), r"(?<!\.)0++\z", ""
    )
    scientific = format_string(
        "%se%+03d",
        regexp_extract(java_str, r"\A(.*?)(?:\.0)?E", 1),
        substring_index(java_str, "E", -1).try_cast("int"),
    )
    in_fixed_point_range = (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16)
    return when(in_fixed_point_range & java_str.contains("E"), fixed_point).otherwise(
        when(java_str.contains("E"), scientific).otherwise(java_str)
    )
