"""Strict JSON parsing on top of ``from_json``.

A model's score depends on whether its response is valid JSON, and ``from_json`` is too permissive:
it ignores content after the first value and coerces numbers and objects to strings. Two
preprocessing steps address this while still parsing each row only once:

* The text is wrapped in an envelope that ends with a random sentinel key. Trailing content then
  either makes the envelope malformed or changes its list of keys.
* A requested field with a type mismatch is set to null, and its original value is moved to an
  ignored key.

A *shape* is the schema of the fields to extract: ``{"id": ANY, "user": {"name": STRING}}``. For
duplicate keys, the last value is used.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    transform,
    when,
)

STRING = "string"
"""Field type that accepts only JSON strings."""
ANY = "any"
"""Field type that reads any JSON value as text, such as a number that may be quoted."""

Shape = Mapping[str, "str | Shape"]

_SENTINEL_KEY = "k" + secrets.token_hex(6)
_ERROR_FIELD = _SENTINEL_KEY + "_error"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    return _parse_with_envelope(text, "string").isNotNull()


def parse_object(text: Column, shape: Shape) -> Column:
    """Parse the fields in ``shape`` from a JSON object, returning null for any other input."""
    return _parse_with_envelope(
        _mask_type_mismatches(text, shape), f"struct<{_shape_to_ddl(shape)}>"
    )["value"]


def parse_first_object(text: Column, shape: Shape) -> Column:
    """Like `parse_object`, but for an array, parse the first element and ignore the rest."""
    first_item = get(_parse_with_envelope(text, "array<string>")["value"], 0)
    return parse_object(
        when(text.rlike(r"\A\s*+\[\s*+\{"), first_item).otherwise(text), shape
    )


def parse_objects(text: Column, shape: Shape) -> Column:
    """Parse a JSON array of objects, or a single object, into an array of structs.

    Any other input yields a null array or a null element. Each struct has an extra ``mistyped``
    field that distinguishes a type mismatch in a requested field from a missing field.
    """
    masked = _mask_type_mismatches(text, shape)
    item_type = f"struct<{_shape_to_ddl(shape)}, {_SENTINEL_KEY}:boolean>"
    items = when(
        text.rlike(r"\A\s*+\["),
        _parse_with_envelope(masked, f"array<{item_type}>")["value"],
    )
    items = items.when(
        text.rlike(r"\A\s*+\{"), array(_parse_with_envelope(masked, item_type)["value"])
    )
    return items.cast(f"array<struct<{_shape_to_ddl(shape)}, mistyped:boolean>>")


def _parse_with_envelope(text: Column, value_type: str) -> Column:
    """Return a map with the parsed text under ``value``, or null if parsing fails."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        text,
        lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL_KEY} map<string,{value_type}>, {_ERROR_FIELD} string",
        _PARSER_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        has_expected_keys = map_keys(result[_SENTINEL_KEY]) == expr(
            f"array('value', '{_SENTINEL_KEY}')"
        )
        return when(
            result[_ERROR_FIELD].isNull() & has_expected_keys, result[_SENTINEL_KEY]
        )

    # Bind the result to a lambda variable via a one-element array to avoid reparsing on each use.
    return transform(array(parsed), unwrap_if_valid)[0]


def _mask_type_mismatches(text: Column, shape: Shape) -> Column:
    prefixes = dict(_iter_typed_keys(shape))
    first_chars = "".join(key[0] for key in prefixes)
    mismatch = "|".join(
        rf'{_build_key_pattern(key)}"\s*+:(?!\s*+{prefixes[key]})' for key in prefixes
    )
    # The first-character lookahead is only an optimization: it skips the full match at most quotes.
    pattern = rf'"(?=[{first_chars}\\])(?<!\\")(?:{mismatch})'
    return regexp_replace(text, pattern, f'$0null,"{_SENTINEL_KEY}":true,"":')


def _iter_typed_keys(shape: Shape) -> Iterator[tuple[str, str]]:
    """Yield each type-checked key with the regex that the start of its value must match."""
    for key, field_type in shape.items():
        if isinstance(field_type, Mapping):
            yield key, r"\{"
            yield from _iter_typed_keys(field_type)
        elif field_type == STRING:
            yield key, '"'


def _build_key_pattern(key: str) -> str:
    """Build a regex that matches a key with each character literal or Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)


def _shape_to_ddl(shape: Shape) -> str:
    return ", ".join(
        (
            f"{key}:struct<{_shape_to_ddl(field_type)}>"
            if isinstance(field_type, Mapping)
            else f"{key}:string"
        )
        for key, field_type in shape.items()
    )
