"""Tests for column expressions, checked against Python's string and JSON handling."""

import json
import sys
from datetime import date
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from intentscope.functions.labels import normalize_label
from intentscope.functions.strict_json import (
    STRING,
    is_json,
    parse_first_object,
    parse_object,
    parse_objects,
)
from intentscope.functions.text import (
    WHITE_SPACE,
    nonblank_lines,
    round_significant,
    strip,
    to_number,
)
from intentscope.functions.values import utc_date
from tests.builders import at, make_df

INVALID = object()


def evaluate(spark, values, function, *args, data_type="string"):
    df = make_df(spark, f"n int, x {data_type}", enumerate(values)).repartition(2)
    return (
        df.select("n", function(col("x"), *args).alias("y"))
        .toArrow()
        .sort_by("n")["y"]
        .to_pylist()
    )


def test_whitespace_characters_match_python():
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(WHITE_SPACE + "\r\na天😀\0" + chr(0x200B)), min_size=40, max_size=40
    )
)
def test_stripping_and_line_splitting_match_python(spark, texts):
    actual = evaluate(
        spark,
        texts,
        lambda x: struct(strip(x).alias("bare"), nonblank_lines(x).alias("lines")),
    )
    for text, result in zip(texts, actual):
        assert result["bare"] == text.strip()
        assert result["lines"] == [
            line.strip() for line in text.splitlines() if line.strip()
        ]


def test_to_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1, " -.5 ": -0.5, "+2.": 2, "1E-6": 1e-6}
    invalid_inputs = [
        None,
        "",
        ".",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1,2",
        "1_0",
        "５",
    ]
    actual = evaluate(spark, [*valid_cases, *invalid_inputs], to_number)
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_rounds_to_significant_digits(spark):
    actual = evaluate(
        spark,
        [1234567.0, -0.000123456789, 0.0, None],
        round_significant,
        6,
        data_type="double",
    )
    assert actual == [1234570.0, -0.000123457, 0.0, None]


def test_missing_value_markers_are_matched_before_stripping(spark):
    labels = [None, "", "NA", "#N/A N/A", " ", " NA ", "none", " a  b\n"]
    expected = ["None", "None", "None", "None", "", "NA", "none", "a  b"]
    assert evaluate(spark, labels, lambda _: normalize_label("x")) == expected


def test_utc_date_ignores_session_time_zone(spark):
    actual = evaluate(
        spark,
        [at(-0.000001), at(0), at(86_399.9)],
        lambda _: utc_date("x"),
        data_type="timestamp",
    )
    assert actual == [date(2029, 12, 31), date(2030, 1, 1), date(2030, 1, 1)]


def make_random_json(rng, depth=0):
    """Generate JSON with duplicate and escaped keys, mismatched types and JSON-like strings."""
    keys = [
        '"a"',
        '"b"',
        '"in"',
        '"in"',
        '"\\u0061"',
        '"x\\"a"',
        '"A"',
        '""',
        '"value"',
    ]
    scalars = [
        '"s"',
        '""',
        '"天\\n"',
        '"{\\"a\\": 1}"',
        '"a\\\\"',
        '"7"',
        "7",
        "-1.5e3",
        "true",
        "null",
    ]
    whitespace = rng.choice(["", " ", "\n\t"])
    json_type = rng.choice(
        ["object"] * 5 + ["array"] * 2 + ["scalar"] * (1 + 6 * depth)
    )
    if json_type == "scalar":
        return rng.choice(scalars)
    values = [make_random_json(rng, depth + 1) for _ in range(rng.randrange(5))]
    if json_type == "array":
        return f"[{whitespace}{','.join(values)}]"
    return (
        "{"
        + ",".join(
            f"{rng.choice(keys)}{whitespace}:{whitespace}{value}" for value in values
        )
        + "}"
    )


def make_fuzzed_documents(count=4000):
    """Generate JSON documents; about half get a single mutation, which may leave them valid."""
    rng = Random(1)
    mutations = [
        "",
        "",
        ",",
        "}",
        "]",
        '"',
        "'",
        "\\",
        "\t",
        "0",
        "NaN",
        " x",
        ',"a":1',
        "}}",
        ",{}",
        "/**/",
    ]
    documents = ["", "null", '{}},"x":{"y":1', '{"a":"x\t}', '{"in":{"a":NaN}}']
    for _ in range(count):
        text = make_random_json(rng)
        offset = rng.choice([rng.randrange(len(text)), len(text)])
        mutated = (
            text[:offset] + rng.choice(mutations) + text[offset + rng.randrange(2) :]
        )
        documents.append(rng.choice([text, mutated]))
    return documents


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def project_to_schema(value, schema):
    if schema == STRING:
        return value if isinstance(value, str) else None
    return (
        {
            key: project_to_schema(value.get(key), field_type)
            for key, field_type in schema.items()
        }
        if isinstance(value, dict)
        else None
    )


def test_is_json_matches_python(spark):
    documents = make_fuzzed_documents()
    actual = evaluate(spark, documents, is_json)
    for text, is_valid in zip(documents, actual):
        assert is_valid == (load(text) is not INVALID), text


def test_parse_object_matches_python(spark):
    documents = make_fuzzed_documents()
    schema = {"a": STRING, "in": {"b": STRING, "in": {"a": STRING}}}
    for text, actual in zip(
        documents, evaluate(spark, documents, parse_object, schema)
    ):
        assert actual == project_to_schema(load(text), schema), text


def test_parse_first_object_matches_python(spark):
    documents = make_fuzzed_documents()
    schema = {"a": STRING}
    for text, actual in zip(
        documents, evaluate(spark, documents, parse_first_object, schema)
    ):
        value = load(text)
        assert actual == project_to_schema(
            value[0] if value and isinstance(value, list) else value, schema
        ), text


def test_parse_objects_distinguishes_missing_from_mistyped_fields(spark):
    documents = make_fuzzed_documents()
    for text, actual in zip(
        documents, evaluate(spark, documents, parse_objects, {"a": STRING})
    ):
        value = load(text)
        items = value if isinstance(value, list) else [value]
        if not all(isinstance(item, dict) for item in items):
            assert actual is None or None in actual, text
            continue
        expected = [project_to_schema(item.get("a"), STRING) for item in items]
        assert [item["a"] for item in actual] == expected, text
        present = [item["a"] is not None or bool(item["mistyped"]) for item in actual]
        assert present == ["a" in item for item in items], text
