"""Test answer parsing on synthetic model answers."""

import json

from intentscope.operators.answers import (
    extract_predictions,
    normalize_answers,
    with_examples,
)
from tests.builders import make_df, collect_sorted


def finished(spark, answers):
    rows = [(answer, answer, "finished", "A") for answer in answers]
    return make_df(
        spark, "sent string, answer string, status string, intent_type string", rows
    )


def test_strips_code_fences_and_detects_json_shape(spark):
    expected = {
        ' ```JSON\n{"a": 1}\n```\n': (True, '{"a": 1}', "object", 1),
        "```[1, [2, 3]]": (True, "[1, [2, 3]]", "array", 2),
        "```json5\n1```": (True, "5\n1", "invalid", None),
        "````": (True, "`", "invalid", None),
        "see ```1```": (False, "see ```1```", "invalid", None),
        "null": (False, "null", "scalar", None),
        "": (False, "", "invalid", None),
    }
    actual = collect_sorted(
        normalize_answers(finished(spark, expected)),
        "sent",
        "fenced",
        "body",
        "shape",
        "n_items",
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_extracts_predictions_and_flags_invalid_answers(spark):
    valid_answers = {
        '{"intent": " A ", "reason": "r"}': " A ",
        '{"intent": "None"}': "None",
        '[{"intent": "A"}, 7]': "A",
        '{"intent": "A", "intent": "B"}': "B",
        '{"intent": "A", "reason": "' + "x\\n" * 500_000 + '"}': "A",
    }
    invalid_answers = [
        "{}",
        '{"intent": 1}',
        "{'intent': 'A'}",
        '{"intent": "A"} thanks',
        "[]",
        '["A"]',
        '"A"',
    ]
    actual = extract_predictions(
        finished(spark, [*valid_answers, *invalid_answers])
    ).collect()
    assert {
        row.sent: row.predict_intent for row in actual if row.answer_ok
    } == valid_answers
    assert {
        row.sent: row.predict_intent for row in actual if not row.answer_ok
    } == dict.fromkeys(invalid_answers, "None")


def test_unfinished_requests_predict_catch_all_and_transport_errors_are_dropped(spark):
    outcomes = make_df(
        spark,
        "status string, answer string",
        [("unfinished", None), ("transport_error", None)],
    )
    assert collect_sorted(
        extract_predictions(outcomes), "status", "predict_intent"
    ) == [("unfinished", "None")]


def test_parses_generated_examples(spark):
    expected = {
        '[{"intent": "B", "text": "x"}, {"text": " y "}]': [("A", "x"), ("A", "y")],
        '{"text": "x\\nx"}': [("A", "x"), ("A", "x")],
        "x\n\ny": [("A", "x"), ("A", "y")],
        ' ```json\n[{"text": "x"}]\n```\n': [("A", "x")],
        '{"text": "42"}': [("A", "42")],
        json.dumps({"text": json.dumps({"intent": "B", "text": " x"})}): [("B", " x")],
        "[]": [],
        '[{"intent": "A"}]': [],
        '["x"]': None,
        '[{"text": "x"}, {"text": null}]': None,
        "42": None,
    }
    actual_df = with_examples(finished(spark, expected)).select("sent", "examples")
    assert dict(actual_df.collect()) == expected
