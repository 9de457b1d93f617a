"""Small test tables covering the edge cases that their schemas allow.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal
from random import Random

from intentscope.operators.costs import COST_METRICS
from tests.builders import at, event, finish, usage

WIDE_SPACE = chr(0x3000)
NO_BREAK = chr(0xA0)
BOM = chr(0xFEFF)
LINE_SEPARATOR = chr(0x2028)

INTENTS = {
    "10": "查詢 SINR",
    "2": 'say "a,b"',
    "7": "None",
    "9": "查詢 RSRP",
    "1": "unused",
}
MODELS = {"m/1: 50%": 40, "big": -3, "Big": 7, "unrouted": 8}
TEMPLATE = (
    "{{#text#}} 5% {x} {{#other#}} '\\ {{#generate_count#}}{{#intent_type#}}{{#text#}}"
)
LABELS = [
    *list(INTENTS.values())[:4] * 4,
    None,
    "",
    " ",
    "NA",
    " NA ",
    "none",
    "null",
    f"{WIDE_SPACE}查詢 SINR\n",
    "查詢SINR",
    "😀",
    "ｚ",
]
TEXTS = [
    *["同一句"] * 6,
    None,
    "",
    f"\t{NO_BREAK}",
    " padded\x1f",
    "a,b",
    'a "q" b',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "NA",
    "$1 %s {{#intent_type#}}",
    "😀" * 200,
    "😀" * 201,
]
ANSWERS = [
    "",
    "prose",
    "42",
    "null",
    '"x"',
    "[]",
    "{}",
    '["x"]',
    "[null]",
    "[[{}]]",
    "```",
    "````",
    '{"intent": 7}',
    '{"intent": null}',
    '{"Intent": "x"}',
    '{"intent": ["x"]}',
    "{'intent': 'x'}",
    '{"intent": "x",}',
    '{"intent": "x"} bye',
    '{"intent": "x", "intent": "y"}',
    '{"a": NaN}',
    '{"intent": "x", "intent": 1}',
    '[7, {"intent": "x"}]',
    '[{"intent": "x"}, 7]',
    '["{\\"intent\\": \\"x\\"}"]',
    '{"text": null}',
    '{"text": 1, "text": "late"}',
    '{"text": "42"}',
    f'[{{"text": " a{LINE_SEPARATOR}b\\n\\n"}}, {{}}, {{"text": "a"}}]',
    "one\r\n\r\n two ",
    json.dumps(
        {
            "text": json.dumps(
                [{"intent": " own ", "text": " kept "}, {"intent": "", "text": ""}]
            )
        }
    ),
    json.dumps({"text": json.dumps({"intent": "own", "text": 1})}),
    json.dumps({"text": "[]"}),
    json.dumps([{}, {"text": json.dumps({"intent": "own", "text": "x"})}]),
]
NOISE_LINES = [
    None,
    "",
    "event: ping",
    "data: ",
    "data: [DONE]",
    "data: 42",
    "data: {}",
    "data:" + finish()[6:],
    " " + finish(),
    finish() + " }",
    finish()[:-1],
    event("error", message="workflow_finished"),
    'data:  {"event": 7, "data": "x"} ',
    'data: {"event": "workflow_finished", "event": "message"}',
    'data: {"event": "workflow\\u005ffinished", "data": []}',
    finish(None),
    finish({"intent": "x"}),
    event("node_finished", node_type="llm"),
    event("node_finished", node_type="answer"),
    event("message"),
    event("message"),
    event("message"),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    requests = [_random_request(rng, index) for index in range(-5, 320)]
    predictions = _predictions(rng)
    run_model_pairs = [
        (run, model)
        for run in ("0.9", "0.90", "a b=c")
        for model in [*MODELS, "stranger"]
    ]
    lines = [line for request in requests for line in _random_response(rng, request)]
    rng.shuffle(lines)
    return {
        "intents": [{"code": code, "intent": name} for code, name in INTENTS.items()],
        "eval_models": [
            {"model": name, "model_ord": ordinal} for name, ordinal in MODELS.items()
        ],
        "routes": [
            _make_route(5, "model", "contains", "ig", None),
            _make_route(-1, "stage", "is", "gen_dataset", {"top_p": 0.5}),
            _make_route(3, "model", "is", "big", {"temperature": 0.9}),
            _make_route(9, "model", "contains", "%", {"temperature": 0.5}),
        ],
        "examples": [_random_example(rng, index) for index in range(40)],
        "dataset_files": [_random_dataset_file(rng, index) for index in range(30)],
        "requests": requests[5:],
        "response_lines": lines,
        "predictions": predictions,
        "cost_rows": [
            _random_cost_row(rng, row) for row in predictions if rng.random() < 0.9
        ],
        "result_files": [
            _file(run, model, "result", _random_result_text(rng, model))
            for run, model in run_model_pairs[1:]
        ],
        "cost_files": [
            _file(*run_model, "cost", _random_cost_text(rng))
            for run_model in run_model_pairs[:-2]
        ],
    }


def _make_route(rule_ord, input_name, comparison, match_value, params) -> dict:
    return {
        "rule_ord": rule_ord,
        "input_name": input_name,
        "comparison": comparison,
        "match_value": match_value,
        "served_model": "big",
        "params": params,
        "template_name": f"t{rule_ord}",
        "template": TEMPLATE,
    }


def _random_example(rng: Random, example_id: int) -> dict:
    return {
        "example_id": example_id,
        "batch_id": f"b{example_id // 7}",
        "code": rng.choice(["10", "2", "02", "None"]),
        "intent_type": rng.choice(LABELS),
        "text": rng.choice(TEXTS),
    }


def _random_dataset_file(rng: Random, index: int) -> dict:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(rng.choice([["intent_type", "text"], ["first\nrecord", "x"]]))
    for _ in range(rng.randrange(8)):
        record = [rng.choice(LABELS), rng.choice(TEXTS), "extra\n"]
        writer.writerow(record[: rng.choice([0, 1, 2, 2, 2, 3])])
    text = rng.choice(["", BOM]) + buffer.getvalue()
    path_template = rng.choice(
        ["dataset/2/{}.csv"] * 9
        + ["dataset/2/x/{}.csv", "dataset/{}.csv", "dataset/2/{}.CSV"]
    )
    return {
        "path": path_template.format(index),
        "modified_at": at(rng.randrange(-(10**8), 10**5)),
        "content": rng.choice([text, text, text, text.rstrip("\r\n"), ""]),
    }


def _random_request(rng: Random, index: int) -> dict:
    return {
        "request_id": index * 3**25,
        "run_label": rng.choice(["0.9", "0.9", "0.9", "0.90", "", "1e1"]),
        "sent_at": at(rng.choice([0, 0, 899.999999, 900, 86_399, 200_000])),
        "stage": rng.choice(
            ["verify_dataset"] * 8 + ["gen_dataset"] * 6 + [None, "", "s" * 49]
        ),
        "generate_count": rng.choice([None, "2", "05", "5\n", "５", "1234567890"]),
        "intent_type": rng.choice(LABELS),
        "text": rng.choice(TEXTS),
        "model": rng.choice([*MODELS, *MODELS, None, "", "ig" * 25]),
        "example_id": rng.choice([None, *range(20)]),
        "groundtruth_intent": rng.choice(LABELS),
        "http_status": rng.choice([200] * 12 + [399, 400, 429, None]),
    }


def _random_line(rng: Random) -> str | None:
    edge_values = [None, "", "n/a", "NaN", "1e2", "7", True, [1]]
    answer = rng.choice(
        [rng.choice(ANSWERS), json.dumps({"intent": rng.choice(LABELS)})]
    )
    answer_template = rng.choice(
        ["{}", "{}", f"{WIDE_SPACE}```json\r\n{{}}\n```\n", "```{}", "so ```{}```"]
    )
    price = rng.choice(["2.5", "2.5", 0.075, 0, "-1"])
    return rng.choice(
        [
            rng.choice(NOISE_LINES),
            finish(answer_template.format(answer)),
            usage(
                rng.randrange(999),
                rng.randrange(99),
                rng.randrange(9999) / 2000,
                prompt_unit_price=price,
            ),
            usage(
                rng.choice(edge_values),
                rng.choice(edge_values),
                rng.choice(edge_values),
                completion_price_unit="1E-3",
            ),
        ]
    )


def _random_response(rng: Random, request: dict) -> list[dict]:
    lines = []
    seq = 0
    seconds = (request["sent_at"] - at(0)).total_seconds()
    for _ in range(rng.randrange(9)):
        seconds += rng.choice([0, 0, 0.5, 1, 1, 30, 60, 60.000001, -20])
        line = {
            "request_id": request["request_id"],
            "seq": seq,
            "ts": at(seconds),
            "line": _random_line(rng),
        }
        lines += [line] * rng.choice([1, 1, 1, 3])
        seq += rng.choice([1, 1, 1, 4095, 10_000])
    return lines


def _predictions(rng: Random) -> list[dict]:
    keys = [
        (run, model, example_id)
        for run, models in {
            "0.9": [*MODELS, "stranger"],
            "0.90": ["big", "Big"],
            "solo": ["big"],
        }.items()
        for model in models
        for example_id in range(40)
        if rng.random() < 0.85
    ]
    rng.shuffle(keys)
    rows = []
    for index, (run, model, example_id) in enumerate(keys):
        true_label = rng.choice(
            [LABELS[example_id % len(LABELS)]] * 9 + [rng.choice(LABELS)]
        )
        predicted_label = rng.choice(
            [
                true_label,
                true_label,
                LABELS[(example_id + 1) % len(LABELS)],
                rng.choice(LABELS),
            ]
        )
        rows.append(
            {
                "result_id": index * 10**9 - 5,
                "run_label": run,
                "model": model,
                "example_id": example_id,
                "text": TEXTS[example_id % len(TEXTS)] or "",
                "predict_intent": (
                    LABELS[1] if example_id % 10 == 0 else predicted_label
                ),
                "groundtruth_intent": true_label,
            }
        )
    return rows


def _random_cost_row(rng: Random, prediction: dict) -> dict:
    model = prediction["model"]
    return {
        "result_id": prediction["result_id"],
        "run_label": prediction["run_label"],
        "model": model,
        "prompt_tokens": 0 if model == "unrouted" else rng.randrange(5),
        "completion_tokens": 3 if model == "Big" else rng.randrange(50),
        "prompt_cost_usd": Decimal(rng.randrange(10**6)).scaleb(-9),
        "completion_cost_usd": Decimal(rng.randrange(10**6)).scaleb(-9),
        "latency_sec": 0.1 if model == "stranger" else rng.randrange(50) / 7,
    }


def _file(run: str, model: str, name: str, content: str) -> dict:
    return {
        "path": f"runs/{run}/{model}/{name}.csv",
        "run_label": run,
        "model": model,
        "content": content,
    }


def _random_result_text(rng: Random, model: str) -> str:
    lines = ["model,text,predict_intent,groundtruth_intent"]
    for index in range(rng.choice([0, 1, 12, 25, 25])):
        row_model = model if index % 3 else "whoever"
        fields = [row_model, rng.choice(TEXTS), rng.choice(LABELS), rng.choice(LABELS)]
        lines.append(",".join(field or "" for field in fields))
    return rng.choice(["\n", "\r\n", "\n\n"]).join(lines)


def _random_cost_text(rng: Random) -> str:
    call_line = "m,10,1e-06,2.5,0.000025000,1,1e-06,10,1e-05,0.5"
    call_lines = [
        call_line,
        call_line,
        rng.choice([call_line, "m,1.5,1,1,1,1,1,1,1,1", "total_cost_usd,9"]),
        "",
    ]
    marker = rng.choice(
        [
            "===== aggregate =====",
            f"{WIDE_SPACE}= AGGREGATE,1",
            "== aggregate",
            "aggregate",
        ]
    )
    totals = [
        "total_prompt_tokens,20",
        "total_completion_tokens, 2 ",
        f"total_cost_usd,{rng.choice([7, 7.1, 7.11])}e-5",
    ]
    values = [
        "0",
        "-.5",
        "12345678",
        "0.123456789",
        "5.",
        "nan",
        "inf",
        "1e999",
        "1_0",
        "",
        "1,2",
        "0x1p1",
    ]
    extra_metrics = [
        f"{rng.choice([*COST_METRICS[3:], 'x', ''])},{rng.choice(values)}"
        for _ in range(12)
    ]
    lines = [
        "header",
        *call_lines,
        marker,
        *totals,
        *extra_metrics,
        call_line,
        "=aggregate,5",
    ]
    return rng.choice(["\n", "\r\n", "\r", "\x1c", LINE_SEPARATOR]).join(
        lines[: rng.choice([0, 99, 99, 99])]
    )
