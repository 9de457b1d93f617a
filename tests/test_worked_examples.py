"""Tests for the analysis queries, using small synthetic inputs and hand-computed results."""

from decimal import Decimal

import pytest

from intentscope.queries import (
    comparisons,
    dataset,
    files,
    mistakes,
    requests,
    responses,
    scores,
    spending,
)
from tests.builders import (
    at,
    event,
    finish,
    request,
    response,
    collect_sorted,
    finish_with_intent,
    usage,
    write_tables,
)

CONFIG_TABLES = {
    "intents": [
        {"code": code, "intent": name}
        for code, name in [("10", "A"), ("9", "B"), ("5", "None")]
    ],
    "eval_models": [{"model": "x", "model_ord": 1}, {"model": "y", "model_ord": 2}],
    "routes": [
        {
            "rule_ord": 1,
            "input_name": "model",
            "comparison": "contains",
            "match_value": "x",
            "served_model": "x",
            "params": {"temperature": 0.9},
            "template_name": "plain",
            "template": "{{#text#}}",
        }
    ],
}
GENERATION_INPUTS = {"stage": "gen_dataset", "intent_type": "A", "generate_count": "3"}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its sorted rows."""

    def assert_query_result(query, expected, **tables):
        actual = collect_sorted(
            query(spark, write_tables(tmp_path, CONFIG_TABLES | tables))
        )
        assert actual == [pytest.approx(row) for row in expected]

    return assert_query_result


def answers(true_labels, predicted_labels, model="x", run="r", first=0, texts=None):
    """Build one prediction row per pair of true and predicted labels.

    A predicted label of ``-`` produces a null prediction, and a space omits the row.
    """
    return [
        {
            "run_label": run,
            "model": model,
            "example_id": first + n,
            "text": texts[n] if texts else f"t{first + n}",
            "groundtruth_intent": true_label,
            "predict_intent": None if predicted_label == "-" else predicted_label,
        }
        for n, (true_label, predicted_label) in enumerate(
            zip(true_labels, predicted_labels, strict=True)
        )
        if predicted_label != " "
    ]


def predictions(*row_lists):
    rows = (row for row_list in row_lists for row in row_list)
    return [{**row, "result_id": n} for n, row in enumerate(rows)]


def make_cost_row(result_id, cost=0, latency=1.0, prompt=10, completion=1, model="x"):
    """Build a cost row with the cost split evenly between prompt and completion."""
    return {
        "result_id": result_id,
        "run_label": "r",
        "model": model,
        "prompt_tokens": prompt,
        "completion_tokens": completion,
        "prompt_cost_usd": Decimal(cost) / 2,
        "completion_cost_usd": Decimal(cost) / 2,
        "latency_sec": latency,
    }


def make_file_rows(**content_by_model):
    return [
        {"path": m, "run_label": "r", "model": m, "content": c}
        for m, c in content_by_model.items()
    ]


def test_accuracy(check):
    prediction_rows = predictions(
        answers(["A", "A", "A", "NA", "None"], [" A ", "a", "B", "-", "  "]),
        answers("A", "A", run="r0"),
    )
    check(
        scores.accuracy,
        [("r", "x", 5, 2, 0.4), ("r0", "x", 1, 1, 1)],
        predictions=prediction_rows,
    )


def test_metric_series(check):
    summary = "success_rate,1\n=aggregate\ntotal_cost_usd,9\ntotal_cost_usd,0.1234567\nfail_count,2"
    check(
        files.metric_series,
        [
            ("r", "x", "accuracy", "intent", 2 / 3),
            ("r", "x", "f1", "intent", 0.4),
            ("r", "x", "precision", "intent", 0.5),
            ("r", "x", "recall", "intent", 1 / 3),
            ("r", "y", "avg_latency_sec", "cost", 0),
            ("r", "y", "total_cost_usd", "cost", 0.1234567),
        ],
        result_files=make_file_rows(
            x="h\nx,t,A,A\nx,t,A,A\nx,t,B,A\nbroken", unlisted="h\nu,t,A,A"
        ),
        cost_files=make_file_rows(y=f"{summary}\navg_latency_sec,0", unlisted=summary),
    )


def examples(*rows):
    return [
        {
            "example_id": n,
            "batch_id": batch_id,
            "code": "1",
            "intent_type": label,
            "text": text,
        }
        for n, (batch_id, label, text) in enumerate(rows)
    ]


def test_dataset_profile(check):
    check(
        dataset.dataset_profile,
        [
            ("A", "10", 3, 2, 2, 0, 68, 0.75),
            ("B", "9", 0, 0, 0, 0, None, 0),
            ("None", "5", 0, 0, 0, 0, None, 0),
            ("other", None, 1, 1, 1, 1, 201, 0.25),
        ],
        examples=examples(
            ("1", "A", "ab"),
            ("2", " A", "ab "),
            ("2", "A", "😀" * 200),
            ("2", "other", "x" * 201),
            ("3", "B", " "),
        ),
    )


def test_label_conflicts(check):
    labels_by_text = {"tie": "BA", "clear": "BBA", "agreed": "AA", "Agreed": "B"}
    rows = [
        ("1", label, text)
        for text, labels in labels_by_text.items()
        for label in labels
    ]
    check(
        dataset.label_conflicts,
        [("clear", 4, 3, "B", 2), ("tie", 2, 2, "A", 1)],
        examples=examples(*rows, ("1", "b", " clear "), ("1", None, "agreed")),
    )


def test_routing_audit(check):
    run_model_pairs = [
        ("0.90", "x"),
        ("0.90", "x"),
        ("0.5", "x-mini"),
        ("1e0", "x"),
        ("0.5", None),
    ]
    request_rows = [
        request(n, run_label=run, model=model)
        for n, (run, model) in enumerate(run_model_pairs)
    ]
    check(
        requests.routing_audit,
        [
            ("0.5", None, None, None, None, 1, False, False),
            ("0.5", "x-mini", 1, "x", 0.9, 1, True, True),
            ("0.90", "x", 1, "x", 0.9, 2, False, False),
            ("1e0", "x", 1, "x", 0.9, 1, False, False),
        ],
        requests=[*request_rows, request(9, **GENERATION_INPUTS)],
    )


def test_failure_adjusted_accuracy(check):
    check(
        responses.failure_adjusted_accuracy,
        [("0.9", None, 1, 0, 0, 0, None, 0), ("0.9", "m1", 4, 3, 2, 1, 2 / 3, 0.25)],
        requests=[
            request(1),
            request(2),
            request(3, groundtruth_intent="None"),
            request(4, http_status=400),
            request(5, groundtruth_intent=None),
            request(6, model=None, http_status=None),
        ],
        response_lines=response(1, finish_with_intent("A"))
        + response(2, finish_with_intent("B"))
        + response(4, finish_with_intent("A")),
    )


def test_answer_format_breakdown(check):
    final_lines = [
        finish_with_intent("B"),
        finish_with_intent("NA"),
        finish_with_intent("C"),
        finish("[]"),
        finish("A"),
        finish("``` ```"),
        None,
    ]
    check(
        responses.answer_format_breakdown,
        [
            ("0.9", "m1", "empty", 1, 1, 0.125),
            ("0.9", "m1", "no_intent", 1, 0, 0.125),
            ("0.9", "m1", "not_json", 1, 0, 0.125),
            ("0.9", "m1", "ok", 2, 0, 0.25),
            ("0.9", "m1", "transport_error", 1, 0, 0.125),
            ("0.9", "m1", "unfinished", 1, 0, 0.125),
            ("0.9", "m1", "unknown_label", 1, 0, 0.125),
        ],
        requests=[*map(request, range(7)), request(7, http_status=503)],
        response_lines=[
            row for n, line in enumerate(final_lines) for row in response(n, line)
        ],
    )


def test_log_integrity_audit(check):
    check(
        responses.log_integrity_audit,
        [
            (2, True, 2, 4, 0, 1, 0),
            (3, True, 4, 0, 3, 0, 2),
            (4, True, 0, 0, 0, 0, 0),
            (6, False, 1, 0, 0, 0, 0),
        ],
        requests=[*map(request, (1, 2, 3, 4)), request(5, http_status=500)],
        response_lines=[
            *response(1, None, "data:{", finish()),
            *response(2, "data: [1]", "") * 3,
            *response(3, finish(), usage(), event("message"), finish(), step=2),
            *response(6, ""),
        ],
    )


def test_generation_yield(check):
    check(
        spending.generation_yield,
        [
            (None, 1, 0, 0, 0, 0, 0, 0, None),
            ("A", 3, 2, 3, 4, 3, 1, 0.0007, 0.0007 / 3),
        ],
        requests=[
            request(1, **GENERATION_INPUTS),
            request(2, **GENERATION_INPUTS | {"generate_count": " 3"}),
            request(3, **GENERATION_INPUTS),
            request(4, **GENERATION_INPUTS | {"intent_type": None}),
            request(5),
        ],
        response_lines=[
            *response(1, usage(), finish("one\ntwo")),
            *response(2, finish('[{"text": "two"}, {"text": "Two"}]')),
            *response(3, usage()),
            *response(5, usage(), finish("other")),
        ],
    )


def test_cost_accuracy_frontier(check):
    cost_latency_pairs = [
        (1, 2.0),
        (3, 0.0),
        (2, 1.0),
        (2, 1.0),
        (2, 1.5),
        (2, 1.5),
        (1, 1.0),
    ]
    check(
        spending.cost_accuracy_frontier,
        [
            ("r", "cheap", 1, 0, 1, 1, None, True),
            ("r", "slow", 2, 0.5, 2, 1.5, 4, False),
            ("r", "twin", 2, 0.5, 2, 1, 4, True),
            ("r", "x", 2, 0.5, 2, 1, 4, True),
        ],
        predictions=predictions(
            *(answers("AA", "AB", model) for model in ("x", "twin", "slow")),
            answers("AA", "BA", "cheap"),
        ),
        cost_rows=[
            make_cost_row(n, *pair) for n, pair in enumerate(cost_latency_pairs)
        ],
    )


def test_cost_by_intent(check):
    check(
        spending.cost_by_intent,
        [
            ("all", None, None, None, 4, 1, 33, 7, 2),
            ("intent", "r", "x", "A", 2, 0, 22, 3, 2),
            ("intent", "r", "x", "B", 1, 1, 0, 0, 0),
            ("intent", "r", "y", "A", 1, 0, 11, 4, 0),
            ("model", "r", "x", None, 3, 1, 22, 3, 2),
            ("model", "r", "y", None, 1, 0, 11, 4, 0),
            ("run", "r", None, None, 4, 1, 33, 7, 2),
        ],
        predictions=predictions(answers("AAB", "ABA"), answers("A", "A", "y")),
        cost_rows=[make_cost_row(0, 1), make_cost_row(1, 2), make_cost_row(3, 4)],
    )


def test_run_cost_forecast(check):
    # Model x costs 1 plus 2 per character, and y averages 5 regardless of text length.
    # Calls with no prompt tokens are excluded from the fit.
    check(
        spending.run_cost_forecast,
        [("x", 2, 3, 5 + 5 + 401), ("y", 2, 3, 15), ("z", 0, 3, None)],
        predictions=predictions(
            answers("AAA", "AAA", texts=["a", "abc", "ab"]),
            answers("AA", "AA", "y", texts="ab"),
        ),
        cost_rows=[
            make_cost_row(0, 3),
            make_cost_row(1, 7),
            make_cost_row(2, 99, prompt=0),
            make_cost_row(3, 4),
            make_cost_row(4, 6),
        ],
        examples=examples(
            *(("1", "A", text) for text in ["ab", " ab ", "x" * 200, "x" * 201])
        ),
        eval_models=[*CONFIG_TABLES["eval_models"], {"model": "z", "model_ord": 3}],
    )


def test_response_timing(check):
    check(
        spending.response_timing,
        [
            ("0.9", None, 1, 0, 0, 0, None, 0),
            ("0.9", "m1", 4, 2, 10, 10, 1, (16 - 0.5) / 4),
        ],
        requests=[
            *map(request, (1, 2, 3, 5)),
            request(4, sent_at=at(-10)),
            request(6, model=None),
        ],
        response_lines=[
            *response(1, "", finish(), event("message"), finish()),
            *response(2, "", "", finish()),
            *response(
                3, usage(latency=0.5), event("message"), event("message"), finish()
            )
            * 2,
            *response(4, finish()),
            *response(5, event("message")),
            *response(6, finish()),
        ],
    )


def test_latency_regression(check):
    points_by_model = {
        "x": [(1, 1.0), (2, 3.0), (3, 2.0), (0, 50.0), (9, 0.0)],
        "same latency": [(1, 2.0), (5, 2.0)],
        "same tokens": [(4, 1.0), (4, 2.0)],
    }
    calls = [
        (model, *point) for model, points in points_by_model.items() for point in points
    ]
    check(
        spending.latency_regression,
        [
            ("same latency", 2, 2, 0, None),
            ("same tokens", 2, None, None, None),
            ("x", 3, 1, 0.5, 0.25),
        ],
        cost_rows=[
            make_cost_row(n, latency=latency, completion=tokens, model=model)
            for n, (model, tokens, latency) in enumerate(calls)
        ],
    )


def test_cost_file_audit(check):
    call_line = "m,10,,,0.25,2,,,0.05,1.0\n"

    def make_cost_csv(cost, tokens=4):
        totals = f"total_prompt_tokens,20\ntotal_completion_tokens,{tokens}\ntotal_cost_usd,{cost}"
        return f"{call_line * 2}m,1.5,,,1,1,,,1,1\n= Aggregate\n{call_line}total_cost_usd,7\n{totals}"

    check(
        files.cost_file_audit,
        [
            ("r", "a", 2, 24, 0.6, 24, 0.600001, "ok"),
            ("r", "b", 2, 24, 0.6, 24, 0.600002, "mismatch"),
            ("r", "c", 2, 24, 0.6, 25, 0.6, "mismatch"),
            ("r", "d", 2, 24, 0.6, None, 0.6, "no_summary"),
            ("r", "e", 0, 0, 0, None, None, "no_summary"),
        ],
        cost_files=make_file_rows(
            a=make_cost_csv(0.600001),
            b=make_cost_csv(0.600002),
            c=make_cost_csv(0.6, 5),
            d=make_cost_csv(0.6, "n/a"),
            e="",
        ),
    )


def test_top_confusions(check):
    check(
        mistakes.top_confusions,
        [
            ("r", "x", 1, "B", "Z", 2, 0.5, "t4"),
            ("r", "x", 2, "A", "C", 1, 0.25, "t2"),
            ("r", "x", 3, "A", "D", 1, 0.25, "t1"),
            ("r", "x", 4, "A", "None", 1, 0.25, "t3"),
            ("r", "x", 5, "B", "A", 1, 0.25, "t7"),
        ],
        predictions=predictions(answers("AAAABBBB", "ADC-ZZCA")),
    )


def test_invented_labels(check):
    # "C" has the same edit distance to "A" and "B". The tie goes to "B", whose code (9) is
    # numerically lower.
    check(
        mistakes.invented_labels,
        [
            ("A😀", 1, 1, "A", 1, 1),
            ("C", 3, 2, "B", 1, 2),
            ("none", 1, 1, "None", 1, 0),
        ],
        predictions=predictions(
            answers("ABAAA", ["C", "C ", "A😀", "none", "NA"]), answers("B", "C", "y")
        ),
    )


def test_hard_examples(check):
    single_error_rows = [(n, "A", n + 2, f"t{n}", 1, 1, 1) for n in range(19)]
    check(
        mistakes.hard_examples,
        [
            *single_error_rows,
            (21, "A", 1, "t21", 2, 2, 1),
            (22, "B", 1, "t22", 2, 1, 0.5),
        ],
        predictions=predictions(
            answers("A" * 22 + "BB", "B" * 24),
            answers("AC", "BB", "y", first=21, texts="??"),
        ),
    )


def test_suspect_labels(check):
    # Cases in example order: majority vote, exactly half the votes, unknown label, too few
    # predictions, correct label, catch-all label.
    labels_by_model = {"w": "BBZBA-", "x": "BBZBA-", "y": "AAZ B-", "z": " A    "}
    check(
        mistakes.suspect_labels,
        [(0, "t0", "A", "B", 2, 3), (5, "t5", "A", "None", 3, 3)],
        predictions=predictions(
            *(
                answers("A" * 6, labels, model)
                for model, labels in labels_by_model.items()
            )
        ),
    )


def test_frequent_missed_texts(check):
    texts = ["often"] * 3 + ["often "] + [str(n) for n in range(296)] + ["right"] * 9
    check(
        mistakes.frequent_missed_texts,
        [("x", "often", 3, 300)],
        predictions=predictions(
            answers("A" * 309, "B" * 300 + "A" * 9, texts=texts), answers("A", "A", "y")
        ),
    )


def test_repeat_consistency(check):
    predicted_labels = ["A", "A ", "B", "-", "NA", "A"]
    check(
        mistakes.repeat_consistency,
        [("r", "x", 2, 1, 4, 2, 0.5), ("r", "y", 0, 0, 0, 0, None)],
        predictions=predictions(
            answers("ABABAB", predicted_labels, texts=[*"ssstt", "s "]),
            answers("A", "A", "y", texts="s"),
        ),
    )


def test_confusable_label_groups(check):
    # Cases by true label: exactly 5% confusion, transitive confusion, under 5%, a single row,
    # catch-all label.
    predicted_by_label = {
        "B": "AA" + "B" * 38,
        "C": "BB",
        "D": "EE" + "D" * 39,
        "F": "G",
        "H": "--",
    }
    true_labels = "".join(
        true_label * len(predicted)
        for true_label, predicted in predicted_by_label.items()
    )
    check(
        mistakes.confusable_label_groups,
        [("r", "x", label, "A", 3) for label in "ABC"],
        predictions=predictions(
            answers(true_labels, "".join(predicted_by_label.values()))
        ),
    )


def test_run_comparison(check):
    check(
        comparisons.run_comparison,
        [("x", "10", "9", 5, 0.4, 0.6, 2, 1, 4)],
        predictions=predictions(
            answers("AAAAAA", "AAABC ", run="9"),
            answers("AAAAAA", "ABBABA", run="10"),
            answers("A", "A", run="apart", first=9),
        ),
    )


def test_model_pair_comparison(check):
    # Chance agreement between x and y is (5 * 1 + 1 * 5) / 36; observed agreement is 12 / 36.
    check(
        comparisons.model_pair_comparison,
        [
            ("r", "x", "y", 6, 1 / 3, 2 / 26, 4, 0, 4, True),
            ("s", "x", "y", 1, 1, None, 0, 0, 0, False),
        ],
        predictions=predictions(
            answers("AAAAAAA", "BBBBABA", "y"),
            answers("AAAAAAA", "AAAAAB "),
            *(answers("A", "A", model, "s") for model in "xy"),
        ),
    )


def test_common_example_leaderboard(check):
    check(
        comparisons.common_example_leaderboard,
        [("r", "x", 2, 2, 0, 0.5, 0.25, 0.5, 1 / 3), ("r", "y", 1, 2, 2, 1, 1, 1, 1)],
        predictions=predictions(
            answers("ABAA", "AA  "),
            answers("ABAA", "ABZZ", "y"),
            answers("AA", "A ", run="s"),
            answers("AA", " A", "y", "s"),
        ),
    )


def test_majority_vote_accuracy(check):
    # Cases in example order: unanimous, tie resolved correctly, tie resolved incorrectly,
    # correct label outvoted, all models wrong.
    labels_by_model = {"z": "A  BB", "y": "ABBAB", "x": "AAABC"}
    check(
        comparisons.majority_vote_accuracy,
        [("r", 5, 2, 0.4, 0.8, 0.2, "y", 0.6)],
        predictions=predictions(
            *(
                answers("AABAA", labels, model)
                for model, labels in labels_by_model.items()
            )
        ),
    )


def test_fallback_pair_scores(check):
    check(
        comparisons.fallback_pair_scores,
        [("r", "x", "y", 4, 2, 0.5, 4 + 10), ("r", "y", "x", 4, 0, 0.75, 30)],
        predictions=predictions(
            answers("AAAAA", "AB-ZA"), answers("AAAAA", "AAAB ", "y")
        ),
        cost_rows=[
            *(make_cost_row(n, 1) for n in range(5)),
            *(make_cost_row(n, 10) for n in (5, 6, 7)),
        ],
    )
