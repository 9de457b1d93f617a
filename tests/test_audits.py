"""Test the spend ledger, review sheets and concurrency profile on hand-checked synthetic logs."""

import csv
import json
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from intentscope.analysis.concurrency import concurrency_profile
from intentscope.plans.reconciliation import SpendLedger
from intentscope.plans.review import review_errors
from tests.builders import at, finish, request, response, collect_sorted, table, usage


def make_log_tables(spark, requests, *responses):
    lines = [line for response_lines in responses for line in response_lines]
    return table(spark, "requests", requests), table(spark, "response_lines", lines)


def test_ledger_upserts_categories_without_double_counting(spark, folder):
    requests = [
        request(1),
        request(2),
        request(3, http_status=500),
        request(4, stage="gen_dataset"),
        *(request(n, example_id=None) for n in (6, 7)),
    ]
    responses = [
        response(1, usage(), finish(), usage()) * 2,
        response(2, usage(), usage(), step=5_000),
        response(3, finish(), usage()),
        *(response(n, usage(), finish()) for n in (4, 5, 6)),
    ]
    ledger = SpendLedger(spark, folder, keys_per_bucket=1)
    ledger.book(*make_log_tables(spark, requests, *responses))
    assert collect_sorted(
        ledger.totals(), "model", "category", "calls", "n_requests", "tokens"
    ) == [
        (None, "unlogged", 1, 1, 110),
        ("m1", "after_finish", 1, 1, 110),
        ("m1", "finished", 2, 2, 220),
        ("m1", "generation", 1, 1, 110),
        ("m1", "transport_error", 1, 1, 110),
        ("m1", "unfinished", 2, 1, 220),
    ]

    # Add a failed retry of request 1, late request 5 and a late finish for 2. Response 6 is archived.
    requests += [request(8, example_id=1, http_status=None), request(5)]
    late_lines = [{"request_id": 2, "seq": 7, "ts": at(0), "line": finish()}]
    ledger.book(*make_log_tables(spark, requests, *responses[:-1], late_lines))
    assert collect_sorted(
        ledger.table.read_written(1), "request_id", "seq", "category"
    ) == [
        (1, 0, "superseded"),
        (2, 0, "finished"),
        (2, 5_000, "after_finish"),
        (5, 0, "finished"),
    ]
    calls, cost = ledger.totals().selectExpr("sum(calls)", "sum(cost_usd)").first()
    assert (calls, cost) == (8, pytest.approx(8 * 0.00035))


def test_review_sheets_compare_latest_valid_answers(spark, folder):
    text, reason = 'a, "b"\nc', ' because,\r\n"so" '
    answers = {
        1: ("a", '{"intent": "A", "reason": 7}'),
        2: (
            "b",
            '[{"intent": " A ", "reason": "old", "reason": "why", "Reason": "no"}]',
        ),
        3: ("c", '{"intent": "A", "reason": "overruled by its retry"}'),
        4: ("c", json.dumps({"intent": "B", "reason": reason})),
        5: ("c", "a last retry that is no JSON"),
        6: ("d", '```json\n{"intent": "B"}\n```'),
        7: ("e", '{"intent": "N/A", "reason": ""}'),
        8: ("f", '{"intent": "A", "reason": "a later name"}'),
        9: (None, '{"intent": "B"}'),
    }
    requests = [
        request(n, model=m, example_id=1, text=text) for n, (m, _) in answers.items()
    ]
    responses = [response(n, finish(answer)) for n, (_, answer) in answers.items()]
    requests += [request(10, example_id=0), request(11, run_label="0.90")]
    responses += [response(n, finish('{"intent": "C"}')) for n in (10, 11)]
    misclassified_df = review_errors(
        *make_log_tables(spark, requests, *responses), folder
    )
    assert collect_sorted(
        misclassified_df.drop("run_label", "model", "example_id", "text", "truth")
    ) == [
        (4, "B", reason, 6, 2, 3, "b", "why"),
        (6, "B", None, 6, 2, 3, "b", "why"),
        (7, "None", "", 6, 1, 3, "b", "why"),
        (10, "C", None, 1, 1, 0, None, None),
        (11, "C", None, 1, 1, 0, None, None),
    ]

    def read_sheet(run_label):
        (path,) = Path(folder).glob(f"sheets/run_label={run_label}/*.csv")
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.DictReader(file))

    assert [row["request_id"] for row in read_sheet("0.9")] == ["10", "4", "6", "7"]
    assert (read_sheet("0.9")[1]["text"], read_sheet("0.9")[1]["reason"]) == (
        text,
        reason,
    )
    review_errors(*make_log_tables(spark, requests), folder, ["0.9"])
    assert (read_sheet("0.9"), len(read_sheet("0.90"))) == ([], 1)


def test_concurrency_profile_matches_brute_force_in_flight_counts(spark):
    rng = Random(0)
    requests = []
    lines = []
    calls = []
    for request_id in range(300):
        model, status = rng.choice([None, "m", "M"]), rng.choice(
            [None, 429, 200, 200, 200]
        )
        sent_at = rng.randrange(120)
        texts = rng.choices([None, "ping", finish()], k=rng.randrange(4))
        times = [sent_at + rng.randrange(-2, 40) for _ in texts]
        requests.append(
            request(request_id, model=model, sent_at=at(sent_at), http_status=status)
        )
        lines += [
            row | {"ts": at(t)} for row, t in zip(response(request_id, *texts), times)
        ] * 2
        finished = status == 200 and finish() in texts
        end = times[texts.index(finish())] if finished else max(times, default=sent_at)
        calls.append(
            (model, sent_at, end if status == 200 else sent_at, status, finished)
        )

    groups = defaultdict(list)
    for request_id, (model, sent_at, end, status, finished) in enumerate(calls):
        other_calls = calls[:request_id] + calls[request_id + 1 :]
        in_flight = sum(
            m == model and start <= sent_at < stop
            for m, start, stop, _, _ in other_calls
        )
        groups[model, in_flight].append(
            (status == 429, end - sent_at if finished else None)
        )
    actual = collect_sorted(
        concurrency_profile(*make_log_tables(spark, requests, lines))
    )
    assert {row[:2] for row in actual} == set(groups) and len(actual) == len(
        groups
    ) > 20
    for model, in_flight, *metrics in actual:
        throttled, latencies = zip(*groups[model, in_flight])
        latencies = [latency for latency in latencies if latency is not None]
        mean_latency = (
            pytest.approx(sum(latencies) / len(latencies)) if latencies else None
        )
        assert metrics == [len(throttled), sum(throttled), len(latencies), mean_latency]
