"""Test events, outcomes and costs against hand-computed values and a Python reference loop."""

from decimal import Decimal
from random import Random

import pytest

from intentscope.operators.costs import cost_summary
from intentscope.operators.events import events_until_finish, usage_events
from intentscope.operators.outcomes import (
    priced_outcomes,
    request_costs,
    request_outcomes,
)
from tests.builders import (
    event,
    finish,
    request,
    response,
    collect_sorted,
    table,
    usage,
)


@pytest.fixture(
    params=[1, 3000, 10**12], ids=["one block", "neighbouring blocks", "a block each"]
)
def five_requests(request, spark):
    step = request.param
    lines = [
        *response(1, usage(300, 40, 1.0), finish("one"), step=step),
        *response(
            2,
            usage(100, 10, 0.5),
            usage(200, 20, 0.7),
            finish("two"),
            usage(999, 99, 9),
            finish("late"),
            step=step,
        ),
        *response(3, usage(200, 30, 1.3), step=step),
        *response(4, finish(None), step=step),
        *response(5, usage(), finish("refused"), step=step),
    ]
    return make_logged_requests(spark), table(
        spark, "response_lines", lines[::-1] + lines
    )


def make_logged_requests(spark):
    return table(
        spark, "requests", [*map(request, [1, 2, 3, 4]), request(5, http_status=None)]
    )


def test_outcomes(five_requests):
    expected = [
        (1, "finished", "one"),
        (2, "finished", "two"),
        (3, "unfinished", None),
        (4, "finished", ""),
        (5, "transport_error", None),
    ]
    assert (
        collect_sorted(
            request_outcomes(*five_requests), "request_id", "status", "answer"
        )
        == expected
    )
    assert (
        collect_sorted(
            priced_outcomes(*five_requests), "request_id", "status", "answer"
        )
        == expected
    )


def test_costs(five_requests):
    columns = [
        "request_id",
        "prompt_tokens",
        "prompt_cost_usd",
        "running_cost_usd",
        "latency_sec",
        "prompt_unit_price",
    ]
    assert collect_sorted(request_costs(*five_requests), *columns) == [
        (1, 300, Decimal("0.00075"), pytest.approx(0.00115), 1.0, 2.5),
        (2, 300, Decimal("0.00075"), pytest.approx(0.0014), 0.7, 2.5),
        (3, 200, Decimal("0.0005"), pytest.approx(0.0008), 1.3, 2.5),
        (4, 0, 0, 0, 0, None),
    ]


def test_summary_averages_over_all_attempts(five_requests):
    assert cost_summary(priced_outcomes(*five_requests), by=[]).first().asDict() == {
        "attempted": 5,
        "connected": 4,
        "total_prompt_cost_usd": 0.002,
        "total_completion_cost_usd": 0.001,
        "total_cost_usd": 0.003,
        "avg_prompt_cost_usd": 0.0004,
        "avg_completion_cost_usd": 0.0002,
        "avg_cost_usd": 0.0006,
        "avg_latency_sec": 0.6,
        "success_rate": 0.6,
        "fail_count": 2,
        "total_prompt_tokens": 800,
        "total_completion_tokens": 100,
        "avg_prompt_tokens": 160,
        "avg_completion_tokens": 20,
    }


def test_legacy_cumulative_pricing_overcharges_only_multi_call_request(five_requests):
    summary = cost_summary(priced_outcomes(*five_requests, cumulative=True)).first()
    assert (summary.total_prompt_cost_usd, summary.total_completion_cost_usd) == (
        0.00225,
        0.0011,
    )


def test_summary_rounds_half_up(spark):
    lines = table(spark, "response_lines", response(1, usage(1, 0, 1.0005)))
    summary = cost_summary(
        priced_outcomes(table(spark, "requests", [request(1)]), lines)
    ).first()
    assert (summary.total_cost_usd, summary.avg_latency_sec) == (0.000003, 1.001)


def test_extreme_usage_values_do_not_fail_job(spark):
    lines = response(1, usage(10**15, 10**30, 1e300, completion_unit_price=1e300))
    priced_df = priced_outcomes(
        table(spark, "requests", [request(1)]), table(spark, "response_lines", lines)
    )
    assert cost_summary(priced_df).first().total_prompt_cost_usd == 2.5e9


def test_only_valid_terminal_event_ends_response(spark):
    lines = response(
        1,
        event("error", note="workflow_finished"),
        finish()[:-1],
        "data: {}",
        finish(),
        event("message"),
    )
    events = events_until_finish(table(spark, "response_lines", lines))
    assert collect_sorted(events, "seq", "event", "terminal") == [
        (0, "error", False),
        (2, None, False),
        (3, "workflow_finished", True),
    ]


def test_long_response_totals_match_reference_loop(spark):
    rng = Random(3)
    calls = [
        (rng.randrange(500), rng.randrange(50), rng.random()) for _ in range(15_000)
    ]
    raw_lines = [usage(*call) for call in calls]
    raw_lines[10_000] = finish()
    lines = table(spark, "response_lines", response(1, *raw_lines)).repartition(4)

    prompt_total = completion_total = running_cost = 0
    for prompt_tokens, completion_tokens, _ in calls[:10_000]:
        prompt_total = prompt_total + prompt_tokens
        completion_total = completion_total + completion_tokens
        running_cost += prompt_total * 2.5e-6 + completion_total * 1e-5

    actual = request_costs(table(spark, "requests", [request(1)]), lines).first()
    assert (actual.prompt_tokens, actual.latency_sec) == (prompt_total, calls[9_999][2])
    assert actual.completion_cost_usd == Decimal(completion_total) / 100_000
    assert actual.running_cost_usd == pytest.approx(running_cost, rel=1e-11)
    assert usage_events(lines).count() == 10_000
