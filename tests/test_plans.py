"""End-to-end job tests, including reruns and recovery after a failure."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from intentscope import ModelList
from intentscope.operators.inference import run_inference
from intentscope.operators.responders import LiveModel
from intentscope.plans import experiment, generation
from intentscope.plans.current_results import CurrentResults, extract_attempt_results
from intentscope.plans.live import live_run
from intentscope.plans.reports import StoreReports, run_reports
from intentscope.plans.resume import pending_evaluations, pending_generations
from intentscope.session import materialize
from intentscope.sources.dataset import read_dataset
from intentscope.sources.results import ResultStore
from tests.builders import (
    MODELS,
    ROUTES,
    TAXONOMY,
    at,
    finish,
    make_df,
    request,
    response,
    collect_sorted,
    finish_with_intent,
    table,
    write_files,
)
from tests.fakes import RecordingModel, parrot

HEADER = "model,text,predict_intent,groundtruth_intent\n"


@pytest.fixture
def examples(spark):
    rows = [
        (1, "A", 'A, "quoted"\nand broken'),
        (2, "B", "A, wrong"),
        (3, "A", "x" * 201),
        (4, None, "dropped"),
    ]
    return make_df(spark, "example_id bigint, intent_type string, text string", rows)


def read_report_rows(folder, name, run_label):
    (file,) = Path(folder, name, f"run_label={run_label}").glob("*.csv")
    return list(csv.DictReader(file.read_text().splitlines()))


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_restarted_generation_does_not_duplicate_calls_or_rows(
    spark, folder, tmp_path, monkeypatch
):
    model = RecordingModel(tmp_path, parrot)

    def generate(run_label):
        return generation.generate_dataset(
            spark, run_label, TAXONOMY, ROUTES, LiveModel(model, 2), folder, count=2
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(generation, "write_dataset", stop)
        generate("first")
    assert collect_sorted(generate("first"), "code", "status", "rows_written") == [
        (code, "ok", 2) for code in TAXONOMY.names
    ]
    assert (len(model.calls()), read_dataset(spark, folder).count()) == (5, 10)

    original_contents = {
        path: path.read_bytes() for path in Path(folder).glob("*/*.csv")
    }
    generate("second")
    assert (len(model.calls()), read_dataset(spark, folder).count()) == (10, 20)
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_restarted_experiment_resumes_from_failed_step(
    spark, examples, folder, tmp_path, monkeypatch
):
    model = RecordingModel(tmp_path, parrot)
    models = ModelList.of(["m2", "m1", "unrouted"])

    def run():
        return experiment.run_experiment(
            examples, "0.90", models, TAXONOMY, ROUTES, LiveModel(model, 2), folder
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StoreReports, "intent_report", stop)
        run()
    monkeypatch.setattr(experiment, "verify_models", stop)
    monkeypatch.setattr(StoreReports, "cost_report", stop)
    columns = ["model", "place", "attempted", "results", "accuracy"]
    assert collect_sorted(run(), *columns, "total_cost_usd", "success_rate") == [
        ("m1", 1, 3, 2, 0.5, 0.0007, 0.6667),
        ("m2", 2, 3, 2, 0.5, 0.0007, 0.6667),
    ]
    assert len(model.calls()) == 4
    assert ('A, "quoted"\nand broken',) in collect_sorted(
        ResultStore(spark, folder).predictions(), "text"
    )
    reported_models = [
        row["model"]
        for row in read_report_rows(f"{folder}/reports", "cost/summary", "0.90")
    ]
    assert reported_models == models.names
    assert spark.read.parquet(f"{folder}/reports/intent/confusion").count() == 2 * 4


def test_incremental_run_evaluates_only_new_examples(examples, folder, tmp_path):
    model = RecordingModel(tmp_path, parrot)
    for dataset, expected_count in [
        (examples.filter("example_id = 1"), 1),
        (examples, 2),
    ]:
        result = experiment.run_experiment(
            dataset,
            "0.9",
            ModelList.of(["m1"]),
            TAXONOMY,
            ROUTES,
            LiveModel(model, 2),
            folder,
        )
        assert (result.first().results, len(model.calls())) == (
            expected_count,
            expected_count,
        )


def test_retries_and_route_changes_rewrite_both_reports(examples, folder):
    def raise_connection_error(call):
        raise ConnectionError

    def run_and_read_metrics(call_model, routes=ROUTES, **options):
        models = ModelList.of(["m1"])
        responder = LiveModel(call_model, 2)
        experiment.run_experiment(
            examples, "r", models, TAXONOMY, routes, responder, folder, **options
        )
        costs, leaderboard = (
            read_report_rows(f"{folder}/reports", name, "r")
            for name in ("cost/summary", "intent/leaderboard")
        )
        return [row["success_rate"] for row in costs], [
            row["accuracy"] for row in leaderboard
        ]

    updated_routes = [replace(ROUTES[1], template="new")]
    assert run_and_read_metrics(parrot) == (["0.6667"], ["0.5"])
    assert run_and_read_metrics(raise_connection_error, updated_routes) == (["0.0"], [])
    assert run_and_read_metrics(parrot, updated_routes, resend_failed=True) == (
        ["0.6667"],
        ["0.5"],
    )


def test_live_run_sends_generation_and_evaluation_requests(spark, examples, folder):
    result = live_run(
        examples,
        "live",
        ModelList.of(["m1"]),
        TAXONOMY,
        ROUTES,
        LiveModel(parrot, 2),
        folder,
        count=3,
    )
    assert collect_sorted(
        result, "example_id", "status", "predict_intent", "n_sentences"
    ) == [
        *[(None, "finished", None, 3)] * 5,
        (1, "finished", "A", None),
        (2, "finished", "A", None),
        (3, "rejected", None, None),
    ]


def test_reports_are_isolated_by_run(spark, folder, tmp_path):
    root = write_files(
        tmp_path / "runs",
        {
            "0.9/m1/result.csv": HEADER
            + "m1,a,A,A\nm1,b,B,A\nm1,c,B,A\nm1,with, comma,A,A",
            "0.9/m2/result.csv": HEADER + "m2,a,A,A",
            "0.9/m1/cost.csv": "= aggregate\ntotal_cost_usd,1\ntotal_cost_usd,0.12345678",
            "0.9/m2/cost.csv": "no marker\ntotal_cost_usd,1",
            "0.90/m1/result.csv": HEADER + "m1,a,X,A\nbroken",
            "0.90/m2/cost.csv": "= aggregate\nsuccess_rate,0",
            "0.90/unlisted/cost.csv": "= aggregate\nsuccess_rate,1",
        },
    )
    result = run_reports(spark, MODELS, TAXONOMY, root, folder)
    actual = collect_sorted(
        result,
        "run_label",
        "model",
        "has_costs",
        "has_scores",
        "total_cost_usd",
        "place",
    )
    assert actual == [
        ("0.9", "m1", True, True, 0.123457, 2),
        ("0.9", "m2", False, True, None, 1),
        ("0.90", "m1", False, True, None, 1),
        ("0.90", "m2", True, False, None, None),
    ]
    leaderboard = [
        (row["model"], row["accuracy"])
        for row in read_report_rows(folder, "intent/leaderboard", "0.9")
    ]
    assert leaderboard == [("m2", "1.0"), ("m1", str(1 / 3))]

    def read_quarantine():
        return collect_sorted(
            spark.read.parquet(f"{folder}/intent/quarantine"), "path", "line_no"
        )

    assert read_quarantine() == [("0.9/m1/result.csv", 5), ("0.90/m1/result.csv", 3)]

    other_run_files = set(Path(folder).glob("*/*/run_label=0.90/*"))
    write_files(tmp_path / "runs", {"0.9/m1/result.csv": HEADER + "m1,repaired,A,A"})
    assert run_reports(spark, MODELS, TAXONOMY, root, folder, ["0.9"]).count() == 2
    actual = [
        row["model"] for row in read_report_rows(folder, "intent/leaderboard", "0.9")
    ]
    assert actual == ["m1", "m2"]
    assert read_quarantine() == [("0.90/m1/result.csv", 3)]
    assert set(Path(folder).glob("*/*/run_label=0.90/*")) == other_run_files != set()


def test_reports_drop_stale_rows_for_empty_or_missing_runs(spark, folder, tmp_path):
    run_files = {
        "result.csv": HEADER + "m1,a,X,A\nbroken",
        "cost.csv": "= aggregate\nsuccess_rate,1",
    }
    runs = ["emptied", "a b%", "gone", "kept"]
    before = {
        f"{run}/m1/{name}": content
        for run in runs
        for name, content in run_files.items()
    }
    run_reports(
        spark, MODELS, TAXONOMY, write_files(tmp_path / "before", before), folder
    )
    after = {
        "emptied/m1/result.csv": "",
        "emptied/m1/cost.csv": "",
        "a b%/m1/result.csv": HEADER,
        "a b%/m1/cost.csv": "success_rate,1",
    }
    run_reports(
        spark,
        MODELS,
        TAXONOMY,
        write_files(tmp_path / "after", after),
        folder,
        runs[:3],
    )
    for name in ("cost/summary", "cost/series", "intent/leaderboard"):
        row_counts = [
            len(read_report_rows(folder, name, run.replace("%", "%25"))) for run in runs
        ]
        assert row_counts == [0, 0, 0, 1]
    for name in ("quarantine", "label_codes", "confusion"):
        details = spark.read.parquet(f"{folder}/intent/{name}")
        assert set(collect_sorted(details, "run_label")) == {("kept",)}


def test_missing_input_returns_empty_report_with_full_schema(spark, folder, tmp_path):
    result = run_reports(spark, MODELS, TAXONOMY, str(tmp_path / "nothing"), folder)
    assert (result.collect(), len(result.columns)) == ([], 10)


def test_daily_merge_is_order_independent_and_idempotent(spark, folder):
    requests = [
        request(1, example_id=1),
        request(2, example_id=1, sent_at=at(86_400)),
        request(3, example_id=1, sent_at=at(86_400), http_status=500),
        request(4, example_id=2),
    ]
    lines = [
        line
        for request_id in (1, 2, 3, 4)
        for line in response(request_id, finish_with_intent("B"))
    ]
    attempts = materialize(
        extract_attempt_results(
            table(spark, "requests", requests), table(spark, "response_lines", lines)
        )
    )
    current_results = CurrentResults(spark, folder)
    for day in ("2030-01-02", "2030-01-01", "2030-01-01"):
        current_results.merge(attempts.filter(f"day = '{day}'"))
    actual = collect_sorted(
        current_results.read(),
        "example_id",
        "request_id",
        "status",
        "predict_intent",
        "attempts",
    )
    assert actual == [
        (1, 3, "transport_error", None, 3),
        (2, 4, "finished", "B", 1),
    ]


def test_pending_requests_are_valid_inference_input(spark, examples, folder):
    generation_fields = {"stage": "gen_dataset", "run_label": "g"}
    requests = table(
        spark,
        "requests",
        [
            request(1),
            request(2),
            request(12, example_id=2),
            *(
                request(20 + n, intent_type=name, **generation_fields)
                for n, name in enumerate(["A", "B", "None", "c"])
            ),
            *(
                request(30 + n, intent_type=name, **generation_fields)
                for n, name in enumerate(["A", "D", "D"])
            ),
        ],
    )
    lines = table(
        spark,
        "response_lines",
        [line for n in (1, 2, 20, 21, 22, 23) for line in response(n, finish())],
    )
    evaluations = pending_evaluations(
        examples, "0.9", ModelList.of(["m1"]), requests, lines
    )
    assert collect_sorted(
        evaluations, "example_id", "attempts", "last_status", "too_long"
    ) == [
        (2, 2, "unfinished", False),
        (3, 0, "never_sent", True),
    ]
    generations = pending_generations(TAXONOMY, requests, lines)
    assert collect_sorted(
        generations, "run_label", "code", "intent_type", "attempts"
    ) == [("g", "3", "C", 0), ("g", "4", "D", 2)]

    pending_df = evaluations.unionByName(generations, allowMissingColumns=True)
    log = run_inference(materialize(pending_df), ROUTES, LiveModel(parrot, 2), folder)
    assert collect_sorted(log.requests, "http_status") == [
        (None,),
        (200,),
        (200,),
        (200,),
    ]
