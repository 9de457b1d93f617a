"""Test the CLI end to end, from an empty directory through report generation."""

from pathlib import Path

import pytest

from intentscope.cli import main
from intentscope.sources.tables import Tables
from intentscope.streaming.monitors import MONITORS
from tests.builders import (
    finish,
    request,
    response,
    finish_with_intent,
    table,
    usage,
    write_files,
    write_tables,
)

CONFIG_ARGS = [
    "--config",
    str(Path(__file__).parents[1] / "examples" / "experiment.json"),
]


def parse_printed_rows(capsys):
    lines = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    header, *rows = (
        [cell.strip() for cell in line.strip("|").split("|")] for line in lines
    )
    return [dict(zip(header, row)) for row in rows]


def test_generate_then_experiment(spark, tmp_path, folder, capsys):
    common_args = [
        *CONFIG_ARGS,
        "--dataset",
        str(tmp_path / "sentences"),
        "--ask",
        "tests.fakes.parrot",
        "--concurrency",
        "2",
    ]
    main(["generate", *common_args])
    assert [row["rows_written"] for row in parse_printed_rows(capsys)] == ["5"] * 4
    main(
        [
            "experiment",
            *common_args,
            "--resend-failed",
            "--output",
            str(tmp_path / "results"),
        ]
    )
    actual = [(row["results"], row["accuracy"]) for row in parse_printed_rows(capsys)]
    assert actual == [("20", "1.0")] * 2
    assert (tmp_path / "results/reports/intent/leaderboard/run_label=0.7").is_dir()
    main(
        [
            "reports",
            *CONFIG_ARGS,
            "--results",
            str(tmp_path / "results"),
            "--output",
            folder,
        ]
    )
    actual = [(row["success_rate"], row["f1"]) for row in parse_printed_rows(capsys)]
    assert actual == [("1.0", "1.0")] * 2


def test_reports(spark, tmp_path, folder, capsys):
    root = write_files(
        tmp_path / "runs", {"0.7/small-1/cost.csv": "== aggregate\nsuccess_rate,0.5"}
    )
    main(["reports", *CONFIG_ARGS, "--input", root, "--output", folder])
    assert [
        (row["success_rate"], row["has_scores"]) for row in parse_printed_rows(capsys)
    ] == [("0.5", "false")]


def test_export_then_sweep_and_import(spark, tmp_path, folder, capsys):
    requests = [request(1, run_label="0.7_a", model="small-1"), request(2, model="..")]
    tables_dir = write_tables(
        tmp_path,
        {"requests": requests, "response_lines": response(1, finish_with_intent("A"))},
    )
    main(["export", "--tables", tables_dir, "--output", folder])
    assert [(row["fault"], row["model"]) for row in parse_printed_rows(capsys)] == [
        ("skipped", "..")
    ]
    input_args = ["--input", f"{folder}/verify_dataset"]
    main(["sweep", *CONFIG_ARGS, *input_args, "--output", f"{folder}/sweep"])
    assert [
        (row["temperature"], row["wins"]) for row in parse_printed_rows(capsys)
    ] == [("0.7", "1")]
    main(["import", *input_args, "--output", f"{folder}/imported"])
    assert parse_printed_rows(capsys) == []
    assert (
        spark.read.parquet(f"{folder}/imported/results").first().predict_intent == "A"
    )


def test_reconcile_and_review(spark, tmp_path, folder, capsys):
    lines = response(1, usage(), finish_with_intent("B"))
    tables_dir = write_tables(
        tmp_path, {"requests": [request(1)], "response_lines": lines}
    )
    main(["reconcile", "--tables", tables_dir, "--output", f"{folder}/ledger"])
    (totals,) = parse_printed_rows(capsys)
    assert (totals["category"], totals["tokens"]) == ("finished", "110")
    main(["review", "--tables", tables_dir, "--output", folder, "--run-label", "0.9"])
    assert parse_printed_rows(capsys) == [
        {"run_label": "0.9", "model": "m1", "count": "1"}
    ]


def test_query(spark, sample_tables, folder, capsys):
    main(["query", "leaderboard", "--tables", sample_tables, "--output", folder])
    assert len(parse_printed_rows(capsys)) == spark.read.parquet(folder).count() > 0
    with pytest.raises(SystemExit):
        main(["query", "unknown", "--tables", sample_tables])


def test_follow_ingests_new_files_on_each_run(spark, tmp_path, folder, capsys):
    for request_id in (1, 2):
        lines = table(spark, "response_lines", response(request_id, finish()))
        lines.write.mode("append").parquet(str(tmp_path / "response_lines.parquet"))
        main(["follow", "events", "--tables", str(tmp_path), "--output", folder])
        assert [row["n_requests"] for row in parse_printed_rows(capsys)] == [
            str(request_id)
        ]


@pytest.mark.parametrize("name", MONITORS)
def test_every_monitor_accepts_its_stream(spark, tmp_path, folder, name):
    for table_name in ("requests", "response_lines"):
        (tmp_path / f"{table_name}.parquet").mkdir()
    job, stream = MONITORS[name](Tables(spark, str(tmp_path)), folder)
    job.catch_up(stream)
    assert job.result().collect() == []
